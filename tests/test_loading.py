"""Tests for page parsing and loading. All pages are synthetic, and some are corrupted on purpose."""

import json
from datetime import datetime

import pytest

from chandlery.operators.candles import coerce_numbers
from chandlery.operators.pages import (
    deduplicate_pages,
    entries,
    get_latest_candles,
    classify_pages,
    parse_pages,
)
from chandlery.operators.requests import answer_requests
from chandlery.plans import loading
from chandlery.plans.loading import CandleFilter
from chandlery.schema import OHLCV_COLUMNS
from chandlery.session import create_small_df
from chandlery.sources.inputs import (
    FETCH_REQUESTS_SCHEMA,
    PAGES_SCHEMA,
    repartition_if_small,
)
from chandlery.sources.landing import land_pages, read_pages
from chandlery.sources.store import CandleStore
from tests.support import (
    create_bars_df,
    collect_by_symbol,
    create_closes_df,
    hour,
    to_epoch_millis,
    get_formatted_plan,
)


def body(hours, close="1.5") -> str:
    return json.dumps(
        [
            [to_epoch_millis(hour(offset)), "1", "2", "0.5", close, "9", "unused"]
            for offset in hours
        ]
    )


def create_pages_df(spark, *responses: tuple[str, str], fetched=0, status=200):
    rows = [
        (
            fetched * 100 + index,
            symbol,
            "1h",
            None,
            None,
            hour(fetched),
            status,
            payload,
        )
        for index, (symbol, payload) in enumerate(responses)
    ]
    return create_small_df(spark, rows, PAGES_SCHEMA)


def collect_hours_by_symbol(candles_df) -> dict[str, list[int]]:
    return {
        symbol: [ts.hour for ts in bars["timestamp"]]
        for symbol, bars in collect_by_symbol(candles_df).items()
    }


@pytest.fixture
def store(spark, tmp_path):
    """Return a store seeded with bars 0 to 2 of AAA and bars 0 to 1 of BBB."""
    store = CandleStore(spark, str(tmp_path / "store"))
    store.replace(
        create_bars_df(
            spark,
            AAA=dict.fromkeys(OHLCV_COLUMNS, [7] * 3),
            BBB=dict.fromkeys(OHLCV_COLUMNS, [7] * 2),
        )
    )
    return store


@pytest.fixture
def five_bars_each(spark):
    return create_pages_df(
        spark, *((symbol, body(range(5))) for symbol in ("AAA", "BBB", "CCC"))
    )


def test_coerce_numbers_accepts_only_finite_decimals(spark):
    valid = {
        " 1.5\t": 1.5,
        "+.5": 0.5,
        "-5.": -5,
        "1E-2": 0.01,
        "1e-999": 0,
        "2." + "0" * 999: 2,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1.2.3",
        "1 2",
        "--1",
        "1,5",
        "1.5d",
        "1f",
        "0x1p3",
    ]
    invalid += [
        "NaN",
        "-Infinity",
        "inf",
        "1e999",
        "１２",
        "\x011",
        "1\x00",
        "\xa01",
        "1_000",
    ]
    expected = valid | dict.fromkeys(invalid)
    schema = ", ".join(f"{name} string" for name in ("text", *OHLCV_COLUMNS))
    typed_df = coerce_numbers(
        create_small_df(spark, [(text,) * 6 for text in expected], schema)
    )

    assert dict(typed_df.select("text", "close").collect()) == expected


def test_repartitions_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df = spark.range(99, numPartitions=1)
    large_df = spark.range(99, numPartitions=cores)

    assert 2 * repartition_if_small(small_df).rdd.getNumPartitions() >= cores
    assert repartition_if_small(large_df) is large_df


def test_page_classification(spark):
    valid_body = body([0])
    expected = {
        valid_body: "ok",
        f" \n{valid_body}\n": "ok",
        "[]": "empty",
        "[[]]": "flawed",
    }
    expected[body([0], close="bad")] = "flawed"
    malformed = [
        None,
        "",
        "null",
        "[1]",
        "[[1], null]",
        '{"code": -1}',
        "<html>",
        "[['1']]",
    ]
    malformed += ["[[NaN]]", "[[1],]", '[""]', '""']
    malformed += [
        valid_body[:-1],
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
    ]
    expected |= dict.fromkeys(malformed, "unparsable")

    pages_df = create_pages_df(spark, *(("AAA", payload) for payload in expected))
    verdicts = collect_by_symbol(classify_pages(parse_pages(pages_df)), "page_id")[
        "AAA"
    ]["verdict"]

    assert dict(zip(expected, verdicts, strict=True)) == expected


def test_timestamp_is_validated_from_its_raw_json_token(spark):
    page_df = create_pages_df(
        spark, ("AAA", '[[-0,1,2,3,4,5], [ -0 ], [0,-0], ["-0"], [1e3], [-0.5]]')
    )

    actual = collect_by_symbol(entries(parse_pages(page_df)), "entry_index")["AAA"]

    assert actual["timestamp"] == [None, None, datetime(1970, 1, 1), None, None, None]
    assert actual["open"] == [1, None, 0, None, None, None]


def test_duplicate_pages_are_parsed_once_without_shuffling_bodies(spark, tmp_path):
    pages_df = create_pages_df(spark, ("AAA", body([0, 1, 1])), ("BBB", body([2])))
    duplicate_df = pages_df.where("symbol = 'AAA'")
    for batch_df in (pages_df.union(duplicate_df), duplicate_df):
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path))

    deduped_df = deduplicate_pages(spark.read.parquet(str(tmp_path)))
    entries_df = entries(parse_pages(deduped_df))
    candles_df = get_latest_candles(parse_pages(deduped_df))

    assert [
        get_formatted_plan(df).count("hashpartitioning")
        for df in (entries_df, candles_df)
    ] == [0, 1]
    assert sorted(deduped_df.collect()) == pages_df.collect()
    assert (
        sorted(deduplicate_pages(pages_df.union(duplicate_df)).collect())
        == pages_df.collect()
    )
    assert collect_hours_by_symbol(entries_df) == {"AAA": [0, 1, 1], "BBB": [2]}
    assert collect_by_symbol(candles_df)["AAA"]["versions"] == [1, 2]


def test_repartitioning_and_deduplication_share_one_shuffle(spark, tmp_path, stagings):
    pages_df = create_pages_df(spark, ("AAA", body([0, 1, 1])), ("BBB", body([2])))
    pages_df.union(pages_df).write.parquet(str(tmp_path / "pages"))

    deduped_df = deduplicate_pages(
        spark.read.parquet(str(tmp_path / "pages")), deal_out=True
    )
    entries_df = entries(parse_pages(deduped_df))

    assert (
        not stagings and get_formatted_plan(entries_df).count("hashpartitioning") == 1
    )
    assert collect_hours_by_symbol(entries_df) == {"AAA": [0, 1, 1], "BBB": [2]}


def test_failed_deliveries_are_logged_and_page_is_quarantined_once(
    spark, store, caplog
):
    valid_df = create_pages_df(spark, ("AAA", body([0])))
    malformed_df = create_pages_df(spark, ("AAA", "<html>"))

    for pages_df in (valid_df, valid_df.where("false")):
        loading.parse_and_quarantine_pages(pages_df, store.quarantine)
    assert not store.quarantine.exists() and "failed deliveries" not in caplog.text

    loading.parse_and_quarantine_pages(
        malformed_df.union(malformed_df), store.quarantine
    )
    assert store.quarantine.read().count() == 1
    assert "{'unparsable': 2}" in caplog.text


@pytest.mark.parametrize("limit, count", [(None, 2_500), (1_200, 1_200)])
def test_page_limit_can_be_raised_or_disabled(spark, store, as_if_huge, limit, count):
    pages_df = create_pages_df(spark, ("NEW", body(range(2_500))))
    requests_df = create_small_df(
        spark, [(1, ["NEW"], "1h", None, None)], FETCH_REQUESTS_SCHEMA
    )
    expected = [hour(offset) for offset in range(count)]

    response_df = answer_requests(
        requests_df, get_latest_candles(parse_pages(pages_df)), limit
    )
    added_df = loading.load_next_page(store, pages_df, page_size=limit)

    assert (
        collect_by_symbol(response_df)["NEW"]["timestamp"]
        == collect_by_symbol(added_df)["NEW"]["timestamp"]
        == expected
    )


def test_overlapping_requests_store_each_requested_candle_once(spark, tmp_path):
    pages_df = create_pages_df(
        spark, ("AAA", body(range(12))), ("BBB", body(range(12)))
    )
    ranges = [(1, 3), (2, 4), (7, 11)]
    rows = [
        (i, ["AAA"], "1h", *(to_epoch_millis(hour(offset)) for offset in bounds))
        for i, bounds in enumerate(ranges)
    ]
    requests_df = create_small_df(spark, rows, FETCH_REQUESTS_SCHEMA)

    for _ in range(2):
        report_df = loading.load_requests(
            requests_df, pages_df, str(tmp_path), page_size=3
        )

    assert collect_hours_by_symbol(CandleStore(spark, str(tmp_path)).read()) == {
        "AAA": [1, 2, 3, 4, 7, 8, 9]
    }
    assert sorted(report_df.collect()) == [
        (i, "AAA", 3, hour(start), hour(start + 2), i < 2)
        for i, (start, _) in enumerate(ranges)
    ]


@pytest.mark.parametrize(
    "load", [loading.load_next_page, loading.backfill, loading.apply_corrections]
)
def test_loading_new_candles_prunes_earlier_month_partitions(
    spark, store, tmp_path, load
):
    (january_file,) = tmp_path.glob("store/candles/*/month=2026-01-01/*/*.parquet")
    january_file.write_text("made unreadable for this test")

    load(store, create_pages_df(spark, ("AAA", body([24 * 40]))))

    assert [row.timestamp for row in store.since(hour(24 * 31)).collect()] == [
        hour(24 * 40)
    ]


def test_incremental_load_resumes_from_per_symbol_watermarks(store, five_bars_each):
    first_df = loading.load_next_page(store, five_bars_each, page_size=1)
    second_df = loading.load_next_page(store, five_bars_each, CandleFilter(end=hour(3)))
    third_df = loading.load_next_page(store, five_bars_each, CandleFilter(end=hour(3)))

    assert collect_hours_by_symbol(first_df) == {"AAA": [3], "BBB": [2], "CCC": [0]}
    assert collect_hours_by_symbol(second_df) == {"BBB": [3], "CCC": [1, 2, 3]}
    assert third_df.isEmpty()


def test_watermarks_include_archived_candles(spark, store, five_bars_each):
    store.continue_after(create_closes_df(spark, AAA=[7], CCC=[7] * 4))

    added_df = loading.load_next_page(store, five_bars_each)

    assert collect_hours_by_symbol(added_df) == {
        "AAA": [3, 4],
        "BBB": [2, 3, 4],
        "CCC": [4],
    }


def test_shared_watermark_load_reports_skipped_candles_for_lagging_symbols(
    store, five_bars_each
):
    report_df = loading.load_next_page_after_shared_mark(
        store, five_bars_each, page_size=1
    )

    assert sorted(report_df.collect()) == [
        (symbol, 1, hour(3), hour(3), 1, skipped)
        for symbol, skipped in (("AAA", 0), ("BBB", 1), ("CCC", 3))
    ]


def test_interrupted_load_resumes_without_loss_or_duplicates(
    store, five_bars_each, monkeypatch
):
    def interrupted_append(candles_df):
        CandleStore.append(store, candles_df.where("hour(timestamp) <= 2"))
        raise KeyboardInterrupt

    candle_filter = CandleFilter(["BBB", "CCC"], hour(1), hour(4))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "append", interrupted_append)
        loading.load_history(store, five_bars_each, candle_filter, page_size=2)
    assert collect_hours_by_symbol(store.read())["CCC"] == [1, 2]

    report_df = loading.load_history(store, five_bars_each, candle_filter, page_size=2)
    assert sorted(report_df.collect()) == [
        ("AAA", 0, 3, hour(0), hour(2), False),
        ("BBB", 2, 5, hour(0), hour(4), True),
        ("CCC", 2, 4, hour(1), hour(4), True),
    ]


def test_backfill_is_idempotent_for_candles_and_quarantine(spark, store, tmp_path):
    landing_dir = tmp_path / "inbox"
    land_pages(
        create_pages_df(spark, ("AAA", body([2, 3])), ("AAA", "<html>")),
        str(landing_dir),
    )
    land_pages(
        create_pages_df(spark, ("AAA", body([4])), fetched=1, status=502),
        str(landing_dir),
    )
    (landing_dir / "cut-off.json").write_text(
        '{"page_id": 7, "symbol": "AAA", "bar_interv'
    )

    for _ in range(2):
        stored_df = loading.backfill(store, read_pages(spark, str(landing_dir)))

    assert collect_by_symbol(stored_df)["AAA"]["close"] == [7, 7, 7, 1.5]
    verdicts = sorted(row.verdict for row in store.quarantine.read().collect())
    assert verdicts == ["damaged", "http_error", "unparsable"]


def test_upsert_never_overwrites_newer_version(spark, store):
    newer_df = create_pages_df(spark, ("AAA", body([2, 3], close="3")), fetched=9)
    older_df = create_pages_df(spark, ("AAA", body([3, 4], close="2")), fetched=8)

    merged = collect_by_symbol(loading.apply_corrections(store, newer_df))["AAA"]
    assert merged["outcome"] == ["kept", "kept", "updated", "inserted"]

    store.compact()
    merged = collect_by_symbol(loading.apply_corrections(store, older_df))["AAA"]
    assert merged["outcome"] == ["kept", "kept", "kept", "kept", "inserted"]
    assert merged["close"] == [7, 7, 3, 3, 2]


def test_store_rejects_path_traversal_in_interval(spark, tmp_path):
    with pytest.raises(ValueError):
        CandleStore(spark, str(tmp_path), "../1h")
