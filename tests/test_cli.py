"""End-to-end CLI tests, from raw input to reports."""

import pytest

from chandlery.cli import build_parser, main
from chandlery.operators.statistics import summary
from chandlery.operators.strategy import build_event_ledger
from chandlery.parameters import StrategyParams
from chandlery.queries import loading_sql, strategy_sql, streams_sql
from chandlery.queries.common import pages
from chandlery.sources.landing import land_pages
from chandlery.sources.store import CandleStore
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner backed by landed pages and a store seeded with the raw candles."""
    path_args = {
        name: f"--{name} {tmp_path}/{name}" for name in ("landing", "store", "out")
    }

    def run_command(line: str):
        args = build_parser().parse_args(
            line.format(**path_args, data=awkward_dir).split()
        )
        return args.command(spark, args)

    land_pages(pages(spark, awkward_dir), f"{tmp_path}/landing")
    run_command("import --source {data}/bronze_candles.parquet {store}")
    return run_command


def test_load_then_backtest(spark, run, awkward_dir, tmp_path, capsys):
    coverage_df = run(
        "load {landing} {store} --start 2026-01-01 --end 2026-04-01T02:00+02:00"
    )
    assert_matches_sql(coverage_df, loading_sql.LOAD_HISTORY, awkward_dir)

    report_df = run(
        "backtest {store} {out} --symbols AAA --capital 500 --sma-rolls 60 5 20"
    )
    bars_df = CandleStore(spark, f"{tmp_path}/store").read().where("symbol = 'AAA'")
    events_df = build_event_ledger(
        bars_df, StrategyParams(sma_rolls=(5, 20, 60)), capital=500
    )
    assert_same_rows(report_df.collect(), summary(events_df, capital=500).collect())

    main(["holes", "--store", f"{tmp_path}/store"])
    assert "step_seconds" in capsys.readouterr().out


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "line, sql",
    [
        ("fill {landing} {store}", loading_sql.BRONZE_APPEND),
        (
            "update {landing} {store} --end 2026-04-01",
            f"""SELECT symbol, count(*) AS bars_added
            FROM ({loading_sql.INCREMENTAL_UPDATE}) GROUP BY symbol""",
        ),
        (
            "update {landing} {store} --end 2026-04-01 --shared-mark",
            loading_sql.INCREMENTAL_UPDATE_GLOBAL,
        ),
        (
            "correct {landing} {store}",
            f"SELECT outcome, count(*) AS count FROM ({loading_sql.CANDLE_UPSERT}) GROUP BY 1",
        ),
        (
            "run {landing} {store} {out} --start 2026-01-01 --end 2026-04-01",
            strategy_sql.LOAD_AND_BACKTEST,
        ),
        (
            "sweep {store} {out} --sets {data}/strategy_params.parquet",
            strategy_sql.PARAMETER_SWEEP,
        ),
        (
            "curves {store} {out} --runs {data}/backtest_runs.parquet",
            strategy_sql.BACKTEST_RUN_CURVES,
        ),
        (
            "load-ranges {landing} {store}-new --requests {data}/fetch_requests.parquet",
            loading_sql.LOAD_REQUESTED_RANGES,
        ),
        ("trade --landing {data}/bronze_candles.* {out}", streams_sql.STREAM_TRADE_LOG),
        ("follow --table feed-health {landing} {out}", streams_sql.STREAM_FEED_HEALTH),
    ],
    ids=lambda text: text.split()[0],
)
def test_reports_match_reference_sql(run, awkward_dir, line, sql):
    assert_matches_sql(run(line), sql, awkward_dir)


@pytest.mark.exhaustive
def test_store_can_be_compacted_and_screened_after_streaming_ingest(run):
    symbol_count = run("catch-up {landing} {store} {out}").count()

    superseded = set(run("superseded {store}").collect())
    assert superseded < set(run("compact {store}").collect())
    assert (
        run("adopt --source {data}/bronze_candles.parquet {store}").count()
        == symbol_count
    )
    bar_count = sum(row.bar_count for row in run("marks {store}").collect())
    assert run("families {store} {out}-families --buckets 3").count() == bar_count
    assert run("screen {store} {out}").count() == symbol_count
    assert run("extend {store} {out}").count() == symbol_count


@pytest.mark.parametrize(
    "line", ["", "load --store s", "backtest --store s --out o --capital 0"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["backtest", "--store", f"{tmp_path}/typo", "--out", f"{tmp_path}/out"])
