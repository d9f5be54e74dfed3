"""Tests for the exchange and SQLite sources. The exchange API is stubbed with a function."""

import json
import sqlite3
from contextlib import closing
from urllib.parse import parse_qsl, urlparse

from chandlery.operators.candles import to_candle_series
from chandlery.operators.coverage import gaps
from chandlery.operators.pages import get_latest_candles, parse_pages
from chandlery.operators.paging import build_range_requests, build_repair_requests
from chandlery.scratch import materialize
from chandlery.sources.exchange import download_pages, http_get
from chandlery.sources.sqlite import read_sqlite_candles
from tests.support import collect_by_symbol, create_closes_df, hour, to_epoch_millis

ENDPOINT = "https://exchange.invalid/candles"


def test_paginated_download_has_no_gaps_or_overlaps(spark):
    throttled_urls = set()

    def fake_get(url):
        params = dict(parse_qsl(urlparse(url).query))
        if params["symbol"] == "UNKNOWN":
            return 400, '{"msg": "no such symbol"}'
        if url not in throttled_urls:
            throttled_urls.add(url)
            return 429, ""
        step_ms = 3_600_000
        open_times = range(
            -(-int(params["startTime"]) // step_ms) * step_ms,
            int(params["endTime"]) + 1,
            step_ms,
        )
        return 200, json.dumps(
            [[ts, 1, 2, 1, 2, 9] for ts in open_times[: int(params["limit"])]]
        )

    requests = build_range_requests(
        spark, ["A&B", "UNKNOWN", "A&B"], "1h", hour(0.5), hour(2_160)
    )
    pages = materialize(download_pages(requests, ENDPOINT, pauses=(0,), get=fake_get))
    candles = collect_by_symbol(get_latest_candles(parse_pages(pages)))

    assert set(pages.select("symbol", "http_status").collect()) == {
        ("A&B", 200),
        ("UNKNOWN", 400),
    }
    assert candles["A&B"]["timestamp"] == [hour(h) for h in range(1, 2_161)]
    assert set(candles["A&B"]["versions"]) == {1}


def test_http_get_does_not_raise_on_unreachable_url(tmp_path):
    assert http_get((tmp_path / "missing").as_uri()) == (None, None)


def test_repair_requests_cover_all_gaps_within_page_size(spark):
    missing_hours = [3, 5, *range(20, 45)]
    bars = create_closes_df(
        spark, AAA=[None if h in missing_hours else 1 for h in range(60)]
    ).dropna()

    requests = build_repair_requests(gaps(bars), page_size=10).collect()

    requested_pages = [
        [
            h
            for h in range(60)
            if request.start_ms <= to_epoch_millis(hour(h)) <= request.end_ms
        ]
        for request in requests
    ]
    assert all(sum(h in page for page in requested_pages) == 1 for h in missing_hours)
    assert all(0 < len(page) <= 10 for page in requested_pages)


def test_reads_sqlite_rows_as_raw_candles(spark, tmp_path):
    path = tmp_path / "candles #1.db"
    rows = [(str(hour(h)), "1", "2", "0.5", f"{h}.5", "9", "AAA") for h in range(7)]
    rows += [
        (str(hour(2)), 1, 2, 0.5, 8.25, None, "AAA"),
        ("never", 1, 1, 1, 1, 1, "AAA"),
    ]
    with closing(sqlite3.connect(path)) as conn, conn:
        columns = "timestamp, open, high, low, close, volume, symbol"
        conn.execute(f"CREATE TABLE bronze_candles ({columns})")
        conn.executemany(
            "INSERT INTO bronze_candles VALUES (?, ?, ?, ?, ?, ?, ?)", rows
        )
        conn.execute("DELETE FROM bronze_candles WHERE rowid IN (5, 6)")

    raw_df = read_sqlite_candles(spark, str(path), slice_rows=2)
    bars = collect_by_symbol(to_candle_series(raw_df).bars())["AAA"]

    assert bars["timestamp"] == [hour(h) for h in (0, 1, 2, 3, 6)]
    assert bars["close"] == [0.5, 1.5, 8.25, 3.5, 6.5]
