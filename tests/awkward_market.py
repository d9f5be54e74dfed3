"""A small synthetic market dataset covering every data quality issue the input tables may have.

All symbols, prices and server messages are synthetic, and text is corrupted on purpose.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_epoch_millis

_TIME = pa.timestamp("us")
_NAMES = pa.list_(pa.string())
_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT = pa.string()
_TABLE_COLUMNS = {
    "bronze_candles": dict(
        row_id=_ID,
        timestamp=_TIME,
        **dict.fromkeys(("open", "high", "low", "close", "volume", "symbol"), _TEXT),
    ),
    "kline_pages": dict(
        page_id=_ID,
        symbol=_TEXT,
        bar_interval=_TEXT,
        start_ms=_ID,
        end_ms=_ID,
        fetched_at=_TIME,
        http_status=_INT,
        body=_TEXT,
    ),
    "signal_feed": dict(
        signal_id=_ID,
        symbol=_TEXT,
        timestamp=_TIME,
        close=_REAL,
        regime=_INT,
        entry_signal=_INT,
    ),
    "fetch_requests": dict(
        request_id=_ID, symbols=_NAMES, bar_interval=_TEXT, start_ms=_ID, end_ms=_ID
    ),
    "backtest_runs": dict(run_id=_ID, symbols=_NAMES, capital=_REAL),
    "strategy_params": dict(
        param_id=_ID,
        sma_rolls=pa.list_(_INT),
        rsi_length=_INT,
        rsi_high=_REAL,
        rsi_low=_REAL,
        bb_rolls=_INT,
        bb_k=_REAL,
        vsa_rolls=_INT,
    ),
}

_HOUR = timedelta(hours=1)
_INVALID_VALUES = (
    None,
    "",
    "NaN",
    "-Infinity",
    "1e999",
    "1,5",
    "1.5d",
    "0x1A",
    "１２",
    "n/a",
    "0",
    "-3.5",
)
# Symbol, start time, interval and bar count. Two series span a DST transition in New York.
_LISTINGS = (
    ("HOT", datetime(2026, 1, 20), _HOUR / 4, 1_900),
    ("AAA", datetime(2026, 1, 10), _HOUR, 1_500),
    ("aaa", datetime(2026, 1, 12), _HOUR, 700),
    ("AAA ", datetime(2026, 1, 28), _HOUR, 1_000),
    ("HALTED", datetime(2026, 1, 5), _HOUR, 900),
    ("ΩMEGA", datetime(2025, 12, 20), _HOUR, 600),
    ("ＡWIDE", datetime(2026, 2, 3), _HOUR, 420),
    ("\U0001d400BOLD", datetime(2026, 1, 31, 20), _HOUR, 330),
    ("FLAT", datetime(2026, 1, 25), _HOUR, 260),
    ("JUNK", datetime(2026, 1, 30), _HOUR, 120),
    ("SHORT", datetime(2026, 1, 31, 17), _HOUR, 14),
    ("ONE", datetime(2026, 2, 2, 0, 0, 0, 1_999), _HOUR, 1),
)
SYMBOLS = [listing[0] for listing in _LISTINGS]


def write_edge_case_market(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        "bronze_candles": _generate_raw_candles(rng),
        "kline_pages": _generate_pages(rng),
        "signal_feed": _generate_signals(rng),
        "fetch_requests": _generate_fetch_requests(rng),
        "backtest_runs": _generate_backtest_runs(rng),
        "strategy_params": _build_parameter_sets(),
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        _write(output_dir, table_name, rows)
    return str(output_dir)


def write_empty_market(output_dir: Path) -> str:
    for table_name in _TABLE_COLUMNS:
        _write(output_dir, table_name, [])
    return str(output_dir)


def _write(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    records = [dict(zip(_TABLE_COLUMNS[table_name], row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(_TABLE_COLUMNS[table_name].items()))
    pq.write_table(table, output_dir / f"{table_name}.parquet", row_group_size=1_000)


def _generate_price_series(
    rng: random.Random,
    symbol: str,
    start_time: datetime,
    interval: timedelta,
    num_bars: int,
):
    """Yield timestamps and OHLCV values with cyclical drift. Symbols starting with A or a share noise."""
    close = rng.choice((0.004, 3.0, 47_000.0))
    for i in range(num_bars):
        timestamp = start_time + i * interval
        if symbol == "FLAT":
            yield timestamp, [0.1, 0.1, 0.1, 0.1, 0.0]
        elif symbol == "HALTED" and 430 <= i < 690:
            yield timestamp, [close, close, close, close, 0.0]
        else:
            shared_noise = (
                random.Random(to_epoch_millis(timestamp)).gauss(0, 0.01)
                if symbol[0] in "Aa"
                else 0
            )
            drift = 0.001 * math.sin(i / 45) + 0.002 * math.sin(i / 9)
            open_price = close
            close = close * math.exp(drift + shared_noise + rng.gauss(0, 0.006))
            high = max(open_price, close) * (1 + 0.004 * rng.random())
            low = min(open_price, close) * (1 - 0.004 * rng.random())
            volume = (high - low) / close * 1e4 * rng.lognormvariate(0, 0.4)
            yield timestamp, [open_price, high, low, close, volume]


def _format_with_errors(
    rng: random.Random, values: list[float], error_rate: float
) -> list:
    formatted = []
    for value in values:
        text = f"{value:.8f}"
        if rng.random() < error_rate:
            text = rng.choice(_INVALID_VALUES)
        elif rng.random() < 0.02:
            text = rng.choice(
                (f" {text}\t", f"+{text}", text + "0" * 300, f"{text}E+0")
            )
        formatted.append(text)
    return formatted


def _assign_arrival_ids(rows: list[tuple]) -> list[tuple]:
    """Sort rows by their first field, the arrival time, and replace it with an increasing ID."""
    rows.sort(key=lambda row: row[0])
    return [(3 * index - 40, *row[1:]) for index, row in enumerate(rows)]


def _sample_arrival_time(rng: random.Random, event_time: datetime) -> datetime:
    return event_time + _HOUR * (rng.randrange(900) if rng.random() < 0.02 else 0)


def _generate_raw_candles(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, start_time, interval, num_bars in _LISTINGS:
        error_rate = {"JUNK": 0.5, "aaa": 0.004, "HOT": 0.0005, "AAA ": 0.001}.get(
            symbol, 0
        )
        for i, (timestamp, ohlcv) in enumerate(
            _generate_price_series(rng, symbol, start_time, interval, num_bars)
        ):
            if i % 400 in range(310, 340) or i % 97 == 96:
                continue
            arrival_time = _sample_arrival_time(rng, timestamp)
            rows.append(
                (
                    arrival_time,
                    timestamp,
                    *_format_with_errors(rng, ohlcv, error_rate),
                    symbol,
                )
            )
            if rng.random() < 0.03:
                ohlcv[4] *= rng.choice((1, 2))
                corrected = _format_with_errors(rng, ohlcv, 10 * error_rate)
                rows.append(
                    (
                        timestamp + _HOUR * rng.randrange(1, 900),
                        timestamp,
                        *corrected,
                        symbol,
                    )
                )
    rows += [rows[700]] * 500
    rows.append(
        (datetime(2026, 1, 2), datetime(2026, 1, 2), "1", "2", "1", "2", "9", "GONE")
    )
    rows.append(
        (datetime(2026, 6, 1), datetime(2026, 1, 2), "1", "1", "2", "0", "-9", "GONE")
    )
    return _assign_arrival_ids(rows)


def _generate_signals(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, start_time, interval, num_bars in _LISTINGS:
        switch_rate, signal_rate = {"AAA": (0.9, 0.95), "HOT": (0.004, 0.02)}.get(
            symbol, (0.1, 0.3)
        )
        regime = 1
        for timestamp, ohlcv in _generate_price_series(
            rng, symbol, start_time, interval, num_bars
        ):
            regime *= -1 if rng.random() < switch_rate else 1
            for delay in (0, rng.randrange(1, 900))[: 1 + (rng.random() < 0.04)]:
                signal = [
                    round(ohlcv[3], 5),
                    regime,
                    regime * (rng.random() < signal_rate),
                ]
                if rng.random() < (0.3 if delay else 0.01):
                    signal[0] = rng.choice((None, math.nan, math.inf, 0.0, -1.0))
                if rng.random() < 0.1 * switch_rate:
                    signal[rng.choice((1, 2))] = rng.choice((None, 0, -regime))
                rows.append(
                    (
                        _sample_arrival_time(rng, timestamp) + delay * _HOUR,
                        symbol,
                        timestamp,
                        *signal,
                    )
                )
    rows.append((datetime(2026, 1, 2), "GONE", datetime(2026, 1, 2), 2.0, 1, 1))
    rows.append((datetime(2026, 6, 1), "GONE", datetime(2026, 1, 2), None, 1, 1))
    rows = _assign_arrival_ids(rows)
    return rows + rng.sample(rows, 100) + [rows[50]] * 500


def _generate_pages(rng: random.Random) -> list[tuple]:
    responses = []
    fetches = (
        ("AAA", "1h", datetime(2025, 12, 30), 2_300),
        ("NEW", "1h", datetime(2026, 1, 20), 1_800),
        ("aaa", "1h", datetime(2026, 2, 8), 90),
        ("ΩMEGA", "1h", datetime(2026, 1, 10), 1_300),
        ("AAA", "4h", datetime(2026, 1, 1), 200),
        ("HOT", "1H", datetime(2026, 3, 1), 30),
    )
    for symbol, interval, start_time, num_bars in fetches:
        candles = list(
            _generate_price_series(
                rng, symbol, start_time, _HOUR * int(interval[0]), num_bars
            )
        )
        for offset in range(0, num_bars, 170):
            entries = [
                _generate_page_entry(rng, *candle)
                for candle in candles[offset : offset + 200]
            ]
            body = json.dumps(
                entries + rng.sample(entries, 2), indent=rng.choice((None, 1))
            )
            responses.append((symbol, interval, 200, body))
    valid_body = responses[0][3]
    bad_bodies = (
        None,
        "",
        "[]",
        " [ ]\n",
        "[[]]",
        "[1]",
        "[[1], null]",
        "null",
        '{"code": -1}',
    )
    responses += [
        ("AAA", "1h", 200, body)
        for body in (*bad_bodies, valid_body[:-9], valid_body + " x", valid_body * 2)
    ]
    responses += [("LOST", "1h", status, valid_body) for status in (None, 429, 502)]
    pages = [
        (
            page_id,
            symbol,
            interval,
            None,
            5,
            datetime(2026, 3, 8, rng.randrange(5), 30),
            *response,
        )
        for page_id, (symbol, interval, *response) in enumerate(
            rng.sample(responses, len(responses))
        )
    ]
    return pages + rng.sample(pages, 12)


def _generate_page_entry(
    rng: random.Random, timestamp: datetime, ohlcv: list[float]
) -> list:
    start_ms = to_epoch_millis(timestamp)
    entry = [
        start_ms,
        *_format_with_errors(rng, ohlcv, 0.002),
        "unused",
        {"nested": [1]},
    ]
    variant = rng.randrange(200)
    if variant == 0:
        entry[0] = rng.choice(
            (None, "soon", -start_ms, start_ms * 10, start_ms + 0.5, f" {start_ms}")
        )
    elif variant == 1:
        entry = entry[: rng.randrange(6)]
    elif variant < 10:
        entry = [str(start_ms), *(round(value, 8) for value in ohlcv)]
    return entry


def _sample_symbols(rng: random.Random, known_symbols: list[str]) -> list | None:
    if rng.random() < 0.05:
        return None
    return rng.choices([*known_symbols, None, "UNKNOWN", " AAA"], k=rng.randrange(6))


def _generate_fetch_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(60):
        start_ms = to_epoch_millis(
            datetime(2025, 12, 28) + _HOUR * rng.randrange(2_000)
        )
        end_ms = start_ms + 3_600_000 * rng.choice((-1, 0, 3, 400, 999, 1_000, 1_700))
        bounds = [
            rng.choice((bound, bound, bound, bound + 1, bound - 1, None, extreme))
            for bound, extreme in ((start_ms, -(2**63)), (end_ms, 2**63 - 1))
        ]
        interval = rng.choice(("1h",) * 7 + ("4h", "7m", None))
        rows.append(
            (
                request_id,
                _sample_symbols(rng, ["AAA", "NEW", "aaa", "ΩMEGA"]),
                interval,
                *bounds,
            )
        )
    return rows


def _generate_backtest_runs(rng: random.Random) -> list[tuple]:
    capital_values = (None, 10_000.0, 250.5, 2.5e6, 0.0, -500.0, math.nan, math.inf)
    return [
        (run_id, _sample_symbols(rng, SYMBOLS), capital_values[run_id % 8])
        for run_id in range(48)
    ]


def _build_parameter_sets() -> list[tuple]:
    return [
        (1, None, None, None, None, None, None, None),
        (2, [60, 5, 20], 7, 80.0, 20.0, 10, 1.5, 10),
        (3, [5, 20, 60], 7, 80.0, 20.0, 10, 1.5, 10),
        (-4, [8, 13, 34, 144], 28, 50.0, 50.0, 7, 1.0, 11),
        (2**40, [50, 200], None, None, None, None, None, None),
        (6, [50], None, None, None, None, None, None),
        (7, [5, None, 60], None, None, None, None, None, None),
        (8, None, None, None, None, 0, None, None),
        (9, None, None, math.nan, None, None, None, None),
        (10, [], None, None, None, None, None, None),
    ]
