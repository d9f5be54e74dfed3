"""Helpers for building small test DataFrames and comparing results."""

import io
import math
import random
import re
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import duckdb
import pytest

from chandlery.schema import KEY_SCHEMA
from chandlery.session import create_small_df
from chandlery.sources.inputs import SCHEMAS

START = datetime(2026, 1, 1)


def hour(index: float) -> datetime:
    return START + timedelta(hours=index)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def create_bars_df(spark, **symbols: dict[str, list]):
    """Create hourly bars from per-symbol column values. `regime` and `entry_signal` are integers."""
    column_names = list(next(iter(symbols.values())))
    int_columns = ("regime", "entry_signal")
    schema_fields = [
        f"{name} int" if name in int_columns else f"{name} double"
        for name in column_names
    ]
    rows = [
        (symbol, hour(index), *values)
        for symbol, columns in symbols.items()
        for index, values in enumerate(
            zip(*(columns[name] for name in column_names), strict=True)
        )
    ]
    random.Random(0).shuffle(rows)
    return create_small_df(spark, rows, ", ".join([KEY_SCHEMA, *schema_fields]))


def create_closes_df(spark, **symbols: list):
    """Create hourly bars with `close` as the only value column."""
    return create_bars_df(
        spark, **{symbol: {"close": closes} for symbol, closes in symbols.items()}
    )


def collect_by_symbol(df, order: str = "timestamp") -> dict[str, dict[str, list]]:
    """Collect each symbol's columns as lists, sorted by the `order` column."""
    result = defaultdict(lambda: defaultdict(list))
    for row in sorted(df.toArrow().to_pylist(), key=lambda row: row[order]):
        for name, value in row.items():
            result[row["symbol"]][name].append(value)
    return {symbol: dict(columns) for symbol, columns in result.items()}


def approx_equal(expected):
    """Match `expected` within an absolute tolerance of 1e-6. None matches only None."""
    return pytest.approx(expected, abs=1e-6)


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_formatted_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_plan_operators(plan: str) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def count_files_read(df) -> int:
    """Count the files read by a DataFrame whose plan is a single scan with no shuffle."""
    fresh_df = df.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    column_names, rows = run_sql(sql, data_dir)
    assert df.columns == column_names
    assert_same_rows(df.collect(), rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, v in enumerate(row)
        if isinstance(v, float)
    }

    def sort_key(row):
        return repr([value for i, value in enumerate(row) if i not in float_indices])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8)
    return a == b
