"""Compare sketch and bootstrap estimates with exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from chandlery.operators.bootstrap import bootstrap_expectancy_interval
from chandlery.queries import accounting, screens, store
from chandlery.queries.accounting_sql import CLOSED_TRADES
from chandlery.queries.indicators_sql import ALL_INDICATOR_BARS
from chandlery.session import CHUNK_ROWS_KEY, create_small_df
from tests.support import approx_equal, hour, run_sql, settings

MEASURES = ("rsi", "intensity", "vsa_momentum")


def create_trades_df(spark, pnls):
    rows = [("AAA", hour(index), pnl) for index, pnl in enumerate(pnls)]
    return create_small_df(
        spark, rows, "symbol string, entry_ts timestamp_ntz, pnl double"
    )


def assert_is_bootstrap_interval(row, pnls):
    rng = np.random.default_rng(7)
    means = [rng.choice(pnls, len(pnls)).mean() for _ in range(10_000)]
    p1, p5, p95, p99 = np.percentile(means, [1, 5, 95, 99])
    assert (row.total_trades, row.expectancy) == (len(pnls), approx_equal(pnls.mean()))
    assert p1 <= row.ci_low <= p5 and p95 <= row.ci_high <= p99


def test_quantile_rank_error_is_within_half_a_percent(spark, awkward_dir):
    _, rows = run_sql(
        f"SELECT symbol, {', '.join(MEASURES)} FROM ({ALL_INDICATOR_BARS})", awkward_dir
    )
    exact_values = defaultdict(list)
    for symbol, *values in rows:
        for measure, value in zip(MEASURES, values, strict=True):
            if value is not None:
                exact_values[symbol, measure].append(value)

    estimates = screens.approx_indicator_quantiles(spark, awkward_dir).collect()

    assert len(estimates) == 7 * len(exact_values)
    for symbol, measure, pct, count, estimate in estimates:
        values = sorted(exact_values[symbol, measure])
        min_rank = max(math.floor((pct - 0.5) / 100 * count), 1)
        max_rank = min(math.ceil((pct + 0.5) / 100 * count + 1), count)
        assert count == len(values)
        assert values[min_rank - 1] - 1e-8 <= estimate <= values[max_rank - 1] + 1e-8


def test_distinct_counts_are_within_five_percent(spark, awkward_dir):
    keys_by_period = defaultdict(list)
    for symbol, timestamp in run_sql(
        "SELECT symbol, timestamp FROM bronze_candles", awkward_dir
    )[1]:
        for period in (f"{timestamp:%Y-%m-%d}", f"{timestamp:%Y-%m}", "all"):
            keys_by_period[period].append((symbol, timestamp))

    estimates = store.approx_store_coverage(spark, awkward_dir).collect()

    assert sorted(row.period for row in estimates) == sorted(keys_by_period)
    for period, raw_row_count, symbol_count, bar_count in estimates:
        assert (
            raw_row_count == len(keys_by_period[period]) >= max(symbol_count, bar_count)
        )
        assert symbol_count == pytest.approx(
            len(dict(keys_by_period[period])), rel=0.05, abs=2
        )
        assert bar_count == pytest.approx(
            len(set(keys_by_period[period])), rel=0.05, abs=2
        )


def test_expectancy_interval_matches_reference_bootstrap(spark, awkward_dir):
    pnls = np.ravel(run_sql(f"SELECT pnl FROM ({CLOSED_TRADES})", awkward_dir)[1])

    assert_is_bootstrap_interval(
        accounting.expectancy_interval(spark, awkward_dir).first(), pnls
    )


def test_interval_is_independent_of_partitioning_and_chunk_size(spark):
    pnls = np.random.default_rng(1).lognormal(3, 1.5, 4_000) - 50
    trades_df = create_trades_df(spark, pnls.tolist())
    row = bootstrap_expectancy_interval(trades_df).first()

    assert_is_bootstrap_interval(row, pnls)
    with settings(spark, {CHUNK_ROWS_KEY: 90}):
        assert bootstrap_expectancy_interval(trades_df.repartition(3)).first() == row


@pytest.mark.parametrize("pnls, mean", [([], None), ([0.1], 0.1), ([0.1] * 3, 0.1)])
def test_interval_for_empty_or_constant_pnl(spark, pnls, mean):
    assert bootstrap_expectancy_interval(create_trades_df(spark, pnls)).collect() == [
        (len(pnls), mean, mean, mean)
    ]


def test_empty_store_returns_no_estimates(spark, empty_dir):
    assert store.approx_store_coverage(spark, empty_dir).isEmpty()
    assert screens.approx_indicator_quantiles(spark, empty_dir).isEmpty()
