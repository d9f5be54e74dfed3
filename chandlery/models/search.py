"""Evolutionary search for strategy parameters, with out-of-sample evaluation.

The data is split chronologically into three periods. The first generation holds the given parameter
sets. Each later one mutates the best candidates of the *training* period, with a decaying mutation
scale. The candidate with the best expectancy in the *validation* period is selected; that period
never guides the search. The *test* period is held out from all selection, so it measures the
selected candidate's out-of-sample performance.
"""

import random
from dataclasses import astuple, dataclass, field
from datetime import datetime
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import sum_of
from chandlery.functions.times import bucket_start, timestamp_literal
from chandlery.operators.candles import filter_tradable
from chandlery.operators.series import Series
from chandlery.operators.strategy import INPUT_COLUMNS
from chandlery.operators.sweep import compute_sweep_trades
from chandlery.parameters import DEFAULT_PARAMS, StrategyParams
from chandlery.scratch import materialize, staging_area
from chandlery.session import create_small_df

PERIODS = ("train", "validation", "test")

# Fractions of all bars that precede the validation period and the test period, respectively.
_PERIOD_SPLIT_FRACTIONS = (0.5, 0.75)
# Rank candidates as if they had this many extra zero-profit trades, so that a few lucky trades
# do not outrank many consistently profitable ones.
_PRIOR_TRADE_COUNT = 10
# Standard deviation of the change in log window length for the first mutations.
_INITIAL_MUTATION_SCALE = 0.4
_MUTATION_DECAY = 0.6
_MAX_SAMPLING_ATTEMPTS = 1_000
_REPORT_SCHEMA = (
    "candidate_id bigint, generation int, param_id bigint, parent_id bigint,"
    " sma_rolls array<int>, rsi_length int, rsi_high double, rsi_low double, bb_rolls int,"
    " bb_k double, vsa_rolls int, "
    + ", ".join(
        f"{period}_trades bigint, {period}_expectancy double" for period in PERIODS
    )
    + ", is_best boolean"
)


@dataclass
class _Candidate:
    number: int
    generation: int
    params: StrategyParams
    param_id: int | None = None
    parent: int | None = None
    results: dict[str, tuple[int, float]] = field(default_factory=dict)

    def merit(self, period: str) -> tuple[bool, float]:
        trade_count, pnl = self.results[period]
        return trade_count > 0, round(pnl / (trade_count + _PRIOR_TRADE_COUNT), 6)


def search_parameters(
    candles: DataFrame | Series,
    param_sets: dict[int, StrategyParams],
    generations: int = 3,
    per_generation: int = 6,
    num_parents: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per evaluated candidate, with its lineage, parameters and per-period results.

    A trade counts toward a period only if it both enters and exits within it. `is_best` marks the
    selected candidate.
    """
    series = filter_tradable(candles).select(*INPUT_COLUMNS)
    series = series.derive(materialize(series.bars()))
    split_dates = find_split_dates(series.rows)
    id_by_params = {
        params: param_id for param_id, params in reversed(param_sets.items())
    }
    initial = sorted(id_by_params.items(), key=lambda item: item[1]) or [
        (DEFAULT_PARAMS, None)
    ]
    evaluated = [
        _Candidate(i, 0, params, param_id)
        for i, (params, param_id) in enumerate(initial)
    ]
    _evaluate_candidates(series, evaluated, split_dates)

    rng = random.Random(seed)
    for generation in range(1, generations):
        parents = sorted(evaluated, key=lambda c: c.merit("train"), reverse=True)[
            :num_parents
        ]
        children = _generate_offspring(
            parents, evaluated, generation, per_generation, rng
        )
        _evaluate_candidates(series, children, split_dates)
        evaluated += children

    best = max(evaluated, key=lambda c: (c.merit("validation"), c.merit("train")))
    rows = [_build_report_row(candidate, candidate is best) for candidate in evaluated]
    return create_small_df(series.rows.sparkSession, rows, _REPORT_SCHEMA)


def mutate_params(
    params: StrategyParams, sigma: float, rng: random.Random
) -> StrategyParams:
    """Randomly scale the lengths and band width and shift the RSI levels, within valid ranges."""

    def scale(value: float) -> float:
        return value * exp(rng.gauss(0, sigma))

    def mutate_length(length: int) -> int:
        return max(2, round(scale(length)))

    def mutate_level(value: float) -> float:
        return float(min(100, max(0, round(value + rng.gauss(0, 20 * sigma)))))

    return StrategyParams(
        sma_rolls=tuple(
            mutate_length(n) for n in (params.sma_rolls[0], *params.sma_rolls[-2:])
        ),
        rsi_length=mutate_length(params.rsi_length),
        rsi_high=mutate_level(params.rsi_high),
        rsi_low=mutate_level(params.rsi_low),
        bb_rolls=mutate_length(params.bb_rolls),
        bb_k=round(scale(params.bb_k), 2),
        vsa_rolls=mutate_length(params.vsa_rolls),
    )


def find_split_dates(bars: DataFrame) -> list[datetime]:
    """Return the start dates of the validation and test periods, based on daily bar counts."""
    daily_counts = (
        bars.groupBy(bucket_start(F.col("timestamp"), "1d")).count().collect()
    )
    total, seen, split_dates = sum(count for _, count in daily_counts), 0, []
    for day, count in sorted(daily_counts):
        split_dates += [
            day
            for frac in _PERIOD_SPLIT_FRACTIONS
            if seen <= frac * total < seen + count
        ]
        seen += count
    return split_dates or [datetime.max] * len(_PERIOD_SPLIT_FRACTIONS)


def _evaluate_candidates(
    series: Series, candidates: list[_Candidate], split_dates: list[datetime]
) -> None:
    def period_index(ts_col: str) -> Column:
        return sum_of(
            (F.col(ts_col) >= timestamp_literal(day)).cast("int") for day in split_dates
        )

    with staging_area(series.rows.sparkSession):
        totals = (
            compute_sweep_trades(
                series, {candidate.number: candidate.params for candidate in candidates}
            )
            .where(period_index("entry_ts") == period_index("exit_ts"))
            .groupBy("param_id", period_index("exit_ts"))
            .agg(F.count("*"), F.sum("pnl"))
            .collect()
        )
    results = {
        (number, PERIODS[period]): (count, pnl) for number, period, count, pnl in totals
    }
    for candidate in candidates:
        for period in PERIODS:
            candidate.results[period] = results.get(
                (candidate.number, period), (0, 0.0)
            )


def _generate_offspring(
    parents: list[_Candidate],
    evaluated: list[_Candidate],
    generation: int,
    count: int,
    rng: random.Random,
) -> list[_Candidate]:
    sigma = _INITIAL_MUTATION_SCALE * _MUTATION_DECAY ** (generation - 1)
    seen = {candidate.params for candidate in evaluated}
    children = []
    for _ in range(_MAX_SAMPLING_ATTEMPTS):
        if len(children) == count:
            break
        parent = parents[len(children) % len(parents)]
        params = mutate_params(parent.params, sigma, rng)
        if params.can_trigger and params not in seen:
            seen.add(params)
            number = len(evaluated) + len(children)
            children.append(
                _Candidate(number, generation, params, parent=parent.number)
            )
    if len(children) < count:
        raise RuntimeError(f"generation {generation} found no {count} new sets to try")
    return children


def _build_report_row(candidate: _Candidate, is_best: bool) -> tuple:
    lineage = (
        candidate.number,
        candidate.generation,
        candidate.param_id,
        candidate.parent,
    )
    results = []
    for trade_count, pnl in candidate.results.values():
        results += [trade_count, pnl / trade_count if trade_count else None]
    return (*lineage, *astuple(candidate.params), *results, is_best)
