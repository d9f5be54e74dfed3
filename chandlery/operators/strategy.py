"""The four-layer long/short strategy.

1. Regime: long while the medium moving average is above the slow one, short otherwise.
2. Trigger: the fast moving average crosses the medium one.
3. Timing: the RSI is not overbought (long) or oversold (short), or the close has broken the
   opposite Bollinger band.
4. Conviction: volume spread momentum confirms the direction.

An entry requires all four layers to agree on a side. The position exits at the next regime change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, all_of, alias_columns
from chandlery.indicators import (
    Bollinger,
    Crosses,
    DayEnd,
    Indicator,
    Rsi,
    Tail,
    VolumeSpread,
)
from chandlery.operators.candles import filter_tradable
from chandlery.operators.indicators import with_indicators
from chandlery.operators.series import Series
from chandlery.operators.trades import SIGNAL_COLUMNS, build_ledger
from chandlery.parameters import DEFAULT_CAPITAL, DEFAULT_PARAMS, StrategyParams

# Numeric candle columns required by the strategy.
INPUT_COLUMNS = ("high", "low", "close", "volume")
FILTER_LAYERS = ("trigger", "timing_ok", "conviction")
FLAG_COLUMNS = tuple(
    f"{layer}_{side}" for layer in FILTER_LAYERS for side in ("long", "short")
)

# Indicator columns required by each layer. `cross_medium_slow` marks regime changes.
_LAYER_INPUTS = {
    "regime": ("signal_medium_slow", "cross_medium_slow"),
    "trigger": ("cross_fast_medium",),
    "timing_ok": ("rsi", "signal_bb"),
    "conviction": ("vsa_momentum",),
}
INDICATOR_COLUMNS = tuple(name for names in _LAYER_INPUTS.values() for name in names)
_CROSS_PREDICATE = "NOT cross_medium_slow <=> 0 OR cross_fast_medium != 0"


def build_indicator_families(
    params: StrategyParams,
) -> tuple[Crosses, Rsi, Bollinger, VolumeSpread]:
    """Build the four indicators required by the layers."""
    return (
        Crosses(params.sma_rolls),
        Rsi(params.rsi_length),
        Bollinger(*params.bands),
        VolumeSpread(params.vsa_rolls),
    )


def lookback(params: StrategyParams) -> int:
    """Return the strategy's longest lookback, in bars."""
    return max(family.lookback for family in build_indicator_families(params))


def regime() -> Column:
    """Return 1 while the medium average is above the slow one, otherwise -1 (including warm-up)."""
    return F.when(F.col("signal_medium_slow") == 1, 1).otherwise(-1)


def build_layer_columns(params: StrategyParams = DEFAULT_PARAMS) -> Columns:
    """Build `regime` and the six `FLAG_COLUMNS`. A null indicator never passes a filter."""
    cross, rsi, band_signal, momentum = map(
        F.col, ("cross_fast_medium", "rsi", "signal_bb", "vsa_momentum")
    )
    flags = {
        "trigger_long": cross == 1,
        "trigger_short": cross == -1,
        "timing_ok_long": (rsi < params.rsi_high) | (band_signal == 1),
        "timing_ok_short": (rsi > params.rsi_low) | (band_signal == -1),
        "conviction_long": momentum > 0,
        "conviction_short": momentum < 0,
    }
    return {"regime": regime()} | {
        name: flag.eqNullSafe(True) for name, flag in flags.items()
    }


def passes(layer: str, side: Column) -> Column:
    """Return the flag of one of the `FILTER_LAYERS` for `side` (1 for long, -1 for short)."""
    return F.when(side == 1, F.col(f"{layer}_long")).otherwise(F.col(f"{layer}_short"))


def entry_signal(filters: Sequence[str] = FILTER_LAYERS) -> Column:
    """Return the regime's side if all `filters` pass for that side, otherwise 0."""
    side = F.col("regime")
    return F.when(all_of(passes(layer, side) for layer in filters), side).otherwise(0)


def with_entry_signals(
    indicators: DataFrame, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Add `regime`, `FLAG_COLUMNS` and `entry_signal` to a DataFrame with `INDICATOR_COLUMNS`."""
    return indicators.withColumns(build_layer_columns(params)).withColumn(
        "entry_signal", entry_signal()
    )


def compute_single_layer(
    candles: DataFrame | Series, layer: str, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute `regime` or both flags of a filter layer, evaluating only the required indicators."""
    series = filter_tradable(candles)
    indicators = with_indicators(
        series, *build_indicator_families(params), columns=_LAYER_INPUTS[layer]
    )
    layer_columns = {
        name: column
        for name, column in build_layer_columns(params).items()
        if name.startswith(layer)
    }
    return indicators.select(*series.keys, series.order, *alias_columns(layer_columns))


def compute_signals(
    candles: DataFrame | Series,
    params: StrategyParams = DEFAULT_PARAMS,
    *extra_indicators: Indicator,
    also: Sequence[str] = (),
    where: Column | None = None,
    resumable: bool = False,
) -> DataFrame:
    """Drop non-tradable bars, then compute the layers and entry signal for the remaining bars.

    `also` lists extra columns to return from the bars, the four indicator families or
    `extra_indicators`. See `with_indicators` for `where` and `resumable`.
    """
    indicators = with_indicators(
        filter_tradable(candles),
        *build_indicator_families(params),
        *extra_indicators,
        columns=["close", *INDICATOR_COLUMNS, *also],
        where=where,
        resumable=resumable,
    )
    return with_entry_signals(indicators, params)


def compute_sparse_signals(
    candles: DataFrame | Series,
    params: StrategyParams = DEFAULT_PARAMS,
    also: Sequence[str] = (),
    last_bars: int = 1,
    resumable: bool = False,
) -> DataFrame:
    """Run `compute_signals`, keeping only crossovers and each series' first bar and `last_bars`.

    Positions change only on crossovers, so these bars are enough to derive the trades. Dropping the
    rest avoids serializing them back from the smoothing pass and shuffling them a second time.
    """
    return compute_signals(
        candles,
        params,
        Tail(last_bars),
        also=[*also, "in_tail"],
        where=F.expr(_CROSS_PREDICATE) | F.col("in_tail"),
        resumable=resumable,
    ).drop("in_tail")


def build_signal_series(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> Series:
    """Build the signal series over all tradable bars, as input for `operators.trades`."""
    series = Series.of(candles)
    return _to_signal_series(series, compute_signals(series, params))


def build_event_ledger(
    candles: DataFrame | Series,
    params: StrategyParams = DEFAULT_PARAMS,
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Build the strategy's ledger from the bars returned by `compute_sparse_signals`."""
    series = Series.of(candles)
    return build_ledger(
        _to_signal_series(series, compute_sparse_signals(series, params)), capital
    )


def build_daily_signal_series(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> Series:
    """Build the signal series for daily accounting: only crossovers and each day's last bar."""
    series = Series.of(candles)
    is_selected = F.expr(_CROSS_PREDICATE) | F.col("ends_day")
    signals = compute_signals(
        series, params, DayEnd(), also=["ends_day"], where=is_selected
    )
    return _to_signal_series(series, signals)


def _to_signal_series(series: Series, signals: DataFrame) -> Series:
    return series.derive(
        signals.select(*series.partition, series.order, *SIGNAL_COLUMNS)
    )
