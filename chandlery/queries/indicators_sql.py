"""DuckDB reference SQL for the indicator queries."""

from chandlery.queries.common_sql import (
    STORED_BARS,
    with_all_indicators,
    with_rolling_indicators,
    with_default_params,
)

ROLLING_INDICATOR_BARS = with_rolling_indicators(with_default_params(STORED_BARS))
ALL_INDICATOR_BARS = with_all_indicators(with_default_params(STORED_BARS))

_SMA_COLUMNS = "close, sma20, sma50, sma200"
_SMA_SIGNAL_COLUMNS = (
    "signal_fast_medium, cross_fast_medium, signal_medium_slow, cross_medium_slow"
)
_BOLLINGER_COLUMNS = "close, bb_mid, bb_std, bb_upper, bb_lower"

SMA = f"SELECT symbol, timestamp, {_SMA_COLUMNS} FROM ({ROLLING_INDICATOR_BARS})"
SMA_SIGNALS = f"SELECT symbol, timestamp, {_SMA_COLUMNS}, {_SMA_SIGNAL_COLUMNS} FROM ({ROLLING_INDICATOR_BARS})"
GAIN_LOSS = f"SELECT symbol, timestamp, close, change, gain, loss FROM ({ROLLING_INDICATOR_BARS})"
WILDER_AVERAGE = (
    f"SELECT symbol, timestamp, avg_gain, avg_loss FROM ({ALL_INDICATOR_BARS})"
)
BOLLINGER_BANDS = (
    f"SELECT symbol, timestamp, {_BOLLINGER_COLUMNS} FROM ({ROLLING_INDICATOR_BARS})"
)
BOLLINGER_SIGNAL = f"SELECT symbol, timestamp, {_BOLLINGER_COLUMNS}, signal_bb FROM ({ROLLING_INDICATOR_BARS})"
EMA = (
    f"SELECT symbol, timestamp, close_ema, trend_direction FROM ({ALL_INDICATOR_BARS})"
)
TREND_DIRECTION = (
    f"SELECT symbol, timestamp, close, trend_direction FROM ({ALL_INDICATOR_BARS})"
)
BAR_GEOMETRY = f"SELECT symbol, timestamp, spread, close_loc, direction FROM ({ROLLING_INDICATOR_BARS})"
ROLLING_ZSCORE = (
    f"SELECT symbol, timestamp, spread_z, volume_z FROM ({ROLLING_INDICATOR_BARS})"
)
VSA_DECOMPOSITION = f"SELECT symbol, timestamp, intensity, health, churn FROM ({ROLLING_INDICATOR_BARS})"

RSI = f"""
    SELECT symbol, timestamp, close, change, gain, loss, avg_gain, avg_loss, rsi
    FROM ({ALL_INDICATOR_BARS})
"""

VSA_MOMENTUM = f"""
    SELECT symbol, timestamp, spread, close_loc, direction, spread_z, volume_z, intensity, health,
        churn, health_smooth, trend_direction, vsa_momentum
    FROM ({ALL_INDICATOR_BARS})
"""

INDICATOR_FRAME = f"""
    SELECT symbol, timestamp, {_SMA_COLUMNS}, {_SMA_SIGNAL_COLUMNS}, rsi, signal_bb, vsa_momentum
    FROM ({ALL_INDICATOR_BARS})
"""

INCREMENTAL_INDICATORS = f"""
    SELECT * EXCLUDE (close, signal_fast_medium, signal_medium_slow)
    FROM ({INDICATOR_FRAME}) WHERE timestamp >= '2026-02-01'
"""

SCREENER_EXPORT = f"""
    SELECT symbol, count(*) AS bar_count, count(sma200) AS sma_points,
        count(*) FILTER (cross_medium_slow = 1) AS golden_crosses,
        count(*) FILTER (cross_medium_slow = -1) AS death_crosses,
        count(bb_mid) AS band_points, count(rsi) AS rsi_points,
        count(spread_z + volume_z + close_loc) AS vsa_points,
        least(vsa_points, 60) AS recent_points
    FROM ({ALL_INDICATOR_BARS}) GROUP BY symbol
"""
