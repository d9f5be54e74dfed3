"""DuckDB reference SQL for the market screening queries."""

from chandlery.queries.common_sql import TRADABLE_BARS
from chandlery.queries.indicators_sql import ROLLING_INDICATOR_BARS
from chandlery.queries.strategy_sql import TRADABLE_BAR_INDICATORS, SIGNALS

GOLDEN_DEATH_CROSSES = f"""
    SELECT symbol, timestamp, if(cross_medium_slow = 1, 'golden', 'death') AS kind, sma50
    FROM ({ROLLING_INDICATOR_BARS}) WHERE cross_medium_slow != 0
"""

REGIME_SPANS = f"""
    SELECT symbol, min(timestamp) AS start_ts, max(timestamp) AS end_ts, regime,
        count(*) AS bar_count, arg_max(close, i) / arg_min(close, i) - 1 AS price_return,
        max(i) = max(max(i)) OVER (PARTITION BY symbol) AS ongoing
    FROM (
        SELECT *, i - row_number() OVER (PARTITION BY symbol, regime ORDER BY i) AS island
        FROM ({TRADABLE_BAR_INDICATORS})
    )
    GROUP BY symbol, regime, island
"""

LATEST_SCREEN = f"""
    SELECT symbol, timestamp, close, sma20, sma50, sma200, rsi, signal_bb, vsa_momentum, regime,
        entry_signal,
        max(if(entry_signal != 0, timestamp, NULL)) OVER (PARTITION BY symbol) AS last_signal_ts
    FROM ({SIGNALS}) QUALIFY i = max(i) OVER (PARTITION BY symbol)
"""

MARKET_BREADTH = f"""
    SELECT timestamp::DATE AS bar_date, count(*) AS symbol_count,
        count(*) FILTER (regime = 1) AS long_regime,
        count(*) FILTER (rsi >= 70) AS overbought, count(*) FILTER (rsi <= 30) AS oversold,
        count(*) FILTER (signal_bb = -1) AS above_band,
        count(*) FILTER (signal_bb = 1) AS below_band
    FROM (FROM ({SIGNALS}) QUALIFY i = max(i) OVER (PARTITION BY symbol, timestamp::DATE))
    GROUP BY ALL
"""

VSA_VECTOR_SPACE = f"""
    SELECT symbol, timestamp, spread_z, volume_z, close_loc
    FROM ({ROLLING_INDICATOR_BARS}) WHERE spread_z + volume_z + close_loc IS NOT NULL
"""

RECENT_VSA_VECTORS = f"""
    SELECT symbol, timestamp,
        (row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC))::INT AS recency,
        spread_z, volume_z, close_loc
    FROM ({VSA_VECTOR_SPACE}) QUALIFY recency <= 60
"""

VSA_EXTENT = f"""
    SELECT symbol, count(*) AS vector_count,
        min(spread_z) AS spread_z_min, max(spread_z) AS spread_z_max,
        min(volume_z) AS volume_z_min, max(volume_z) AS volume_z_max
    FROM ({RECENT_VSA_VECTORS}) GROUP BY symbol
"""

VSA_DENSITY = f"""
    SELECT floor(round(spread_z, 9) / 0.5)::INT AS spread_bin,
        floor(round(volume_z, 9) / 0.5)::INT AS volume_bin,
        least(greatest(floor(round(close_loc, 9) / 0.25), 0), 3)::INT AS loc_bin,
        count(*) AS point_count, count(DISTINCT symbol) AS symbol_count
    FROM ({VSA_VECTOR_SPACE}) GROUP BY ALL
"""

TOP_VSA_BARS = f"""
    SELECT timestamp::DATE AS bar_date, (row_number() OVER ranking)::INT AS place, symbol,
        timestamp, intensity, health, churn
    FROM ({ROLLING_INDICATOR_BARS}) WHERE intensity IS NOT NULL
    WINDOW ranking AS (
        PARTITION BY timestamp::DATE ORDER BY round(intensity, 6) DESC, symbol, timestamp
    )
    QUALIFY place <= 10
"""

EFFORT_RESULT_FIT = f"""
    SELECT symbol, point_count, if(can_fit, slope, NULL) AS slope,
        if(can_fit, mean_spread - slope * mean_volume, NULL) AS intercept,
        if(can_fit AND spread_varies, correlation ** 2, NULL) AS r_squared
    FROM (
        SELECT symbol, count(*) AS point_count, avg(spread_z) AS mean_spread,
            avg(volume_z) AS mean_volume, corr(spread_z, volume_z) AS correlation,
            covar_pop(spread_z, volume_z) / var_pop(volume_z) AS slope,
            count(*) >= 3 AND max(volume_z) - min(volume_z) >= 1e-6 AS can_fit,
            max(spread_z) - min(spread_z) >= 1e-6 AS spread_varies
        FROM ({VSA_VECTOR_SPACE}) GROUP BY symbol
    )
"""

_CORRELATIONS = f"""
    WITH closes AS (
        SELECT symbol, date_trunc('hour', timestamp) AS hour, arg_max(close, timestamp) AS close
        FROM ({TRADABLE_BARS}) GROUP BY ALL
    ), moves AS MATERIALIZED (
        SELECT this.symbol, this.hour, this.close / earlier.close - 1 AS move
        FROM closes AS this JOIN closes AS earlier
            ON this.symbol = earlier.symbol AND this.hour = earlier.hour + INTERVAL 1 HOUR
    )
    SELECT a.symbol, b.symbol AS peer, count(*) AS common_hours, corr(a.move, b.move) AS correlation
    FROM moves AS a JOIN moves AS b ON a.hour = b.hour AND a.symbol != b.symbol
    GROUP BY ALL
    HAVING count(*) >= 100 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
"""

CORRELATED_PEERS = f"""
    SELECT symbol, (row_number() OVER ranking)::INT AS place, peer, common_hours, correlation
    FROM ({_CORRELATIONS})
    WINDOW ranking AS (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)
    QUALIFY place <= 5
"""

SYMBOL_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT symbol, peer FROM ({_CORRELATIONS}) WHERE round(correlation, 9) >= 0.6
    ), reach(symbol, member) AS (
        SELECT DISTINCT symbol, symbol FROM ({TRADABLE_BARS})
        UNION
        SELECT reach.symbol, links.peer FROM reach JOIN links ON links.symbol = reach.member
    )
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""

VSA_ANALOGUES = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT symbol, timestamp, close, spread_z, volume_z,
            least(greatest(close_loc, 0), 1) AS location,
            lead(close, 24) OVER (PARTITION BY symbol ORDER BY timestamp) AS later_close,
            row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS age
        FROM ({ROLLING_INDICATOR_BARS}) WHERE spread_z + volume_z + close_loc IS NOT NULL
    ), candidates AS MATERIALIZED (
        SELECT own.symbol, own.age - pattern.age AS shift,
            min(own.timestamp) AS start_ts, max(own.timestamp) AS end_ts,
            sqrt(sum((own.spread_z - pattern.spread_z) ** 2 + (own.volume_z - pattern.volume_z) ** 2
                + (own.location - pattern.location) ** 2)) AS distance,
            max(own.later_close / own.close - 1)
                FILTER (pattern.age = 1 AND own.close > 0 AND own.later_close > 0) AS forward_return
        FROM points AS own JOIN points AS pattern
            ON pattern.symbol = own.symbol AND pattern.age <= 60 AND own.age >= pattern.age + 60
        GROUP BY 1, 2 HAVING count(*) = 60
    ), taken(symbol, shifts) AS (
        SELECT DISTINCT symbol, []::BIGINT[] FROM candidates
        UNION ALL
        SELECT symbol, list_append(shifts, first(shift ORDER BY round(distance, 6), start_ts))
        FROM taken JOIN candidates USING (symbol)
        WHERE len(shifts) < 5 AND len([other FOR other IN shifts IF abs(other - shift) < 60]) = 0
        GROUP BY symbol, shifts
    )
    SELECT taken.symbol, len(shifts)::INT AS place, start_ts, end_ts, distance, forward_return
    FROM taken JOIN candidates ON candidates.symbol = taken.symbol AND shift = shifts[-1]
"""
