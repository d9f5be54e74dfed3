"""DuckDB reference SQL for the candle store queries."""

from chandlery.queries.common_sql import STORED_BARS, TYPED_ROWS, resample_stored_bars

COERCE_CANDLES = TYPED_ROWS

CANDLE_SCAN = f"""
    SELECT symbol, timestamp,
        row_number() OVER (PARTITION BY symbol ORDER BY timestamp) - 1 AS bar_index,
        open, high, low, close, volume
    FROM ({STORED_BARS})
"""

COMPACT_CANDLES = f"""
    SELECT symbol, sum(copies)::BIGINT AS raw_rows, count(*) AS bar_count,
        count(*) FILTER (copies > 1) AS repeated_keys,
        count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT symbol, timestamp, count(*) AS copies,
            count(DISTINCT [open, high, low, close, volume]) AS variants
        FROM ({TYPED_ROWS}) GROUP BY ALL
    )
    GROUP BY symbol
"""

CANDLE_VALIDATION = f"""
    SELECT * FROM (
        SELECT symbol, timestamp, unnest([
            if(list_count([open, high, low, close, volume]) < 5, 'missing_number', NULL),
            if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'price_not_positive', NULL),
            if(volume < 0, 'negative_volume', NULL),
            if(high < low, 'high_below_low', NULL),
            if(open > high OR open < low OR close > high OR close < low, 'outside_range', NULL)
        ]) AS rule, row_id
        FROM ({STORED_BARS})
    ) WHERE rule IS NOT NULL
"""

HIGH_WATER_MARK = """
    SELECT *, max(last_ts) OVER () AS global_last_ts,
        max(next_start_ms) OVER () AS global_next_start_ms,
        max(next_start_ms) OVER () - next_start_ms AS lag_ms
    FROM (
        SELECT symbol, max(timestamp) AS last_ts,
            floor(epoch_us(max(timestamp)) * 0.001)::BIGINT + 1 AS next_start_ms
        FROM bronze_candles GROUP BY symbol
    )
"""

CANDLE_GAPS = """
    WITH neighbours AS (
        SELECT symbol, timestamp AS first_after,
            lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS last_before,
            epoch_us(timestamp) - epoch_us(last_before) AS distance
        FROM (SELECT DISTINCT symbol, timestamp FROM bronze_candles)
    ), steps AS (
        SELECT symbol, distance AS step FROM neighbours WHERE distance IS NOT NULL
        GROUP BY symbol, distance
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, distance) = 1
    )
    SELECT symbol, last_before, first_after, step / 1e6 AS step_seconds,
        ceil(distance / step)::BIGINT - 1 AS missing_bars
    FROM neighbours JOIN steps USING (symbol) WHERE distance > step
"""

REFETCH_REQUESTS = f"""
    WITH holes AS (
        SELECT symbol, step_seconds, ceil(step_seconds)::BIGINT * 1000 * 1000 AS page_ms,
            epoch_us(last_before) // 1000 + 1 AS from_ms, epoch_us(first_after) // 1000 - 1 AS to_ms
        FROM ({CANDLE_GAPS})
    )
    SELECT symbol, step_seconds, greatest(min(from_ms), page_start) AS start_ms,
        least(max(to_ms), page_start + page_ms - 1) AS end_ms, count(*) AS holes
    FROM (
        SELECT *, unnest(generate_series(from_ms - from_ms % page_ms, to_ms, page_ms)) AS page_start
        FROM holes WHERE from_ms <= to_ms
    )
    GROUP BY symbol, step_seconds, page_ms, page_start
"""

RESAMPLE_CANDLES = resample_stored_bars({"4h": 4, "1d": 24})
