"""DuckDB reference SQL that computes the final output of each streaming query in batch."""

from chandlery.queries.accounting_sql import ACCOUNT
from chandlery.queries.common_sql import (
    TYPED_ROWS,
    with_all_indicators,
    select_trade_log,
    resample_stored_bars,
    simulate_trades,
    with_default_params,
)
from chandlery.queries.loading_sql import BACKFILL, PAGE_VALIDATION
from chandlery.queries.screens_sql import GOLDEN_DEATH_CROSSES
from chandlery.queries.store_sql import HIGH_WATER_MARK
from chandlery.queries.strategy_sql import SIGNALS

CATCH_UP_INGEST = BACKFILL
STREAM_CROSSES = GOLDEN_DEATH_CROSSES

STREAM_FEED_HEALTH = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS page_count,
        count(*) FILTER (verdict IN ('http_error', 'unparsable')) AS failed_pages,
        count(*) FILTER (verdict = 'empty') AS empty_pages,
        coalesce(sum(entry_count), 0)::BIGINT AS entry_count
    FROM ({PAGE_VALIDATION})
    JOIN (SELECT DISTINCT page_id, fetched_at FROM kline_pages) USING (page_id)
    GROUP BY ALL
"""

STREAM_LATEST_SCREEN = f"""
    SELECT symbol, timestamp, close, rsi, signal_bb, vsa_momentum, i + 1 AS bar_count
    FROM ({SIGNALS}) QUALIFY i = max(i) OVER (PARTITION BY symbol)
"""

_IN_ORDER_ROWS = f"""
    SELECT * FROM ({TYPED_ROWS}) WHERE close > 0
    QUALIFY row_id = min(row_id) OVER (PARTITION BY symbol ORDER BY timestamp DESC)
"""
STREAM_TRADE_LOG = select_trade_log(
    simulate_trades(with_all_indicators(with_default_params(_IN_ORDER_ROWS)))
)

STREAM_DAILY_CANDLES = f"""
    SELECT symbol, bucket_start::DATE AS bar_date, open, high, low, close, volume, bar_count
    FROM ({resample_stored_bars({"1d": 24})})
"""

STREAM_STORE_COVERAGE = f"""
    SELECT symbol, max(row_id) AS last_row_id, min(timestamp) AS first_ts, last_ts, next_start_ms
    FROM bronze_candles JOIN ({HIGH_WATER_MARK}) USING (symbol) GROUP BY ALL
"""

STREAM_POSITIONS = f"""
    SELECT symbol, timestamp AS last_ts, position, if(position = 0, 0, entry_price) AS entry_price,
        if(position = 0, 0, qty) AS qty, count(pnl) OVER (PARTITION BY symbol) AS total_trades,
        cash, value
    FROM ({ACCOUNT}) QUALIFY step = max(step) OVER (PARTITION BY symbol)
"""
