"""DuckDB reference SQL for the ingestion queries."""

from chandlery.queries.common_sql import (
    CANDLE_COLUMNS,
    NUMERIC_COLUMNS,
    STORED_BARS,
    number,
)

_PAGES = """
    SELECT * EXCLUDE (parsed),
        if(len(list_filter(parsed, lambda e: json_type(e) IS DISTINCT FROM 'ARRAY')) = 0,
            parsed, NULL) AS entries
    FROM (
        SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS parsed
        FROM (SELECT *, count(*) AS copies FROM kline_pages GROUP BY ALL)
    )
"""
_NUMERIC_FIELDS = ", ".join(
    f"{number(f'(entry ->> {index})')} AS {name}"
    for index, name in enumerate(NUMERIC_COLUMNS, start=1)
)
_ENTRIES = f"""
    SELECT page_id, entry_index, symbol, bar_interval, fetched_at,
        CASE WHEN regexp_full_match(entry ->> 0, '[0-9]{{1,13}}')
            THEN epoch_ms((entry ->> 0)::BIGINT) END AS timestamp,
        {_NUMERIC_FIELDS}
    FROM (
        SELECT page_id, symbol, bar_interval, fetched_at, unnest(entries) AS entry,
            (generate_subscripts(entries, 1) - 1)::INT AS entry_index
        FROM ({_PAGES})
    )
"""

KLINE_SCAN = f"SELECT * EXCLUDE (fetched_at) FROM ({_ENTRIES})"

PAGE_VALIDATION = f"""
    SELECT page_id, symbol, copies,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN entries IS NULL THEN 'unparsable' WHEN len(entries) = 0 THEN 'empty'
            WHEN flawed > 0 THEN 'flawed' ELSE 'ok' END AS verdict,
        len(entries) AS entry_count,
        if(entries IS NULL, NULL, coalesce(flawed, 0)) AS flawed_entries
    FROM ({_PAGES}) LEFT JOIN (
        SELECT page_id, count(*) AS flawed FROM ({_ENTRIES})
        WHERE timestamp IS NULL OR list_count([open, high, low, close, volume]) < 5
        GROUP BY ALL
    ) USING (page_id)
"""

CLEAN_CANDLES = f"""
    SELECT symbol, bar_interval, timestamp, open, high, low, close, volume,
        count(*) OVER candle AS versions
    FROM ({_ENTRIES}) WHERE timestamp IS NOT NULL
    WINDOW candle AS (PARTITION BY symbol, bar_interval, timestamp)
    QUALIFY row_number() OVER (candle ORDER BY fetched_at DESC, page_id DESC, entry_index DESC) = 1
"""

INGEST_COVERAGE = f"""
    SELECT symbol, bar_interval, count(DISTINCT page_id) AS page_count, count(*) AS entry_count,
        count(DISTINCT timestamp) AS candle_count, min(timestamp) AS first_ts,
        max(timestamp) AS last_ts
    FROM ({_ENTRIES}) WHERE timestamp IS NOT NULL GROUP BY ALL
"""

CANDLE_RANGE_PAGE = f"""
    SELECT request_id, {CANDLE_COLUMNS}
    FROM (SELECT *, unnest(list_distinct(symbols)) AS symbol FROM fetch_requests)
    JOIN ({CLEAN_CANDLES}) USING (symbol, bar_interval)
    WHERE coalesce(epoch_ms(timestamp) >= start_ms, true)
        AND coalesce(epoch_ms(timestamp) <= end_ms, true)
    QUALIFY row_number() OVER (PARTITION BY request_id, symbol ORDER BY timestamp) <= 1000
"""

LOAD_REQUESTED_RANGES = f"""
    SELECT request_id, asked.symbol, count(timestamp) AS candle_count, min(timestamp) AS first_ts,
        max(timestamp) AS last_ts, (epoch_ms(last_ts) = any_value(end_ms)) IS TRUE AS reached_end
    FROM (SELECT *, unnest(list_distinct(symbols)) AS symbol FROM fetch_requests) AS asked
    LEFT JOIN ({CLEAN_CANDLES}) AS candle
        ON asked.symbol = candle.symbol AND asked.bar_interval = candle.bar_interval
        AND coalesce(epoch_ms(timestamp) >= start_ms, true)
        AND coalesce(epoch_ms(timestamp) <= end_ms, true)
    GROUP BY request_id, asked.symbol
"""

INGEST_COMPLETE = f"""
    SELECT request_id, count(symbol) AS symbols_returned,
        count(symbol) FILTER (end_ms IS NULL OR last_ms < end_ms) AS symbols_behind,
        symbols_behind = 0 AS complete
    FROM fetch_requests LEFT JOIN (
        SELECT request_id, symbol, max(epoch_ms(timestamp)) AS last_ms
        FROM ({CANDLE_RANGE_PAGE}) GROUP BY ALL
    ) USING (request_id)
    GROUP BY request_id
"""

_HOURLY_CANDLES = (
    f"SELECT {CANDLE_COLUMNS} FROM ({CLEAN_CANDLES}) WHERE bar_interval = '1h'"
)
_SYMBOL_HIGH_WATER_MARK = """coalesce(
    (SELECT max(timestamp) FROM bronze_candles WHERE symbol = source.symbol), '-infinity')"""

BACKFILL = f"{_HOURLY_CANDLES} AND timestamp BETWEEN '2026-01-01' AND '2026-04-01'"

LOADED_STORE = f"""
    WITH source AS MATERIALIZED ({BACKFILL}), stored AS MATERIALIZED ({STORED_BARS}),
    with_first_page AS MATERIALIZED (
        SELECT {CANDLE_COLUMNS}, false AS is_new FROM stored
        UNION ALL
        SELECT *, true FROM (
            FROM source QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp) <= 1000
        ) ANTI JOIN stored USING (symbol, timestamp)
    )
    FROM with_first_page
    UNION ALL
    SELECT *, true FROM source
    WHERE timestamp > (SELECT max(timestamp) FROM with_first_page WHERE symbol = source.symbol)
"""

LOAD_HISTORY = f"""
    SELECT symbol, count(*) FILTER (is_new) AS bars_added, count(*) AS bar_count,
        min(timestamp) AS first_ts, max(timestamp) AS last_ts,
        max(timestamp) >= '2026-04-01' AS reached_end
    FROM ({LOADED_STORE}) GROUP BY symbol
"""

INCREMENTAL_UPDATE = f"""
    SELECT * FROM ({_HOURLY_CANDLES}) AS source
    WHERE timestamp <= '2026-04-01' AND timestamp > {_SYMBOL_HIGH_WATER_MARK}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp) <= 1000
"""

INCREMENTAL_UPDATE_GLOBAL = f"""
    WITH offered AS (
        SELECT symbol, timestamp, timestamp > {_SYMBOL_HIGH_WATER_MARK} AS is_past_own_mark,
            timestamp > coalesce((SELECT max(timestamp) FROM bronze_candles), '-infinity') AS is_due
        FROM ({_HOURLY_CANDLES}) AS source WHERE timestamp <= '2026-04-01'
    ), paged AS (
        SELECT *, is_due AND row_number() OVER due <= 1000 AS is_added FROM offered
        WINDOW due AS (PARTITION BY symbol, is_due ORDER BY timestamp)
    )
    SELECT symbol, count(*) FILTER (is_added) AS bars_added,
        min(timestamp) FILTER (is_added) AS first_added,
        max(timestamp) FILTER (is_added) AS last_added,
        count(*) FILTER (is_due AND NOT is_added) AS bars_pending,
        count(*) FILTER (is_past_own_mark AND NOT is_due) AS bars_skipped
    FROM paged GROUP BY symbol
"""

CANDLE_UPSERT = f"""
    SELECT symbol, timestamp,
        {", ".join(f"if(source.symbol IS NULL, stored.{n}, source.{n}) AS {n}" for n in NUMERIC_COLUMNS)},
        CASE WHEN stored.symbol IS NULL THEN 'inserted' WHEN source.symbol IS NULL THEN 'kept'
            WHEN {" OR ".join(f"source.{n} IS DISTINCT FROM stored.{n}" for n in NUMERIC_COLUMNS)}
            THEN 'updated' ELSE 'kept' END AS outcome
    FROM ({STORED_BARS}) AS stored FULL JOIN ({_HOURLY_CANDLES}) AS source USING (symbol, timestamp)
"""

BRONZE_APPEND = f"""
    SELECT symbol, count(stored.symbol) AS bars_before, count(source.symbol) AS bars_offered,
        count(*) - count(stored.symbol) AS bars_appended, count(*) AS bars_after
    FROM ({STORED_BARS}) AS stored FULL JOIN ({_HOURLY_CANDLES}) AS source USING (symbol, timestamp)
    GROUP BY symbol
"""
