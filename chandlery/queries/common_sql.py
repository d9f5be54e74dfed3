"""Building blocks for the DuckDB reference SQL that the queries are tested against.

They use the simplest possible approach: windows over each symbol's full history, decimal sums, and
recursive CTEs that process a series one bar at a time.
"""

NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume")
CANDLE_COLUMNS = "symbol, timestamp, open, high, low, close, volume"

_DECIMAL_PATTERN = (
    r"^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*$"
)


def number(expr: str) -> str:
    """Build SQL that parses the decimal string `expr` as a finite double, or null if invalid."""
    parsed = f"try_cast(regexp_extract({expr}, '{_DECIMAL_PATTERN}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


TYPED_ROWS = f"""
    SELECT row_id, symbol, timestamp, {", ".join(f"{number(name)} AS {name}" for name in NUMERIC_COLUMNS)}
    FROM bronze_candles
"""
STORED_BARS = f"""
    SELECT * FROM ({TYPED_ROWS})
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY row_id DESC) = 1
"""
TRADABLE_BARS = f"SELECT * FROM ({STORED_BARS}) WHERE close > 0"
DEFAULT_PARAM_SET = """
    SELECT 0 AS run, 20 AS fast, 50 AS medium, 200 AS slow, 14 AS rsi_length, 70 AS rsi_high,
        30 AS rsi_low, 20 AS bb_rolls, 2 AS bb_k, 20 AS vsa_rolls
"""


def with_default_params(bars_sql: str) -> str:
    """Add the default parameters to `bars_sql` as columns, as the builders below expect."""
    return f"SELECT * FROM ({bars_sql}), ({DEFAULT_PARAM_SET})"


def _rolling_aggregate(aggregate: str, expr: str, length: str) -> str:
    frame = f"OVER (series ROWS {length} - 1 PRECEDING)"
    return f"CASE WHEN count({expr}) {frame} = {length} THEN {aggregate}({expr}) {frame} END"


def _rolling_stddev(expr: str, length: str) -> str:
    minimum, maximum, std = (
        _rolling_aggregate(agg, expr, length) for agg in ("min", "max", "stddev_samp")
    )
    return f"CASE WHEN {minimum} = {maximum} THEN 0 ELSE {std} END"


def _z_score(expr: str) -> str:
    mean = _rolling_aggregate("avg", expr, "vsa_rolls")
    std = _rolling_stddev(expr, "vsa_rolls")
    return f"({expr} - {mean}) / nullif({std}, 0)"


def with_rolling_indicators(bars_sql: str) -> str:
    """Add the fixed-window indicators and a zero-based, per-series row index `i` to `bars_sql`."""
    decimal_close = "try_cast(close::VARCHAR AS DECIMAL(32, 14))"
    return f"""
        WITH windows AS (
            SELECT *, row_number() OVER series - 1 AS i,
                {_rolling_aggregate("sum", decimal_close, "fast")} AS fast_sum,
                {_rolling_aggregate("sum", decimal_close, "medium")} AS medium_sum,
                {_rolling_aggregate("sum", decimal_close, "slow")} AS slow_sum,
                close - lag(close) OVER series AS change,
                {_rolling_aggregate("sum", decimal_close, "bb_rolls")}::DOUBLE / bb_rolls AS bb_mid,
                {_rolling_stddev("close", "bb_rolls")} AS bb_std,
                {_z_score("(high - low)")} AS spread_z,
                {_z_score("volume")} AS volume_z
            FROM ({bars_sql})
            WINDOW series AS (PARTITION BY run, symbol ORDER BY timestamp)
        ), derived AS (
            SELECT *, fast_sum::DOUBLE / fast AS sma20, medium_sum::DOUBLE / medium AS sma50,
                slow_sum::DOUBLE / slow AS sma200,
                if(fast_sum * medium > medium_sum * fast, 1, 0) AS signal_fast_medium,
                if(medium_sum * slow > slow_sum * medium, 1, 0) AS signal_medium_slow,
                (abs(change) + change) / 2 AS gain, (abs(change) - change) / 2 AS loss,
                bb_mid + bb_k * bb_std AS bb_upper, bb_mid - bb_k * bb_std AS bb_lower,
                CASE WHEN bb_std = 0 THEN 0 WHEN close > bb_upper THEN -1
                    WHEN close < bb_lower THEN 1 ELSE 0 END AS signal_bb,
                high - low AS spread, (close - low) / nullif(spread, 0) AS close_loc,
                2 * close_loc - 1 AS direction,
                sqrt(spread_z ** 2 + volume_z ** 2) AS intensity,
                (spread_z + volume_z) / sqrt(2) AS health, (volume_z - spread_z) / sqrt(2) AS churn
            FROM windows
        )
        SELECT *, signal_fast_medium - lag(signal_fast_medium) OVER series AS cross_fast_medium,
            signal_medium_slow - lag(signal_medium_slow) OVER series AS cross_medium_slow,
            2 * signal_medium_slow - 1 AS regime
        FROM derived
        WINDOW series AS (PARTITION BY run, symbol ORDER BY timestamp)
    """


def _wilder_step(column: str) -> str:
    return f"""CASE WHEN bar.i = rsi_length THEN bar.mean_{column}
        ELSE (avg_{column} * (rsi_length - 1) + bar.{column}) / rsi_length END"""


def _ema_step(ema_column: str, column: str, span: str) -> str:
    """Build SQL for the next EMA value and the count of nulls since the last non-null input."""
    alpha = f"(2 / ({span} + 1))"
    decay = f"((1 - {alpha}) ** ({column}_nulls + 1))"
    return f"""
        CASE WHEN bar.{column} IS NULL THEN {ema_column}
            WHEN {ema_column} IS NULL OR {ema_column} = bar.{column} THEN bar.{column}
            ELSE ({decay} * {ema_column} + {alpha} * bar.{column}) / ({decay} + {alpha}) END,
        if(bar.{column} IS NULL, {column}_nulls + 1, 0)
    """


def with_all_indicators(bars_sql: str) -> str:
    """Add all four indicator families, the entry conditions and the entry signal to `bars_sql`."""
    return f"""
        WITH RECURSIVE rolled AS MATERIALIZED (
            SELECT *, avg(gain) OVER series AS mean_gain, avg(loss) OVER series AS mean_loss
            FROM ({with_rolling_indicators(bars_sql)})
            WINDOW series AS (PARTITION BY run, symbol ORDER BY timestamp)
        ), smoothed(
            run, symbol, i, avg_gain, avg_loss, close_ema, close_nulls, health_smooth, health_nulls,
            ema_before
        ) AS (
            SELECT run, symbol, -1::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 0,
                NULL::DOUBLE, 0, NULL::DOUBLE
            FROM rolled WHERE i = 0
            UNION ALL
            SELECT bar.run, bar.symbol, bar.i, {_wilder_step("gain")}, {_wilder_step("loss")},
                {_ema_step("close_ema", "close", "2 * vsa_rolls")},
                {_ema_step("health_smooth", "health", "vsa_rolls")}, close_ema
            FROM smoothed JOIN rolled AS bar
                ON bar.run = smoothed.run AND bar.symbol = smoothed.symbol
                AND bar.i = smoothed.i + 1
        )
        SELECT *,
            CASE WHEN avg_loss != 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
                WHEN avg_gain > 0 THEN 100 END AS rsi,
            sign(close_ema - ema_before)::INT AS trend_direction,
            health_smooth * trend_direction AS vsa_momentum,
            (cross_fast_medium = 1) IS TRUE AS trigger_long,
            (cross_fast_medium = -1) IS TRUE AS trigger_short,
            (rsi < rsi_high OR signal_bb = 1) IS TRUE AS timing_ok_long,
            (rsi > rsi_low OR signal_bb = -1) IS TRUE AS timing_ok_short,
            (vsa_momentum > 0) IS TRUE AS conviction_long,
            (vsa_momentum < 0) IS TRUE AS conviction_short,
            CASE WHEN regime = 1 AND trigger_long AND timing_ok_long AND conviction_long THEN 1
                WHEN regime = -1 AND trigger_short AND timing_ok_short AND conviction_short THEN -1
                ELSE 0 END AS entry_signal
        FROM rolled JOIN smoothed USING (run, symbol, i)
    """


def simulate_trades(signals_sql: str) -> str:
    """Build SQL for the account state after each bar, trading `signals_sql` with capital 10000."""
    return f"""
        WITH RECURSIVE calls AS MATERIALIZED (
            SELECT run, symbol, timestamp, close, regime, entry_signal,
                row_number() OVER (PARTITION BY run, symbol ORDER BY timestamp) AS step
            FROM ({signals_sql})
        ), account(run, symbol, step, held, position, entry_ts, entry_price) AS (
            SELECT run, symbol, 0::BIGINT, 0, 0, NULL::TIMESTAMP, NULL::DOUBLE
            FROM calls WHERE step = 1
            UNION ALL
            SELECT bar.run, bar.symbol, bar.step, position,
                CASE WHEN position = regime OR (position = 0 AND entry_signal = regime)
                    THEN regime ELSE 0 END,
                if(position = 0 AND entry_signal = regime, timestamp, entry_ts),
                if(position = 0 AND entry_signal = regime, close, entry_price)
            FROM account JOIN calls AS bar
                ON bar.run = account.run AND bar.symbol = account.symbol
                AND bar.step = account.step + 1
        ), priced AS (
            SELECT *, 10000 / entry_price AS qty,
                CASE WHEN held != 0 AND position = 0 THEN (close - entry_price) * qty * held END
                    AS pnl,
                if(position = 0, 0, (close - entry_price) * qty * position) AS unrealised
            FROM calls JOIN account USING (run, symbol, step)
        )
        SELECT *,
            10000 + sum(coalesce(pnl, 0)) OVER (PARTITION BY run, symbol ORDER BY step) AS cash,
            cash + unrealised AS value
        FROM priced
    """


def select_opened_positions(account_sql: str) -> str:
    """Select one row per position from a `simulate_trades` query, with its exit if closed."""
    return f"""
        WITH bars AS MATERIALIZED ({account_sql})
        SELECT opened.symbol, opened.entry_ts, opened.position AS side, opened.entry_price,
            opened.qty, closed.timestamp AS exit_ts, closed.close AS exit_price, closed.pnl,
            closed.pnl / 10000 AS trade_return
        FROM bars AS opened LEFT JOIN (FROM bars WHERE pnl IS NOT NULL) AS closed
            USING (symbol, entry_ts)
        WHERE opened.timestamp = opened.entry_ts
    """


def select_trade_log(account_sql: str) -> str:
    """Select the trade log from a `simulate_trades` query."""
    return f"""
        SELECT symbol, timestamp,
            if(position = 0, if(held = 1, 'sell', 'cover'), if(position = 1, 'buy', 'short'))
                AS action,
            close AS price, if(position = 0, NULL, qty) AS qty, pnl
        FROM ({account_sql}) WHERE position != held
    """


_AVG_WIN = "if(count(pnl) > 0, coalesce(avg(pnl) FILTER (pnl > 0), 0), NULL)"
_AVG_LOSS = "if(count(pnl) > 0, coalesce(abs(avg(pnl) FILTER (pnl <= 0)), 0), NULL)"
SUMMARY_AGGREGATES = f"""
    10000 + coalesce(sum(pnl), 0) AS final_cash, count(pnl) AS total_trades,
    avg((pnl > 0)::INT) AS win_rate, {_AVG_WIN} AS avg_win, {_AVG_LOSS} AS avg_loss,
    if({_AVG_LOSS} = 0, 'infinity'::DOUBLE, {_AVG_WIN} / {_AVG_LOSS}) AS risk_reward,
    avg(pnl) AS expectancy
"""


def resample_stored_bars(intervals: dict[str, int]) -> str:
    """Resample the stored bars to each of `intervals`, a mapping of name to length in hours."""
    interval_values = ", ".join(
        f"('{name}', {hours})" for name, hours in intervals.items()
    )
    return f"""
        SELECT symbol, bar_interval, time_bucket(to_hours(length), timestamp) AS bucket_start,
            first(open ORDER BY timestamp) FILTER (open IS NOT NULL) AS open,
            max(high) AS high, min(low) AS low,
            last(close ORDER BY timestamp) FILTER (close IS NOT NULL) AS close,
            sum(volume ORDER BY timestamp) AS volume, count(*) AS bar_count
        FROM ({STORED_BARS}), (VALUES {interval_values}) AS intervals(bar_interval, length)
        GROUP BY ALL
    """
