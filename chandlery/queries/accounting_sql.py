"""DuckDB reference SQL for the accounting queries."""

from chandlery.queries.common_sql import (
    STORED_BARS,
    SUMMARY_AGGREGATES,
    select_trade_log,
    select_opened_positions,
    simulate_trades,
)

ACCOUNT = simulate_trades("""
    SELECT 0 AS run, symbol, timestamp, close, if(regime = 1, 1, -1) AS regime, entry_signal
    FROM signal_feed
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY signal_id DESC) = 1
        AND isfinite(close) AND close > 0
""")
_OPENED_POSITIONS = select_opened_positions(ACCOUNT)
_DAILY_CLOSING_VALUES = f"""
    SELECT symbol, timestamp::DATE AS bar_date, arg_max(value, step) AS value
    FROM ({ACCOUNT}) GROUP BY ALL
"""

POSITIONS = f"""
    SELECT symbol, timestamp, close, regime, position,
        if(position = 0, 0, entry_price) AS entry_price, if(position = 0, 0, qty) AS qty
    FROM ({ACCOUNT})
"""

CLOSED_TRADES = f"""
    SELECT symbol, entry_ts, side, entry_price, exit_ts, exit_price, qty, pnl, trade_return
    FROM ({_OPENED_POSITIONS}) WHERE exit_ts IS NOT NULL
"""

FILL_SLIPPAGE = f"""
    WITH opens AS MATERIALIZED (SELECT symbol, timestamp, open FROM ({STORED_BARS}) WHERE open > 0)
    SELECT trade.symbol, entry_ts, exit_ts, side, pnl,
        bought.timestamp AS entry_fill_ts, bought.open AS entry_fill_price,
        sold.timestamp AS exit_fill_ts, sold.open AS exit_fill_price,
        (sold.open - bought.open) * (10000 / bought.open) * side AS filled_pnl,
        pnl - filled_pnl AS slippage
    FROM ({CLOSED_TRADES}) AS trade
    ASOF LEFT JOIN opens AS bought ON trade.symbol = bought.symbol AND entry_ts < bought.timestamp
    ASOF LEFT JOIN opens AS sold ON trade.symbol = sold.symbol AND exit_ts < sold.timestamp
"""

POSITION_SIZING = (
    f"SELECT symbol, entry_ts, side, entry_price, qty FROM ({_OPENED_POSITIONS})"
)
TRADE_LOG = select_trade_log(ACCOUNT)
EQUITY_CURVE = f"SELECT symbol, timestamp, cash, unrealised, value FROM ({ACCOUNT})"
TRADE_STATISTICS = (
    f"SELECT symbol, {SUMMARY_AGGREGATES} FROM ({ACCOUNT}) GROUP BY symbol"
)

TRADING_COSTS = f"""
    SELECT cost_bps, count(pnl) AS total_trades, count(*) FILTER (pnl - cost > 0) AS net_wins,
        coalesce(sum(pnl), 0) AS gross_pnl, coalesce(sum(cost), 0) AS total_cost,
        coalesce(sum(pnl - cost), 0) AS net_pnl, avg(pnl - cost) AS expectancy
    FROM (
        SELECT cost_bps, pnl, cost_bps / 10000 * qty * (entry_price + exit_price) AS cost
        FROM (VALUES (0), (5), (10), (25)) AS levels(cost_bps) LEFT JOIN ({CLOSED_TRADES}) ON true
    )
    GROUP BY cost_bps
"""

PNL_ROLLUP = f"""
    SELECT grain, if(grain LIKE 'symbol%', symbol, '*') AS symbol,
        if(grain LIKE '%month', strftime(exit_ts, '%Y-%m'), '*') AS exit_month,
        if(grain = 'side', if(side = 1, 'long', 'short'), '*') AS side,
        count(*) AS total_trades, count(*) FILTER (pnl > 0) AS wins, sum(pnl) AS total_pnl
    FROM (
        SELECT *, unnest(['symbol_month', 'symbol', 'month', 'side', 'total']) AS grain
        FROM ({CLOSED_TRADES})
    )
    GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
    WITH curve AS (
        SELECT symbol, timestamp, value, max(value) OVER (PARTITION BY symbol ORDER BY step) AS peak
        FROM ({ACCOUNT})
    ), deepest AS (
        SELECT *, max(peak - value) OVER (PARTITION BY symbol) AS max_drawdown,
            peak - value >= max_drawdown - 0.0001 AS is_trough
        FROM curve
    )
    SELECT symbol, max_drawdown, max((peak - value) / peak) AS max_drawdown_ratio,
        min(timestamp) FILTER (abs(value - fallen_from) <= 0.0001) AS peak_ts,
        min(timestamp) FILTER (is_trough) AS trough_ts
    FROM (
        SELECT *, min(peak) FILTER (is_trough) OVER (PARTITION BY symbol) AS fallen_from
        FROM deepest
    )
    GROUP BY symbol, max_drawdown
"""

TRADE_EXCURSIONS = f"""
    SELECT symbol, entry_ts, max(timestamp) AS exit_ts, max(pnl) AS pnl,
        max(profit) AS best_pnl, first(timestamp ORDER BY profit DESC, step) AS best_ts,
        min(profit) AS worst_pnl, first(timestamp ORDER BY profit, step) AS worst_ts,
        max(step) - min(step) AS bars_held
    FROM (
        SELECT *, (close - entry_price) * qty * sign(position + held) AS profit
        FROM ({ACCOUNT}) WHERE position != 0 OR held != 0
    )
    GROUP BY symbol, entry_ts HAVING bool_or(position = 0)
"""

RISK_ADJUSTED_RETURNS = f"""
    SELECT * EXCLUDE (downside),
        if(volatility >= 1e-9, mean_return / volatility * sqrt(365), NULL) AS sharpe,
        if(downside >= 1e-9, mean_return / downside * sqrt(365), NULL) AS sortino
    FROM (
        SELECT symbol, count(*) AS day_count, avg(gain) AS mean_return,
            stddev_samp(gain) AS volatility, sqrt(avg(if(gain < 0, gain * gain, 0))) AS downside
        FROM (
            SELECT symbol, (value - lag(value, 1, 10000) OVER days) / 10000 AS gain
            FROM ({_DAILY_CLOSING_VALUES}) WINDOW days AS (PARTITION BY symbol ORDER BY bar_date)
        )
        GROUP BY symbol
    )
"""

PORTFOLIO_EQUITY = f"""
    WITH ends AS MATERIALIZED ({_DAILY_CLOSING_VALUES})
    SELECT bar_date, count(*) AS symbol_count, count(*) FILTER (is_active) AS active_symbols,
        sum(value) AS total_value, sum(value - 10000) AS total_pnl
    FROM (
        SELECT days.bar_date, arg_max(value, ends.bar_date) AS value,
            max(ends.bar_date) = days.bar_date AS is_active
        FROM (SELECT DISTINCT bar_date FROM ends) AS days
        JOIN ends ON ends.bar_date <= days.bar_date
        GROUP BY days.bar_date, symbol
    )
    GROUP BY bar_date
"""

CONCURRENT_EXPOSURE = f"""
    WITH taken AS MATERIALIZED ({_OPENED_POSITIONS})
    SELECT moment AS timestamp, count(*) FILTER (entry_ts = moment) AS entries,
        count(*) FILTER (exit_ts = moment) AS exits,
        count(*) FILTER (side = 1 AND exit_ts IS DISTINCT FROM moment) AS open_long,
        count(*) FILTER (side = -1 AND exit_ts IS DISTINCT FROM moment) AS open_short,
        (open_long + open_short) * 1e4 AS committed
    FROM (SELECT DISTINCT unnest([entry_ts, exit_ts]) AS moment FROM taken)
    JOIN taken ON moment BETWEEN entry_ts AND coalesce(exit_ts, 'infinity')
    GROUP BY moment
"""

CAPITAL_ALLOCATION = f"""
    WITH RECURSIVE candidates AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY entry_ts, symbol) AS turn FROM ({_OPENED_POSITIONS})
    ), book(turn, accepted, exits) AS (
        SELECT 0::BIGINT, false, []::TIMESTAMP[]
        UNION ALL
        SELECT turn, len(still_open) < 5,
            if(len(still_open) < 5, still_open || [coalesce(exit_ts, 'infinity')], still_open)
        FROM (
            SELECT next.turn, exit_ts, list_filter(exits, lambda e: e > entry_ts) AS still_open
            FROM book JOIN candidates AS next ON next.turn = book.turn + 1
        )
    )
    SELECT symbol, entry_ts, exit_ts, accepted, if(accepted, pnl, NULL) AS pnl
    FROM candidates JOIN book USING (turn)
"""
