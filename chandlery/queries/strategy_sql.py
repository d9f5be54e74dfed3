"""DuckDB reference SQL for the strategy queries."""

from chandlery.queries.common_sql import (
    DEFAULT_PARAM_SET,
    SUMMARY_AGGREGATES,
    TRADABLE_BARS,
    with_all_indicators,
    select_opened_positions,
    resample_stored_bars,
    with_rolling_indicators,
    simulate_trades,
    with_default_params,
)
from chandlery.queries.loading_sql import LOADED_STORE

TRADABLE_BAR_INDICATORS = with_rolling_indicators(with_default_params(TRADABLE_BARS))
SIGNALS = with_all_indicators(with_default_params(TRADABLE_BARS))
_ACCOUNT_LEDGER = simulate_trades(SIGNALS)
_SYMBOL_SUMMARY = f"SELECT symbol, {SUMMARY_AGGREGATES} FROM ({_ACCOUNT_LEDGER}) WHERE pnl IS NOT NULL GROUP BY symbol"

REGIME = f"SELECT symbol, timestamp, regime FROM ({TRADABLE_BAR_INDICATORS})"
ENTRY_TRIGGER = (
    f"SELECT symbol, timestamp, trigger_long, trigger_short FROM ({SIGNALS})"
)
TIMING_FILTER = (
    f"SELECT symbol, timestamp, timing_ok_long, timing_ok_short FROM ({SIGNALS})"
)
CONVICTION_FILTER = (
    f"SELECT symbol, timestamp, conviction_long, conviction_short FROM ({SIGNALS})"
)

ENTRY_SIGNALS = f"""
    SELECT symbol, timestamp, close, regime, trigger_long, trigger_short, timing_ok_long,
        timing_ok_short, conviction_long, conviction_short, entry_signal
    FROM ({SIGNALS})
"""

STRATEGY_TRADES = select_opened_positions(_ACCOUNT_LEDGER)
STRATEGY_REPORT = f"SELECT {SUMMARY_AGGREGATES} FROM ({_ACCOUNT_LEDGER})"
FINAL_CASH = f"SELECT symbol, total_trades, final_cash FROM ({_SYMBOL_SUMMARY})"
WIN_LOSS_STATS = (
    f"SELECT symbol, total_trades, win_rate, avg_win, avg_loss FROM ({_SYMBOL_SUMMARY})"
)
RISK_REWARD = f"SELECT symbol, total_trades, risk_reward FROM ({_SYMBOL_SUMMARY})"
EXPECTANCY = f"SELECT symbol, total_trades, expectancy FROM ({_SYMBOL_SUMMARY})"

CHAINED_EQUITY_CURVE = f"""
    SELECT symbol, timestamp, all_cash - (cash - 10000) AS opening_cash,
        all_cash + unrealised AS value
    FROM (
        SELECT *, 10000 + sum(coalesce(pnl, 0)) OVER (ORDER BY symbol, timestamp) AS all_cash
        FROM ({_ACCOUNT_LEDGER})
    )
"""

_VALID_RUNS = """
    SELECT * FROM (SELECT * REPLACE (coalesce(capital, 10000) AS capital) FROM backtest_runs)
    WHERE isfinite(capital) AND capital > 0
"""

BACKTEST_RUN_CURVES = f"""
    WITH bars AS (
        SELECT run_id, place::INT AS place, symbol, timestamp,
            capital + coalesce(sum(pnl * capital / 10000) OVER earlier_turns, 0) AS opening_cash,
            (value - 10000) * capital / 10000 AS profit
        FROM (
            SELECT *, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place
            FROM ({_VALID_RUNS})
        ) JOIN ({_ACCOUNT_LEDGER}) USING (symbol)
        WINDOW earlier_turns AS (
            PARTITION BY run_id ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT run_id, place, timestamp::DATE AS bar_date, symbol, min(opening_cash) AS opening_cash,
        count(*) AS bar_count, min(opening_cash + profit) AS low_value,
        max(opening_cash + profit) AS high_value,
        arg_max(opening_cash + profit, timestamp) AS last_value
    FROM bars GROUP BY ALL
"""

BACKTEST_RUN_REPORTS = f"""
    WITH runs AS ({_VALID_RUNS}), scaled AS (
        SELECT run_id, pnl * capital / 10000 AS pnl
        FROM (SELECT run_id, capital, unnest(symbols) AS symbol FROM runs)
        JOIN ({STRATEGY_TRADES}) USING (symbol)
    )
    SELECT * EXCLUDE (profit) REPLACE (capital + profit AS final_cash) FROM (
        SELECT run_id, capital, {SUMMARY_AGGREGATES}, coalesce(sum(pnl), 0) AS profit
        FROM runs LEFT JOIN scaled USING (run_id) GROUP BY run_id, capital
    )
"""

LOAD_AND_BACKTEST = f"""
    SELECT symbol, count(*) AS bar_count, max(timestamp) AS last_ts, count(pnl) AS total_trades,
        coalesce(sum(pnl), 0) AS realised_pnl, arg_max(position, step) AS final_position
    FROM ({simulate_trades(with_all_indicators(with_default_params(f"FROM ({LOADED_STORE}) WHERE close > 0")))})
    GROUP BY symbol
"""

SIGNAL_FUNNEL = f"""
    WITH signals AS MATERIALIZED ({SIGNALS}), hurdles AS (
        SELECT symbol, side, cross_fast_medium = side AS triggered,
            triggered AND signals.regime = side AS in_regime,
            in_regime AND if(side = 1, timing_ok_long, timing_ok_short) AS timed,
            signals.entry_signal = side AS convinced, held = 0 AND position = side AS entered
        FROM signals JOIN ({simulate_trades("FROM signals")}) USING (symbol, timestamp),
            (VALUES (1), (-1)) AS sides(side)
    )
    SELECT symbol, side, count(*) FILTER (triggered) AS triggers,
        count(*) FILTER (in_regime) AS in_regime, count(*) FILTER (timed) AS timed,
        count(*) FILTER (convinced) AS convinced, count(*) FILTER (entered) AS entered
    FROM hurdles GROUP BY symbol, side
"""

SIGNAL_FORWARD_RETURNS = f"""
    WITH signals AS MATERIALIZED ({SIGNALS})
    SELECT kind, horizon, count(*) AS bar_count, avg(move) AS mean_return,
        stddev_samp(move) AS std_return, avg((move > 0)::INT) AS up_share
    FROM (
        SELECT horizon, later.close / bar.close - 1 AS move, unnest([
            'any_bar',
            ['death', NULL, 'golden'][bar.cross_medium_slow + 2],
            ['above_band', NULL, 'below_band'][bar.signal_bb + 2],
            ['short_entry', NULL, 'long_entry'][bar.entry_signal + 2]
        ]) AS kind
        FROM (SELECT *, unnest([1, 6, 24]) AS horizon FROM signals) AS bar
        JOIN signals AS later ON later.symbol = bar.symbol AND later.i = bar.i + horizon
    )
    WHERE kind IS NOT NULL GROUP BY ALL
"""

SYMBOL_LEADERBOARD = f"""
    SELECT symbol, row_number() OVER (ORDER BY round(excess_return, 9) DESC, symbol) AS place,
        total_trades, strategy_return, hold_return, excess_return
    FROM (
        SELECT symbol, count(pnl) AS total_trades,
            arg_max(value, step) / 10000 - 1 AS strategy_return,
            arg_max(close, step) / arg_min(close, step) - 1 AS hold_return,
            strategy_return - hold_return AS excess_return
        FROM ({_ACCOUNT_LEDGER}) GROUP BY symbol
    )
"""

_ABLATION_SIGNALS = f"""
    SELECT variant AS run, symbol, timestamp, close, regime,
        if(cross_fast_medium = regime
            AND (skips_timing OR if(regime = 1, timing_ok_long, timing_ok_short))
            AND (skips_conviction OR vsa_momentum * regime > 0), regime, 0) AS entry_signal
    FROM ({SIGNALS}), variants
"""
LAYER_ABLATION = f"""
    WITH variants(variant, skips_timing, skips_conviction) AS (
        VALUES ('full', false, false), ('no_timing', true, false), ('no_conviction', false, true),
            ('sma_only', true, true)
    )
    SELECT variant, {SUMMARY_AGGREGATES}
    FROM variants LEFT JOIN ({simulate_trades(_ABLATION_SIGNALS)}) ON run = variant GROUP BY variant
"""

_RESAMPLED_BARS = f"""
    SELECT * REPLACE (bar_interval AS run), bucket_start AS timestamp
    FROM ({resample_stored_bars({"1h": 1, "4h": 4, "1d": 24})}), ({DEFAULT_PARAM_SET}) WHERE close > 0
"""
INTERVAL_COMPARISON = f"""
    SELECT bar_interval, count(symbol) AS bar_count, {SUMMARY_AGGREGATES}
    FROM (VALUES ('1h'), ('4h'), ('1d')) AS intervals(bar_interval)
    LEFT JOIN ({simulate_trades(with_all_indicators(_RESAMPLED_BARS))}) ON run = bar_interval
    GROUP BY bar_interval
"""

_VALID_PARAMETER_SETS = """
    SELECT * EXCLUDE (lengths), lengths[1] AS fast, lengths[-2] AS medium, lengths[-1] AS slow
    FROM (
        SELECT param_id AS run, list_sort(coalesce(sma_rolls, [20, 50, 200])) AS lengths,
            coalesce(rsi_length, 14) AS rsi_length, coalesce(rsi_high, 70) AS rsi_high,
            coalesce(rsi_low, 30) AS rsi_low, coalesce(bb_rolls, 20) AS bb_rolls,
            coalesce(bb_k, 2) AS bb_k, coalesce(vsa_rolls, 20) AS vsa_rolls
        FROM strategy_params
    )
    WHERE len(lengths) >= 2 AND list_count(lengths) = len(lengths)
        AND least(lengths[1], rsi_length, bb_rolls, vsa_rolls) >= 2
        AND isfinite(rsi_high) AND isfinite(rsi_low) AND isfinite(bb_k)
"""
_SWEEP_TRADES = f"""
    SELECT run, entry_ts, timestamp AS exit_ts, pnl
    FROM ({simulate_trades(with_all_indicators(f"FROM ({TRADABLE_BARS}), ({_VALID_PARAMETER_SETS})"))})
    WHERE pnl IS NOT NULL
"""

PARAMETER_SWEEP = f"""
    SELECT run AS param_id, {SUMMARY_AGGREGATES}
    FROM ({_VALID_PARAMETER_SETS}) LEFT JOIN ({_SWEEP_TRADES}) USING (run) GROUP BY run
"""

WALK_FORWARD = f"""
    WITH weeks AS (SELECT DISTINCT date_trunc('week', timestamp)::DATE AS week FROM bronze_candles),
    results AS (
        SELECT week AS week_start, run AS param_id,
            sum(pnl) FILTER (exit_ts >= week - 28 AND exit_ts < week) AS train_pnl,
            count(*) FILTER (entry_ts >= week AND entry_ts < week + 7) AS test_trades,
            coalesce(sum(pnl) FILTER (entry_ts >= week AND entry_ts < week + 7), 0) AS test_pnl
        FROM weeks, ({_SWEEP_TRADES}) GROUP BY week, run
    )
    SELECT * FROM results WHERE train_pnl IS NOT NULL
    WINDOW ranking AS (PARTITION BY week_start ORDER BY round(train_pnl, 2) DESC, param_id)
    QUALIFY row_number() OVER ranking = 1
"""

PORTFOLIO_VALUE_AT_RISK = f"""
    WITH ends AS MATERIALIZED (
        SELECT symbol, timestamp::DATE AS day, close, position, qty FROM ({_ACCOUNT_LEDGER})
        QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY timestamp DESC) = 1
    ), returns AS (
        SELECT now.symbol, now.day AS scenario, now.close / before.close - 1 AS change
        FROM ends AS now JOIN ends AS before
            ON before.symbol = now.symbol AND before.day = now.day - 1
    ), calendar AS (
        SELECT DISTINCT day AS bar_date FROM ends
    ), held AS (
        SELECT bar_date, symbol, arg_max(position * qty * close, day) AS exposure
        FROM calendar JOIN ends ON day <= bar_date
        GROUP BY ALL HAVING arg_max(position, day) != 0
    ), losses AS (
        SELECT bar_date, scenario, coalesce(-sum(exposure * change), 0) AS loss
        FROM calendar JOIN (SELECT DISTINCT scenario FROM returns)
            ON scenario BETWEEN bar_date - 89 AND bar_date + 1
        LEFT JOIN held USING (bar_date) LEFT JOIN returns USING (symbol, scenario)
        GROUP BY ALL
    ), tails AS (
        SELECT bar_date, loss, count(*) OVER (PARTITION BY bar_date) AS scenarios
        FROM losses WHERE scenario <= bar_date
        QUALIFY row_number() OVER (PARTITION BY bar_date ORDER BY loss DESC) <= ceil(scenarios / 20)
    )
    SELECT bar_date,
        (SELECT count(*) FROM held WHERE held.bar_date = calendar.bar_date) AS open_positions,
        coalesce(max(scenarios), 0) AS scenario_count,
        min(loss) AS value_at_risk, avg(loss) AS expected_shortfall,
        (SELECT loss FROM losses WHERE losses.bar_date = calendar.bar_date
            AND scenario > losses.bar_date) AS next_loss
    FROM calendar LEFT JOIN tails USING (bar_date) GROUP BY calendar.bar_date
"""
