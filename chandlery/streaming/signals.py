"""Streaming account updates from an external strategy's signals."""

from pyspark.sql import DataFrame

from chandlery.operators.candles import filter_tradable
from chandlery.operators.series import Series
from chandlery.operators.trades import accounts, to_holdings
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.sources.table import KeyedTable
from chandlery.streaming.replay import IncrementalReplay
from chandlery.streaming.runner import StreamingJob, start_foreach_batch

_BALANCE_COLUMNS = ("position", "entry_price", "qty", "total_trades", "cash", "value")
_ACCOUNTS_SCHEMA = (
    "symbol string, last_ts timestamp_ntz, position int, entry_price double, qty double,"
    " total_trades bigint, cash double, value double"
)


def follow_accounts(
    signals: DataFrame,
    folder: str,
    every: str | None = None,
    capital: float = DEFAULT_CAPITAL,
) -> StreamingJob:
    """Maintain each symbol's open position, cash and value in `<folder>/accounts`.

    Late or corrected signals cause subsequent trades to be recomputed.
    """
    spark = signals.sparkSession
    table = KeyedTable(
        spark, f"{folder}/accounts", _ACCOUNTS_SCHEMA, time=None, key=["symbol"]
    )

    def compute_balances(signal_series: Series) -> DataFrame:
        return accounts(filter_tradable(signal_series), capital).selectExpr(
            "symbol",
            "timestamp",
            *_BALANCE_COLUMNS,
            "entry_ts",
            "realised",
            "timestamp AS context_from",
        )

    replay = IncrementalReplay(signals, folder, compute_balances, version="signal_id")

    def write_batch(batch_df: DataFrame) -> None:
        changes = replay.apply(batch_df)
        holdings_df = to_holdings(changes.newest).selectExpr(
            "symbol", "timestamp AS last_ts", *_BALANCE_COLUMNS
        )
        table.merge(holdings_df, changes.changed)

    return StreamingJob(start_foreach_batch(signals, write_batch, folder, every), table)
