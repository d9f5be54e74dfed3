"""Incremental aggregation by time period for late, duplicate or corrected rows.

Without a watermark, a state store would have to retain every row indefinitely. Instead, rows are
appended to a log, and each batch recomputes the affected groups, reading only their partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.operators.joins import lookup
from chandlery.scratch import materialize
from chandlery.sources.table import AppendOnlyTable


def log_batch_and_read_affected_periods(
    arrival_log: AppendOnlyTable, batch_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Append the batch to the log and return all logged rows matching it on `keys` and period.

    The log's time column holds the start of each row's period. A retried batch is logged again.
    """
    incoming_df = materialize(batch_df)
    join_keys = [*keys, arrival_log.time]
    is_first_batch = not arrival_log.exists()
    arrival_log.append(incoming_df, [arrival_log.time])
    if is_first_batch:
        return incoming_df
    return lookup(
        arrival_log.around(incoming_df),
        incoming_df.select(*join_keys).distinct(),
        join_keys,
    )
