"""A block index that maps time ranges to bar offsets, and bar offsets to candles.

Each series' candles are packed into one sorted array per day, or per hour for intervals in seconds.
Its directory lists each block's last timestamp and the number of candles before the block. Two
binary searches, in the directory and then in one block, give the offset of any timestamp. Candles
therefore need no row numbers, and a range query unpacks only the slice of a block that it returns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from chandlery.functions.arrays import count_below
from chandlery.functions.columns import alias_columns
from chandlery.functions.sizes import estimate_variable_bytes
from chandlery.functions.times import day_of, epoch_hour
from chandlery.functions.windows import preceding_window
from chandlery.operators.joins import salted_join
from chandlery.scratch import materialize
from chandlery.session import cores, can_broadcast

SERIES_KEY = ("symbol", "bar_interval")
_BLOCK_KEY = (*SERIES_KEY, "block_end")


class BlockIndex:
    """An index over `candles` that stores their `timestamp` and any additional `columns`.

    With additional columns, timestamps must be unique within a series. Otherwise they are
    deduplicated. Query ranges must have the `SERIES_KEY` columns and an ID in `range_id_col`,
    which is used to salt joins so that a hot series or block is spread over several tasks.
    """

    def __init__(
        self, candles: DataFrame, range_id_col: str, columns: Sequence[str] = ()
    ) -> None:
        ts = F.col("timestamp")
        is_in_seconds = F.col("bar_interval").endswith("s")
        bucket = F.when(is_in_seconds, epoch_hour(ts)).otherwise(
            F.unix_date(day_of(ts))
        )
        if columns:
            packed = F.sort_array(F.collect_list(F.struct(ts, *columns)))
        else:
            packed = F.arrays_zip(F.sort_array(F.collect_set(ts)).alias("timestamp"))
        blocks = (
            candles.groupBy(*SERIES_KEY, bucket)
            .agg(F.max(ts).alias("block_end"), packed.alias("packed"))
            .select(*_BLOCK_KEY, "packed", F.size("packed").alias("size"))
        )
        observation = Observation()
        totals = {name: F.zeroifnull(F.sum(name)) for name in ("size", "bytes")}
        sized = blocks.withColumn("bytes", estimate_variable_bytes(blocks.schema))
        self._blocks = materialize(
            sized.observe(observation, *alias_columns(totals)).drop("bytes")
        )
        offset = F.sum("size").over(
            preceding_window(Window.partitionBy(*SERIES_KEY).orderBy("block_end"))
        )
        self._directory = (
            self._blocks.withColumn("before", F.zeroifnull(offset))
            .groupBy(*SERIES_KEY)
            .agg(
                F.sort_array(F.collect_list(F.struct("block_end", "before"))).alias(
                    "blocks"
                )
            )
            .selectExpr(
                *SERIES_KEY,
                "blocks.block_end AS block_ends",
                "blocks.before AS befores",
            )
        )
        metrics = observation.get
        self._is_small = can_broadcast(
            candles.sparkSession, metrics["size"], metrics["bytes"]
        )
        self._range_id = range_id_col

    def locate(self, ranges: DataFrame) -> DataFrame:
        """Return the ranges that contain a candle between `start` and `end`, inclusive.

        Adds the offsets `first_bar` (inclusive) and `past_bar` (exclusive), the first candle's
        timestamp `first_ts`, and the flag `ends_on_bar`.
        """
        last_index = F.size("block_ends") - 1
        indices = {
            f"{bound}_block": F.least(
                count_below(F.col("block_ends"), F.col(bound)), last_index
            )
            for bound in ("start", "end")
        }
        located = (
            self._join(ranges, self._directory, SERIES_KEY)
            .withColumns(indices)
            .select(
                *ranges.columns,
                *alias_columns(
                    {name: _get_directory_entry(F.col(name)) for name in indices}
                ),
            )
        )
        timestamps = self._blocks.selectExpr(*_BLOCK_KEY, "packed.timestamp AS times")
        for bound in ("start", "end"):
            located = (
                self._join(
                    located.select("*", f"{bound}_block.*"), timestamps, _BLOCK_KEY
                )
                .withColumn("below", count_below(F.col("times"), F.col(bound)))
                .withColumn(f"{bound}_bar", F.col("before") + F.col("below"))
                .withColumn(f"{bound}_ts", F.get("times", "below"))
                .drop("block_end", "before", "times", "below")
            )
        return located.selectExpr(
            *ranges.columns,
            "start_bar AS first_bar",
            "end_bar + int(end_ts <=> end) AS past_bar",
            "start_ts AS first_ts",
            "end_ts <=> end AS ends_on_bar",
        ).where("past_bar > first_bar")

    def unpack(self, ranges: DataFrame) -> DataFrame:
        """Explode each range into its candles in `[first_bar, past_bar)`, which must be nonempty."""
        first_bar, past_bar, offset = map(F.col, ("first_bar", "past_bar", "before"))
        bounds = (
            count_below(F.col("befores"), bar + 1) - 1
            for bar in (first_bar, past_bar - 1)
        )
        range_blocks = (
            self._join(ranges, self._directory, SERIES_KEY)
            .select(
                *ranges.columns,
                F.transform(F.sequence(*bounds), _get_directory_entry).alias("entries"),
            )
            .select(*ranges.columns, F.inline_outer("entries"))
        )
        if self._is_small:
            # Otherwise the broadcast join produces all output in the few tasks that read the ranges.
            range_blocks = range_blocks.repartition(
                cores(ranges.sparkSession), self._range_id, *_BLOCK_KEY
            )
        start = F.greatest(first_bar - offset, F.lit(0))
        stop = F.least(past_bar - offset, F.col("size"))
        block_slice = F.slice(
            "packed", (start + 1).cast("int"), (stop - start).cast("int")
        )
        return self._join(range_blocks, self._blocks, _BLOCK_KEY).select(
            *ranges.columns, F.inline(block_slice)
        )

    def _join(
        self, ranges: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if self._is_small:
            return ranges.join(F.broadcast(lookup), list(keys))
        return salted_join(ranges, lookup, keys, self._range_id)


def _get_directory_entry(place: Column) -> Column:
    """Return the directory entry at the zero-based index `place`."""
    return F.struct(
        F.get("block_ends", place).alias("block_end"),
        F.get("befores", place).alias("before"),
    )
