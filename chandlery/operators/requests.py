"""Serve candle requests in batch, with an optional limit per request and symbol.

Joining requests to candles on symbol would match every request with the symbol's full history.
Instead, a `BlockIndex` maps each time range to a range of bar indices. The limit is applied
arithmetically to that range, and requests are joined only to the candle blocks they return.

Candles must have a `bar_interval` and millisecond-aligned timestamps that are unique per series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import from_epoch_millis
from chandlery.operators.block_index import SERIES_KEY, BlockIndex
from chandlery.operators.joins import lookup, union_frames
from chandlery.operators.pages import PAGE_SIZE
from chandlery.operators.series import Series
from chandlery.schema import KEY_COLUMNS, OHLCV_COLUMNS
from chandlery.scratch import materialize

# Epoch milliseconds of the years 1000 and 9000, used in place of null or out-of-range bounds.
_EARLIEST_MS = -30_610_224_000_000
_LATEST_MS = 221_845_392_000_000


def filter_requested_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter pages to the requested symbols and intervals, to avoid parsing the rest."""
    return lookup(
        pages, _explode_symbols(requests).select(*SERIES_KEY).distinct(), SERIES_KEY
    )


def answer_requests(
    requests: DataFrame, candles: DataFrame, limit: int | None = PAGE_SIZE
) -> DataFrame:
    """Return the earliest `limit` candles within each request's bounds, per requested symbol."""
    index = BlockIndex(candles, "request_id", OHLCV_COLUMNS)
    return index.unpack(_resolve_bar_ranges(requests, index, limit)).select(
        "request_id", *KEY_COLUMNS, *OHLCV_COLUMNS
    )


def request_progress(
    requests: DataFrame, candles: DataFrame, limit: int | None = PAGE_SIZE
) -> DataFrame:
    """Report whether each response reaches the requested end for every symbol that returned candles.

    Only timestamps are used, so `candles` may still contain multiple versions of a candle.
    """
    bar_ranges = _resolve_bar_ranges(requests, BlockIndex(candles, "request_id"), limit)
    return (
        union_frames(requests.select("request_id"), bar_ranges)
        .groupBy("request_id")
        .agg(
            F.count("symbol").alias("symbols_returned"),
            F.count_if(~F.col("reached_end")).alias("symbols_behind"),
        )
        .withColumn("complete", F.col("symbols_behind") == 0)
    )


def filter_requested_candles(
    requests: DataFrame, candles: DataFrame, limit: int | None
) -> DataFrame:
    """Return the distinct candles that appear in the response to any request.

    The individual responses are never built. Instead, each range is trimmed to remove its overlap
    with earlier-starting ranges, using a running maximum of their end indices.
    """
    value_cols = [
        name for name in candles.columns if name not in (*SERIES_KEY, "timestamp")
    ]
    index = BlockIndex(candles, "request_id", value_cols)
    longest_ranges = materialize(
        _resolve_bar_ranges(requests, index, limit)
        .groupBy(*SERIES_KEY, "first_bar")
        .agg(
            F.max("past_bar").alias("past_bar"), F.min("request_id").alias("request_id")
        )
    )
    series = Series.of(longest_ranges, keys=SERIES_KEY, order="first_bar")
    disjoint_ranges = (
        series.running_maxima(series.bars(), exclusive=True, covered=F.col("past_bar"))
        .selectExpr(
            "request_id",
            *SERIES_KEY,
            "greatest(first_bar, covered) AS first_bar",
            "past_bar",
        )
        .where("past_bar > first_bar")
    )
    return index.unpack(disjoint_ranges).select(candles.columns)


def compute_request_coverage(
    requests: DataFrame, candles: DataFrame, limit: int | None
) -> DataFrame:
    """Return `candle_count`, first and last timestamp, and `reached_end` per request and symbol."""
    index = BlockIndex(candles, "request_id")
    range_end = F.col("past_bar")
    last_bar_cols = {
        "candle_count": range_end - F.col("first_bar"),
        "first_bar": range_end - 1,
    }
    last_candles = index.unpack(
        _resolve_bar_ranges(requests, index, limit).withColumns(last_bar_cols)
    )
    return (
        _explode_symbols(requests)
        .join(
            last_candles.withColumnRenamed("timestamp", "last_ts"),
            ["request_id", "symbol"],
            "left",
        )
        .fillna({"candle_count": 0, "reached_end": False})
        .select(
            "request_id", "symbol", "candle_count", "first_ts", "last_ts", "reached_end"
        )
    )


def _explode_symbols(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "symbol", F.explode(F.array_distinct(F.array_compact("symbols")))
    )


def _resolve_bar_ranges(
    requests: DataFrame, index: BlockIndex, limit: int | None
) -> DataFrame:
    """Resolve each request and symbol to its bar index range, if any, and a `reached_end` flag."""
    if limit is not None and limit < 1:
        raise ValueError("a page holds at least one candle")
    earliest = F.lit(_EARLIEST_MS)
    latest = F.lit(_LATEST_MS)
    start = F.least(F.greatest("start_ms", earliest), latest)
    end = F.greatest(F.least("end_ms", latest), earliest)
    bounds = from_epoch_millis(start).alias("start"), from_epoch_millis(end).alias(
        "end"
    )
    ranges = index.locate(
        _explode_symbols(requests).select("request_id", *SERIES_KEY, *bounds)
    )

    range_end = F.col("past_bar")
    capped_end = (
        range_end if limit is None else F.least(range_end, F.col("first_bar") + limit)
    )
    reached_end = (F.col("ends_on_bar") & (capped_end == range_end)).alias(
        "reached_end"
    )
    output_cols = "first_bar", capped_end.alias("past_bar"), "first_ts", reached_end
    return ranges.select("request_id", *SERIES_KEY, *output_cols)
