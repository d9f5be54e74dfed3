"""SparkSession setup and the settings that limit data volume per task and per batch."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_ROWS_KEY = "spark.chandlery.chunkRows"
BROADCAST_ROWS_KEY = "spark.chandlery.broadcastRows"
BROADCAST_BYTES_KEY = "spark.chandlery.broadcastBytes"
LOG_BUCKETS_KEY = "spark.chandlery.logBuckets"
BATCH_BYTES_KEY = "spark.chandlery.batchBytes"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles query construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The strategy alone generates about as many classes as the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the codegen stage ID from class names so identical classes are compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Every sort and window allocates a memory page up front, by default up to 64 MB.
    "spark.buffer.pageSize": "2m",
    # Rows are small but expensive to process, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a tuned session. `master` defaults to the one passed to spark-submit.

    The library also works with any other session.
    """
    builder = SparkSession.builder.appName("chandlery").config(
        map=_DEFAULT_CONF | (settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `size` bytes for jobs run inside the block."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, str(size))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the row count above which an ordered series is chunked for parallel processing."""
    return int(spark.conf.get(CHUNK_ROWS_KEY, "50000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a per-symbol table."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of string and array data allowed in a broadcast table."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 2**20)))


def can_broadcast(spark: SparkSession, rows: int, size: int) -> bool:
    """Return whether `rows` and `size` (string and array bytes) are within the broadcast limits."""
    return rows <= get_max_broadcast_rows(spark) and size <= get_max_broadcast_bytes(
        spark
    )


def get_log_buckets(spark: SparkSession) -> int:
    """Return a new stream's arrival log bucket count (default: one per 8 cores, at least 8)."""
    return int(spark.conf.get(LOG_BUCKETS_KEY, str(max(8, cores(spark) // 8))))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, which splits a backlog across batches."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(16 * 2**30)))
