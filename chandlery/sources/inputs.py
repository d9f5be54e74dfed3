"""Input table schemas and readers. Timestamps are timezone-naive UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from chandlery.session import get_max_batch_bytes, cores

# Raw candle store: append-only, with numbers stored as strings and row_id in append order.
RAW_CANDLES_SCHEMA = (
    "row_id bigint, timestamp timestamp_ntz, open string, high string, low string, close string,"
    " volume string, symbol string"
)
# Exchange API responses. `body` is JSON, and rows with the same page_id are duplicates.
PAGES_SCHEMA = (
    "page_id bigint, symbol string, bar_interval string, start_ms bigint, end_ms bigint,"
    " fetched_at timestamp_ntz, http_status int, body string"
)
# Signals from an external strategy. A higher signal_id supersedes a lower one for the same bar.
SIGNALS_SCHEMA = (
    "signal_id bigint, symbol string, timestamp timestamp_ntz, close double, regime int,"
    " entry_signal int"
)
FETCH_REQUESTS_SCHEMA = "request_id bigint, symbols array<string>, bar_interval string, start_ms bigint, end_ms bigint"
BACKTEST_RUNS_SCHEMA = "run_id bigint, symbols array<string>, capital double"
PARAMETER_SETS_SCHEMA = (
    "param_id bigint, sma_rolls array<int>, rsi_length int, rsi_high double, rsi_low double,"
    " bb_rolls int, bb_k double, vsa_rolls int"
)

SCHEMAS = {
    "bronze_candles": RAW_CANDLES_SCHEMA,
    "kline_pages": PAGES_SCHEMA,
    "signal_feed": SIGNALS_SCHEMA,
    "fetch_requests": FETCH_REQUESTS_SCHEMA,
    "backtest_runs": BACKTEST_RUNS_SCHEMA,
    "strategy_params": PARAMETER_SETS_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether `df` has too few partitions to use half of the cores."""
    return 2 * df.rdd.getNumPartitions() < cores(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if `underutilizes_cores` is true; otherwise return it as is.

    The shuffle is only worthwhile when rows are few but expensive to process, as in page parsing.
    """
    return df.repartition(cores(df.sparkSession)) if underutilizes_cores(df) else df


def read_input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(build_input_glob(data_dir, table_name))
    )


def build_input_glob(data_dir: str, table_name: str) -> str:
    """Build a glob matching only the table's path, since file streams reject single-file paths."""
    return f"{data_dir}/{{{table_name}.parquet}}"


def create_file_stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Create a file stream reader with a batch size limit, unless `options` sets its own limit."""
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
    )
    return spark.readStream.options(**rate_limit | options)
