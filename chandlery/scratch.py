"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized DataFrame survives executor loss, is computed once however often it is read,
and has accurate size statistics that Spark can use to choose a join strategy.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_area", default=None)
_staged_dfs: WeakSet[DataFrame] = WeakSet()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is accessible to all executors and deleted on application exit."""
    parent = _active_scratch_dir.get() or _get_app_scratch_dir(
        spark.sparkContext.applicationId, _get_checkpoint_dir(spark)
    )
    return f"{parent}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to scratch storage and read it back, unless it is already materialized."""
    return (
        frame
        if is_materialized(frame)
        else _written(frame, new_scratch_path(frame.sparkSession))
    )


def is_materialized(frame: DataFrame) -> bool:
    """Return whether this DataFrame instance was read back from scratch storage."""
    return frame in _staged_dfs


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediate results it materialized."""
    path = new_scratch_path(spark)
    with staging_area(spark):
        return _written(build(), path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not leak storage."""
    path = new_scratch_path(spark)
    token = _active_scratch_dir.set(path)
    try:
        yield
    finally:
        _active_scratch_dir.reset(token)
        file_system, scratch_dir = resolve_hadoop_path(spark, path)
        file_system.delete(scratch_dir, True)


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _staged_dfs.add(materialized_df)
    return materialized_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_app_scratch_dir(application_id: str, shared_folder: str) -> str:
    path = (
        f"{shared_folder.rstrip('/')}/chandlery-{application_id}-{uuid.uuid4().hex[:8]}"
    )
    file_system, scratch_dir = resolve_hadoop_path(SparkSession.active(), path)
    file_system.mkdirs(scratch_dir)
    file_system.deleteOnExit(scratch_dir)
    return path
