"""Directory listing and `_SUCCESS` marker helpers for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from chandlery.scratch import resolve_hadoop_path

# The components of a relative path.
PathSegments = tuple[str, ...]


def list_matching_paths(
    spark: SparkSession, folder: str, *patterns: str
) -> list[PathSegments]:
    """Return the sorted relative paths under `folder` that match one glob pattern per level."""
    paths = (
        str(file_status.getPath()).split("/")
        for file_status in _glob(spark, folder, patterns)
    )
    return sorted(
        tuple(segments[len(segments) - len(patterns) :]) for segments in paths
    )


def has_matching_path(spark: SparkSession, folder: str, *patterns: str) -> bool:
    """Return whether `list_matching_paths` would find any path."""
    return len(_glob(spark, folder, patterns)) > 0


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return has_matching_path(spark, folder, "_SUCCESS")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a `_SUCCESS` marker to `folder`, creating the directory if needed."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    file_system.createNewFile(marker)


def _glob(spark: SparkSession, folder: str, patterns: PathSegments):
    file_system, glob_path = resolve_hadoop_path(spark, "/".join([folder, *patterns]))
    return file_system.globStatus(glob_path) or ()
