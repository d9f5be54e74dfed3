"""Tests for output tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chandlery.schema import KEY_SCHEMA
from chandlery.scratch import materialize, materialize_with_cleanup, staging_area
from chandlery.session import create_small_df
from chandlery.sources.snapshots import SnapshotStore
from chandlery.sources.table import KeyedTable, AppendOnlyTable
from tests.support import count_files_read, hour

SCHEMA = "name string, amount int"


@pytest.fixture
def rows(spark):
    return lambda **amounts: create_small_df(spark, list(amounts.items()), SCHEMA)


def test_existing_reader_is_isolated_from_later_appends(spark, tmp_path, rows):
    table = AppendOnlyTable(spark, str(tmp_path), time=None)
    table.append(rows(a=1))
    original_df = table.read()

    assert table.append_missing(rows(a=9, b=2), ["name"]).collect() == [("b", 2)]
    assert dict(table.read().collect()) == {"a": 1, "b": 2}
    assert original_df.collect() == [("a", 1)]


def test_late_row_lookup_prunes_by_bucket_and_month(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), buckets=8)
    existing_rows = [(f"S{n}", hour(24 * day)) for n in range(64) for day in range(120)]
    table.append(create_small_df(spark, existing_rows, KEY_SCHEMA))
    late_df = create_small_df(spark, [("S1", hour(24 * 70))], KEY_SCHEMA)

    around_df = table.around(late_df)
    onwards_df = table.onwards(late_df, F.col("timestamp"))

    assert sorted(table.read().collect()) == sorted(existing_rows)
    assert [row.symbol for row in around_df.collect()].count("S1") == 1
    assert [row.symbol for row in onwards_df.collect()].count("S1") == 50
    assert (
        count_files_read(around_df),
        count_files_read(onwards_df),
        count_files_read(table.read()),
    ) == (1, 2, 32)


def test_new_snapshot_replaces_previous_without_affecting_existing_readers(
    spark, tmp_path, rows
):
    store = SnapshotStore(spark, str(tmp_path))
    original_df = store.write(rows(a=1))
    store.write(rows(c=3))

    assert store.read().collect() == [("c", 3)]
    assert original_df.collect() == [("a", 1)]
    assert len(store.superseded_paths()) == 1


def test_failed_write_leaves_snapshot_unchanged(spark, tmp_path, rows):
    store = SnapshotStore(spark, str(tmp_path))
    store.write(rows(a=1))
    with pytest.raises(Exception, match="made up"):
        store.write(
            store.read().withColumn("amount", F.raise_error("made up").cast("int"))
        )

    assert store.read().collect() == [("a", 1)]
    assert store.write(rows(b=2)).collect() == store.read().collect() == [("b", 2)]


def test_merge_keeps_latest_change_per_key_and_is_idempotent(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, time=None, key=["name"])
    table.merge(rows(kept=1, changed=1, gone=1, back=1))
    for _ in range(2):
        table.merge(
            rows(changed=None, new=2), withdrawn=rows(changed=0, gone=0, back=0)
        )
    table.merge(rows(back=3))

    expected = [("back", 3), ("changed", None), ("kept", 1), ("new", 2)]
    assert sorted(table.read().collect()) == expected
    assert count_files_read(table.read()) == 1

    table.merge(rows(), withdrawn=table.read())
    assert table.read().collect() == []


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert AppendOnlyTable(spark, str(tmp_path), schema=SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        AppendOnlyTable(spark, str(tmp_path)).read()


def test_staging_area_removes_only_its_own_files(spark, rows):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outside_file = get_first_input_file(materialize(rows(a=1)))
    with staging_area(spark):
        inside_file = get_first_input_file(materialize(rows(b=2)))
        assert inside_file.exists()

    assert inside_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outside_file.exists() and not inside_file.exists()


def test_materialized_result_survives_cleanup_of_intermediates(spark, rows):
    intermediates = []

    def build():
        intermediates.append(materialize(rows(a=1)))
        return intermediates[0].withColumn("amount", F.col("amount") + 1)

    assert materialize_with_cleanup(spark, build).collect() == [("a", 2)]
    assert not Path(urlparse(intermediates[0].inputFiles()[0]).path).exists()
