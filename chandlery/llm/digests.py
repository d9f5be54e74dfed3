"""Digests of id groups, for comparing two runs without listing every group's members."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chandlery.llm.columns import integer_divide

_IDS_PER_RANGE = 4_096
_BATCH_ROWS = 10_000


def compute_id_digests(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Compute a `sha256` per key over the sorted, comma-separated distinct integers in `id_col`.

    No group is held in memory. Id ranges are serialized in parallel, and the chunks are then
    streamed through the hash in order. Only that last step is sequential, as SHA-256 requires.
    """
    serialized_ids = F.array_join(
        F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
    )
    chunks = (
        rows.groupBy(
            *keys, integer_divide(F.col(id_col), _IDS_PER_RANGE).alias("id_range")
        )
        .agg(serialized_ids.alias("piece"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "id_range")
        .select(*keys, F.col("piece").cast("binary"))
    )
    schema = StructType(
        [*chunks.schema.toNullable()[:-1], *StructType.fromDDL("sha256 string")]
    )
    return chunks.mapInArrow(
        partial(_hash_sorted_groups, schema=to_arrow_schema(schema)), schema
    )


def _hash_sorted_groups(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for key, group in groupby(rows, key=lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1])
            for *_, chunk in group:
                digest.update(b"," + chunk)
            yield *key, digest.hexdigest()

    for rows in batched(iter_digests(), _BATCH_ROWS):
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)
