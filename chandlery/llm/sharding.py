"""Sharding by jump consistent hashing.

A document's shard depends only on its id and the number of shards. Going from n to m shards moves
the share 1 - n/m of the documents, all of them into the new shards.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.columns import row_struct
from chandlery.llm.kernels.hashing import jump_hash
from chandlery.llm.offsets import with_offsets


def shard_for_key(key: Column, shards: int) -> Column:
    """The key's shard, from 0. Keys are hashed as text, so 7 and "7" agree. Null is a key too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), shards))

    # Known not to be null, a shard is not computed once more for the null check before a join.
    return F.coalesce(jump(F.xxhash64(key.cast("string"))), F.lit(0))


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Every input row with its `shard`, and its `slot` there, gapless from 0.

    Slots follow a fixed pseudo-random order of the ids, so a shard is also shuffled. Rows with
    equal or null ids share a shard and take different slots, by their text and then their other
    columns as JSON. Texts of any length or none change no shard. Input columns named `shard` or
    `slot` are replaced. An empty table gives no rows.
    """
    lanes = math.isqrt(docs.count() // max(shards, 1)) + 1
    rows = docs.drop("shard", "slot").select(
        row_struct(),
        shard_for_key(F.col("doc_id"), shards).alias("shard"),
        F.xxhash64("doc_id").alias("draw"),
    )
    order = [
        "draw",
        "row.doc_id",
        "row.text",
        F.to_json(F.col("row").dropFields("text")),
    ]
    placed = with_offsets(
        rows, ["shard"], F.pmod("draw", F.lit(lanes)), order, F.lit(1)
    )
    return placed.select("row.*", F.col("offset").alias("slot"), "shard")


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write `with_shards` to a new folder, with a subfolder per shard, and return it as written.

    A shard is written by many tasks at once, each file holding runs of consecutive slots.
    """
    placed = with_shards(docs, shards)
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def find_reshard_moves(docs: DataFrame, shards: int, new_shards: int) -> DataFrame:
    """`doc_id`, `shard` and `new_shard` of the rows that a change of the shard count moves."""
    return docs.select(
        "doc_id",
        shard_for_key(F.col("doc_id"), shards).alias("shard"),
        shard_for_key(F.col("doc_id"), new_shards).alias("new_shard"),
    ).where("shard != new_shard")
