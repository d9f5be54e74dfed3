"""Compare candidates on their full texts without creating a row or copying a text for each pair.

Related candidates are partitioned into blocks of bounded size. Each task receives a tile of one or
two blocks, compares the texts in memory (`kernels/linking.py`) and returns only the matching edges,
as `node` and `other`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.llm.hot_keys import SkewedKeys
from chandlery.llm.kernels.linking import (
    MatcherFactory,
    confirmed_links,
    spanning_links,
)
from chandlery.operators.groups import map_groups
from chandlery.operators.joins import lookup
from chandlery.scratch import materialize

# Approximate maximum number of texts per block, however short they are.
_BLOCK_TEXTS = 2_048


@dataclass(frozen=True)
class TiledComparator:
    """Compares `texts` (`node`, `text`, `length`) in blocks of about `block_characters`."""

    texts: DataFrame
    pool_of: MatcherFactory
    block_characters: int

    def confirm(self, edges: DataFrame) -> DataFrame:
        """Return the star edges whose texts match.

        Each text is shuffled once, and a hub is also replicated to each block that references it.
        """
        (num_blocks,) = self.texts.agg(F.sum(self._share())).first()
        # Small stars share a block so that their pairs are compared in one batch.
        partition_key = F.pmod(
            F.xxhash64(F.min("other")), 4 * int(num_blocks or 0) + 8
        ).alias("home")
        spokes = edges.groupBy("node").agg(
            F.collect_set("other").alias("hubs"), partition_key
        )
        tiled_spokes = self._in_blocks(spokes).withColumnRenamed("block", "tile")
        hubs = tiled_spokes.select(
            F.explode("hubs").alias("node"), F.array().alias("hubs"), "tile"
        )
        merged_hubs = F.flatten(F.collect_list("hubs")).alias("hubs")
        assignments = (
            tiled_spokes.unionByName(hubs.distinct())
            .groupBy("tile", "node")
            .agg(merged_hubs)
        )
        return self._run(assignments, confirmed_links)

    def search(self, members: DataFrame) -> DataFrame:
        """Return edges connecting every pair of groups that have matching texts in the same bucket.

        `members` has `bucket`, `node` and `group`. A text is compared with another block only if
        they share a bucket in which it, or a text in that block, is an outsider (not in the
        bucket's largest group). An already connected near-duplicate cluster therefore costs one
        pass per block of outsiders, regardless of its size.
        """
        group_stats = members.groupBy("bucket", "group").agg(
            F.count("*").alias("members"), F.min("node").alias("least")
        )
        bucket_stats = group_stats.groupBy("bucket").agg(
            F.max_by("group", F.struct("members", "group")).alias("leader"),
            F.min("least").alias("least"),
            F.sum("members").alias("count"),
            F.count("*").alias("groups"),
        )
        mixed_buckets = materialize(bucket_stats.where("groups > 1"))
        skewed_buckets = SkewedKeys.among(mixed_buckets, "bucket")
        members = materialize(
            skewed_buckets.join(members, mixed_buckets, by="node")
            .withColumn("is_outsider", F.col("group") != F.col("leader"))
            .withColumn("least", F.min("least").over(Window.partitionBy("node")))
        )

        # The smallest node within two bucket hops is the same for nearly all of a dense cluster.
        labels = members.groupBy("bucket").agg(F.min("least").alias("label"))
        is_outsider_in_largest_bucket = F.max(F.struct("count", "is_outsider"))[
            "is_outsider"
        ]
        partition_key = F.xxhash64(F.min("label"), is_outsider_in_largest_bucket).alias(
            "home"
        )
        keyed_nodes = (
            skewed_buckets.join(members, labels, by="node")
            .groupBy("node")
            .agg(partition_key)
        )
        block_members = members.join(self._in_blocks(materialize(keyed_nodes)), "node")

        block = F.col("block")
        is_outsider = F.col("is_outsider")
        bucket_blocks = block_members.groupBy("bucket").agg(
            F.sort_array(F.collect_set(block)).alias("blocks"),
            F.sort_array(F.collect_set(F.when(is_outsider, block))).alias(
                "with_outsiders"
            ),
        )
        blocks_to_compare = F.collect_set(
            F.expr("IF(is_outsider, blocks, with_outsiders)")
        )
        first = F.least(block, "met")
        second = F.greatest(block, "met")
        assignments = (
            skewed_buckets.join(block_members, bucket_blocks, by="node")
            .groupBy("node", "group", block)
            .agg(F.explode(F.array_distinct(F.flatten(blocks_to_compare))).alias("met"))
            .withColumns({"in_first": block == first, "in_second": block == second})
            .withColumn("tile", F.concat_ws(":", first, second))
        )
        return self._run(assignments.drop("block", "met"), spanning_links)

    def _share(self) -> Column:
        """Return the fraction of a block's capacity that a text uses."""
        return F.col("length") / self.block_characters + 1 / _BLOCK_TEXTS

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Replace the partition key `home` with a `block`, salting keys that exceed one block."""
        with_lengths = nodes.join(self.texts.select("node", "length"), "node")
        block_counts = with_lengths.groupBy("home").agg(
            F.ceil(F.sum(self._share())).alias("parts")
        )
        salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
        joined = lookup(nodes, block_counts.where("parts > 1"), ["home"], "left")
        return materialize(
            joined.withColumn("block", F.xxhash64("home", salt)).drop("home", "parts")
        )

    def _run(
        self, assignments: DataFrame, kernel: Callable[..., pa.Table]
    ) -> DataFrame:
        node_type = self.texts.schema["node"].dataType.simpleString()
        tiled_texts = self.texts.drop("length").join(materialize(assignments), "node")
        compare = partial(kernel, pool_of=self.pool_of)
        return map_groups(
            tiled_texts,
            ["tile"],
            "node",
            compare,
            f"node {node_type}, other {node_type}",
        )
