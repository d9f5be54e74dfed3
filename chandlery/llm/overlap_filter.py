"""Prefix filtering for pairs a star graph can miss: documents that match each other but not the hub.

Similar sets share one of their rarest elements (Chaudhuri, Ganti and Kaushik, "A Primitive Operator
for Similarity Joins in Data Cleaning", 2006). Bucketing by rare shingles therefore retains every
pair that meets the threshold, while pruning documents that share only a common passage.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.llm.hot_keys import SkewedKeys
from chandlery.scratch import materialize


def select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `node` and its `group`, with one row per prefix shingle as `bucket`.

    `sets` has columns `node`, `group` and `shingles`. Two documents can overlap only in their
    rarest shared shingle and the more frequent ones, so a shingle is kept only if that upper bound
    meets `threshold`. Shingles confined to one group are dropped, since they cannot link groups.
    """
    size = F.size("shingles").cast("long").alias("size")
    occurrences = sets.select(
        "node", "group", size, F.explode("shingles").alias("bucket")
    )
    counts = occurrences.groupBy("bucket").agg(
        F.count("*").alias("count"),
        (F.min("group") != F.max("group")).alias("crosses_groups"),
    )
    cross_group = materialize(counts.where("crosses_groups").drop("crosses_groups"))
    frequency_window = Window.partitionBy("node", "size").orderBy(
        F.desc("count"), "bucket"
    )
    with_counts = SkewedKeys.among(cross_group, "bucket").join(
        occurrences, cross_group, by="node"
    )
    ranked = with_counts.withColumn(
        "overlap", F.row_number().over(frequency_window).cast("long")
    )
    numerator, denominator = threshold.as_integer_ratio()
    can_meet_threshold = F.col("overlap") * denominator >= F.col("size") * numerator
    return materialize(
        ranked.where(can_meet_threshold).select("bucket", "node", "group")
    )
