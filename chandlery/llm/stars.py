"""Cluster similar documents from hash buckets without enumerating every pair in a bucket.

A bucket of n documents produces a star graph with n - 1 edges. Bucket statistics are aggregated
first and joined back with a salted join, so no single task receives an entire skewed bucket. Edges
have the columns `node` and `other`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.llm.bloom import sparse_lookup, split_by_keys
from chandlery.llm.hot_keys import SkewedKeys
from chandlery.llm.kernels.linking import MatcherFactory
from chandlery.llm.tiles import TiledComparator
from chandlery.operators.components import find_component_roots
from chandlery.operators.joins import lookup
from chandlery.scratch import materialize


def find_duplicate_components(
    sketches: DataFrame,
    docs: DataFrame,
    pool_of: MatcherFactory,
    block_characters: int,
    refine_buckets: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run `find_component_roots` over all matches between documents whose sketches share a bucket.

    Star edges are verified first. Buckets that still span multiple components are then searched
    exhaustively, so no match is missed. `refine_buckets` can narrow that search: it maps the
    `node`, `group` and `text` of the affected documents to their `bucket`, `node` and `group`.
    """
    duplicate_edges, members = collapse_exact_duplicates(sketches)
    candidates = build_star_edges(members)
    comparator = TiledComparator(
        materialize(get_endpoint_texts(candidates, docs)), pool_of, block_characters
    )
    roots = find_component_roots(comparator.confirm(candidates))
    edges = roots.withColumnRenamed("root", "other").unionByName(duplicate_edges)

    unresolved = materialize(find_unresolved_members(candidates, roots))
    if not unresolved.isEmpty():
        if refine_buckets is not None:
            unresolved_texts = lookup(
                comparator.texts, unresolved.drop("bucket").distinct(), ["node"]
            )
            unresolved = refine_buckets(unresolved_texts)
        edges = edges.unionByName(comparator.search(unresolved))
    return find_component_roots(edges)


def collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by `digest`, keeping the smallest `node` as the representative.

    Returns the edges from duplicates to their representative, and one (`bucket`, `node`) row for
    each of a representative's `buckets`.
    """
    digest_groups = materialize(
        sketches.groupBy("digest").agg(
            F.min("node").alias("other"),
            F.count("*").alias("count"),
            F.first("buckets").alias("buckets"),
        )
    )
    duplicate_groups = digest_groups.where("count > 1").drop("buckets")
    duplicates = SkewedKeys.among(duplicate_groups, "digest").join(
        sketches, duplicate_groups, by="node"
    )
    members = digest_groups.selectExpr("explode(buckets) AS bucket", "other AS node")
    return duplicates.where("node != other").select("node", "other"), members


def build_star_edges(members: DataFrame) -> DataFrame:
    """Build an edge from every `node` in a `bucket` to that bucket's hub, `other`.

    The hub is the member with the largest total bucket size. It is the most central document in a
    near-duplicate cluster, so most edges pass verification and most of the cluster's buckets
    produce the same edges.
    """
    bucket_sizes = materialize(members.groupBy("bucket").count().where("count > 1"))
    skewed_buckets = SkewedKeys.among(bucket_sizes, "bucket")
    # Nearly all buckets are singletons; prefilter them to keep them out of a second shuffle.
    _, candidates = split_by_keys(members, bucket_sizes, "bucket")
    collisions = materialize(skewed_buckets.join(candidates, bucket_sizes, by="node"))
    negated_centrality = -F.sum("count").over(Window.partitionBy("node"))
    hubs = materialize(
        collisions.withColumn("remoteness", negated_centrality)
        .groupBy("bucket")
        .agg(F.min_by("node", F.struct("remoteness", "node")).alias("other"))
    )
    return materialize(
        skewed_buckets.join(collisions.drop("count"), hubs, by="node").where(
            "node != other"
        )
    )


def get_endpoint_texts(edges: DataFrame, docs: DataFrame) -> DataFrame:
    """Return `node`, `text` and `length` for every document that is an endpoint of an edge."""
    nodes = edges.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    texts = sparse_lookup(
        docs.selectExpr("doc_id AS node", "text"), nodes, "node"
    ).distinct()
    return texts.withColumn("length", F.length("text"))


def find_unresolved_members(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `group` for members of buckets that still span multiple groups.

    Hubs are excluded because each has already been compared with its entire bucket.
    """
    members = star_edges.join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("group")
    )
    is_mixed = (F.min("group") != F.max("group")).alias("is_mixed")
    bucket_stats = members.groupBy("bucket").agg(is_mixed, F.count("*").alias("count"))
    mixed_buckets = materialize(bucket_stats.where("is_mixed"))
    return SkewedKeys.among(mixed_buckets, "bucket").join(
        members, mixed_buckets, by="node", how="left_semi"
    )


def with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest id in the row's component, and `kept`, true for that id."""
    component_id = F.coalesce("root", "doc_id")
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    new_columns = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("doc_id")),
    }
    return joined.withColumns(new_columns).drop("root")
