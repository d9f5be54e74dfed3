"""A prefix trie of conversations, for finding shared prefixes and the tokens that sharing saves.

Each node is a distinct prefix of turns, keyed by its `depth` and the minimum `conv_id` among its
members (the owner). A node's ancestors can therefore be read from its owner's path.

Subtree totals are computed with a depth-band rollup. Each node contributes its weights only to
ancestors within a fixed-height band, and each band root propagates its final total to the band
above. The band roots form another trie, which is rolled up recursively. This bounds per-node
replication by the band height and makes the number of rounds logarithmic in the depth.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.functions.windows import preceding_window, so_far
from chandlery.llm.columns import integer_divide, text_or_empty
from chandlery.operators.joins import lookup, union_frames
from chandlery.scratch import materialize, materialize_with_cleanup

_NODE = ["conv_id", "depth"]
_WEIGHTS = ("n_leaves", "saved_tokens")
# Long conversations are split into buckets (`lane`) of this many turn numbers to run in parallel.
_LANE_TURNS = 4_096
_LANE = ["conv_id", "lane"]
_PREFIX_HASH = ["high", "low"]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie, as returned by `build_trie`.

    `nodes` has `conv_id`, `depth`, `parent_conv_id` (null for the root), `n_convs` (member count),
    `n_children`, and two subtree totals that include the node itself: `n_leaves` and `saved_tokens`
    (the size of the turns that need not be stored or computed again). `paths` has one row per
    conversation and depth, with the `owner` of the node at that depth and an `is_last` flag.
    """

    nodes: DataFrame
    paths: DataFrame
    _turns: DataFrame
    _steps: DataFrame

    def ends(self) -> DataFrame:
        """Return each conversation (`member`) with its terminal node (`conv_id`, `depth`)."""
        terminal_rows = self.paths.where("is_last")
        return terminal_rows.selectExpr(
            "owner AS conv_id", "depth", "conv_id AS member"
        )

    def texts(self) -> DataFrame:
        """Return the `role` and `text` of each node's last turn, deduplicating shared prefixes."""
        owner_steps = self._steps.join(
            self.paths.where("conv_id = owner"), _NODE, "left_semi"
        )
        contents = self._turns.select(
            "conv_id",
            _turn_digest(),
            _role_or_empty().alias("role"),
            text_or_empty().alias("text"),
        )
        deduplicated = contents.dropDuplicates(["conv_id", "digest"])
        return owner_steps.join(deduplicated, ["conv_id", "digest"]).select(
            *_NODE, "role", "text"
        )

    def stretches(self) -> DataFrame:
        """Run-length encode each path as depth ranges (`first` to `last`) with the same `owner`.

        Together with `texts`, this is the input to `restore_conversations`. No run is longer than
        a turn bucket.
        """
        return (
            self.paths.where("depth > 0")
            .groupBy("conv_id", "owner", integer_divide(F.col("depth"), _LANE_TURNS))
            .agg(F.min("depth").alias("first"), F.max("depth").alias("last"))
            .select("conv_id", "owner", "first", "last")
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    band_height: int = 16,
) -> PrefixTrie:
    """Build a prefix trie from `turns`, which has `conv_id`, an integer `turn`, `role` and `text`.

    Args:
        turns: Input turns, scanned once. Only a 128-bit digest of each full turn is shuffled.
        conversations: Additional `conv_id`s. Those without turns belong only to the root.
        size: Token count per turn. Defaults to the text length in code points. Null counts as 0.
        band_height: Maximum number of ancestors a node is replicated to. Does not affect results.

    A null role or text is treated as empty. Turns are ordered by number (nulls first) with the
    digest as a tiebreaker, so identical conversations always share a path. Duplicate rows count as
    separate turns. Rows with a null `conv_id` are dropped, and other columns are ignored regardless
    of name. If there are no conversations, the trie has no nodes, not even a root.
    """
    if band_height < 2:
        raise ValueError("band_height must be at least 2")
    size = (
        F.zeroifnull(F.length("text") if size is None else size)
        .cast("long")
        .alias("size")
    )
    hashed_turns = materialize(turns.select("conv_id", "turn", _turn_digest(), size))
    extra_ids = None if conversations is None else conversations.select("conv_id")
    roots = union_frames(hashed_turns.select("conv_id"), extra_ids).distinct()
    steps = union_frames(hashed_turns, roots).where("conv_id IS NOT NULL")
    # Root rows have a null turn number and digest, so they sort before all turns.
    steps = with_turn_positions(steps, "digest").withColumnRenamed("position", "depth")

    paths = materialize_with_cleanup(
        turns.sparkSession, lambda: _build_paths(materialize(_hash_prefixes(steps)))
    )
    (max_depth,) = paths.agg(F.max("depth")).first()
    nodes = _roll_up_subtrees(paths, 1, band_height, max_depth or 0)
    return PrefixTrie(nodes, paths.select(*_NODE, "owner", "is_last"), turns, steps)


def restore_conversations(path_runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Reconstruct all turns from the output of `PrefixTrie.stretches` and `PrefixTrie.texts`.

    Returns `conv_id`, `turn`, `role` and `text`. Turns are renumbered from 0 in trie order, and a
    null role or text is restored as an empty string. Conversations without turns produce no rows.
    A prefix shared by most conversations does not skew the join onto a single task.
    """
    depth = F.explode(F.sequence("first", "last")).alias("depth")
    node_texts = texts.selectExpr("conv_id AS owner", "depth", "role", "text")
    turns = lookup(
        path_runs.select("conv_id", "owner", depth), node_texts, ["owner", "depth"]
    )
    return turns.selectExpr("conv_id", "depth - 1 AS turn", "role", "text")


def with_turn_positions(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add each turn's zero-based `position` in its conversation and an `is_last` flag.

    Turns are ordered by `turn` (nulls first), then by the `tiebreakers` columns. Also adds the
    helper columns `lane` and `turns_before`; the latter is null for single-bucket conversations.
    """
    turns = turns.withColumn(
        "lane", integer_divide(F.greatest("turn", F.lit(0)), _LANE_TURNS)
    )
    offset = F.zeroifnull(
        F.sum("count").over(preceding_window(_cross_bucket_window()))
    ).alias("turns_before")
    has_next = F.lead("lane").over(_cross_bucket_window()).isNotNull().alias("goes_on")
    buckets = turns.groupBy(*_LANE).count().select(*_LANE, offset, has_next)

    window = _within_bucket_window(*tiebreakers)
    position = F.zeroifnull("turns_before") + F.row_number().over(window) - 1
    is_last = F.lead("lane").over(window).isNull() & ~F.col("goes_on").eqNullSafe(True)
    return (
        turns.join(
            materialize(buckets.where("turns_before > 0 OR goes_on")), _LANE, "left"
        )
        .withColumns({"position": position, "is_last": is_last})
        .drop("goes_on")
    )


def _role_or_empty() -> Column:
    return F.coalesce("role", F.lit(""))


def _turn_digest() -> Column:
    serialized = F.concat_ws(
        ":",
        F.length(_role_or_empty()).cast("string"),
        _role_or_empty(),
        text_or_empty(),
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32)).alias("digest")


def _cross_bucket_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy("lane")


def _within_bucket_window(*tiebreakers: str) -> WindowSpec:
    """Return a per-bucket window. The redundant `turns_before` key enables predicate pushdown."""
    return Window.partitionBy(*_LANE, "turns_before").orderBy("turn", *tiebreakers)


def _hash_prefixes(steps: DataFrame) -> DataFrame:
    """Hash each prefix as the XOR of its (depth, digest) hashes, so buckets can run in parallel."""
    xor_aggs = {
        name: F.bit_xor(F.xxhash64(F.lit(name), "depth", "digest"))
        for name in _PREFIX_HASH
    }
    preceding_xors = {
        name: F.bit_xor(name).over(preceding_window(_cross_bucket_window()))
        for name in _PREFIX_HASH
    }
    bucket_prefixes = (
        steps.where("turns_before IS NOT NULL")
        .groupBy(*_LANE)
        .agg(*alias_columns(xor_aggs))
        .select(*_LANE, F.struct(*alias_columns(preceding_xors)).alias("carried"))
    )
    running_window = so_far(_within_bucket_window("digest"))
    hashes = {
        name: xor_agg.over(running_window).bitwiseXOR(F.zeroifnull(f"carried.{name}"))
        for name, xor_agg in xor_aggs.items()
    }
    joined = steps.join(materialize(bucket_prefixes), _LANE, "left")
    return joined.select(*_NODE, "size", "is_last", *alias_columns(hashes))


def _build_paths(prefixes: DataFrame) -> DataFrame:
    """Add each prefix's node owner, member count and node weights. Most nodes have one member."""
    prefix_groups = prefixes.groupBy(*_PREFIX_HASH).agg(
        F.min("conv_id").alias("owner"),
        F.count("*").alias("members"),
        F.bool_and("is_last").alias("all_end"),
    )
    member_count = F.coalesce("members", F.lit(1))
    return lookup(
        prefixes, prefix_groups.where("members > 1"), _PREFIX_HASH, "left"
    ).select(
        *_NODE,
        "is_last",
        F.coalesce("owner", "conv_id").alias("owner"),
        member_count.alias("n_convs"),
        F.coalesce("all_end", "is_last").cast("long").alias("n_leaves"),
        ((member_count - 1) * F.zeroifnull("size")).alias("saved_tokens"),
    )


def _roll_up_subtrees(
    paths: DataFrame, stride: int, band_height: int, max_depth: int
) -> DataFrame:
    """Compute subtree totals for the nodes in `paths`, whose depths are multiples of `stride`."""
    span = stride * band_height
    nodes = _with_ancestors(paths, span)
    weights = propagated_weights = F.struct(*_WEIGHTS)
    if max_depth >= span:
        nodes = materialize(nodes)
        root_totals = _roll_up_subtrees(
            _build_band_root_paths(paths, nodes, span), span, band_height, max_depth
        )
        nodes = nodes.join(
            materialize(root_totals.select(*_NODE, weights.alias("completed"))),
            _NODE,
            "left",
        )
        propagated_weights = F.coalesce("completed", weights)

    receiver = F.explode(F.array_append("above", F.struct(*_NODE)))
    depth_diff = F.col("depth") - F.col("receiver.depth")
    parent_id = F.try_element_at("above", F.lit(-1))["conv_id"]
    contribution = F.when(depth_diff == 0, weights).otherwise(propagated_weights)
    return (
        nodes.withColumn("receiver", receiver)
        .groupBy("receiver.conv_id", "receiver.depth")
        .agg(
            F.max(F.when(depth_diff == 0, parent_id)).alias("parent_conv_id"),
            F.max(F.when(depth_diff == 0, F.col("n_convs"))).alias("n_convs"),
            F.count_if(depth_diff == stride).alias("n_children"),
            *alias_columns({name: F.sum(contribution[name]) for name in _WEIGHTS}),
        )
    )


def _with_ancestors(paths: DataFrame, span: int) -> DataFrame:
    """Return one row per node. `above` lists its ancestors in its parent's band, top down."""
    depth = F.col("depth")
    node_band = integer_divide(depth, span)
    parent_band = integer_divide(depth - 1, span)
    ancestor = F.struct(F.col("owner").alias("conv_id"), depth)
    band_window = Window.partitionBy("conv_id", "band").orderBy(depth)
    return (
        paths.withColumn("band", F.explode(F.sequence(parent_band, node_band)))
        .withColumn(
            "above", F.collect_list(ancestor).over(preceding_window(band_window))
        )
        .where((F.col("conv_id") == F.col("owner")) & (F.col("band") == parent_band))
    )


def _build_band_root_paths(paths: DataFrame, nodes: DataFrame, span: int) -> DataFrame:
    """Filter `paths` to band roots, replacing each root's weights with its band's totals."""
    is_root = F.col("depth") % span == 0
    root = F.when(is_root, F.struct(*_NODE)).otherwise(F.get("above", 0))
    totals = (
        nodes.withColumn("root", root)
        .groupBy("root.conv_id", "root.depth")
        .agg(*alias_columns({name: F.sum(name) for name in _WEIGHTS}))
    )
    return paths.where(is_root).drop(*_WEIGHTS).join(totals, _NODE, "left")
