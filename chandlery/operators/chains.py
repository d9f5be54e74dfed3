"""Linked-list traversal by pointer doubling (Wyllie, 1979), without iterating over rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.scratch import materialize
from chandlery.session import get_chunk_rows, create_small_df


def traverse_from_zero(edges: DataFrame, num_nodes: int) -> DataFrame:
    """Return every `node` reachable from node 0 by following `successor` pointers.

    Nodes are numbered 0 to `num_nodes` - 1, and each successor must be greater than its node.
    Nodes are grouped into blocks, and array functions find where the path from each node exits its
    block. The exits determine each block's single entry node, from which the blocks are traversed
    in parallel.
    """
    block_size = max(1, min(num_nodes, get_chunk_rows(edges.sparkSession)))
    block_start = F.col("block") * block_size
    rounds = F.sequence(F.lit(1), F.lit(block_size.bit_length()))

    def is_in_block(node: Column) -> Column:
        return node < F.least(block_start + block_size, F.lit(num_nodes))

    def advance(nodes: Column, jumps: Column) -> Column:
        return F.transform(
            nodes,
            lambda node: F.when(is_in_block(node), jumps[node - block_start]).otherwise(
                node
            ),
        )

    def double_path(state: Column, _: Column) -> Column:
        path, jumps = state["path"], state["jumps"]
        extended_path = F.concat(path, F.filter(advance(path, jumps), is_in_block))
        return F.struct(
            extended_path.alias("path"), advance(jumps, jumps).alias("jumps")
        )

    block_id = F.floor(F.col("node") / block_size).alias("block")
    successors = F.sort_array(F.collect_list(F.struct("node", "successor")))[
        "successor"
    ]
    blocks = edges.groupBy(block_id).agg(successors.alias("jumps"))
    entry_nodes = create_small_df(edges.sparkSession, [(0,)], "node bigint")
    if num_nodes > block_size:
        blocks = materialize(blocks)
        exit_targets = F.aggregate(
            rounds, "jumps", lambda jumps, _: advance(jumps, jumps)
        )
        exits = blocks.select(
            "block", F.posexplode(exit_targets).alias("place", "successor")
        )
        exits = exits.select((block_start + F.col("place")).alias("node"), "successor")
        entry_nodes = _find_reachable_nodes(
            entry_nodes,
            exits.where(F.col("successor") < num_nodes),
            (num_nodes - 1) // block_size,
        )

    traversal = F.aggregate(
        rounds, F.struct(F.array("node").alias("path"), "jumps"), double_path
    )
    visited_blocks = blocks.join(entry_nodes.select(block_id, "node"), "block")
    return visited_blocks.select(F.explode(traversal["path"]).alias("node"))


def _find_reachable_nodes(
    nodes: DataFrame, jumps: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nodes within `max_hops` of `nodes`, doubling the jump length each iteration."""
    for _ in range(max_hops.bit_length()):
        jumps = materialize(jumps)
        nodes = materialize(nodes.union(jumps.join(nodes, "node").select("successor")))
        next_jumps = jumps.toDF("successor", "further")
        jumps = jumps.join(next_jumps, "successor").selectExpr(
            "node", "further AS successor"
        )
    return nodes
