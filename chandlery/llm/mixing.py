"""Mixing sources to target weights.

Each source's documents are reshuffled every epoch and concatenated into a word stream, which is
split into fixed-size blocks up to the source's target. `schedule_blocks` then interleaves the
blocks of all sources. Planning uses only document sizes, so text is not shuffled until
`MixPlan.documents` is read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.columns import document_key, integer_divide, row_struct, word_count
from chandlery.llm.offsets import with_offsets
from chandlery.llm.schedule import schedule_blocks
from chandlery.operators.joins import lookup
from chandlery.operators.ordering import with_running_totals
from chandlery.scratch import materialize

# A document's position in the mix. Sorting by the first two columns gives the training order.
MIX_POSITION_COLUMNS = ("mix_slot", "mix_position", "mix_epoch")


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources into one training sequence.

    Each row of `pieces` is a segment for the trainer to read: `words` words of `document`, starting
    at `first_word`, in the source's `epoch`. The segment goes at `position` in the block scheduled
    at `slot`. Only a source's last block can be partial.
    """

    docs: DataFrame
    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, source `target` and words `taken` by document."""
        words_taken = self.pieces.groupBy("document").agg(F.sum("words").alias("taken"))
        return self.members.join(words_taken, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows with `MIX_POSITION_COLUMNS`, once per occurrence in the mix.

        The result is sorted, but only those columns preserve the order across a write and read.
        Input columns with the same names are replaced. Texts are never truncated: a document that
        crosses its source's target is included if at least half of it fits.
        """
        occurrences = self.pieces.groupBy("document", "epoch", "size").agg(
            F.sum("words").alias("words"),
            F.min(F.struct("slot", "position")).alias("begins"),
        )
        selected = occurrences.where("2 * words >= size").select(
            "document", "begins.*", "epoch"
        )
        rows = self.docs.drop(*MIX_POSITION_COLUMNS).select(
            document_key("source").alias("document"), row_struct()
        )
        scheduled = rows.join(
            materialize(selected.toDF("document", *MIX_POSITION_COLUMNS)), "document"
        )
        sort_keys = MIX_POSITION_COLUMNS[:2]
        deduplicated = scheduled.repartitionByRange(*sort_keys).dropDuplicates(
            sort_keys
        )
        return deduplicated.sortWithinPartitions(*sort_keys).select(
            "row.*", *MIX_POSITION_COLUMNS
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_totals(sources, [F.asc_nulls_last("source")], place=F.lit(1))
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, split by `weights` (`source`, `weight`).

    No source is read more than `max_epochs` times. Any shortfall is redistributed to the other
    sources by weight. Each source contributes its target, rounded to a whole word. The result is
    deterministic for a given seed, regardless of input partitioning.

    Null is treated as a regular source, and a source without a positive weight has target 0. Null
    or empty texts have size 0 and are never selected. Long texts span multiple blocks. Rows with
    the same id (including null), text and source count as one document. Other columns pass through
    regardless of name. Empty input produces an empty mix.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    doc_key = document_key("source").alias("document")
    sizes = materialize(
        docs.select(doc_key, source_key, word_count().alias("size")).distinct()
    )
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    sources = _with_block_ranges(
        _with_targets(totals.join(source_weights, "origin", "left"), share, max_epochs),
        block_words,
    )
    members = lookup(sizes, sources, ["origin"])
    pieces = _split_at_block_boundaries(
        _compute_stream_offsets(members, seed), block_words
    ).join(schedule_blocks(sources), "block")
    return MixPlan(docs, members, pieces.drop("block"))


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's `target` word count with the water-filling algorithm.

    Sources are exhausted in order of capacity per unit of weight, and the rest split the remaining
    words by weight. Assuming too few or too many exhausted sources underestimates the fill level,
    so the correct level is the maximum over all candidates.
    """
    weight = F.zeroifnull("weight")
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    sources = sources.withColumn("depth", F.try_divide(capacity, weight))
    sort_keys = ["depth", "origin"]
    ranked = materialize(
        with_running_totals(sources, sort_keys, supplied=capacity, weighed=weight)
    )
    total_words, total_weight = ranked.agg(
        F.sum("source_size"), F.max("weighed")
    ).first()
    remaining_words = (total_words or 0) * share - (F.col("supplied") - capacity)
    remaining_weight = (total_weight or 0) - F.col("weighed") + weight
    level = (
        ranked.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = F.least(capacity.cast("double"), weight * level)
    return ranked.select(
        "origin", "source_size", "source_documents", target.alias("target")
    )


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `quota` and the range of block numbers allocated to it."""
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", integer_divide(F.col("quota") + block_words - 1, block_words)
    )
    cumulative = with_running_totals(sources, ["origin"], blocks_so_far=F.col("blocks"))
    return materialize(
        cumulative.withColumn("first_block", F.expr("blocks_so_far - blocks"))
    )


def _compute_stream_offsets(members: DataFrame, seed: int) -> DataFrame:
    """Compute each document's start offset in its source's stream, per epoch, up to the quota."""
    epochs = F.sequence(
        F.lit(0), integer_divide(F.col("quota") - 1, F.col("source_size"))
    )
    doc_epochs = members.where("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    sort_hash = F.xxhash64("document", "epoch", F.lit(seed))
    bucket = F.pmod(sort_hash, F.ceil(F.sqrt("source_documents")))
    offsets = with_offsets(
        doc_epochs,
        ["first_block", "epoch"],
        bucket,
        [sort_hash, "document"],
        F.col("size"),
    )
    return offsets.withColumn("start", F.expr("epoch * source_size + offset")).where(
        "start < quota"
    )


def _split_at_block_boundaries(streams: DataFrame, block_words: int) -> DataFrame:
    start = F.col("start")
    end = F.least(F.expr("start + size"), "quota")
    block_ids = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = F.col("own_block") * block_words
    piece_start = F.greatest(start, block_start)
    return streams.withColumn("own_block", F.explode(block_ids)).select(
        (F.col("first_block") + F.col("own_block")).alias("block"),
        (piece_start - block_start).alias("position"),
        "document",
        "size",
        "epoch",
        (piece_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - piece_start).alias("words"),
    )
