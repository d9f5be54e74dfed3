"""SentencePiece encoding and decoding in a single pass over the documents, without a shuffle.

The model file is read on the driver. Its lookup tables, a few megabytes in size, are serialized
with the tasks.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chandlery.llm.columns import text_or_empty
from chandlery.llm.kernels.arrays import slice_bounds
from chandlery.llm.kernels.piece_codec import decode_ids, encode_texts
from chandlery.llm.kernels.piece_model import PieceModel
from chandlery.llm.mixing import MIX_POSITION_COLUMNS

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each distinct word is segmented once per slice, so larger slices reduce the total work.
_SLICE_BYTES = 8 * 2**20


def load_model(path: str | Path | None = None) -> PieceModel:
    """Load a SentencePiece model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a model file, or set TOKENIZER_DIR to the folder of the default one"
        )
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return PieceModel(model_path.read_bytes())


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep_columns: Sequence[str] = MIX_POSITION_COLUMNS,
) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens`, `round_trips` and any `keep_columns` for each row.

    Token ids match SentencePiece's own output for the full text, without BOS or EOS tokens.
    `round_trips` is true if decoding them restores the text. With byte fallback, this fails only
    for U+2581, which the format reserves for a space.

    Null text is treated as empty and produces no tokens. Null ids and duplicate rows pass through.
    Other columns are not read, regardless of their names. Empty input returns no rows.
    """
    passthrough_columns = [name for name in keep_columns if name in docs.columns]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slice_bounds(batch["text"], _SLICE_BYTES):
                texts = batch["text"][start:stop]
                ids = encode_texts(texts, model)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:stop],
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "round_trips": pc.equal(decode_ids(ids, model), texts),
                        **{
                            name: batch[name][start:stop]
                            for name in passthrough_columns
                        },
                    }
                )
                # Workers are reused and would otherwise hold this memory during later stages.
                pa.default_memory_pool().release_unused()

    token_fields = StructType.fromDDL(
        "token_ids array<int>, n_tokens long, round_trips boolean"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"), *passthrough_columns)
    id_field, _, *passthrough_fields = texts.schema
    return texts.mapInArrow(
        encode_batches, StructType([id_field, *token_fields, *passthrough_fields])
    )


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and `text`.

    Control ids produce no text, and invalid UTF-8 bytes decode to U+FFFD. Null and
    out-of-vocabulary ids decode as the unknown piece. A null array decodes to an empty string.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, model)

    return tokens.select(
        "doc_id", decode_udf(F.coalesce("token_ids", F.array())).alias("text")
    )
