import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chandlery.llm.kernels import long_words, viterbi
from chandlery.llm.kernels.piece_codec import decode_ids, encode_texts
from chandlery.llm.kernels.piece_model import PieceModel
from chandlery.llm.tokenization import DEFAULT_MODEL, decode, encode, load_model
from chandlery.session import create_small_df
from tests.llm.corpus import collect_by_id, documents, generate_text

TEXTS = st.lists(st.text() | st.text("  ..--==aeinst\nß日▁", max_size=80), min_size=1)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def nested(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(normalizer: bytes = b"") -> bytes:
    """Return a serialized unigram model with a synthetic vocabulary and no byte fallback."""
    rng = random.Random(4)
    multichar_pieces = [
        "".join(letters) for n in (1, 2, 3) for letters in product("▁abc", *["abc"] * n)
    ]
    pieces = [
        nested(
            1,
            nested(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", -rng.randint(1, 40)),
        )
        for piece in [*"▁abc", *rng.sample(multichar_pieces, 70)]
    ]
    return (
        nested(1, nested(1, b"<unk>") + b"\x18\x02")
        + b"".join(pieces)
        + nested(3, normalizer)
    )


@settings(max_examples=150, deadline=None)
@given(texts=TEXTS)
def test_bpe_ids_match_sentencepiece_and_round_trip(model, original, texts):
    ids = encode_texts(pa.array(texts), model)

    assert ids.to_pylist() == original.encode(texts)
    assert decode_ids(ids, model).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_segmentation_of_random_piece_sequences_matches_bpe_merges(model, original):
    rng = random.Random(5)
    texts = original.decode([rng.choices(range(259, 32_000), k=8) for _ in range(5000)])

    assert encode_texts(pa.array(texts), model).to_pylist() == original.encode(texts)


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "=", ["ha"], ["abc"], "acgt", ["-" * 70, "|", "."]]
)
def test_very_long_words_need_few_viterbi_steps(model, original, monkeypatch, alphabet):
    text = "x" + "".join(random.Random(7).choices(alphabet, k=60_000))[:60_001]
    step_counts = []

    def spy_segment(codes, model):
        step_counts.append(codes.shape[1])
        return viterbi.segment(codes, model)

    monkeypatch.setattr(long_words, "segment", spy_segment)

    assert encode_texts(pa.array([text]), model).to_pylist() == original.encode([text])
    assert sum(step_counts) < len(text) / 10


@pytest.mark.parametrize("overlap", [1, 8, 24])
def test_ids_match_sentencepiece_regardless_of_window_overlap(
    model, original, monkeypatch, overlap
):
    for name, value in {
        "_STRETCH": 48,
        "_OVERLAP": overlap,
        "_SEARCHES_PER_WORD": 1,
    }.items():
        monkeypatch.setattr(long_words, name, value)
    rng = random.Random(overlap)
    fragments = ["a", "aaaaaaa", "e", "in", "st", "-" * 9, "=" * 20]
    texts = [
        "".join(rng.choices(rng.sample(fragments, 3), k=20 + n)) for n in range(20)
    ]

    assert encode_texts(pa.array(texts), model).to_pylist() == original.encode(texts)


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(6)
    model_proto = build_unigram_model()
    texts = ["".join(rng.choices("aaabbbccc  xy", k=n % 30)) for n in range(3000)]

    ids = encode_texts(pa.array(texts), PieceModel(model_proto))

    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_padding_long_words_preserves_unigram_ids():
    rng = random.Random(8)
    model_proto = build_unigram_model()
    texts = ["".join(rng.choices("abc", k=length)) for length in range(30, 300)]

    ids = encode_texts(pa.array(texts), PieceModel(model_proto))

    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_rejects_model_with_character_map():
    with pytest.raises(ValueError, match="character map"):
        PieceModel(build_unigram_model(nested(2, b"map")))


def test_documents_round_trip_through_spark(spark, model, original):
    texts = [None, "", " <s> x\x00😀\n", "-" * 5000, generate_text(100_000, 0), "a▁b"]

    tokens_df = encode(documents(spark, texts), model)
    encoded = collect_by_id(tokens_df)
    decoded = collect_by_id(decode(tokens_df, model))

    for i, text in enumerate(text or "" for text in texts):
        assert encoded[i]["token_ids"] == original.encode(text)
        assert encoded[i]["n_tokens"] == len(encoded[i]["token_ids"])
        assert (
            encoded[i]["round_trips"]
            == (decoded[i]["text"] == text)
            == ("▁" not in text)
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    id_lists = [None, [1, 264, 2], [3 + 0xFF], [None], [-1, 32_000]]
    tokens_df = create_small_df(
        spark, list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )

    actual = collect_by_id(decode(tokens_df, model))

    assert [actual[i]["text"] for i in range(5)] == ["", "a", "�", "⁇ ", "⁇  ⁇ "]
