"""Prepare a text corpus. Each command reads a Parquet table and writes a new folder.

An option that is left out has the default of the operator behind the command.
"""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm import tokenization
from chandlery.llm.conversation_trie import build_trie, restore_conversations
from chandlery.llm.credentials import redact_credentials
from chandlery.llm.exact_duplicates import drop_copies
from chandlery.llm.filter_audit import audit_filters
from chandlery.llm.fingerprints import find_edited_copies
from chandlery.llm.language import LanguageModel, keep_known_languages
from chandlery.llm.mixing import mix_sources
from chandlery.llm.near_duplicates import drop_near_duplicates
from chandlery.llm.passages import UNIT_DELIMITERS, remove_repeated_passages
from chandlery.llm.personal_data import redact_personal_data
from chandlery.llm.sharding import write_shards
from chandlery.llm.text_checks import CHECKS, check_texts
from chandlery.llm.url_filter import (
    ALLOW,
    BLOCK,
    junk_rules,
    filter_allowed_urls,
    parse_rules,
)
from chandlery.llm.url_lists import filter_allowed_urls_by_list, read_rules
from chandlery.operators.joins import union_frames
from chandlery.scratch import staging_area
from chandlery.session import build_session


def _with_parquet_output(operator: Callable[..., DataFrame]) -> Callable[..., None]:
    return lambda docs, out, **options: operator(docs, **options).write.parquet(out)


def _learn_languages(docs: DataFrame, out: str, **options) -> None:
    LanguageModel.fit(docs, **options).save(docs.sparkSession, out)


def _filter_languages(docs: DataFrame, languages: str, **options) -> DataFrame:
    return keep_known_languages(
        docs, LanguageModel.load(docs.sparkSession, languages), **options
    )


def _mix(docs: DataFrame, weights: str, **options) -> DataFrame:
    return mix_sources(
        docs, docs.sparkSession.read.parquet(weights), **options
    ).documents()


def _encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    return tokenization.encode(docs, tokenization.load_model(tokenizer))


def _decode(tokens: DataFrame, tokenizer: str | None = None) -> DataFrame:
    return tokenization.decode(tokens, tokenization.load_model(tokenizer))


def _share_prefixes(turns: DataFrame, **options) -> DataFrame:
    trie = build_trie(turns, **options)
    return trie.nodes.join(trie.texts(), ["conv_id", "depth"], "left")


def _pack_conversations(turns: DataFrame) -> DataFrame:
    trie = build_trie(turns)
    parts = {"texts": trie.texts(), "paths": trie.stretches()}
    return union_frames(
        *(df.withColumn("part", F.lit(name)) for name, df in parts.items())
    )


def _unpack_conversations(packed: DataFrame) -> DataFrame:
    return restore_conversations(
        packed.where("part = 'paths'"), packed.where("part = 'texts'")
    )


def _audit_filters(docs: DataFrame, **options) -> DataFrame:
    failures = {name: F.col(name) for name in CHECKS}
    return audit_filters(check_texts(docs, **options), failures, F.col("source"))


def _filter_urls(
    pages: DataFrame, rules: str, block_junk: bool = False, **options
) -> DataFrame:
    parsed_rules = parse_rules(Path(rules).read_text(encoding="utf-8").splitlines())
    return filter_allowed_urls(
        pages, parsed_rules + (junk_rules() if block_junk else []), **options
    )


def _filter_listed_urls(pages: DataFrame, lists: str, **options) -> DataFrame:
    return filter_allowed_urls_by_list(
        pages, read_rules(pages.sparkSession, lists), **options
    )


_OPTIONS = {
    "texts-per-language": {
        "type": int,
        "help": "most texts from which a language is learned",
    },
    "languages": {"required": True, "help": "folder that learn-languages wrote"},
    "keep": {
        "nargs": "+",
        "help": "languages to keep (default: all that were learned)",
    },
    "min-score": {"type": float, "help": "least score that counts, from 0 to 1"},
    "shingle-words": {"type": int, "help": "words in a shingle"},
    "min-similarity": {
        "type": float,
        "help": "least Jaccard similarity that links two texts",
    },
    "max-edit-share": {
        "type": float,
        "help": "most edits, as a share of the longer text",
    },
    "unit": {"choices": UNIT_DELIMITERS, "help": "what texts are cut into"},
    "min-words": {"type": int, "help": "fewest words of a passage that is removed"},
    "reach": {
        "type": int,
        "help": "most characters between the parts of one credential",
    },
    "weights": {"required": True, "help": "Parquet table of source and weight"},
    "share": {
        "type": float,
        "help": "size of the mix, as a share of the corpus's words",
    },
    "max-epochs": {"type": int, "help": "most times that a source is read"},
    "seed": {"type": int, "help": "seed of the shuffle"},
    "tokenizer": {
        "help": "SentencePiece model file (default: the one in TOKENIZER_DIR)"
    },
    "shards": {"required": True, "type": int, "help": "number of shards"},
    "band-height": {
        "type": int,
        "help": "most ancestors that a node of the trie is copied to",
    },
    "rules": {
        "required": True,
        "help": "text file with lines such as 'block example.org/ads/'",
    },
    "lists": {
        "required": True,
        "help": "shared files with lines such as 'block example.org'",
    },
    "block-junk": {
        "action": "store_true",
        "help": "also block spam hosts and binary files",
    },
    "as-spelled": {
        "action": "store_true",
        "help": "match URLs with their ports, escapes and dots",
    },
    "default": {
        "choices": (ALLOW, BLOCK),
        "help": "verdict for a URL that no rule fits",
    },
}
# Maps each command to its description, job function of (DataFrame, output path), and option names.
_COMMANDS = {
    "learn-languages": (
        "learn languages from labels",
        _learn_languages,
        ["texts-per-language"],
    ),
    "filter-languages": (
        "keep the texts in a learned language",
        _with_parquet_output(_filter_languages),
        ["languages", "min-score", "keep"],
    ),
    "drop-copies": ("keep one row of each text", _with_parquet_output(drop_copies), []),
    "drop-near-copies": (
        "keep one row of each group of similar texts",
        _with_parquet_output(drop_near_duplicates),
        ["shingle-words", "min-similarity"],
    ),
    "find-edited-copies": (
        "fingerprint texts and group those that are a few edits apart",
        _with_parquet_output(find_edited_copies),
        ["max-edit-share"],
    ),
    "drop-passages": (
        "remove passages that occurred before",
        _with_parquet_output(remove_repeated_passages),
        ["unit", "min-words"],
    ),
    "redact-personal-data": (
        "mask personal data",
        _with_parquet_output(redact_personal_data),
        ["min-score"],
    ),
    "redact-credentials": (
        "mask credentials",
        _with_parquet_output(redact_credentials),
        ["reach"],
    ),
    "mix": (
        "mix sources by weight",
        _with_parquet_output(_mix),
        ["weights", "share", "max-epochs", "seed"],
    ),
    "encode": (
        "turn texts into token ids",
        _with_parquet_output(_encode),
        ["tokenizer"],
    ),
    "decode": (
        "turn token ids into texts",
        _with_parquet_output(_decode),
        ["tokenizer"],
    ),
    "shard": ("deal documents into shards", write_shards, ["shards"]),
    "share-prefixes": (
        "store conversations as a trie of their turns",
        _with_parquet_output(_share_prefixes),
        ["band-height"],
    ),
    "pack-conversations": (
        "store shared openings only once",
        _with_parquet_output(_pack_conversations),
        [],
    ),
    "unpack-conversations": (
        "restore packed conversations",
        _with_parquet_output(_unpack_conversations),
        [],
    ),
    "audit-filters": (
        "count what five text checks remove",
        _with_parquet_output(_audit_filters),
        [],
    ),
    "filter-urls": (
        "keep the pages whose URL is allowed",
        _with_parquet_output(_filter_urls),
        ["rules", "block-junk", "as-spelled", "default"],
    ),
    "filter-listed-urls": (
        "keep the pages whose URL is allowed by lists of any length",
        _with_parquet_output(_filter_listed_urls),
        ["lists", "as-spelled", "default"],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which stores the selected command's function in `job`."""
    parser = argparse.ArgumentParser(
        prog="python -m chandlery.llm", description=__doc__
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (description, job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("table", help="Parquet file or folder to read")
        subparser.add_argument("out", help="folder to write, which must not exist yet")
        for option in options:
            subparser.add_argument(
                f"--{option}", default=argparse.SUPPRESS, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    master, job, input_path, out = map(options.pop, ("master", "job", "table", "out"))
    spark = build_session(master)
    with staging_area(spark):
        job(spark.read.parquet(input_path), out, **options)
