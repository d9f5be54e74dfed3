"""PII detection using regex matching, validation and context-word scoring.

All logic uses column expressions, so a scan needs no shuffle and no Python worker.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm import checksums, spans
from chandlery.llm.columns import text_or_empty, row_struct

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.3, 0.2
# Words that suggest the number that follows is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of `pattern` that passes `is_valid` gets the base `score`, boosted if a `context` word
    is nearby. `clue` is a cheap prefilter pattern that every match contains. Matches of a `core`
    kind are always reported. Others are reported only if they meet the minimum score and are not
    contained in another span.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    is_valid: Callable[[Column], Column] | None = None
    clue: str | None = "[0-9]"
    core: bool = False


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "address", "host", "client", "adresse", "dirección")

# The lookbehinds and possessive quantifiers in the core patterns do not change what matches. They
# prevent quadratic time and stack overflows in Java's regex engine on long alphanumeric runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "kontakt", "courriel", "correo"),
        clue="@",
        core=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        _IP_CONTEXT_WORDS,
        checksums.is_ipv4,
        core=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _CARD_CONTEXT_WORDS,
        checksums.is_card_number,
        core=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        checksums.is_phone_number,
        core=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        checksums.is_iban,
    ),
    Recognizer(
        "card_among_numbers",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        0.5,
        _CARD_CONTEXT_WORDS,
        checksums.is_card_number,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        _IP_CONTEXT_WORDS,
        checksums.is_ipv6,
        clue=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security"),
        checksums.is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> Column:
    """Return PII spans (`kind`, `start`, `end`, `score`) in `text`, sorted by start and recognizer.

    A match that fails validation is dropped, and no shorter match is tried in its place.
    """
    core_kinds = [recognizer.kind for recognizer in recognizers if recognizer.core]

    def is_core(span: Column) -> Column:
        return span["kind"].isin(core_kinds)

    candidates = spans.merge_spans(
        [_apply_recognizer(text_or_empty(), recognizer) for recognizer in recognizers]
    )
    accepted = F.filter(
        candidates, lambda span: is_core(span) | (span["score"] >= min_score)
    )
    return spans.drop_covered_spans(accepted, must_stay=is_core)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return `doc_id` and the `spans` detected by `find_pii_spans` for each input row.

    Each row is scanned independently and in full, so null ids, duplicate rows and long texts need
    no special handling. Null or empty texts have no spans. Other columns are ignored regardless of
    name. Empty input returns no rows.
    """
    return docs.select("doc_id", find_pii_spans(recognizers, min_score).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in `text` with its kind. Null texts stay null."""
    with_spans = docs.select(
        row_struct(), find_pii_spans(recognizers, min_score).alias("spans")
    )
    redacted_row = F.col("row").withField(
        "text", spans.redacted(F.col("row.text"), F.col("spans"))
    )
    return with_spans.select(redacted_row.alias("row")).select("row.*")


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    matches = spans.find_matches(text, recognizer.pattern, recognizer.clue)
    if recognizer.is_valid is not None:
        matches = F.filter(matches, lambda match: recognizer.is_valid(match["value"]))
    return F.transform(
        matches,
        lambda match: F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            _score_match(match, recognizer).alias("score"),
        ),
    )


def _score_match(match: Column, recognizer: Recognizer) -> Column:
    before = F.right(match["before"], F.lit(_CHARACTERS_BEFORE))
    context = F.concat_ws(" ", before, F.left(match["after"], F.lit(_CHARACTERS_AFTER)))
    boost = F.when(_contains_any_word(context, recognizer.context), _SUPPORT).otherwise(
        0.0
    )
    penalty = F.when(
        _contains_any_word(before, _NEGATIVE_CONTEXT_WORDS), _DOUBT
    ).otherwise(0.0)
    return F.round(F.least(recognizer.score + boost - penalty, F.lit(1.0)), 4)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    if not words:
        return F.lit(False)
    return text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    )
