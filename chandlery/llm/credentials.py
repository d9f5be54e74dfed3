"""Secret detection by proximity matching of credential parts.

A usable credential consists of a secret, usually with an identifier or endpoint nearby. Strong
matches are always reported. Weak matches, such as a random-looking token, a username or a URL,
would cause too many false positives, so they require a nearby complementary part in the same scope.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.arrays import let, prefix_scan
from chandlery.functions.columns import all_of
from chandlery.llm import spans
from chandlery.llm.columns import (
    document_key,
    integer_divide,
    text_or_empty,
    row_struct,
)
from chandlery.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one kind of credential part.

    A match of `pattern` is valid only if it also contains a match of `check`. `clue` is a cheap
    prefilter regex that must be present whenever `pattern` matches.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    clue: str | None = None
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=r"""^[^:=]*+[:=] *+["']?+.{6}""",
        clue="[:=]",
        strong=True,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    CredentialPattern(
        "url_password",
        SECRET,
        r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)",
        clue="://",
        strong=True,
    ),
    CredentialPattern(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,32}-----)?",
        strong=True,
    ),
    CredentialPattern(
        "random_word",
        SECRET,
        r"(?<![\w+/-])[\w+/-]{32,}+={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        clue="[0-9]",
    ),
    CredentialPattern(
        "loose_secret",
        SECRET,
        rf"(?i)(?<![a-z])(?:pwd|pass|key|auth){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
        clue="[:=]",
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:name)?|login|uid|(?:client|key|app)_?id){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        clue="[:=]",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        clue="[:=]",
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        rf"\b[a-z][a-z0-9+]{{1,15}}://{_VALUE_CHAR_PATTERN}+",
        clue="://",
    ),
)

# A scope ends at a blank line, a `---` separator, a code fence or a bracketed section header.
_SCOPE_END = CredentialPattern(
    "scope_end", "scope_end", r"\n[ \t\r]*+(?:(?=\n)|---\s|```|\[[\w .-]{1,64}\])"
)


def find_credentials(
    docs: DataFrame,
    reach: int = 300,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Return `doc_id` and the detected credential `spans` for every input row.

    Spans are sorted by start, then by the order of `parts`. Each has `kind`, `role`, `start`, `end`
    and `partners`: the complementary roles found within `reach` code points in the same scope.
    Secrets complement identifiers and endpoints, and vice versa. Weak matches are dropped if they
    have no partner or are contained in another match.

    Each text is scanned once in full, and only offsets are shuffled. Null or empty text has no
    spans. Rows with a null or duplicate id each get the spans of their own text. Other columns are
    ignored regardless of name. Empty input returns no rows.
    """
    scanned = _scan_documents(docs, parts)
    return scanned.join(
        _collect_reported_spans(scanned, reach), "document", "left"
    ).select("document.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_credentials(
    docs: DataFrame,
    reach: int = 300,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Redact the spans detected by `find_credentials`, preserving all input rows and columns.

    Each span is replaced with a placeholder for its kind, such as `[ACCESS]`. Null text stays null,
    duplicate rows are preserved, and empty input returns no rows.
    """
    rows = docs.select(document_key().alias("document"), row_struct())
    with_spans = rows.join(
        materialize(_collect_reported_spans(_scan_documents(docs, parts), reach)),
        "document",
        "left",
    )
    redacted_row = F.col("row").withField(
        "text", spans.redacted(F.col("row.text"), F.col("spans"))
    )
    return with_spans.select(redacted_row.alias("row")).select("row.*")


def _scan_documents(docs: DataFrame, parts: Sequence[CredentialPattern]) -> DataFrame:
    candidates = _find_scoped_candidates(text_or_empty(), parts).alias("parts")
    return materialize(docs.select(document_key().alias("document"), candidates))


def _collect_reported_spans(scanned: DataFrame, reach: int) -> DataFrame:
    """Collect the reported `spans` per `document`, omitting documents that have none."""
    candidates = scanned.select("document", F.inline("parts")).distinct()
    reported = _join_nearby_candidates(candidates, reach).where(
        F.col("strong") | (F.size("partners") > 0)
    )

    span = F.struct("kind", "role", "start", "end", "partners").alias("span")
    sorted_spans = F.array_sort(F.collect_list(F.struct("place", span)))["span"]
    return reported.groupBy("document").agg(sorted_spans.alias("spans"))


def _find_candidates(text: Column, part: CredentialPattern) -> Column:
    matches = spans.find_matches(text, part.pattern, part.clue)
    return F.transform(
        F.filter(matches, lambda match: match["value"].rlike(part.check)),
        lambda match: F.struct(
            F.lit(part.kind).alias("kind"),
            F.lit(part.role).alias("role"),
            F.lit(part.strong).alias("strong"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )


def _find_scoped_candidates(text: Column, parts: Sequence[CredentialPattern]) -> Column:
    """Find all candidate matches in `text`, each with its sort index (`place`) and `scope` id."""

    def assign_scopes(matches: Column) -> Column:
        boundary_flags = F.transform(
            matches, lambda match: (match["role"] == _SCOPE_END.role).cast("int")
        )
        scoped = F.transform(
            prefix_scan(boundary_flags, operator.add),
            lambda scope, i: matches[i].withField("scope", scope).withField("place", i),
        )
        return F.filter(scoped, lambda match: match["role"] != _SCOPE_END.role)

    def resolve_scopes(candidates: Column) -> Column:
        search_text = F.when(F.size(candidates) > 1, text).otherwise("")
        return let(
            spans.merge_spans([candidates, _find_candidates(search_text, _SCOPE_END)]),
            assign_scopes,
        )

    all_matches = spans.merge_spans([_find_candidates(text, part) for part in parts])
    return let(
        spans.drop_covered_spans(all_matches, lambda match: match["strong"]),
        resolve_scopes,
    )


def _join_nearby_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Add `partners` using a binned range join, so only nearby candidates are compared."""

    def explode_bins(margin: int) -> DataFrame:
        first_bin = integer_divide(F.col("start") - margin, reach + 1)
        last_bin = integer_divide(F.col("end") + margin, reach + 1)
        return candidates.withColumn("bin", F.explode(F.sequence(first_bin, last_bin)))

    gap = F.greatest(F.expr("near.start - own.end"), F.expr("own.start - near.end"))
    is_complementary = (F.col("own.role") == SECRET) != (F.col("near.role") == SECRET)
    same_bin = all_of(
        F.expr(f"own.{key} = near.{key}") for key in ("document", "scope", "bin")
    )
    left = explode_bins(reach).alias("own")
    right = explode_bins(0).alias("near")
    return (
        left.join(right, same_bin & is_complementary & gap.between(0, reach), "left")
        .groupBy(*(f"own.{name}" for name in candidates.columns))
        .agg(F.array_sort(F.collect_set("near.role")).alias("partners"))
    )
