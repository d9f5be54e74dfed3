"""Allow or block pages using wildcard URL rules, in a single pass without a shuffle.

All rules are compiled into one automaton (`kernels/shift_and.py`) in precedence order, so the first
match wins. Its size depends on the rules, not the data: each URL character costs a few word
operations per 64 characters of rules. Use `url_lists.py` for rule lists too large for this approach.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.kernels.arrays import apply_in_slices
from chandlery.llm.kernels.shift_and import ShiftAndAutomaton, Pattern, Wildcard
from chandlery.llm.url_forms import TO_LOWER_CASE, normalize_host, normalize_path

ALLOW, BLOCK = "allow", "block"
RULING_SCHEMA = "rule string, priority int, verdict string"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Separates host and path in a canonical URL, since neither can contain this character.
FIELD_SEPARATOR = "#"
_WILDCARDS = {"*": Wildcard.RUN, "?": Wildcard.ONE}
_GLOB_TOKEN_PATTERN = re.compile(r"\\(.)|\[([^\]]+)\]|(.)", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """A `verdict` for URLs matching `pattern`: a host, then a path starting at the first `/`.

    The host matches itself and its subdomains. The path is a prefix match, or an exact match if it
    ends in `$`. In both, `*` matches any sequence of characters, `?` matches a single character,
    `[a-f0]` is a character class, and a backslash escapes the next character. Wildcards never
    match across the boundary between host and path.

    If several rules match, the highest `priority` wins, then the longest pattern, then a block rule.
    """

    verdict: str
    pattern: str
    priority: int = 0

    def __post_init__(self) -> None:
        validate_verdict(self.verdict)
        if (
            not self.pattern
            or self.pattern.startswith("/")
            or FIELD_SEPARATOR in self.pattern
        ):
            raise ValueError(
                f"{self.pattern!r} must start with a host or *, and have no fragment"
            )

    def places(self) -> Pattern:
        """Return the automaton pattern that a canonical URL must match in full."""
        host, slash, path = self.pattern.partition("/")
        is_anchored = [token[3] for token in _GLOB_TOKEN_PATTERN.finditer(path)][
            -1:
        ] == ["$"]
        path = slash + (path[:-1] if is_anchored else path)
        host_tokens = _places(f"*.{host.translate(TO_LOWER_CASE)}")
        return [
            *host_tokens,
            FIELD_SEPARATOR,
            *_places(path),
            *([] if is_anchored else [Wildcard.RUN]),
        ]


class RuleMatcher:
    """Compiles `rules` into an automaton and maps each match to its rule's outcome."""

    def __init__(self, rules: Iterable[UrlRule], default: str = ALLOW) -> None:
        validate_verdict(default)
        sorted_rules = sorted(set(rules), key=_rule_precedence_key)
        outcomes = [
            (rule.pattern, rule.priority, rule.verdict) for rule in sorted_rules
        ]
        outcome_type = pa.struct(
            {"rule": pa.string(), "priority": pa.int32(), "verdict": pa.string()}
        )
        self._automaton = ShiftAndAutomaton(
            [rule.places() for rule in sorted_rules], FIELD_SEPARATOR
        )
        self._outcomes = pa.array([*outcomes, (None, None, default)], outcome_type)

    def decide(self, canonical_urls: pa.Array) -> pa.StructArray:
        """Return a `RULING_SCHEMA` struct for each URL produced by `canonicalize_url`."""
        rule_indices = self._automaton.first_matches(canonical_urls)
        return self._outcomes.take(rule_indices.fill_null(len(self._outcomes) - 1))


def validate_verdict(verdict: str) -> None:
    """Raise `ValueError` unless `verdict` is `ALLOW` or `BLOCK`."""
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")


def parse_rules(lines: Iterable[str], priority: int = 0) -> list[UrlRule]:
    """Parse rules from lines like `block example.org/ads/`, skipping blank lines and `#` comments."""
    rules = []
    for line in lines:
        match line.partition("#")[0].split():
            case [verdict, pattern]:
                rules.append(UrlRule(verdict, pattern, priority))
            case [_, *_]:
                raise ValueError(f"{line!r} is not a verdict and a pattern")
    return rules


def junk_rules() -> list[UrlRule]:
    """Return block rules for URLs that rarely contain useful training text.

    Any rule with the default priority overrides them.
    """
    # Host name keywords of gambling, adult and spam sites; paths of pages and files without prose.
    host_keywords = (
        "bets",
        "betting",
        "casino",
        "poker",
        "porn",
        "spam",
        "viagra",
        "xxx",
    )
    paths = (
        "cgi-bin/",
        "wp-admin/",
        "wp-login.php",
        "*.apk$",
        "*.exe$",
        "*.iso$",
        "*.zip$",
    )
    whole_word_templates = ("{}[.-]*", "*-{}[.-]*")
    patterns = [
        template.format(word)
        for word in host_keywords
        for template in whole_word_templates
    ]
    patterns += [f"*/{path}" for path in paths]
    return [UrlRule(BLOCK, pattern, priority=-1) for pattern in patterns]


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`.

    Returns an empty string if the URL is null or has no `://`.
    """
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column, as_spelled: bool = False) -> Column:
    """Build the string that rules match against: a dot, the host, `FIELD_SEPARATOR` and the path.

    The result is never null. The leading dot lets the suffix `.name` match both that domain and
    its subdomains.
    """

    def normalize_batch(urls: pa.Array) -> pa.Array:
        return pa.array(map(_normalize_canonical_url, urls.to_pylist()), urls.type)

    unnormalized = F.concat(
        F.lit("."), extract_host(url), F.lit(FIELD_SEPARATOR), extract_path(url)
    )
    return (
        unnormalized
        if as_spelled
        else F.arrow_udf(normalize_batch, "string")(unnormalized)
    )


def ruling(
    url: Column,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    as_spelled: bool = False,
) -> Column:
    """Return a struct with the winning `rule` pattern, its `priority` and the `verdict`.

    `rule` and `priority` are null if no rule matches. Rules match against the normalized host and
    path (`url_forms.py`), so a user name, port, percent-escape or `..` cannot bypass them. With
    `as_spelled`, they match against the unnormalized output of `extract_host` and `extract_path`.
    """
    match_udf = F.arrow_udf(
        apply_in_slices(RuleMatcher(rules, default).decide), RULING_SCHEMA
    )
    return match_udf(canonicalize_url(url, as_spelled))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    as_spelled: bool = False,
) -> DataFrame:
    """Return `page_id`, the unnormalized `host` and `path`, and the `ruling` fields for every row.

    URLs are never truncated. A URL that is null or has no `://` has an empty host and path, which
    only an all-wildcard rule can match. Null ids and duplicate rows pass through. Other columns
    are not read, regardless of their names. Empty input returns no rows.
    """
    url = F.col("url")
    url_parts = extract_host(url).alias("host"), extract_path(url).alias("path")
    outcome = ruling(url, rules, default, as_spelled).alias("ruling")
    classified = pages.select("page_id", *url_parts, outcome)
    return classified.select("page_id", "host", "path", "ruling.*")


def filter_allowed_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    as_spelled: bool = False,
) -> DataFrame:
    """Return the input rows, unchanged, whose `url` is allowed according to `classify_urls`."""
    return pages.where(
        ruling(F.col("url"), rules, default, as_spelled)["verdict"] == ALLOW
    )


def _normalize_canonical_url(canonical: str) -> str:
    host, _, path = canonical[1:].partition(FIELD_SEPARATOR)
    return (
        f".{normalize_host(host)}{FIELD_SEPARATOR}{normalize_path(path)}"
        if host or path
        else canonical
    )


def _rule_precedence_key(rule: UrlRule) -> tuple:
    return -rule.priority, -len(rule.pattern), rule.verdict != BLOCK, rule.pattern


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group_index
    )


def _places(glob: str) -> Pattern:
    return [
        escaped or _expand_character_class(char_class) or _WILDCARDS.get(char, char)
        for escaped, char_class, char in _GLOB_TOKEN_PATTERN.findall(glob)
    ]


def _expand_character_class(char_class: str) -> str:
    """Return the characters in a character class, expanding ranges such as `a-f`."""

    def expand_range(bounds: re.Match) -> str:
        if bounds[1] > bounds[2]:
            raise ValueError(f"the range {bounds[0]!r} runs backwards")
        return "".join(map(chr, range(ord(bounds[1]), ord(bounds[2]) + 1)))

    return re.sub("(.)-(.)", expand_range, char_class).replace(FIELD_SEPARATOR, "")
