"""Find, sort and replace text spans using built-in Spark functions.

A span is a struct with a `start` and an exclusive `end`, both zero-based code point offsets. All
operations run in near-linear time in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.functions.arrays import let, prefix_scan

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str, prefilter: str | None = None) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex.

    `pattern` must not match the empty string. Each match is a span with its `value` and the text
    `before` and `after` it, up to the adjacent matches. `prefilter` is a cheaper regex that every
    match contains; texts that do not match it are skipped.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        split_text = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(split_text, lambda gaps: build_spans(values, gaps))

    search_text = (
        text if prefilter is None else F.when(text.rlike(prefilter), text).otherwise("")
    )
    return let(F.regexp_extract_all(search_text, F.lit(pattern), 0), locate_matches)


def merge_spans(span_lists: Sequence[Column]) -> Column:
    """Concatenate span arrays and sort by `start`. Ties keep their input order."""
    return F.array_sort(F.concat(*span_lists), lambda a, b: a["start"] - b["start"])


def drop_covered_spans(spans: Column, must_stay: Callable[[Column], Column]) -> Column:
    """Drop spans contained in an earlier span, unless `must_stay` is true. Expects sorted spans."""

    def filter_spans(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: must_stay(span) | (span["end"] > max_ends[i])
        )

    return let(
        spans,
        lambda ordered: let(
            _running_max_ends(ordered), lambda ends: filter_spans(ordered, ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted `spans` in `text`.

    Overlapping spans are replaced as one, using the first span's replacement. Null text stays null.
    """

    def rewrite(utf32_text: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = _utf32_substring(utf32_text, max_ends[i], span["start"])
            return F.when(
                span["start"] >= max_ends[i], F.concat(prefix, replacement(span))
            )

        suffix = _utf32_substring(
            utf32_text, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    rewritten = let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            _running_max_ends(spans), lambda max_ends: rewrite(utf32_text, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder for its `kind`, such as `[EMAIL]`."""
    return replace_spans(
        text, spans, lambda span: F.format_string("[%s]", F.upper(span["kind"]))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum `end` before each span, followed by the maximum over all spans."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _utf32_substring(utf32_text: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 text, whose fixed width allows constant-time indexing."""
    byte_slice = F.substring(utf32_text, start * 4 + 1, (end - start) * 4)
    return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32")
