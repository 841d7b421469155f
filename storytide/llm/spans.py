"""Native Spark expressions for locating, listing and masking pattern matches.

Offsets are zero-based code point positions, and span ends are exclusive. All operations are
row-level and run in near-linear time in the text length, regardless of the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark resolves an offset by scanning from the start of a string, so split texts into blocks first.
_BLOCK_CHARACTERS = 512


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` with `value` evaluated once, which Spark does not guarantee inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative integer array by recursive doubling."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, scan_step)

    return bind(values.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`.

    The pattern must not produce empty matches. Each match has `start`, `end`, `value`, and the
    unmatched text `before` and `after` it.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_structs(ends: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                    value.alias("value"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                ),
            )

        return bind(prefix_scan(lengths, lambda x, y: x + y), build_structs)

    def split_and_locate(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return bind(gaps, lambda bound_gaps: locate_matches(values, bound_gaps))

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_locate)


def span(match: Column, kind: Column, method: str) -> Column:
    """Build a span struct from a match's offsets, its `kind` and the detection `method`."""
    bounds = (match[name].alias(name) for name in ("start", "end"))
    return F.struct(*bounds, kind.alias("kind"), F.lit(method).alias("method"))


@dataclass(frozen=True)
class Detector:
    """A regex detector that reports the matches of `pattern` that pass `check`."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] = F.isnotnull

    def spans(self, text: Column) -> Column:
        """Return the spans in order, with method `pattern`. Rejected matches are not rescanned."""
        valid_matches = F.filter(
            find_matches(text, self.pattern), lambda match: self.check(match["value"])
        )
        return F.transform(
            valid_matches, lambda match: span(match, F.lit(self.kind), "pattern")
        )

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a match that passes `check`."""
        values = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return F.exists(values, lambda value: self.check(value))


def mask_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span, or group of overlapping spans, with a single `replacement`."""

    def replace_spans(blocks: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            block_ids = F.sequence(
                *((pos / _BLOCK_CHARACTERS).cast("int") for pos in (start, end))
            )
            joined = F.array_join(
                F.transform(block_ids, lambda i: F.get(blocks, i)), ""
            )
            return F.substring(joined, start % _BLOCK_CHARACTERS + 1, end - start)

        def build_segment(finding: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            starts_group = finding["start"] >= prev_end
            return F.when(
                starts_group,
                F.concat(slice_text(prev_end, finding["start"]), F.lit(replacement)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_sorted(sorted_spans: Column) -> Column:
        text_blocks = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0
        )
        return bind(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda ends: bind(
                text_blocks, lambda blocks: replace_spans(blocks, sorted_spans, ends)
            ),
        )

    return F.when(F.size(spans) > 0, bind(F.sort_array(spans), mask_sorted)).otherwise(
        text
    )
