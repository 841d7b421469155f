"""Secret detection in text using regex patterns and entropy.

In addition to three known patterns, every long run of token characters is a candidate. For each
character class, a window slides over the candidate's runs of that class, and its Shannon entropy is
updated incrementally from the counts of the incoming and outgoing characters. A candidate is a
secret if any window reaches the entropy threshold for its class and no allow list entry matches.
A run shorter than the window is scored as a single window with a lower, length-adjusted threshold.

The scan uses only row-level Spark expressions, so it needs no Python workers and no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.functions.json_values import array_literal
from storytide.llm.spans import Detector, bind, mask_spans, find_matches, span
from storytide.llm.tasks import get_passthrough_columns, quote_columns

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""

DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}+"),
    Detector("hex", "[0-9a-f]{16,}+"),
)

MIN_KEY_LENGTH = 16


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its `window` size and entropy threshold in `bits` per character."""

    name: str
    alphabet: str
    window: int
    bits: float

    def __post_init__(self) -> None:
        if not 1 < self.window < 256:
            raise ValueError("a window has 2 to 255 characters")

    @property
    def shortest(self) -> int:
        """The minimum run length to score."""
        return min(MIN_KEY_LENGTH, self.window)

    def bits_for(self, length: int) -> float:
        """Return the entropy threshold for a run no longer than the window.

        Random runs reach it about as often as full windows reach `bits`. Shorter runs have lower
        mean entropy, and their standard deviation scales roughly with 1 / sqrt(length).
        """
        if length == self.window:
            return self.bits
        margin = self._mean_entropy(self.window) - self.bits
        return self._mean_entropy(length) - margin * math.sqrt(self.window / length)

    def _mean_entropy(self, length: int) -> float:
        """Return the expected entropy of a random run, where each character's count is binomial."""
        size = len(self.alphabet)

        def binomial_pmf(count: int) -> float:
            return (
                math.comb(length, count) * (size - 1) ** (length - count) / size**length
            )

        counts = range(1, length + 1)
        return size * sum(
            binomial_pmf(n) * n / length * math.log2(length / n) for n in counts
        )


# Smallest alphabet first. About 99% of random window-length strings reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("base16", string.hexdigits, 32, 3.25),
    CharacterClass("base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 20, 3.65),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress high-entropy false positives. They never affect `DETECTORS` matches.

    `values` are searched for in the candidate, and `prefixes` must match immediately before it.
    """

    values: tuple[str, ...] = (
        r"^(?:[A-Z]?[a-z]{2,}+|[_/+-][0-9]{0,4}+)++[0-9]{0,4}=*$",  # words, identifiers and paths
        r"^[A-Z_/+-]++=*$",  # uppercase words
        r"^[0-9_/+-]++=*$",  # numbers and dates
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
        r"^sha(?:1|256|384|512)-",  # subresource integrity
        r"(?i)example|placeholder|redacted|abcdefgh|01234567",  # placeholders and alphabets
    )
    prefixes: tuple[str, ...] = (
        r"(?i)\b(?:commit|checksum|digest|etag|md5|sha-?(?:1|256|512))\W{1,3}",
        r";base64,",
    )

    def explains(self, match: Column) -> Column:
        """Return whether any allow list entry applies to the match."""
        prefix = F.right(match["before"], F.lit(40))
        conditions = [match["value"].rlike(pattern) for pattern in self.values]
        conditions += [prefix.rlike(rf"(?:{pattern})\z") for pattern in self.prefixes]
        return F.coalesce(
            *(F.when(condition, True) for condition in conditions), F.lit(False)
        )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return a run's maximum sliding-window entropy, in bits per character.

    A run shorter than the window is treated as a single window. A window's entropy is
    log2(w) - S / w, where S is the sum of c * log2(c) over its character counts c. Each step
    updates two counts, and therefore two terms of S. Counts are encoded as characters of a string,
    which unlike an array supports replacing a single position. The initial window is all spaces.
    """
    window = char_class.window
    symbols = f" {char_class.alphabet}"
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    term_diffs = array_literal(
        [after - before for before, after in pairwise(terms)], "double"
    )

    def update_count(state: Column, char_id: Column, delta: int) -> Column:
        count = F.ascii(F.substring(state["counts"], char_id, 1))
        counts = F.overlay(state["counts"], F.char(count + delta), char_id)
        total = state["total"] + delta * term_diffs[count + min(delta, 0)]
        return F.struct(counts.alias("counts"), total.alias("total"))

    def scan_windows(char_ids: Column) -> Column:
        width = F.least(F.size(char_ids), F.lit(window))

        def slide(state: Column, i: Column) -> Column:
            def update_min(new_state: Column) -> Column:
                min_total = F.least(
                    state["least"], F.when(i >= width - 1, new_state["total"])
                )
                return new_state.withField("least", min_total)

            after_removal = update_count(
                state, F.coalesce(F.get(char_ids, i - window), F.lit(1)), -1
            )
            return bind(
                bind(after_removal, lambda acc: update_count(acc, char_ids[i], 1)),
                update_min,
            )

        initial_state = F.struct(
            F.rpad(F.char(width), len(symbols), chr(0)).alias("counts"),
            array_literal(terms, "double")[width].alias("total"),
            F.lit(math.inf).alias("least"),
        )
        min_total = F.aggregate(
            F.sequence(F.lit(0), F.size(char_ids) - 1), initial_state, slide
        )["least"]
        return F.log2(width) - min_total / width

    char_ids = F.transform(F.split(run, ""), lambda char: F.instr(F.lit(symbols), char))
    return bind(char_ids, scan_windows)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}+"


def entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allowed: AllowList
) -> Column:
    """Return high-entropy spans, each with its first qualifying character class as its kind."""

    def has_high_entropy(value: Column, char_class: CharacterClass) -> Column:
        min_length = char_class.shortest
        window = char_class.window
        thresholds = [
            char_class.bits_for(length) for length in range(min_length, window + 1)
        ]

        def get_threshold(run: Column) -> Column:
            return array_literal(thresholds, "double")[
                F.least(F.length(run), F.lit(window)) - min_length
            ]

        runs = F.regexp_extract_all(
            value, F.lit(_build_run_pattern(char_class.alphabet, min_length)), 0
        )
        return F.exists(
            runs, lambda run: max_window_entropy(run, char_class) >= get_threshold(run)
        )

    def classify_match(match: Column) -> Column:
        kinds = (
            F.when(has_high_entropy(match["value"], char_class), char_class.name)
            for char_class in classes
        )
        return span(match, F.coalesce(*kinds), "entropy")

    alphabet = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    run_pattern = _build_run_pattern(
        alphabet, min(char_class.shortest for char_class in classes)
    )
    candidates = find_matches(
        text, f"(?<![{re.escape(alphabet)}]){run_pattern}={{0,2}}"
    )
    filtered = F.filter(candidates, lambda match: ~allowed.explains(match))
    return F.filter(
        F.transform(filtered, classify_match),
        lambda finding: finding["kind"].isNotNull(),
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> Column:
    """Return all secret spans in a text, sorted by start offset and then by `DETECTORS` order.

    An entropy span is dropped if a pattern match has the same offsets. Other spans may overlap.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def sort_by_start(findings: Column) -> Column:
        keys = F.transform(
            findings, lambda finding, i: F.struct(finding["start"], i.alias("at"))
        )
        return F.transform(F.sort_array(keys), lambda key: findings[key["at"]])

    def deduplicate(findings: Column) -> Column:
        def get_bounds(finding: Column) -> Column:
            return F.array(finding["start"], finding["end"])

        def should_keep(finding: Column, i: Column) -> Column:
            previous = (
                get_bounds(F.get(findings, i - 1 - lag))
                for lag in range(len(DETECTORS))
            )
            return (finding["method"] == "pattern") | ~F.array_contains(
                F.array(*previous), get_bounds(finding)
            )

        return F.filter(findings, should_keep)

    pattern_spans = (detector.spans(text) for detector in DETECTORS)
    all_spans = F.concat(*pattern_spans, entropy_spans(text, classes, allowed))
    return bind(bind(all_spans, sort_by_start), deduplicate)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and the `spans` (start, end, kind, method) of its secrets.

    Null and empty texts have no spans. Long texts are scanned in full, duplicate rows are
    preserved, and empty input returns an empty result.
    """
    spans = secret_spans(F.col("text"), classes, allowed)
    return docs.select(
        *quote_columns(get_passthrough_columns(keep, ["spans"])), spans.alias("spans")
    )


def mask_secrets(
    docs: DataFrame,
    replacement: str = "<SECRET>",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Replace each secret in `text` with `replacement`, preserving all rows, columns and nulls."""
    text = F.col("text")
    return docs.withColumn(
        "text", mask_spans(text, secret_spans(text, classes, allowed), replacement)
    )
