"""Detect personal data (PII) with regular expressions and bootstrapped context patterns.

Well-formed email addresses, IP addresses, card numbers and phone numbers serve as seeds. The words
around each candidate identifier form its lexical patterns, giving a bipartite graph of patterns and
identifiers. Scores are propagated iteratively (following Agichtein and Gravano, 2000): a pattern's
confidence measures how well its identifiers agree on a kind, and reliable patterns label their
non-seed identifiers, such as phone numbers without a country code. These then support new patterns.

Only DataFrame functions are used. Texts are read once and never shuffled, and the graph stores
identifiers only as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.llm.spans import Detector, bind, find_matches, span
from storytide.operators.skew import broadcast_or_salted_join
from storytide.session import (
    create_local_dataframe,
    materialize,
    materialize_with_metric,
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(value), passes_luhn_check)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows in Java's regex engine on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email", r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
KINDS = tuple(detector.kind for detector in DETECTORS)

_EMAIL_PATTERN = (
    r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
)
_CODE_PATTERN = r"(?=[A-Za-z:-]{0,24}+[0-9])(?=[0-9:-]{0,24}+[A-Za-z])(?:[:-]{0,2}+[A-Za-z0-9]){6,}+"
_NUMBER_PATTERN = r"[+(]?+[0-9](?:[\x20()./-]{0,3}+[0-9]){5,}+"
IDENTIFIER_PATTERN = (
    rf"(?<![\w.%+-])(?![:-])(?:{_EMAIL_PATTERN}|{_CODE_PATTERN}|{_NUMBER_PATTERN})"
)

# Size of the context window on each side of an identifier, used to extract patterns.
CONTEXT_CHARACTERS = 48

# Pseudocount of negative matches per pattern, so patterns with few matches get low confidence.
PRIOR_MISSES = 2


@dataclass(frozen=True)
class PersonalDataResult:
    """Detected personal data and the learned context patterns.

    `documents` has `doc_id` and `spans` (start, end, kind, method). Spans with method `pattern` come
    first, ordered by kind and start, then those with method `context`, ordered by start. `patterns`
    has each reliable `pattern` with its `kind`, `confidence` and count of distinct `identifiers`.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.6, max_iterations: int = 4
) -> PersonalDataResult:
    """Detect personal data in the full `text` of every row.

    An identifier matched by a pattern with at least `min_confidence` is flagged wherever it occurs.
    Bootstrapping stops when no new identifiers are found, or after `max_iterations`, which limits
    semantic drift from the seeds. Ties between kinds resolve to the alphabetically last one.

    Null and empty texts have no spans, and empty input returns no rows. Duplicate rows are
    preserved but do not inflate pattern confidence, because scoring counts distinct identifiers.
    """
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = materialize(
        docs.select(
            "doc_id",
            F.struct(
                F.xxhash64("doc_id").alias("id"), F.xxhash64(text).alias("text")
            ).alias("row"),
            F.concat(*(detector.spans(text) for detector in DETECTORS)).alias("known"),
            F.transform(find_matches(text, IDENTIFIER_PATTERN), _build_mention).alias(
                "mentions"
            ),
        )
    )
    mentions = scanned.select("row", F.inline("mentions"))
    edges = mentions.select(
        "identifier", "seed_kind", F.explode("patterns").alias("pattern")
    )
    graph = materialize(edges.distinct())
    patterns, inferred, count = _bootstrap_patterns(
        graph, min_confidence, max_iterations
    )

    candidates = mentions.filter(F.col("seed_kind").isNull()).select(
        "row", "identifier", "start", "end"
    )
    context_span = span(F.struct("start", "end"), F.col("kind"), "context")
    matches_by_row = broadcast_or_salted_join(
        candidates, inferred, count, ["identifier"]
    ).groupBy("row")
    context_spans = matches_by_row.agg(
        F.sort_array(F.collect_set(context_span)).alias("added")
    )
    context_spans, count = materialize_with_metric(context_spans, F.count("*"))
    joined = broadcast_or_salted_join(
        scanned.drop("mentions"), context_spans, count, ["row"], "left"
    )
    spans = F.coalesce(F.concat("known", "added"), "known")
    return PersonalDataResult(joined.select("doc_id", spans.alias("spans")), patterns)


def _build_mention(match: Column) -> Column:
    """Build a struct of an identifier's offsets, hash, seed kind (if any) and context patterns."""
    value = match["value"]
    context_size = F.lit(CONTEXT_CHARACTERS)

    def extract_words(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\S+"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        placeholder = F.lit("_")
        prev_word = F.get(left, 0)
        next_word = F.get(right, 0)
        templates = (
            (prev_word, placeholder),
            (F.get(left, 1), prev_word, placeholder),
            (prev_word, placeholder, next_word),
            (placeholder, next_word, F.get(right, 1)),
        )
        candidates = F.array(*(F.array(*template) for template in templates))
        complete = F.filter(candidates, lambda parts: F.forall(parts, F.isnotnull))
        pattern_strings = F.transform(complete, lambda parts: F.array_join(parts, " "))
        return F.filter(pattern_strings, lambda pattern: pattern.rlike(r"\p{L}"))

    before = F.reverse(extract_words(F.right(match["before"], context_size)))
    after = extract_words(F.left(match["after"], context_size))
    patterns = bind(
        before, lambda left: bind(after, lambda right: build_patterns(left, right))
    )
    kinds = (F.when(detector.occurs_in(value), detector.kind) for detector in DETECTORS)
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.xxhash64(F.lower(value)).alias("identifier"),
        F.coalesce(*kinds).alias("seed_kind"),
        patterns.alias("patterns"),
    )


def _bootstrap_patterns(
    edges: DataFrame, min_confidence: float, max_iterations: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return reliable patterns, the non-seed identifiers they label, and the identifier count."""
    inferred = create_local_dataframe(
        edges.sparkSession, [], "identifier bigint, confidence double, kind string"
    )
    candidates = edges.filter(F.col("seed_kind").isNull())
    inferred_count = 0
    for _ in range(max_iterations):
        scored = _score_patterns(
            broadcast_or_salted_join(
                edges, inferred, inferred_count, ["identifier"], "left"
            )
        )
        reliable = scored.filter(F.col("confidence") >= min_confidence)
        patterns, pattern_count = materialize_with_metric(reliable, F.count("*"))
        matches = broadcast_or_salted_join(
            candidates, patterns, pattern_count, ["pattern"]
        ).groupBy("identifier")
        # An identifier's patterns share words and are not independent, so use the most confident.
        best_matches = matches.agg(F.max(F.struct("confidence", "kind")).alias("best"))
        previous_count = inferred_count
        inferred, inferred_count = materialize_with_metric(
            best_matches.select("identifier", "best.*"), F.count("*")
        )
        if inferred_count == previous_count:
            break
    return patterns, inferred, inferred_count


def _score_patterns(edges: DataFrame) -> DataFrame:
    """Return each pattern's top kind and the smoothed share of its identifiers with that kind."""
    kind = F.coalesce("seed_kind", "kind")
    # Decimal sums are order-independent, so thresholding gives the same result on every run.
    vote = F.coalesce("confidence", F.lit(1.0)).cast("decimal(7, 6)")

    def score_kind(name: str) -> Column:
        votes = F.sum(F.when(kind == name, vote).otherwise(0)).cast("double")
        confidence = votes / (F.count("*") + PRIOR_MISSES)
        return F.struct(confidence.alias("confidence"), F.lit(name).alias("kind"))

    best = F.greatest(*map(score_kind, KINDS)).alias("best")
    scored = edges.groupBy("pattern").agg(best, F.count("*").alias("identifiers"))
    return scored.select("pattern", "best.kind", "best.confidence", "identifiers")
