"""Exact Jaccard similarity self-join that uses prefix filtering to prune candidate pairs.

Prefix filtering (Xiao et al., 2008; Wang, Li and Feng, 2012) sorts elements by ascending global
frequency. If two sets share at least `t` elements, their prefixes of length `size - t + k` share at
least `k`. Short sets use three-element signatures, which keeps false positives rare even with a
small vocabulary. Long sets use single-element signatures to limit the number of signatures.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.functions.json_values import array_literal
from storytide.operators.skew import lookup_join, tiled_join
from storytide.session import materialize

SIGNATURE_WIDTH = 3

# A set is considered short if at most this many of its elements can be missing from a match.
SHORT_SET_SLACK = 6


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    exploded = sets.select("set_id", F.explode("elements").alias("element"))
    frequencies = exploded.groupBy("element").count()
    sorted_elements = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ]
    with_frequencies = lookup_join(exploded, frequencies, ["element"])
    return with_frequencies.groupBy("set_id").agg(
        sorted_elements.alias("elements"), F.count("*").alias("size")
    )


def _max_missing_elements(min_overlap: Fraction) -> Column:
    """Return how many of a set's elements a match can lack, given the `min_overlap` ratio."""
    missing_ratio = 1 - min_overlap
    return F.floor(
        F.col("size") * missing_ratio.numerator / missing_ratio.denominator
    ).cast("int")


def _build_signatures(
    short_sets: DataFrame, long_sets: DataFrame, min_overlap: Fraction, width: int
) -> DataFrame:
    max_missing = _max_missing_elements(min_overlap)
    index_combinations = list(combinations(range(SHORT_SET_SLACK + width), width))
    positions = F.explode(array_literal(index_combinations, "array<int>"))
    signature_elements = (
        F.get("elements", F.col("positions")[index]) for index in range(width)
    )
    short_signatures = (
        short_sets.withColumn("positions", positions)
        .filter(F.col("positions")[width - 1] < max_missing + width)
        .select("set_id", "size", F.xxhash64(*signature_elements).alias("signature"))
    )
    long_signatures = long_sets.withColumn(
        "element", F.explode(F.slice("elements", 1, max_missing + 1))
    ).select("set_id", "size", F.xxhash64("element").alias("signature"))
    return short_signatures.unionByName(long_signatures)


def _find_candidate_pairs(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return candidate pairs that may meet the threshold, with `set_a` no larger than `set_b`."""
    width = min(SIGNATURE_WIDTH, math.ceil(threshold * min_size))
    size = F.col("size")
    max_match_size = math.floor(SHORT_SET_SLACK / (1 - threshold))
    max_short_size = math.floor(max_match_size * threshold)
    long_sets = sets.filter(size > max_short_size)
    signatures_a = _build_signatures(
        sets.filter(size <= max_short_size),
        long_sets,
        2 * threshold / (1 + threshold),
        width,
    ).toDF("set_a", "size_a", "signature")
    signatures_b = _build_signatures(
        sets.filter(size <= max_match_size), long_sets, threshold, width
    ).toDF("set_b", "size_b", "signature")
    is_ordered = F.array("size_a", "set_a") < F.array("size_b", "set_b")
    size_filter = (
        F.col("size_a") * threshold.denominator >= F.col("size_b") * threshold.numerator
    )
    matches = tiled_join(signatures_a, signatures_b, ["signature"]).filter(
        is_ordered & size_filter
    )
    return matches.select("set_a", "set_b").distinct()


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return the unique pairs (`set_a`, `set_b`) with Jaccard `similarity` of at least `threshold`.

    `sets` needs a numeric `set_id` and an `elements` array of at least `min_size` distinct values.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie strictly between 0 and 1")
    sorted_sets = materialize(_sort_elements_by_frequency(sets))
    pairs = _find_candidate_pairs(sorted_sets, threshold, min_size)
    for side in "ab":
        elements = sorted_sets.select("set_id", "elements").toDF(
            f"set_{side}", f"elements_{side}"
        )
        pairs = lookup_join(pairs, elements, [f"set_{side}"])
    intersection_size = F.size(F.array_intersect("elements_a", "elements_b"))
    union_size = F.size("elements_a") + F.size("elements_b") - intersection_size
    similar_pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        "set_a", "set_b", (intersection_size / union_size).alias("similarity")
    )
