"""Tokenisation and text normalisation for keyword extraction."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_KEYWORD_LENGTH = 3

# Word separators in addition to the space: the remaining ASCII whitespace characters.
SEPARATORS = "\t\n\v\f\r"

# Java matches an enumerated character class several times faster than one made of ranges.
_DISALLOWED_CHARS_PATTERN = f"[^{string.ascii_lowercase}{string.digits} ]"

# Default stopwords: common English words and post title prefixes.
DEFAULT_STOPWORDS = tuple("""
    a about again all an and any are as ask at be been being but by can could did do does down
    for from had has have he her his hn how i if in into is it its new no not now of on or our
    out over she should show so that the them then these they this those to under up was we were
    what when where who why will with would you your
    """.split())


def _build_char_class(characters: str) -> str:
    return "[" + "".join(f"\\x{{{ord(character):x}}}" for character in characters) + "]"


def _clean_and_split(text: Column | str, separator_pattern: str) -> Column:
    normalised = F.regexp_replace(F.lower(text), separator_pattern, " ")
    return F.split(F.regexp_replace(normalised, _DISALLOWED_CHARS_PATTERN, ""), " ")


def split_words(text: Column | str, separators: str = SEPARATORS) -> Column:
    """Split text on spaces and `separators` into lowercase tokens containing only `a-z0-9`.

    Punctuation is removed rather than split on and HTML is not decoded, so `Node.js` gives
    `nodejs`. Short and empty tokens are still included; see `is_keyword`.
    """
    return _clean_and_split(text, _build_char_class(separators or " "))


def split_adjacent_words(text: Column | str, separators: str = SEPARATORS) -> Column:
    """Tokenise like `split_words`, but collapse consecutive separators so words stay adjacent."""
    return _clean_and_split(text, _build_char_class(f" {separators}") + "+")


def to_bigrams(tokens: Column) -> Column:
    """Pair each `word` in an array with the `previous` one, padding both ends with null."""
    shifted = F.array_prepend(tokens, F.lit(None).cast("string"))
    return F.arrays_zip(shifted.alias("previous"), tokens.alias("word"))


def run_bounds(sorted_values: Column) -> Column:
    """Return the indices where a sorted array's value changes, from 0 to its length inclusive."""
    indices = F.sequence(F.lit(0), F.size(sorted_values))
    return F.filter(
        indices,
        lambda i: ~F.get(sorted_values, i).eqNullSafe(F.get(sorted_values, i - 1)),
    )


def is_keyword(word: Column, min_length: int = MIN_KEYWORD_LENGTH) -> Column:
    """Check whether a cleaned word meets the minimum keyword length."""
    return F.octet_length(word) >= min_length


def normalise_title(title: Column | str) -> Column:
    """Lowercase `A-Z` in a title, then collapse and trim its ASCII whitespace."""
    lowercased = F.translate(title, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"\s+", " "))
