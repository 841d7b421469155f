"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_FIELD = "_unreadable"

# Follow the JSON grammar exactly: disable lenient parsing and lift the parser's size limits.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}

# The parser's byte limit on field names is not configurable. The pattern truncates long field
# names and leaves all other strings unchanged.
_MAX_NAME_BYTES = 50_000
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_LONG_NAME_PATTERN = rf"""("{_JSON_CHAR_PATTERN}{{100}}+){_JSON_CHAR_PATTERN}*+("\s*+:)|("(?:[^"\\]|\\.)*+"?)"""

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row; pass the result to `withColumn`.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse a body once per field. Generator output is not inlined.
    """
    return F.explode(F.array(expression))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal. Unlike `lit`, this takes one JVM call regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _truncate_long_field_names(text: Column) -> Column:
    truncated = F.regexp_replace(text, _LONG_NAME_PATTERN, "$1$2$3")
    return F.when(F.octet_length(text) > _MAX_NAME_BYTES, truncated).otherwise(text)


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type. Never returns null.

    Spark's parsers ignore trailing content, so the text is parsed as the first element of an array
    and must be followed only by its own hash, as a sentinel. This copies the value, which fails on
    very deep nesting. Rejected text is therefore retried as a field that the parser skips: only a
    single value is valid both inside brackets and directly after a field name.
    """
    value = _truncate_long_field_names(text)
    sentinel = F.xxhash64(text).cast("string")

    def parse_wrapped(prefix: str, separator: str, suffix: str, ddl: str) -> Column:
        wrapped = F.concat(
            F.lit(prefix), value, F.lit(separator), sentinel, F.lit(suffix)
        )
        return F.from_json(wrapped, ddl, _STRICT_JSON_OPTIONS)

    def is_valid_skipped_field(opening: str, closing: str) -> Column:
        ddl = f"marker string, {CORRUPT_RECORD_FIELD} string"
        fields = parse_wrapped('{"value":' + opening, closing + ',"marker":', "}", ddl)
        return fields.eqNullSafe(F.struct(sentinel, F.lit(None).cast("string")))

    is_valid_element = F.slice(
        parse_wrapped("[", ",", "]", "array<string>"), 2, 2
    ).eqNullSafe(F.array(sentinel))
    return F.when(is_valid_element, True).otherwise(
        is_valid_skipped_field("[", "]") & is_valid_skipped_field("", "")
    )


def parse_text_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse top-level fields into a struct of strings, using the last value of a duplicate key."""
    return F.from_json(
        _truncate_long_field_names(text),
        ", ".join(f"`{name}` string" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )


def parse_variant_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse top-level fields into a struct of variants, preserving their JSON types.

    The extra `CORRUPT_RECORD_FIELD` is set if the text is not an object or a field can't be parsed.
    """
    ddl = ", ".join(
        [
            *(f"`{name}` variant" for name in field_names),
            f"{CORRUPT_RECORD_FIELD} string",
        ]
    )
    return F.from_json(_truncate_long_field_names(text), ddl, _STRICT_JSON_OPTIONS)


def without_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Drop the named top-level fields from valid JSON, including duplicate and escaped keys.

    The text is split on commas outside strings rather than parsed, so all other values are
    preserved verbatim. JSON that is not an object, or has no matching field, is returned unchanged.
    """
    members = F.regexp_extract(text, r"(?s)\A\s*+\{(.*)\}\s*+\z", 1)
    fragments = F.regexp_extract_all(
        members, F.lit(f'(?:{_JSON_STRING_PATTERN}|[^",]++)++'), 0
    )

    def build_state(depth: Column, dropping: Column, kept_fragments: Column) -> Column:
        return F.struct(
            depth.alias("depth"),
            dropping.alias("dropping"),
            kept_fragments.alias("kept"),
        )

    def update_state(state: Column, fragment: Column) -> Column:
        without_strings = F.regexp_replace(fragment, _JSON_STRING_PATTERN, "")
        depth_delta = F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
            without_strings, F.lit(r"[\]}]")
        )
        name = F.get_json_object(
            F.regexp_extract(fragment, _JSON_STRING_PATTERN, 0), "$"
        )
        dropping = F.when(state["depth"] == 0, name.isin(*field_names)).otherwise(
            state["dropping"]
        )
        kept_fragments = F.when(dropping, state["kept"]).otherwise(
            F.array_append(state["kept"], fragment)
        )
        return build_state(state["depth"] + depth_delta, dropping, kept_fragments)

    def rebuild_json(state: Column) -> Column:
        filtered_json = F.concat(
            F.lit("{"), F.array_join(state["kept"], ","), F.lit("}")
        )
        return F.when(
            F.size(state["kept"]) < F.size(fragments), filtered_json
        ).otherwise(text)

    initial_state = build_state(F.lit(0), F.lit(False), F.array().cast("array<string>"))
    return F.aggregate(fragments, initial_state, update_state, rebuild_json)


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed decimal integer. Returns null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def parse_integer_array(text: Column) -> Column:
    """Parse valid JSON as an array of 64-bit integers. Returns null for any other content."""
    values = F.from_json(text, "array<bigint>", _STRICT_JSON_OPTIONS)
    return F.get(F.filter(F.array(values), lambda ids: F.forall(ids, F.isnotnull)), 0)


def is_present(value: Column) -> Column:
    """Check whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`, or null on a JSON type mismatch. Integers may be quoted."""
    if data_type == "array<bigint>":
        elements = F.array(integer_elements(value))
        return F.get(F.filter(elements, lambda ids: F.forall(ids, F.isnotnull)), 0)
    json_type = F.schema_of_variant(value)
    if data_type in ("int", "bigint"):
        digits = F.when(json_type.isin("BIGINT", "STRING"), value.try_cast("string"))
        return to_integer(digits, data_type)
    return F.when(json_type == data_type.upper(), value.try_cast(data_type))


def integer_elements(value: Column) -> Column:
    """Cast each element of a variant array to bigint, replacing non-integers with null."""
    return F.transform(
        value.try_cast("array<variant>"), lambda item: cast_variant(item, "bigint")
    )
