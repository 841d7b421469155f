"""Validation and decoding of captured HTTP responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.functions.json_values import (
    CORRUPT_RECORD_FIELD,
    parse_integer_array,
    is_present,
    is_valid_json,
    once,
    cast_variant,
    parse_variant_fields,
)
from storytide.operators.relational import first_per_key

LISTING_REQUEST_KEY = ("poll_id", "feed_id", "listing")
ITEM_REQUEST_KEY = ("poll_id", "item_id")

# Schema of an item response body. Only `id` is required.
ITEM_FIELDS = {
    "id": "bigint",
    "type": "string",
    "by": "string",
    "time": "bigint",
    "text": "string",
    "dead": "boolean",
    "deleted": "boolean",
    "parent": "bigint",
    "kids": "array<bigint>",
    "url": "string",
    "score": "int",
    "title": "string",
    "descendants": "int",
}


def is_success() -> Column:
    """Return whether a response has a 2xx status, or null if the request timed out."""
    return F.col("status").between(200, 299)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a failure `reason` column: `timeout`, `status`, `empty` or `json`, or null if valid."""
    body = F.col("body")
    reason = (
        F.when(F.col("status").isNull(), "timeout")
        .when(~is_success(), "status")
        .when(body.isNull() | (body == ""), "empty")
        .when(~is_valid_json(body), "json")
    )
    return responses.withColumn("reason", once(reason))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by `response_id`."""
    return first_per_key(responses, ["response_id"], ["response_id"])


def get_first_item_responses(item_responses: DataFrame) -> DataFrame:
    """Return the first response to each item request, ignoring retries."""
    return first_per_key(item_responses, ITEM_REQUEST_KEY, ["response_id"])


def decode_listings(listing_responses: DataFrame) -> DataFrame:
    """Validate listing responses, parse their story ids and lowercase the listing names.

    Valid rows get `story_ids`. Valid JSON that is not an integer array gets reason `decode`.
    """
    story_ids = F.when(F.col("reason").isNull(), parse_integer_array(F.col("body")))
    validated = validate_responses(listing_responses)
    return validated.withColumn("story_ids", once(story_ids)).withColumns(
        {
            "listing": F.lower("listing"),
            "reason": F.coalesce(
                "reason", F.when(F.col("story_ids").isNull(), "decode")
            ),
        }
    )


def get_first_listing_responses(listing_responses: DataFrame) -> DataFrame:
    """Return the first response to each listing request."""
    return first_per_key(listing_responses, LISTING_REQUEST_KEY, ["response_id"])


def explode_listings(listings: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode valid listings into story ids ranked from 0, up to `limit` per listing if given."""
    story_ids = F.col("story_ids") if limit is None else F.slice("story_ids", 1, limit)
    return listings.select(
        *LISTING_REQUEST_KEY,
        F.posexplode(story_ids).alias("rank", "story_id"),
        "polled_at",
    )


def decode_items(validated: DataFrame) -> DataFrame:
    """Parse validated responses into a typed `item` struct, recording any error in `fault`.

    `fault` holds the validation `reason`, `shape` for JSON that is not an item object, or the
    names of the fields with type mismatches.
    """

    def validate_schema(raw: Column, typed: Column) -> Column:
        type_errors = [
            F.when(
                typed[name].isNull() & (F.lit(name == "id") | is_present(raw[name])),
                name,
            )
            for name in ITEM_FIELDS
        ]
        schema_error = F.when(raw[CORRUPT_RECORD_FIELD].isNotNull(), "shape").otherwise(
            F.concat_ws(",", *type_errors)
        )
        return F.struct(typed.alias("_typed"), schema_error.alias("_misfit"))

    def cast_and_validate(raw: Column) -> Column:
        values = [
            cast_variant(raw[name], dtype).alias(name)
            for name, dtype in ITEM_FIELDS.items()
        ]
        return F.transform(
            F.array(F.struct(*values)), lambda typed: validate_schema(raw, typed)
        )[0]

    # The `transform` lambdas and `inline` generator ensure each body is parsed and cast only once.
    fields = parse_variant_fields(
        F.when(F.col("reason").isNull(), F.col("body")), ITEM_FIELDS
    )
    return (
        validated.select("*", F.inline(F.transform(F.array(fields), cast_and_validate)))
        .withColumn("fault", F.coalesce("reason", F.nullif("_misfit", F.lit(""))))
        .withColumn("item", F.when(F.col("fault").isNull(), F.col("_typed")))
        .drop("_typed", "_misfit")
    )
