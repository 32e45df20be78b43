"""Strict JSON parsing using Spark's variant type, which preserves each value's JSON type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Allow duplicate JSON keys, keeping the last value. Spark reads this setting during plan analysis.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_END_SENTINEL = "end of the delivered text"


def parse_json_strict(text: Column) -> Column:
    """Parse text that consists of exactly one JSON value; return null otherwise.

    Spark ignores anything after the first value. To detect trailing content, the text is wrapped in
    an array and followed by a sentinel, which must be parsed as the second element.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return when(has_sentinel, try_variant_get(parsed, "$[0]", "variant"))

    # Using transform on a single-element array avoids re-parsing the JSON for each reference.
    return transform(array(wrapped), unwrap_if_valid)[0]


def parse_json_array(text: Column) -> Column:
    """Parse text that consists of exactly one JSON array into its elements; return null otherwise.

    Each element is a separate variant, so the variant size limit does not apply to the whole array.
    Trailing content is detected with a sentinel, as in `parse_json_strict`.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = from_json(
        concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]')),
        "array<array<variant>>",
        strict_options,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            get(get(parsed, 1), 0).try_cast("string") == _END_SENTINEL, get(parsed, 0)
        )

    return transform(array(wrapped), unwrap_if_valid)[0]


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map with case-sensitive keys; return null for any other value."""
    return value.try_cast("map<string,variant>")


def as_list(value: Column) -> Column:
    """Cast a JSON array to an array of variants; return null for any other value."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, array, object or null."""
    types_by_prefix = {
        "S": "string",
        "BO": "boolean",
        "A": "array",
        "O": "object",
        "V": "null",
    }
    schema_prefix = regexp_extract(
        schema_of_variant(value), f"^({'|'.join(types_by_prefix)})", 1
    )
    lookup = create_map(
        *(
            lit(part)
            for pair in {**types_by_prefix, "": "number"}.items()
            for part in pair
        )
    )
    return lookup[schema_prefix]


def as_string(value: Column) -> Column:
    """Extract the text of a JSON string; return null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer literal to int; return null on overflow or for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to `data_type`; return null for any other value."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )
