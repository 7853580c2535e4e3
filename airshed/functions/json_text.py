"""Strict JSON handling.

By default Spark's parser accepts single quotes and `NaN`, and stops reading after the first value, so a
document with trailing content would be accepted. These expressions accept standard JSON only.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

CORRUPT_RECORD_FIELD = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}

# Maps the prefix of a `schema_of_variant` result to the type name returned by `json_type`.
_TYPES_BY_PREFIX = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "STR": "string",
    "OBJ": "struct",
    "ARR": "array",
}


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON string with `schema`. Missing and mistyped fields are null; undeclared fields are ignored.

    If the schema includes the string field `CORRUPT_RECORD_FIELD`, it is non-null on any type mismatch.
    """
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: str) -> Column:
    """Return whether the text is exactly one complete JSON object. The result is never null."""
    return _parse_single_value(
        text, '{"end":"%s"}', "struct<end string>", lambda sentinel: sentinel["end"]
    ).isNotNull()


def deduplicate_json_keys(text: Column) -> Column:
    """Deduplicate keys at any depth of valid JSON, keeping the last value. Spark variants reject duplicate keys.

    This runs a Python UDF, so pass null for rows that do not need deduplication.
    """

    def parse_finite_float(literal: str) -> float | str:
        return float(literal) if math.isfinite(float(literal)) else literal

    @arrow_udf("string")
    def rewrite(texts: pa.Array) -> pa.Array:
        rewritten = (
            text and json.dumps(json.loads(text, parse_float=parse_finite_float))
            for text in texts.to_pylist()
        )
        return pa.array(rewritten, pa.string())

    return rewrite(text)


def _parse_single_value(
    text: str,
    sentinel_template: str,
    schema: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse the text if it contains exactly one JSON value; otherwise return null.

    The text is wrapped in an array and followed by a sentinel element, which the parser reaches only after consuming
    the whole text. The sentinel contains the text's hash, so the input cannot forge it.
    """
    sentinel = xxhash64(expr(text)).cast("string")
    prefix, suffix = sentinel_template.split("%s")
    wrapped = concat(
        lit("["), expr(text), lit(f",{prefix}"), sentinel, lit(f"{suffix}]")
    )
    parsed = parse_json(wrapped, f"array<{schema}>")
    # Bind the parsed array to a lambda variable so it is referenced twice but parsed only once.
    validated = transform(
        array(parsed),
        lambda pair: when(get_sentinel(get(pair, 1)) == sentinel, get(pair, 0)),
    )
    return get(validated, 0)


def json_array_elements(text: str) -> Column:
    """Return each element of a JSON array as JSON text, or null unless the input is exactly one complete array."""
    elements = _parse_single_value(
        text, '["%s"]', "array<string>", lambda sentinel: get(sentinel, 0)
    )

    # Parsing elements as text strips the quotes from strings, which could then be mistaken for objects.
    def requote(element: Column, variant: Column) -> Column:
        return when(schema_of_variant(variant) == "STRING", to_json(variant)).otherwise(
            element
        )

    has_only_objects = parse_json(text, "array<struct<>>").isNotNull()
    variants = coalesce(parse_json(text, "array<variant>"), array())
    return when(has_only_objects, elements).otherwise(
        zip_with(elements, variants, requote)
    )


def json_type(variant: Column | str) -> Column:
    """Return a variant's type: `bigint`, `double`, `boolean`, `string`, `struct` or `array`; null for a JSON null."""
    type_map = expr(
        "map("
        + ", ".join(
            f"'{prefix}', '{type_name}'"
            for prefix, type_name in _TYPES_BY_PREFIX.items()
        )
        + ")"
    )
    return try_element_at(type_map, substring(schema_of_variant(variant), 1, 3))


def json_numbers(variants: str) -> Column:
    """Cast an array of variants to doubles, with null for every element that is not a JSON number."""
    return expr(
        f"transform({variants}, value -> CASE WHEN schema_of_variant(value) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' "
        "THEN try_cast(value AS DOUBLE) END)"
    )
