"""Strict, typed access to JSON parsed into a variant by ``try_parse_json``.

``from_json`` accepts single quotes and coerces numbers to strings. Variants do neither, and they
distinguish a missing key from a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_variant_get


def is_json_object(variant_col: str) -> Column:
    """Check whether the variant is a JSON object. Malformed JSON yields false."""
    return expr(f"startswith(schema_of_variant({variant_col}), 'OBJECT') IS TRUE")


def get_field(variant_col: str, key: str) -> Column:
    """Return the variant at a top-level ``key``. The result is null only if the key is missing."""
    return try_variant_get(variant_col, f"$.{key}", "variant")


def get_string_field(variant_col: str, key: str) -> Column:
    """Return the JSON string at a top-level ``key``, or null for any other type."""
    # Any value can be cast to string, but only a string can be cast to binary.
    return try_variant_get(variant_col, f"$.{key}", "binary").cast("string")


def is_field_true(variant_col: str, key: str) -> Column:
    """Check whether a top-level ``key`` holds the boolean ``true``, rather than "true" or 1."""
    matches_true = try_variant_get(variant_col, f"$.{key}", "string").eqNullSafe("true")
    return matches_true & get_string_field(variant_col, key).isNull()
