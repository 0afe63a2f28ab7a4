"""Strict JSON parsing and typed access to the fields of a variant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

# Path to the parsed object within the variant column added by ``with_json_object``.
JSON_OBJECT_PATH = "$[0]"


def with_json_object(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """Add the variant column ``into``, which is null unless ``text_col`` holds exactly one JSON object.

    Spark's parsers stop after the first value, so they accept concatenated objects. To detect this,
    the text is parsed as the array ``[text, hash of text]``: the hash is the second element only if
    the object has no trailing content.

    The parse is wrapped in a single-element ``explode``. Otherwise predicate pushdown would inline
    it into every filter and parse the text again for each one.
    """
    parse_sql = (
        f"try_parse_json(concat('[', {text_col}, ',', xxhash64({text_col}), ']'))"
    )
    is_object = col(text_col).rlike(r"^\s*\{")
    is_fully_parsed = expr(
        f"{json_field(into, '$[1]', 'bigint')} = xxhash64({text_col})"
    )
    parsed_df = df.withColumn(into, expr(f"explode_outer(array({parse_sql}))"))
    return parsed_df.withColumn(into, when(is_object & is_fully_parsed, col(into)))


def json_field(variant: str, path: str, data_type: str = "variant") -> str:
    """Return SQL that extracts ``path`` as ``data_type``, or null if it is missing or cannot be cast."""
    return f"try_variant_get({variant}, '{path}', '{data_type}')"


def json_kind(variant: str) -> str:
    """Return SQL for a variant's type name: VOID, BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY or OBJECT."""
    return f"substring_index(substring_index(schema_of_variant({variant}), '<', 1), '(', 1)"


def json_string(variant: str, path: str = "$") -> str:
    """Return SQL that extracts the JSON string at ``path``, or null for any other type."""
    is_string = f"schema_of_variant({json_field(variant, path)}) = 'STRING'"
    return f"CASE WHEN {is_string} THEN {json_field(variant, path, 'string')} END"


def json_number(variant: str, path: str = "$") -> str:
    """Return SQL that extracts the JSON number at ``path`` as a double, or null for any other type."""
    is_number = (
        f"{json_kind(json_field(variant, path))} IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    )
    return f"CASE WHEN {is_number} THEN {json_field(variant, path, 'double')} END"


def json_key_count(variant: str, path: str = "$") -> str:
    """Return SQL for the number of keys in the object at ``path``, or 0 for any other value."""
    return f"greatest(size({json_field(variant, path, 'map<string, variant>')}), 0)"
