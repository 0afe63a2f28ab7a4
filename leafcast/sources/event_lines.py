"""Parsing and validation of raw event lines.

A valid line is exactly one JSON object of this form::

    {"type": "add_event", "data": {"customer_id": ..., "type": ..., "timestamp": ..., "properties": ...}}

The ID is a non-empty string or a non-zero integer; 7 and "7" identify the same customer. The type
is a string and the timestamp is a number of epoch seconds. Invalid lines never cause a job to fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from leafcast.functions.json_values import (
    JSON_OBJECT_PATH,
    json_field,
    json_kind,
    json_number,
    json_string,
    with_json_object,
)
from leafcast.functions.text import percent_decode

VALID = "valid"

_DATA_PATH = f"{JSON_OBJECT_PATH}.data"
_CUSTOMER_ID_PATH = f"{_DATA_PATH}.customer_id"

# VARIANT types do not distinguish 7.0 from an integer wider than 64 bits, so parse those rare IDs from the raw JSON.
_CUSTOMER_ID_SQL = f"""CASE schema_of_variant({json_field("_envelope", _CUSTOMER_ID_PATH)})
    WHEN 'STRING' THEN nullif({json_field("_envelope", _CUSTOMER_ID_PATH, "string")}, '')
    WHEN 'BIGINT' THEN string(nullif({json_field("_envelope", _CUSTOMER_ID_PATH, "bigint")}, 0))
    ELSE regexp_substr(get_json_object(line, '$.data.customer_id'), '^-?[1-9][0-9]*$') END"""

_OUTCOME_SQL = f"""CASE
    WHEN _envelope IS NULL THEN 'malformed'
    WHEN _kind IS DISTINCT FROM 'add_event' THEN 'other_type'
    WHEN customer_id IS NULL THEN
        IF({json_kind(json_field("_envelope", _DATA_PATH))} = 'OBJECT', 'no_customer', 'no_data')
    WHEN event_type IS NULL THEN 'no_event_type'
    WHEN epoch_secs IS NULL THEN 'no_timestamp'
    ELSE '{VALID}' END"""


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column containing ``valid`` or the line's first validation failure.

    Valid lines also get ``customer_id``, ``event_type``, ``epoch_secs`` and ``properties``, a
    VARIANT column that preserves value types and nesting.
    """
    fields_sql = f"""struct(
        {json_field("_envelope", f"{JSON_OBJECT_PATH}.type", "string")} AS _kind,
        {_CUSTOMER_ID_SQL} AS customer_id,
        {json_string("_envelope", f"{_DATA_PATH}.type")} AS event_type,
        {json_number("_envelope", f"{_DATA_PATH}.timestamp")} AS epoch_secs)"""
    properties_sql = json_field("_envelope", f"{_DATA_PATH}.properties")
    return (
        with_json_object(lines_df, "line", into="_envelope")
        .selectExpr("*", f"inline_outer(array({fields_sql}))")
        .selectExpr(
            "*", f"{properties_sql} AS properties", f"{_OUTCOME_SQL} AS outcome"
        )
        .drop("_envelope", "_kind")
    )


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed fields and path columns of valid lines. Duplicates are preserved."""
    return (
        classify_lines(lines_df).filter(col("outcome") == VALID).drop("line", "outcome")
    )


def parse_events(lines_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse valid lines into an event table with ``ts`` in epoch seconds, retaining the path columns in ``keep``."""
    return parse_valid_lines(lines_df).select(
        *keep,
        "customer_id",
        "event_type",
        col("epoch_secs").alias("ts"),
        expr("try_cast(properties AS map<string, string>) AS properties"),
    )


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Count lines per tenant, type directory and outcome, and how many valid lines are in the wrong directory."""
    is_misfiled = (col("outcome") == VALID) & (
        col("event_type") != percent_decode(col("type_dir"))
    )
    return (
        classify_lines(lines_df)
        .groupBy("instance", "company", "type_dir", "outcome")
        .agg(count("*").alias("n_lines"), count_if(is_misfiled).alias("n_misfiled"))
    )
