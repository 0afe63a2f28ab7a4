"""Selecting, reshaping and profiling the columns of a feature table.

Per-column statistics are computed on the unpivoted table, so the number of passes does not grow
with the number of columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from leafcast.functions import sql
from leafcast.functions.text import is_number
from leafcast.operators.anchors import LABEL
from leafcast.operators.ordering import running_totals
from leafcast.runtime import create_small_dataframe

# Column with each customer's outcome count, from which the 0/1 label is derived.
OUTCOME = "target"

# Identifier and label columns, which are not features.
METADATA_COLUMNS = ("customer_id", OUTCOME, "target_events_ts")

# A column whose name contains one of these substrings is an identifier or leaks the label.
LEAKING_NAME_PARTS = ("target_event", "customer_id", "purchase")

PROFILE_SCHEMA = """column_name string, data_type string, kind string, is_feature boolean,
    n_filled bigint, n_null bigint, n_numeric bigint"""


def with_label(df: DataFrame, outcome: str = OUTCOME) -> DataFrame:
    """Add ``target_event``: 1 if the SQL expression ``outcome`` is at least 1, and 0 if it is lower or null."""
    return df.withColumn(LABEL, expr(f"IF({outcome} >= 1, 1, 0)"))


def string_columns(
    df: DataFrame, skip: Collection[str] = METADATA_COLUMNS
) -> list[str]:
    return _columns_of_type(df, StringType, skip)


def number_columns(
    df: DataFrame, skip: Collection[str] = METADATA_COLUMNS
) -> list[str]:
    """Return the numeric and boolean column names. Booleans are treated as 0 and 1."""
    return _columns_of_type(df, (NumericType, BooleanType), skip)


def model_columns(
    df: DataFrame,
    outcome: str = OUTCOME,
    leakage_substrings: Collection[str] = LEAKING_NAME_PARTS,
) -> list[str]:
    """Return the numeric columns usable as model features, in schema order."""
    numeric_columns = _columns_of_type(df, NumericType, [outcome])
    return [
        name for name in numeric_columns if not leaks_label(name, leakage_substrings)
    ]


def leaks_label(
    name: str, leakage_substrings: Collection[str] = LEAKING_NAME_PARTS
) -> bool:
    return any(substring in name for substring in leakage_substrings)


def _columns_of_type(
    df: DataFrame, types: type | tuple, skip: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in skip
    ]


def sanitize_column_names(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Rename the given columns to safe identifiers and return the DataFrame and a name-to-alias mapping.

    Feature names come from data and may differ only by case, which Spark treats as ambiguous.
    """
    aliases = {name: f"_plain_{position}" for position, name in enumerate(columns)}
    return df.toDF(*[aliases.get(name, name) for name in df.columns]), aliases


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, retaining the ``keep`` columns."""
    if not columns:
        null_exprs = [
            "string(NULL) AS column_name",
            f"CAST(NULL AS {value_type}) AS value",
        ]
        return df.selectExpr(*keep, *null_exprs).limit(0)
    renamed_df, aliases = sanitize_column_names(df, columns)
    values = [
        expr(f"CAST({aliases[name]} AS {value_type})").alias(name) for name in columns
    ]
    return renamed_df.unpivot(list(keep), values, "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``value``, including null values."""
    melted_df = melt(df, columns, value_type)
    return melted_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts of numeric columns with the running total ``cum_rows`` (ascending, nulls first)."""
    counts = value_counts(df, columns, "double")
    return running_totals(counts, ["column_name"], ["value"], {"rows": "n_rows"}).drop(
        "total_rows"
    )


def top_values(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Rank the most frequent values of string columns, breaking ties by code point with nulls last.

    Spark applies the rank limit in every task before the shuffle, so a high-cardinality column
    does not end up in a single task.
    """
    window = Window.partitionBy("column_name").orderBy(
        desc("n_rows"), asc_nulls_last("value")
    )
    return (
        value_counts(df, columns, "string")
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") <= limit)
        .selectExpr("column_name", "rank", "value AS category", "n_rows")
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, binning kind, feature flag, and non-null, null and numeric counts."""
    if not df.columns:
        return create_small_dataframe(df.sparkSession, [], PROFILE_SCHEMA)
    renamed_df, aliases = sanitize_column_names(df, df.columns)
    categorical_columns = set(string_columns(df, skip=()))
    feature_columns = set(model_columns(df))
    count_exprs = [count("*").alias("n_rows")]
    stack_rows = []
    for name, data_type in df.dtypes:
        column = aliases[name]
        numeric_count = (
            count_if(is_number(col(column)))
            if name in categorical_columns
            else count(column)
        )
        count_exprs += [
            expr(f"count({column}) AS filled{column}"),
            numeric_count.alias(f"numbers{column}"),
        ]
        kind = "categorical" if name in categorical_columns else "numeric"
        metadata_sql = ", ".join(
            map(sql.literal, (name, data_type, kind, name in feature_columns))
        )
        stack_rows.append(
            f"{metadata_sql}, filled{column}, n_rows - filled{column}, numbers{column}"
        )
    fields = ", ".join(StructType.fromDDL(PROFILE_SCHEMA).names)
    return renamed_df.agg(*count_exprs).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({fields})"
    )
