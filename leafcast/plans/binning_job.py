"""Batch job that fits binning rules to a JSON feature table and writes the rules and the binned table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafcast.models.bin_rules import OTHERS, BinRule
from leafcast.operators import binning
from leafcast.operators.columns import (
    METADATA_COLUMNS,
    OUTCOME,
    number_columns,
    string_columns,
)
from leafcast.runtime import checkpoint, run_concurrently
from leafcast.sources import catalog, files, records


def fit_all_rules(
    df: DataFrame, exclude_cols: Collection[str] = METADATA_COLUMNS
) -> list[BinRule]:
    """Fit binning rules for every feature: category rules for strings, range rules for everything else."""
    n_rows = df.count()
    category_rules, range_rules = run_concurrently(
        df.sparkSession,
        [
            lambda: binning.fit_category_rules(
                df, string_columns(df, exclude_cols), n_rows
            ),
            lambda: binning.fit_range_rules(
                df, number_columns(df, exclude_cols), n_rows
            ),
        ],
    )
    return category_rules + range_rules


def bin_features(
    df: DataFrame,
    rules: list[BinRule],
    exclude_cols: Collection[str] = METADATA_COLUMNS,
) -> DataFrame:
    """Bin every feature, passing ``exclude_cols``, such as IDs and targets, through unchanged.

    Schemas inferred from JSON drift between exports: types vary and rare keys may be missing. The rules
    therefore determine which features are categorical, and a missing feature is binned as null.
    """
    missing_cols = sorted({rule.column_name for rule in rules} - set(df.columns))
    aligned_df = df.select("*", *[lit(None).alias(name) for name in missing_cols])
    feature_cols = [
        *string_columns(df, exclude_cols),
        *number_columns(df, exclude_cols),
        *missing_cols,
    ]
    categorical_cols = [rule.column_name for rule in rules if rule.kind == OTHERS]
    return binning.apply_rules(aligned_df, rules, feature_cols, categorical_cols)


def run_binning_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    saved_rules_path: str | None = None,
    label: str = OUTCOME,
) -> DataFrame:
    """Read a directory of JSON records and bin them with ``write_binned``."""
    df = records.infer_and_parse_records(
        records.read_lines(spark, input_path), untyped=[*METADATA_COLUMNS, label]
    )
    return write_binned(df, output_path, saved_rules_path, label)


def write_binned(
    df: DataFrame,
    output_path: str,
    saved_rules_path: str | None = None,
    label: str = OUTCOME,
) -> DataFrame:
    """Write ``rules`` and the ``binned`` JSON records under ``output_path``, and return the written table.

    IDs, targets and the ``label`` pass through unchanged. If ``saved_rules_path`` points to the rules
    directory of an earlier run, fitting is skipped. Rules are always read from files before they are
    applied, so newly fitted and reused rules produce the same bins.
    """
    spark = df.sparkSession
    exclude_cols = [*METADATA_COLUMNS, label]
    rules_path = saved_rules_path or files.join(output_path, "rules")
    binned_path = files.join(output_path, "binned")
    if not saved_rules_path:
        df = checkpoint(df)
        catalog.write_rules(spark, fit_all_rules(df, exclude_cols), rules_path)
    binned_df = bin_features(df, catalog.read_rules(spark, rules_path), exclude_cols)
    records.write_records(binned_df, binned_path)
    return records.parse_records(
        records.read_lines(spark, binned_path), binned_df.schema
    )
