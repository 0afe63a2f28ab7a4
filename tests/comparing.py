"""Helpers for comparing a DataFrame with a DuckDB query result or expected rows, ignoring row order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the warehouse directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(source)).create_view(table_path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types)), (
            actual_df.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    return len(_run_and_get_job_ids(spark, action))


def count_rows_read_and_written(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the number of rows read from and written to files across all of its tasks."""
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    stage_ids = {
        stage
        for job in _run_and_get_job_ids(spark, action)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def _run_and_get_job_ids(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        rounded = [
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is not None, value) for value in rounded], row

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-13, abs_tol=1e-12)
    return got == wanted


def get_max_task_rows(df: DataFrame) -> int:
    """Return the maximum rows per task in the final stage. All columns are computed, so no step is pruned."""
    return max(df.rdd.glom().map(len).collect())
