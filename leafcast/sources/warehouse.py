"""Read warehouse Parquet tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafcast.sources import files

EVENT_SCHEMA = """event_id bigint, customer_id bigint, event_type string, ts timestamp_ntz,
    properties map<string, string>, arrived_at timestamp_ntz"""

# An explicit schema avoids a schema inference job. Feature table schemas vary, so they are inferred.
SCHEMAS = {
    "customer_events": EVENT_SCHEMA,
    "customer_profiles": "customer_id bigint, properties map<string, string>",
    "event_lines": "instance string, company string, type_dir string, date_dir string, line string",
    "feature_records": "file_name string, line string",
    "logged_scores": "customer_id bigint, model_name string, dataset string, label int, score double",
    "prediction_definitions": "definition_name string, definition string",
    "saved_bin_counts": "column_name string, kind string, bin int, n_rows bigint",
    "saved_bin_rules": "column_name string, kind string, category string, lo double, hi double, bin int",
    "tree_models": "model_name string, feature_set string, features array<string>, tree string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(files.join(data_dir, f"{name}.parquet"))
