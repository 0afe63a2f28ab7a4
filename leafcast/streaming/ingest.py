"""Streaming ingestion from the raw event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leafcast.functions.times import timestamp_from_epoch
from leafcast.sources import files
from leafcast.sources.event_lines import parse_valid_lines
from leafcast.sources.event_store import TENANT_COLS, use_small_file_settings
from leafcast.streaming.job import with_trigger

TYPED_EVENT_SCHEMA = """instance string, company string, type_dir string, date_dir string,
    customer_id string, event_type string, epoch_secs double, properties variant, ts timestamp_ntz"""


class ValidEvents:
    """Appends valid events from new event store files to a Parquet table partitioned by tenant.

    Spark's file sink records each committed batch in a metadata log that readers use, so a restart
    neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = str(job_dir)
        self.table_path = files.join(job_dir, "table")

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting the lines from ``EventStore.stream``."""
        events = parse_valid_lines(lines).withColumn(
            "ts", timestamp_from_epoch("epoch_secs")
        )
        writer = events.writeStream.format("parquet").partitionBy(*TENANT_COLS)
        with use_small_file_settings(self.spark):
            return with_trigger(writer, self.folder, trigger_interval).start(
                self.table_path
            )

    def read(self) -> DataFrame:
        return self.spark.read.schema(TYPED_EVENT_SCHEMA).parquet(self.table_path)
