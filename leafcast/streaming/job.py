"""Base class and shared helpers for streaming jobs.

No job sets a watermark. Producer clocks are unreliable and rows arrive weeks late, so a single
future-dated event would cause all subsequent events to be dropped. Every job therefore reaches the
same state as a batch run over the same rows, regardless of arrival order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from leafcast.operators.events import filter_valid_events
from leafcast.runtime import default_settings
from leafcast.sources import files
from leafcast.sources.event_store import use_small_file_settings
from leafcast.sources.stored import StoredTable
from leafcast.sources.warehouse import EVENT_SCHEMA

# Use RocksDB to keep state that grows with the customer count on disk rather than on the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream all existing and newly arriving Parquet files under ``input_dir``."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def read_event_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    return filter_valid_events(
        read_parquet_stream(spark, input_dir, EVENT_SCHEMA, max_files_per_batch)
    )


def with_trigger(
    writer: DataStreamWriter, job_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Checkpoint under ``job_dir`` and set a processing-time trigger, or ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option(
        "checkpointLocation", files.join(job_dir, "checkpoint")
    ).trigger(**trigger)


class StreamingJob(ABC):
    """Updates ``table`` from a stream with exactly-once semantics.

    The table and the Spark checkpoint are both stored under ``job_dir``. On restart, Spark replays the
    unfinished batch with the same batch ID, and the table skips it if it is already committed.
    """

    table: StoredTable
    output_mode = "append"
    settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = str(job_dir)
        self.table_path = files.join(job_dir, "table")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, load: str) -> None:
        """Merge one prepared micro-batch. Committing the load to ``table`` must be the last step."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job; ``trigger_interval`` is a duration such as ``"5 minutes"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        with default_settings(self.spark, self.settings), use_small_file_settings(
            self.spark
        ):
            return with_trigger(writer, self.folder, trigger_interval).start()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        load = f"batch-{batch_id}"
        if self.table.has_load(load):
            # A replayed batch must still be consumed so that Spark updates its state store.
            batch.write.format("noop").mode("append").save()
        else:
            self.store(batch, load)
