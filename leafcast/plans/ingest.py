"""Ingestion of the raw event store into a typed table."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from leafcast.functions.json_values import json_key_count, json_string
from leafcast.functions.times import timestamp_from_epoch
from leafcast.sources.event_lines import VALID, classify_lines
from leafcast.sources.event_store import (
    TENANT_COLS,
    EventStore,
    Tenant,
    build_dir_glob,
    use_small_file_settings,
)
from leafcast.sources.stored import DatedTable

_EVENT_FIELDS = (
    "customer_id",
    "event_type",
    "ts",
    "epoch_secs",
    "properties",
    "n_properties",
)


class EventTable:
    """A table of typed events and rejected lines, partitioned by date and tenant.

    A date's events and rejects are written in one pass and committed together, so their row counts
    always sum to that date's input line count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = DatedTable(spark, path, ["date_dir", "part", *TENANT_COLS])

    def load(self, store: EventStore, dates: Sequence[str]) -> None:
        """Load the given dates for all tenants, overwriting those date partitions."""
        self._replace(
            store, dict.fromkeys(dates) | store.fingerprints(build_dir_glob(dates))
        )

    def load_new(self, store: EventStore, dates_per_commit: int = 50) -> list[str]:
        """Load and return the dates with new or changed files. An interrupted run resumes from its last commit.

        Dates that have been deleted entirely from the store are retained in the table.
        """
        loaded = self._fingerprints()
        stale = sorted(
            item for item in store.fingerprints().items() if item not in loaded.items()
        )
        for batch in itertools.batched(stale, dates_per_commit):
            self._replace(store, dict(batch))
        if not self.exists():
            self._replace(store, {})
        return [day for day, _ in stale]

    def exists(self) -> bool:
        return self._table.exists()

    def typed_events(self, tenant: Tenant | None = None) -> DataFrame:
        """Return events for one or all tenants in the downstream jobs' schema, dropping out-of-range timestamps.

        ``arrived_at`` is the start of the partition date. Non-string JSON values in ``properties`` become null.
        """
        events = self.events().filter("ts IS NOT NULL")
        for name, value in zip(TENANT_COLS, tenant or ()):
            events = events.filter(col(name) == value)
        properties_expr = f"transform_values(try_cast(properties AS map<string, variant>), (key, v) -> {json_string('v')})"
        arrival_expr = "CAST(date_dir AS timestamp_ntz) AS arrived_at"
        return events.selectExpr(
            *TENANT_COLS,
            "customer_id",
            "event_type",
            "ts",
            f"{properties_expr} AS properties",
            arrival_expr,
        )

    def events(self) -> DataFrame:
        return self._part("events").select(
            *TENANT_COLS, "type_dir", "date_dir", *_EVENT_FIELDS
        )

    def rejects(self) -> DataFrame:
        return self._part("rejects").select(
            *TENANT_COLS, "type_dir", "date_dir", "line", "reason"
        )

    def obsolete_folders(self) -> list[str]:
        return self._table.obsolete_folders()

    def _fingerprints(self) -> dict[str, int]:
        return self._table.manifest().notes.get("fingerprints", {})

    def _replace(self, store: EventStore, dates: Mapping[str, int | None]) -> None:
        """Overwrite date partitions. Fingerprints are taken first, so the next run detects files added mid-load."""
        lines = classify_lines(store.read(dates=build_dir_glob(dates)))
        is_valid = col("outcome") == VALID
        derived_cols = {
            "ts": timestamp_from_epoch("epoch_secs"),
            "n_properties": expr(json_key_count("properties")),
        }
        df = lines.withColumns(derived_cols).select(
            *TENANT_COLS,
            "type_dir",
            "date_dir",
            when(is_valid, "events").otherwise("rejects").alias("part"),
            *[when(is_valid, col(name)).alias(name) for name in _EVENT_FIELDS],
            when(~is_valid, col("line")).alias("line"),
            when(~is_valid, col("outcome")).alias("reason"),
        )
        with use_small_file_settings(store.spark):
            self._table.replace_days(
                df, dates, fingerprints=self._fingerprints() | dates
            )

    def _part(self, name: str) -> DataFrame:
        with use_small_file_settings(self._table.spark):
            return self._table.read().filter(col("part") == name)
