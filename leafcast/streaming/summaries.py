"""Streaming jobs that maintain mergeable aggregates instead of storing event history.

Like batch aggregations, streaming ones partially aggregate before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, when

from leafcast.models.filters import EventFilter
from leafcast.models.tree import Tree
from leafcast.operators import scoring
from leafcast.operators.anchors import (
    CHURN_HORIZON,
    CUSTOMER_KEY,
    DELIVERED_CAMPAIGN,
    LABEL,
)
from leafcast.operators.columns import with_label
from leafcast.operators.events import explode_properties, get_latest_events, matches_any
from leafcast.operators.spells import merge_sessions, build_partial_sessions
from leafcast.runtime import temporary_table
from leafcast.sources.stored import DELETED, KeyedTable, StoredTable
from leafcast.streaming.job import LARGE_STATE_CONF, StreamingJob


class DailyActivity(StreamingJob):
    """Maintains exact counts of rows, distinct events and distinct customers per ``ts`` date and event type.

    The state store tracks the event and customer IDs for each date and type, and only new IDs are counted.
    IDs are deduplicated row by row against that on-disk state. An aggregation would hold all IDs in a
    batch in task memory, and a batch can be as large as the entire backlog.
    """

    settings = LARGE_STATE_CONF
    keys = ("event_day", "event_type")
    counts = {"n_rows": "row", "n_events": "event", "n_customers": "customer"}

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.table = KeyedTable(spark, self.table_path, self.keys)

    def prepare(self, events: DataFrame) -> DataFrame:
        events = events.withColumn("event_day", expr("date(ts)"))
        ids = events.selectExpr(
            *self.keys,
            "stack(2, 'event', event_id, 'customer', customer_id) AS (kind, id)",
        )
        new_ids = _deduplicate_within_batches(ids).dropDuplicates()
        return new_ids.drop("id").unionByName(
            events.selectExpr(*self.keys, "'row' AS kind")
        )

    def store(self, increments: DataFrame, load: str) -> None:
        totals = increments.groupBy(*self.keys).agg(
            *[
                count_if(col("kind") == kind).alias(name)
                for name, kind in self.counts.items()
            ]
        )
        if self.table.exists():
            joined = totals.alias("new").join(
                self.table.read().alias("old"), list(self.keys), "left"
            )
            totals = joined.selectExpr(
                *self.keys,
                *[f"new.{c} + coalesce(old.{c}, 0) AS {c}" for c in self.counts],
            )
        self.table.upsert(totals, load)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch so that hot keys do not overload a task after the shuffle."""

    def deduplicate(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


class LastProperties(StreamingJob):
    """Tracks the properties of the latest event per customer and type, by event time rather than arrival time."""

    output_mode = "update"
    settings = LARGE_STATE_CONF

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.table = KeyedTable(spark, self.table_path, ["customer_id", "event_type"])

    def prepare(self, events: DataFrame) -> DataFrame:
        return get_latest_events(events)

    def store(self, latest_events: DataFrame, load: str) -> None:
        self.table.upsert(latest_events, load)

    def read(self) -> DataFrame:
        return explode_properties(self.table.read())


class Audience(StreamingJob):
    """Tracks which of the static ``candidates`` have an ``entry`` event and no ``exclusion`` event.

    Each member row has the candidate's columns and ``first_ts``, the timestamp of their earliest entry event.
    """

    output_mode = "update"
    settings = LARGE_STATE_CONF

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        candidates: DataFrame,
        entry: EventFilter,
        exclusion: EventFilter,
    ):
        super().__init__(spark, job_dir)
        self.table = KeyedTable(spark, self.table_path, CUSTOMER_KEY)
        self._candidates = candidates
        self._entry = entry
        self._departure = exclusion

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            events.filter(matches_any([self._entry, self._departure]))
            .groupBy(*CUSTOMER_KEY)
            .agg(
                F.min(when(self._entry.matches(), col("ts"))).alias("first_ts"),
                bool_or(self._departure.matches()).alias(DELETED),
            )
        )

    def store(self, updates: DataFrame, load: str) -> None:
        # Materialize first: a join may short-circuit, but Spark commits state only once a batch is fully consumed.
        with temporary_table(
            self.spark, updates.filter("first_ts IS NOT NULL")
        ) as member_updates:
            self.table.upsert(
                self._candidates.join(member_updates, list(CUSTOMER_KEY)), load
            )


class ActivitySessions(StreamingJob):
    """Sessionizes each customer's activity. A late event can merge two sessions into one row."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        activity: EventFilter = DELIVERED_CAMPAIGN,
        gap: timedelta = CHURN_HORIZON,
    ):
        super().__init__(spark, job_dir)
        self.table = KeyedTable(spark, self.table_path, CUSTOMER_KEY)
        self._activity, self._gap = activity, gap

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(self._activity.matches()).select(*CUSTOMER_KEY, "ts")

    def store(self, activities: DataFrame, load: str) -> None:
        with temporary_table(
            self.spark, build_partial_sessions(activities, self._gap)
        ) as sessions:
            if self.table.exists():
                sessions = (
                    self.table.read()
                    .join(sessions, list(CUSTOMER_KEY), "left_semi")
                    .unionByName(sessions)
                )
            self.table.upsert(merge_sessions(sessions, self._gap), load)


class LeafStats(StreamingJob):
    """Maintains running class and error counts per leaf of the given trees from a stream of feature rows."""

    output_mode = "complete"
    # Each task partially aggregates to one row per leaf, so a single state partition is enough.
    settings = {"spark.sql.shuffle.partitions": "1"}

    def __init__(self, spark: SparkSession, job_dir: str, trees: Sequence[Tree]):
        super().__init__(spark, job_dir)
        self.table = StoredTable(spark, self.table_path)
        self._trees = trees

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            scoring.score(with_label(stream), self._trees)
            .groupBy(*scoring.LEAF_KEY)
            .agg(
                expr(f"count_if({LABEL} = 1) AS n_pos"),
                expr(f"count_if({LABEL} = 0) AS n_neg"),
                expr(f"count_if({LABEL} != prediction) AS n_wrong"),
            )
        )

    def store(self, counts: DataFrame, load: str) -> None:
        self.table.replace(counts, load)
