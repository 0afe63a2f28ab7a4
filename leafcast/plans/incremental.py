"""Incremental maintenance of per-customer tables as new and late-arriving events are loaded.

A late event can move a customer's anchor, which changes the age of all their other events, so the full
event history is retained. Each load reads that history only for the affected customers, and only for
the few days that their results depend on.
"""

from __future__ import annotations

import itertools
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    map_concat,
    pmod,
    sequence,
    struct,
    trunc,
    unix_date,
)

from leafcast.functions import sql
from leafcast.functions.times import epoch_seconds, timestamp_literal
from leafcast.models.filters import EventFilter, Funnel
from leafcast.operators.anchors import CUSTOMER_KEY, DELIVERED_CAMPAIGN, LABEL
from leafcast.operators.features import feature_rows
from leafcast.operators.funnels import funnel_completions
from leafcast.operators.skew import (
    materialize_lookup,
    skew_aware_join,
    fits_in_single_task,
)
from leafcast.plans import problems
from leafcast.plans.feature_jobs import TENANT_CUSTOMER_COLS
from leafcast.plans.ingest import EventTable
from leafcast.plans.problems import Problem
from leafcast.runtime import Limit, checkpoint, temporary_checkpoints
from leafcast.sources import files
from leafcast.sources.event_store import TENANT_COLS, EventStore
from leafcast.sources.stored import BulkTable, StagedBatch, KeyedTable, StoredTable

# Files are sorted by event day and customer hash bucket to enable Parquet data skipping on both.
DAY, BUCKET = "_day", "_bucket"
NUM_BUCKETS = 2**16

# A day or bucket filter with more values than this is not pushed down. Results are unaffected.
MAX_PUSHDOWN_VALUES = 2**13

# For loads below this fraction of the outline size, checkpointing the affected rows may be cheaper than a rescan.
SMALL_LOAD_FRACTION = 0.25

ARRIVAL_DATE_COL = "_arrived"
ARRIVAL_DAY_LIMIT = Limit("days of arrival", "spark.leafcast.maxArrivalDays", 100_000)


class _LoadBatch(NamedTuple):
    last_month: str
    days: list[str]
    events: DataFrame | StagedBatch


class CustomerView(ABC):
    """An incrementally maintained materialized view of a per-customer computation over all loaded events."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customer_cols: Sequence[str],
        keep: Sequence[str],
    ):
        self.customer = list(customer_cols)
        self.columns = [*customer_cols, "event_type", "ts", *keep]
        self.table = KeyedTable(spark, files.join(path, "table"), customer_cols)
        self.history = BulkTable(
            spark, files.join(path, "history"), sort_by=[DAY, BUCKET]
        )

    def load(
        self, events: DataFrame | StagedBatch, load_id: str, **metadata: object
    ) -> None:
        """Merge a batch of events. Idempotent per ``load_id``, even when retrying an interrupted load."""
        self.finish()
        batch = (
            events if isinstance(events, StagedBatch) else self._history_rows(events)
        )
        self.history.append(batch, load_id, metadata | {"load": load_id})
        self.finish()

    def draft_months(self, events: DataFrame) -> dict[str, StagedBatch]:
        """Stage events in one pass, returning a batch for ``load`` per yyyy-MM month of ``ARRIVAL_DATE_COL``."""
        df = self._history_rows(events).withColumn(
            "_month", trunc(ARRIVAL_DATE_COL, "month")
        )
        # Cast dates to strings after sorting to keep the rows in the sort buffer narrow.
        df = _cast_arrival_to_string(
            df.sortWithinPartitions("_month", *self.history.sort_by)
        )
        return {
            _get_month(day): batch
            for day, batch in self.history.write_drafts(df, "_month").items()
        }

    def finish(self) -> None:
        """Merge any pending load. An interrupted run can leave the history one load ahead of the table."""
        load_id = self.history.manifest().notes.get("load")
        if load_id is not None and not self.table.has_load(load_id):
            with temporary_checkpoints():
                self._merge(self.history.read_load(load_id), load_id)

    def scan_for(
        self, table: StoredTable, filters: Mapping[str, Sequence[int]]
    ) -> DataFrame:
        """Scan ``table`` with a pushed-down IN predicate for each column in ``filters``."""
        return table.read().filter(
            sql.all_of(sql.is_in(name, values) for name, values in filters.items())
        )

    @abstractmethod
    def _merge(self, new_events: DataFrame, load_id: str) -> None:
        """Upsert the rows affected by ``new_events``, which have already been appended to the history."""

    def _history_rows(self, events: DataFrame) -> DataFrame:
        projected = events.select(
            [
                name
                for name in (*self.columns, ARRIVAL_DATE_COL)
                if name in events.columns
            ]
        )
        return projected.withColumns({DAY: _day("ts"), BUCKET: self._bucket()})

    def _locate(
        self, table: StoredTable, lookup_keys: DataFrame
    ) -> dict[str, list[int]]:
        """Collect the buckets and any days of ``lookup_keys`` as filter values, where pushdown is worthwhile."""
        if fits_in_single_task(table.read()):
            return {}
        lookup_keys = lookup_keys.withColumn(BUCKET, self._bucket())
        filter_cols = [name for name in (DAY, BUCKET) if name in lookup_keys.columns]
        (row,) = lookup_keys.select(
            [
                F.slice(collect_set(name), 1, MAX_PUSHDOWN_VALUES + 1)
                for name in filter_cols
            ]
        ).collect()
        return {
            name: values
            for name, values in zip(filter_cols, row)
            if len(values) <= MAX_PUSHDOWN_VALUES
        }

    def _history_of(
        self, lookup_keys: DataFrame, outline: DataFrame | None = None
    ) -> DataFrame:
        """Read a superset of the events for the given customers and days, using any ``outline`` for pruned days."""
        filters = self._locate(self.history, lookup_keys)
        events = self.scan_for(self.history, filters)
        if outline is None or DAY not in filters:
            return events
        return events.select(*outline.columns).union(
            outline.filter(f"NOT {sql.is_in(DAY, filters[DAY])}")
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.customer), NUM_BUCKETS).cast("long")


class FeatureView(CustomerView):
    """A materialized view of the features that ``compute`` derives for the given problems, a few rows per customer.

    Anchors, recency and tenure need only each customer's first and last event per day, event type and
    ``keep`` columns. These are stored in the ``outline`` summary table.
    Counts need every event, but only for the days within the lookback window.

    ``compute`` takes the events followed by each problem's anchors, and must return rows only for customers
    with an anchor. Its input may include events of other customers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        problem_specs: Sequence[Problem],
        compute: Callable[..., DataFrame],
        customer_cols: Sequence[str] = CUSTOMER_KEY,
        keep: Sequence[str] = (),
    ):
        super().__init__(spark, path, customer_cols, keep)
        if any(problem.scheme.reach is None for problem in problem_specs):
            raise ValueError("features that are kept current need a limited look-back")
        # This sort order lets anchor queries on a subset of events, such as activities, skip unrelated Parquet pages.
        self.outline = StoredTable(
            spark, files.join(path, "outline"), sort_by=[*keep, BUCKET]
        )
        self._problems = problem_specs
        self._compute = compute

    def _merge(self, new_events: DataFrame, load_id: str) -> None:
        grouped = new_events.groupBy(
            *[
                name
                for name in new_events.columns
                if name not in ("ts", ARRIVAL_DATE_COL)
            ]
        )
        ts_bounds = grouped.agg(
            array_distinct(array(F.min("ts"), F.max("ts"))).alias("ts")
        )
        self.outline.append(ts_bounds.withColumn("ts", explode("ts")), load_id)
        if not self.table.exists():
            anchors = [
                checkpoint(problem.anchors(new_events, self.customer))
                for problem in self._problems
            ]
            self.table.upsert(self._compute(new_events, *anchors), load_id)
            return

        sizes = self.outline.folder_sizes()
        is_small_load = sizes[-1] < SMALL_LOAD_FRACTION * sum(sizes)
        affected_customers = materialize_lookup(
            new_events.groupBy(*self.customer).agg(F.min("ts").alias("_earliest")),
            self.outline.read(),
        )
        outline = self.scan_for(
            self.outline, self._locate(self.outline, affected_customers)
        )
        affected_outline = skew_aware_join(outline, affected_customers, self.customer)
        if is_small_load:
            affected_outline = checkpoint(affected_outline)
            outline = affected_outline.drop("_earliest")
        changed, anchors = self._changed_anchors(affected_outline)
        events = self._history_of(
            reduce(DataFrame.union, map(self._counted_days, anchors, self._problems)),
            outline,
        )
        if is_small_load and len(self._problems) > 1:
            events = checkpoint(
                skew_aware_join(
                    events, changed.select(*self.customer), self.customer, "left_semi"
                )
            )
        self.table.upsert(self._compute(events, *anchors), load_id, changed)

    def _changed_anchors(self, outline: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Return the customers to recompute and their anchors per problem. Events after all anchors have no effect."""
        keys = [*self.customer, "_earliest"]
        anchor_dfs = {
            f"_anchor_{i}": problem.anchors(outline, keys)
            for i, problem in enumerate(self._problems)
        }
        if len(anchor_dfs) == 1:
            (anchors,) = anchor_dfs.values()
            changed = checkpoint(
                anchors.filter("_earliest <= anchor_ts").drop("_earliest")
            )
            return changed, [changed]
        struct_dfs = (
            anchors.select(*keys, struct(LABEL, "anchor_ts").alias(name))
            for name, anchors in anchor_dfs.items()
        )
        joined = reduce(lambda left, right: left.join(right, keys, "full"), struct_dfs)
        changed = checkpoint(
            joined.filter(
                sql.any_of(f"_earliest <= {name}.anchor_ts" for name in anchor_dfs)
            )
        )
        return changed, [
            changed.filter(f"{name} IS NOT NULL").select(*self.customer, f"{name}.*")
            for name in anchor_dfs
        ]

    def _counted_days(self, anchors: DataFrame, problem: Problem) -> DataFrame:
        """Return one row per customer and day in the anchor's lookback window."""
        anchor_day = _day("anchor_ts")
        days = sequence(anchor_day - _ceil_days(problem.scheme.reach), anchor_day)
        return anchors.select(*self.customer, explode(days).alias(DAY))


class FunnelView(CustomerView):
    """A materialized view of each customer's earliest funnel completion.

    A new event can produce an earlier completion only if it precedes the stored one, and only in
    combination with events within the funnel's time limit of that event.
    """

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel):
        super().__init__(spark, path, CUSTOMER_KEY, keep=["event_id", "properties"])
        self._funnel = funnel

    def _merge(self, new_events: DataFrame, load_id: str) -> None:
        if not self.table.exists():
            self.table.upsert(funnel_completions(new_events, self._funnel), load_id)
            return
        affected_days = new_events.groupBy(*CUSTOMER_KEY, DAY).agg(
            F.min("ts").alias("ts")
        )
        existing = checkpoint(
            self.table.read()
            .join(affected_days, self.customer, "left_semi")
            .toDF(*CUSTOMER_KEY, "known_ts")
        )
        candidates = affected_days.join(existing, self.customer, "left").filter(
            "known_ts IS NULL OR ts < known_ts"
        )
        window_days = (
            math.inf if self._funnel.within is None else _ceil_days(self._funnel.within)
        )
        day_exprs = (
            [
                f"explode(sequence({DAY} - {window_days}, {DAY} + {window_days})) AS {DAY}"
            ]
            if window_days <= 366
            else []
        )
        lookup_keys = checkpoint(
            candidates.selectExpr(*CUSTOMER_KEY, *day_exprs).distinct()
        )
        events = checkpoint(
            skew_aware_join(
                self._history_of(lookup_keys),
                lookup_keys,
                lookup_keys.columns,
                "left_semi",
            )
        )
        completions = funnel_completions(events, self._funnel).join(
            existing, self.customer, "left"
        )
        self.table.upsert(
            completions.filter("known_ts IS NULL OR completed_ts < known_ts").drop(
                "known_ts"
            ),
            load_id,
        )


def create_conversion_feature_view(
    spark: SparkSession, path: str, target_type: str
) -> FeatureView:
    """Create a view of conversion features for all event types, with one row per customer and event type."""
    problem = problems.conversion(target_type)

    def compute_features(events: DataFrame, anchors: DataFrame) -> DataFrame:
        return feature_rows(events, anchors, problem.scheme)

    return FeatureView(spark, path, [problem], compute_features)


def load_by_month(view: FeatureView, events: DataFrame, together: bool = False) -> None:
    """Load the events missing from the view, one calendar month of ``arrived_at`` at a time, oldest first.

    The view records its event count per arrival date. If a date's count has increased, as today's may,
    only the delta is loaded. The source must be append-only: events must never be updated or deleted.
    All months without a partially loaded date share a single scan of the events.

    With ``together``, all months are loaded as one batch, so each affected customer is recomputed only once.
    """
    view.finish()
    events = events.withColumn(ARRIVAL_DATE_COL, col("arrived_at").cast("date"))
    loaded_counts = view.history.manifest().notes.get("arrivals", {})
    source_counts = dict(
        ARRIVAL_DAY_LIMIT.collect(
            _cast_arrival_to_string(events.groupBy(ARRIVAL_DATE_COL).count())
        )
    )
    pending_days = sorted(
        day for day, count in source_counts.items() if count > loaded_counts.get(day, 0)
    )
    for month, days, new_events in (
        _iter_combined_batch if together else _iter_monthly_batches
    )(view, events, pending_days, set(loaded_counts)):
        loaded_counts |= {day: source_counts[day] for day in days}
        view.load(
            new_events, f"{month}-{sum(loaded_counts.values())}", arrivals=loaded_counts
        )
    if not view.table.exists():
        view.load(_cast_arrival_to_string(events), "empty")


def _iter_monthly_batches(
    view: FeatureView, events: DataFrame, grown: list[str], loaded: set[str]
) -> Iterator[_LoadBatch]:
    days_by_month = {
        month: list(days) for month, days in itertools.groupby(grown, _get_month)
    }
    new_day_groups = [
        days for days in days_by_month.values() if loaded.isdisjoint(days)
    ]
    staged = (
        view.draft_months(
            _filter_by_arrival_dates(events, [*itertools.chain(*new_day_groups)])
        )
        if len(new_day_groups) > 1
        else {}
    )
    for month, days in days_by_month.items():
        yield _LoadBatch(
            month,
            days,
            staged.get(month) or _get_missing_events(view, events, days, loaded),
        )


def _iter_combined_batch(
    view: FeatureView, events: DataFrame, grown: list[str], loaded: set[str]
) -> Iterator[_LoadBatch]:
    # New days skip the shuffle needed to diff partially loaded days against the history.
    day_groups = [day for day in grown if day in loaded], [
        day for day in grown if day not in loaded
    ]
    if missing_dfs := [
        _get_missing_events(view, events, days, loaded) for days in day_groups if days
    ]:
        yield _LoadBatch(
            _get_month(grown[-1]), grown, reduce(DataFrame.union, missing_dfs)
        )


def _get_missing_events(
    view: FeatureView, events: DataFrame, days: Sequence[str], loaded: Collection[str]
) -> DataFrame:
    """Return the events that arrived on ``days``, excluding those already in the history for ``loaded`` days."""
    new_events = _cast_arrival_to_string(_filter_by_arrival_dates(events, days)).select(
        *view.columns, ARRIVAL_DATE_COL
    )
    if partial_days := [day for day in days if day in loaded]:
        new_events = new_events.exceptAll(
            view.history.read()
            .filter(sql.is_in(ARRIVAL_DATE_COL, partial_days))
            .select(*new_events.columns)
        )
    return new_events


def _filter_by_arrival_dates(events: DataFrame, days: Sequence[str]) -> DataFrame:
    start = datetime.fromisoformat(days[0])
    end = datetime.fromisoformat(f"{days[-1]} 23:59:59.999999")
    in_range = events.filter(
        col("arrived_at").between(timestamp_literal(start), timestamp_literal(end))
    )
    return in_range.filter(sql.is_in(ARRIVAL_DATE_COL, map(date.fromisoformat, days)))


def _cast_arrival_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn(ARRIVAL_DATE_COL, col(ARRIVAL_DATE_COL).cast("string"))


def _get_month(day: str) -> str:
    return day[: len("yyyy-MM")]


class StoreFeatures:
    """Conversion and churn features for all tenants, refreshed incrementally from the raw event store."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        target_type: str,
        activity: EventFilter = DELIVERED_CAMPAIGN,
    ):
        self.events = EventTable(spark, files.join(path, "events"))
        self._activity = activity
        # The churn label changes over time even without new events, so it is computed at read time.
        self._problems = [
            problems.conversion(target_type),
            problems.churn(datetime.min, col("is_activity")),
        ]
        self.view = FeatureView(
            spark,
            path,
            self._problems,
            self._compute,
            TENANT_CUSTOMER_COLS,
            keep=["is_activity"],
        )

    def refresh(self, store: EventStore) -> list[str]:
        """Ingest new and late-arriving files, update the affected customers, and return the ingested dates."""
        dates = self.events.load_new(store)
        events = self.events.typed_events().withColumn(
            "is_activity", self._activity.matches()
        )
        load_by_month(self.view, events, together=True)
        return dates

    def read(self, lapsed_by: datetime) -> DataFrame:
        """Return one row per tenant, ``feature_set``, customer and ``feature``, including label and anchor rows."""
        label = expr(
            f"IF(feature_set = 'churn', int(anchor_ts <= {sql.literal(lapsed_by)}), {LABEL})"
        )
        label_and_anchor = create_map(
            lit(LABEL), label, lit("target_events_ts"), epoch_seconds("anchor_ts")
        )
        entries = explode(
            map_concat(label_and_anchor, coalesce("features", create_map()))
        ).alias("feature", "value")
        return self.view.table.read().select(
            *TENANT_COLS, "feature_set", "customer_id", entries
        )

    def _compute(self, events: DataFrame, *anchors: DataFrame) -> DataFrame:
        feature_sets = (
            problem.features(events, TENANT_CUSTOMER_COLS, problem_anchors).withColumn(
                "feature_set", lit(problem.name)
            )
            for problem, problem_anchors in zip(self._problems, anchors, strict=True)
        )
        return reduce(DataFrame.unionByName, feature_sets)


def _day(ts_col: str) -> Column:
    return unix_date(col(ts_col).cast("date")).cast("long")


def _ceil_days(duration: timedelta) -> int:
    return math.ceil(duration / timedelta(days=1))
