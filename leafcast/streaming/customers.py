"""Streaming jobs whose results depend on a customer's full event history.

Each job persists the required columns of the relevant events and reruns the regular batch operator on
the subset that a micro-batch can affect. A customer's history does not need to fit in task memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafcast.functions import sql
from leafcast.models.filters import EventFilter, Funnel, event
from leafcast.models.tree import Tree, get_split_features
from leafcast.operators.anchors import CUSTOMER_KEY, DELIVERED_CAMPAIGN, LABEL
from leafcast.operators.events import matches_any
from leafcast.operators.features import feature_columns
from leafcast.operators.scoring import score_from_events
from leafcast.plans import problems
from leafcast.plans.incremental import CustomerView, FeatureView, FunnelView
from leafcast.streaming.job import StreamingJob

_EVENT_COLS = ("customer_id", "event_type", "ts")


class CustomerStream(StreamingJob):
    """Loads each micro-batch into a ``CustomerView``."""

    def __init__(self, spark: SparkSession, job_dir: str, view: CustomerView):
        super().__init__(spark, job_dir)
        self._view = view
        self.table = view.table

    def store(self, events: DataFrame, load: str) -> None:
        self._view.load(events, load)


class ConversionFeatures(CustomerStream):
    """Maintains each customer's conversion label, anchor and features for the given event types."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        target_type: str,
        event_types: Sequence[str],
    ):
        self._problem = problems.conversion(target_type)
        super().__init__(
            spark, job_dir, FeatureView(spark, job_dir, [self._problem], self.compute)
        )
        self._relevant = [event(name) for name in (target_type, *event_types)]
        self._features = self._problem.scheme.features_of(event_types)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*_EVENT_COLS)

    def store(self, events: DataFrame, load: str) -> None:
        # For other event types, keep only each customer's latest timestamp, which may be a non-converter's anchor.
        is_relevant = matches_any(self._relevant)
        latest_other = (
            events.filter(~is_relevant)
            .groupBy(*CUSTOMER_KEY)
            .agg(F.max("ts").alias("ts"))
        )
        super().store(
            events.filter(is_relevant).unionByName(
                latest_other, allowMissingColumns=True
            ),
            load,
        )

    def compute(self, events: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
        if anchors is None:
            anchors = self._problem.anchors(events, CUSTOMER_KEY)
        return feature_columns(events, anchors, self._problem.scheme, self._features)


class FunnelCompletions(CustomerStream):
    """Tracks funnel completion times per customer. A late event can create a completion or move it earlier."""

    def __init__(self, spark: SparkSession, job_dir: str, funnel: Funnel):
        super().__init__(spark, job_dir, FunnelView(spark, job_dir, funnel))
        self._steps = funnel.steps

    def prepare(self, events: DataFrame) -> DataFrame:
        columns = [*_EVENT_COLS, "event_id"]
        if property_names := sorted(
            {predicate.name for step in self._steps for predicate in step.tests}
        ):
            entries = ", ".join(
                f"{name}, properties[{name}]"
                for name in map(sql.literal, property_names)
            )
            columns.append(f"map({entries}) AS properties")
        return events.filter(matches_any(self._steps)).selectExpr(*columns)


class ChurnScores(CustomerStream):
    """Maintains the leaf and prediction from stored churn trees for each customer with an activity event."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        trees: Sequence[Tree],
        activity: EventFilter = DELIVERED_CAMPAIGN,
    ):
        # Scoring does not use the label, so the as-of time is arbitrary.
        self._problem = problems.churn(datetime.min, col("is_activity"))
        super().__init__(
            spark,
            job_dir,
            FeatureView(
                spark, job_dir, [self._problem], self.compute, keep=["is_activity"]
            ),
        )
        self._trees, self._activity = trees, activity

    def prepare(self, events: DataFrame) -> DataFrame:
        split_features = self._problem.scheme.features_named(
            get_split_features(self._trees)
        ).values()
        is_relevant = matches_any(
            [self._activity, *(event(feature.event_type) for feature in split_features)]
        )
        return events.filter(is_relevant).select(
            *_EVENT_COLS, self._activity.matches().alias("is_activity")
        )

    def compute(self, events: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
        if anchors is None:
            anchors = self._problem.anchors(events, CUSTOMER_KEY)
        return score_from_events(
            events, anchors, self._problem.scheme, self._trees
        ).drop(LABEL)
