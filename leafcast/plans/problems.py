"""The conversion and churn prediction problems, each defined by its labels, anchors and feature scheme."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from leafcast.models.filters import event
from leafcast.models.schemes import FeatureScheme, churn_scheme, conversion_scheme
from leafcast.operators.anchors import (
    DELIVERED_CAMPAIGN,
    churn_anchors,
    conversion_anchors,
)
from leafcast.operators.features import feature_maps


@dataclass(frozen=True)
class Problem:
    """A prediction problem. ``name`` is its trees' ``feature_set``; ``anchors`` takes events and customer key columns."""

    name: str
    scheme: FeatureScheme
    anchors: Callable[[DataFrame, Sequence[str]], DataFrame]

    def features(
        self,
        events: DataFrame,
        customer_cols: Sequence[str],
        anchors: DataFrame | None = None,
    ) -> DataFrame:
        """Return each customer's label, anchor and feature map. Pass ``anchors`` to avoid recomputing them."""
        if anchors is None:
            anchors = self.anchors(events, customer_cols)
        return feature_maps(events, anchors, self.scheme, customer_cols)


def conversion(target_type: str) -> Problem:
    def compute_anchors(events: DataFrame, customer_cols: Sequence[str]) -> DataFrame:
        return conversion_anchors(events, event(target_type).matches(), customer_cols)

    return Problem("conversion", conversion_scheme([target_type]), compute_anchors)


def churn(lapsed_by: datetime, is_activity: Column | None = None) -> Problem:
    """Create the churn problem. ``is_activity`` defaults to matching delivered campaign events."""

    def compute_anchors(events: DataFrame, customer_cols: Sequence[str]) -> DataFrame:
        activity = DELIVERED_CAMPAIGN.matches() if is_activity is None else is_activity
        return churn_anchors(events, activity, lapsed_by, customer_cols)

    return Problem("churn", churn_scheme(), compute_anchors)
