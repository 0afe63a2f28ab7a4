"""Per-customer feature aggregation over the events up to an anchor timestamp.

``events_up_to_anchor`` joins events to their anchors. The result is aggregated into a column per
feature, a row per event type, or a sparse map per customer. These layouts include every anchor,
even those with no matching events; ``feature_values`` returns only non-null values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    map_from_entries,
)

from leafcast.functions import sql
from leafcast.models.schemes import Feature, FeatureScheme
from leafcast.operators.anchors import CUSTOMER_KEY, LABEL
from leafcast.operators.skew import materialize_lookup, skew_aware_join


def events_up_to_anchor(
    events: DataFrame, anchors: DataFrame, on: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Join events to their customer's anchors, keeping those at or before the anchor timestamp.

    If a customer has several anchors, such as one per week, an event appears once per matching anchor.
    """
    return skew_aware_join(events, anchors, on).filter("ts <= anchor_ts")


def feature_columns(
    events: DataFrame,
    anchors: DataFrame,
    scheme: FeatureScheme,
    features: Mapping[str, Feature],
    where: Column | None = None,
) -> DataFrame:
    """Return the anchors with one column added per named feature.

    ``where`` is an additional event filter. It can reference the columns of both tables and the
    event's ``age``.
    """
    if len({name.lower() for name in features}) < len(features):
        raise ValueError(
            "column names must differ by more than case; use feature_rows or feature_maps"
        )
    if not features:
        return anchors
    anchors = materialize_lookup(anchors, events)
    event_types = sorted({feature.event_type for feature in features.values()})
    history = _events_with_age(
        events.filter(sql.is_in("event_type", event_types)),
        anchors,
        scheme,
        CUSTOMER_KEY,
        where,
    )
    features_df = history.groupBy(*_anchor_keys(anchors)).agg(
        *[
            expr(measure.sql(f"event_type = {sql.literal(event_type)}")).alias(name)
            for name, (event_type, measure) in features.items()
        ]
    )
    return anchors.join(features_df, _anchor_keys(anchors), "left")


def feature_rows(
    events: DataFrame,
    anchors: DataFrame,
    scheme: FeatureScheme,
    on: Sequence[str] = CUSTOMER_KEY,
    where: Column | None = None,
    types: Column | None = None,
) -> DataFrame:
    """Return one row per anchor and event type; an anchor without events gets one row with a null type.

    ``types`` is an array column that restricts the event types each anchor is joined to.
    """
    anchors, keys = materialize_lookup(anchors, events), _anchor_keys(anchors)
    return anchors.join(
        _aggregate_by_event_type(events, anchors, scheme, on, where, types),
        keys,
        "left",
    ).select(
        *keys,
        "event_type",
        LABEL,
        "anchor_ts",
        *[measure.column for measure in scheme.measures],
    )


def feature_values(
    events: DataFrame,
    anchors: DataFrame,
    scheme: FeatureScheme,
    on: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Return one labelled row per anchor and ``feature`` that has a non-null ``value``."""
    by_type_df = _aggregate_by_event_type(events, anchors, scheme, on, keep=[LABEL])
    values_df = by_type_df.select(
        *_anchor_keys(anchors), LABEL, inline(_feature_entries(scheme))
    )
    return values_df.filter("value IS NOT NULL")


def feature_maps(
    events: DataFrame,
    anchors: DataFrame,
    scheme: FeatureScheme,
    on: Sequence[str] = CUSTOMER_KEY,
    where: Column | None = None,
    types: Column | None = None,
) -> DataFrame:
    """Return the anchors with a sparse ``features`` map of their non-null feature values.

    Event types need not be known in advance, and types that differ only by case remain distinct. Map
    size depends on the customer's number of event types, not on their number of events.
    """
    anchors, keys = materialize_lookup(anchors, events), _anchor_keys(anchors)
    entries = F.filter(
        flatten(collect_list(_feature_entries(scheme))),
        lambda e: e["value"].isNotNull(),
    )
    # Partial aggregation would not shrink the lists, so repartition first; the join reuses that shuffle.
    maps_df = (
        _aggregate_by_event_type(events, anchors, scheme, on, where, types)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(map_from_entries(entries).alias("features"))
    )
    return anchors.join(maps_df, keys, "left")


def _anchor_keys(anchors: DataFrame) -> list[str]:
    return [name for name in anchors.columns if name not in (LABEL, "anchor_ts")]


def _events_with_age(
    events: DataFrame,
    anchors: DataFrame,
    scheme: FeatureScheme,
    on: Sequence[str],
    where: Column | None,
) -> DataFrame:
    included_events = events.filter(
        f"NOT {sql.is_in('event_type', scheme.ignored_types)}"
    )
    age = scheme.age("ts", "anchor_ts", events.schema["ts"].dataType)
    history = events_up_to_anchor(included_events, anchors, on).withColumn("age", age)
    return history if where is None else history.filter(where)


def _aggregate_by_event_type(
    events: DataFrame,
    anchors: DataFrame,
    scheme: FeatureScheme,
    on: Sequence[str],
    where: Column | None = None,
    types: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    keys = _anchor_keys(anchors)
    if types is not None:
        anchors = anchors.withColumn("event_type", explode(types))
        on = [*on, "event_type"]
    return (
        _events_with_age(events, anchors, scheme, on, where)
        .groupBy(*keys, *keep, "event_type")
        .agg(
            *[expr(measure.sql()).alias(measure.column) for measure in scheme.measures]
        )
    )


def _feature_entries(scheme: FeatureScheme) -> Column:
    """Build an array of (``feature``, ``value``) structs from the measures of one event type."""
    entries = []
    for measure in scheme.measures:
        prefix, suffix = map(sql.literal, measure.template.split("{}"))
        entries.append(
            f"struct({prefix} || event_type || {suffix} AS feature, {measure.column} AS value)"
        )
    return expr(f"array({', '.join(entries)})")
