"""Feature schemes: the aggregations computed per event type and the names of the resulting features."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import DataType

from leafcast.functions import times

# Outbound messages and nightly system events do not reflect customer activity.
CHURN_IGNORED_TYPES = ("campaign", "Nightly")

# Default look-back windows for event counts, relative to the anchor: seconds for conversion, days for churn.
LOOK_BACK_SECS = (86400,)
LOOK_BACK_DAYS = (3,)


@dataclass(frozen=True)
class Measure:
    """An aggregation over the ages of a customer's events. Null rather than 0 if no events match.

    ``template`` is the feature name, with a ``{}`` placeholder for the event type. ``function`` is the
    SQL aggregate function, and ``value`` is its argument, an expression over the ``age`` column.
    """

    template: str
    function: str
    value: str

    @property
    def column(self) -> str:
        """The column name in long-format tables, which have one row per event type."""
        return self.template.replace("_{}", "")

    def sql(self, condition: str = "TRUE") -> str:
        return f"{self.function}(CASE WHEN {condition} THEN {self.value} END)"


class Feature(NamedTuple):
    event_type: str
    measure: Measure


@dataclass(frozen=True)
class FeatureScheme:
    """Defines the unit of event age, the measures to compute and the event types to exclude.

    ``reach`` is the longest look-back window for event counts, relative to the anchor, or None if unbounded.
    """

    age: Callable[[str, str, DataType], Column]
    measures: tuple[Measure, ...]
    ignored_types: tuple[str, ...] = ()
    reach: timedelta | None = None

    def features_of(self, event_types: Iterable[str]) -> dict[str, Feature]:
        """Return all features for the given event types, keyed by name."""
        return {
            measure.template.format(event_type): Feature(event_type, measure)
            for event_type in event_types
            if event_type not in self.ignored_types
            for measure in self.measures
        }

    def features_named(self, names: Iterable[str]) -> dict[str, Feature]:
        """Resolve names to features, skipping names that this scheme cannot produce."""
        features = {}
        for name in names:
            for measure in self.measures:
                prefix, suffix = measure.template.split("{}")
                event_type = name.removeprefix(prefix).removesuffix(suffix)
                if (
                    prefix + event_type + suffix == name
                    and event_type not in self.ignored_types
                ):
                    features[name] = Feature(event_type, measure)
        return features


def conversion_scheme(
    ignored_types: Sequence[str] = (),
    look_back_secs: Sequence[int | None] = LOOK_BACK_SECS,
) -> FeatureScheme:
    """Build a scheme of counts, recency and tenure in floored seconds. A look-back of ``None`` counts all events."""
    count_measures = [
        (
            Measure("count_{}_all", "sum", "1")
            if secs is None
            else _count_measure(f"count_{{}}_{secs}s", secs)
        )
        for secs in look_back_secs
    ]
    age_measures = [
        Measure("last_{}_secs", "min", "age"),
        Measure("first_{}_secs", "max", "age"),
    ]
    max_look_back = (
        None
        if None in look_back_secs
        else timedelta(seconds=max(look_back_secs, default=0))
    )
    return FeatureScheme(
        times.whole_seconds_between,
        (*count_measures, *age_measures),
        tuple(ignored_types),
        max_look_back,
    )


def churn_scheme(
    ignored_types: Sequence[str] = CHURN_IGNORED_TYPES,
    look_back_days: Sequence[int] = LOOK_BACK_DAYS,
    counts_only: bool = False,
) -> FeatureScheme:
    """Build a scheme of counts, recency and tenure in fractional days."""
    measures = [_count_measure(f"c{days}d_{{}}", days) for days in look_back_days]
    if not counts_only:
        measures += [
            Measure("dLast_{}", "min", "age"),
            Measure("dFirst_{}_days", "max", "age"),
        ]
    return FeatureScheme(
        times.days_between,
        tuple(measures),
        tuple(ignored_types),
        timedelta(max(look_back_days, default=0)),
    )


def _count_measure(template: str, look_back: int) -> Measure:
    return Measure(template, "sum", f"CASE WHEN age < {look_back} THEN 1 END")
