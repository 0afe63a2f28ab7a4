"""Filters on events and customers.

Event filters read the columns ``event_type``, ``ts`` and ``properties``. Strings are compared exactly
and logic is two-valued: a predicate on a missing property is false, so its negation is true.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from leafcast.functions import sql


@dataclass(frozen=True)
class PropertyTest:
    """Matches when an event or profile property equals one of ``values``."""

    name: str
    values: tuple[str, ...]

    def sql(self) -> str:
        return f"coalesce({sql.is_in(f'properties[{sql.literal(self.name)}]', self.values)}, FALSE)"


@dataclass(frozen=True)
class EventFilter:
    """Matches events of one type that satisfy every property predicate."""

    event_type: str
    tests: tuple[PropertyTest, ...] = ()

    def sql(self) -> str:
        type_condition = f"event_type = {sql.literal(self.event_type)}"
        return sql.all_of(
            [type_condition, *(predicate.sql() for predicate in self.tests)]
        )

    def matches(self) -> Column:
        return expr(self.sql())


def event(event_type: str, /, **properties: str | Iterable[str]) -> EventFilter:
    """Build an ``EventFilter``, e.g. ``event("campaign", status=["opened", "clicked"])``."""
    predicates = (
        PropertyTest(name, (values,) if isinstance(values, str) else tuple(values))
        for name, values in properties.items()
    )
    return EventFilter(event_type, tuple(predicates))


@dataclass(frozen=True)
class DateRange:
    """The half-open interval ``start <= ts < end``. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __and__(self, other: DateRange) -> DateRange:
        """Return the intersection of the two ranges."""
        start = max(filter(None, (self.start, other.start)), default=None)
        end = min(filter(None, (self.end, other.end)), default=None)
        return DateRange(start, end)

    def sql(self) -> str:
        bounds = {">=": self.start, "<": self.end}
        return sql.all_of(
            f"ts {op} {sql.literal(bound)}" for op, bound in bounds.items() if bound
        )


ALL_TIME = DateRange()


@dataclass(frozen=True)
class Funnel:
    """Matches one event per step in strictly increasing (``ts``, ``event_id``) order, with gaps allowed.

    ``within`` is the maximum time from the first event to the last. Any event that matches the first
    step can start the funnel.
    """

    steps: tuple[EventFilter, ...]
    dates: DateRange = ALL_TIME
    within: timedelta | None = None

    def __post_init__(self) -> None:
        if not self.steps:
            raise ValueError("a funnel needs at least one step")
        if self.within is not None and self.within < timedelta(0):
            raise ValueError("a funnel's time limit cannot be negative")


@dataclass(frozen=True)
class Condition:
    """A funnel over a customer's events or a predicate on their profile, optionally negated."""

    test: Funnel | PropertyTest
    negate: bool = False


@dataclass(frozen=True)
class Cohort:
    """The customers who meet all conditions of at least one branch."""

    branches: tuple[tuple[Condition, ...], ...]

    def funnels(self, negated: bool = True) -> list[Funnel]:
        """Return the cohort's funnels, including negated ones if ``negated`` is true."""
        return [
            condition.test
            for branch in self.branches
            for condition in branch
            if isinstance(condition.test, Funnel) and (negated or not condition.negate)
        ]
