"""Prediction definitions: the eligible cohort, the target cohort and the events used as features.

Users save definitions as JSON in the format described in the README. Unknown keys are ignored.
Any other deviation is rejected, because guessing could silently produce the wrong prediction.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from leafcast.models.filters import (
    Cohort,
    Condition,
    DateRange,
    EventFilter,
    Funnel,
    PropertyTest,
)

logger = logging.getLogger(__name__)

DURATION_UNITS = ("minutes", "hours", "days")


class UnsupportedDefinition(ValueError):
    """Raised when a definition's JSON is malformed or uses an unsupported option."""


@dataclass(frozen=True)
class Definition:
    """A validated prediction definition. Its cohort funnels are already restricted to ``dates``."""

    name: str
    dates: DateRange
    event_filters: tuple[EventFilter, ...]
    eligible: Cohort
    target: Cohort

    @property
    def goals(self) -> list[Funnel]:
        """The non-negated target funnels, whose completion marks the conversion time."""
        return self.target.funnels(negated=False)

    @property
    def feature_filters(self) -> list[EventFilter]:
        """The event filters, excluding event types that complete a goal to prevent label leakage."""
        goal_types = {goal.steps[-1].event_type for goal in self.goals}
        return [
            event_filter
            for event_filter in self.event_filters
            if event_filter.event_type not in goal_types
        ]


def parse_definition(name: str, text: str) -> Definition:
    try:
        document = json.loads(text)
        _require_value(document, "mode", "simple")
        dates = _parse_date_range(document)
        return Definition(
            name=name,
            dates=dates,
            event_filters=tuple(
                map(_event_filter, _get_field(document, "event_filters", list))
            ),
            eligible=_parse_cohort(
                _get_field(document, "eligible_customer_filter", dict), dates
            ),
            target=_parse_cohort(
                _get_field(document, "target_customer_filter", dict), dates
            ),
        )
    except (ValueError, OverflowError, RecursionError) as error:
        raise UnsupportedDefinition(str(error)) from error


def parse_definitions(
    texts: Mapping[str, str],
) -> tuple[list[Definition], dict[str, str]]:
    """Return the supported definitions and, for the rest, error messages keyed by name. Errors are also logged."""
    definitions, errors = [], {}
    for name, text in sorted(texts.items()):
        try:
            definitions.append(parse_definition(name, text))
        except UnsupportedDefinition as error:
            logger.error("definition %s is not supported: %s", name, error)
            errors[name] = str(error)
    return definitions, errors


def _get_field(node: Any, key: str, *types: type) -> Any:
    value = node.get(key) if isinstance(node, dict) else None
    if type(value) not in types:
        raise ValueError(f"{key} is missing or is not of type {types[0].__name__}")
    return value


def _require_value(node: Any, key: str, supported: str | bool) -> None:
    if _get_field(node, key, type(supported)) != supported:
        raise ValueError(f"{key} is {node[key]!r}, but only {supported!r} is supported")


def _parse_cohort(node: dict, dates: DateRange) -> Cohort:
    branches = (
        _get_field(branch, "and_filters", list)
        for branch in _get_field(node, "or_filters", list)
    )
    return Cohort(
        tuple(
            tuple(_parse_condition(entry, dates) for entry in branch)
            for branch in branches
        )
    )


def _parse_condition(node: Any, dates: DateRange) -> Condition:
    filter_node = _get_field(node, "filter", dict)
    predicate = (
        _funnel(filter_node, dates)
        if filter_node.get("type") == "funnel_steps"
        else _property_test(filter_node)
    )
    return Condition(predicate, _get_field(node, "negate", bool))


def _funnel(node: dict, dates: DateRange) -> Funnel:
    _require_value(node, "independent_if_reused", True)
    steps = tuple(map(_event_filter, _get_field(node, "steps", list)))
    return Funnel(
        steps,
        dates & _parse_date_range(node),
        _parse_time_limit(_get_field(node, "duration_filter", dict)),
    )


def _parse_time_limit(node: dict) -> timedelta | None:
    if not _get_field(node, "enabled", bool):
        return None
    duration = _get_field(node, "duration", dict)
    units = _get_field(duration, "units", str)
    if units not in DURATION_UNITS:
        raise ValueError(
            f"units is {units!r}, but only {', '.join(DURATION_UNITS)} are supported"
        )
    limit = timedelta(**{units: _get_field(duration, "count", int, float)})
    return min(limit, datetime.max - datetime.min)


def _event_filter(node: Any) -> EventFilter:
    predicates = tuple(map(_property_test, _get_field(node, "filter", list)))
    return EventFilter(_get_field(node, "type", str), predicates)


def _property_test(node: Any) -> PropertyTest:
    _require_value(node, "type", "attribute")
    attribute = _get_field(node, "attribute", dict)
    constraint = _get_field(node, "constraint", dict)
    _require_value(attribute, "type", "property")
    _require_value(constraint, "type", "string")
    _require_value(constraint, "operator", "equals")
    operands = _get_field(constraint, "operands", list)
    if not all(isinstance(operand, str) for operand in operands):
        raise ValueError("operands must be strings")
    return PropertyTest(_get_field(attribute, "property", str), tuple(operands))


def _parse_date_range(node: dict) -> DateRange:
    bounds = _get_field(node, "date_filter", dict)
    return DateRange(_parse_date(bounds.get("from")), _parse_date(bounds.get("to")))


def _parse_date(value: Any) -> datetime | None:
    if value is None:
        return None
    if not (
        isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII)
    ):
        raise ValueError(f"{value!r} is not a date of the form yyyy-MM-dd")
    return datetime.fromisoformat(value)
