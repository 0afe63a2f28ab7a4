"""Evaluating prediction definitions. All definitions share the same passes over the events."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    explode,
    expr,
    lit,
    when,
)

from leafcast.functions import sql
from leafcast.models.definition import Definition
from leafcast.models.schemes import conversion_scheme
from leafcast.operators.anchors import CUSTOMER_KEY, LABEL
from leafcast.operators.cohorts import CustomerFacts
from leafcast.operators.events import matches_any, pushdown_predicate
from leafcast.runtime import checkpoint

SCHEME = conversion_scheme()

# A definition's 1-based position in the list. Unlike its name, it is short and safe in a directory name.
DEFINITION_NUMBER = "definition_number"


def definition_labels(
    profiles: DataFrame, events: DataFrame, definitions: Sequence[Definition]
) -> DataFrame:
    """Return one row per definition and eligible profile, labelled by target cohort membership."""
    facts = _build_customer_facts(profiles, events, definitions)
    labelled_df = _explode_eligible_definitions(
        facts.rows, facts, definitions, anchor_of=lambda definition: "NULL"
    )
    return _with_definition_name(labelled_df, definitions).drop(
        DEFINITION_NUMBER, "anchor_ts"
    )


def definition_anchors(
    profiles: DataFrame, events: DataFrame, definitions: Sequence[Definition]
) -> DataFrame:
    """Return the label and anchor timestamp per ``DEFINITION_NUMBER`` and eligible customer.

    Positives are anchored at their first completion of any of the definition's goals. All other
    customers are anchored at their last event in its date range, or at null if there is none.
    """
    facts = _build_customer_facts(profiles, events, definitions)
    ranges = list(dict.fromkeys(definition.dates for definition in definitions))
    last_ts_sql = ", ".join(
        f"max(CASE WHEN {dates.sql()} THEN ts END)" for dates in ranges
    )
    last_seen = events.groupBy(*CUSTOMER_KEY).agg(
        expr(f"array({last_ts_sql}) AS last_ts")
    )

    def build_anchor_sql(definition: Definition) -> str:
        is_positive = facts.is_member(definition.target)
        completed_ts = facts.first_completion(definition.goals)
        return f"coalesce(CASE WHEN {is_positive} THEN {completed_ts} END, last_ts[{ranges.index(definition.dates)}])"

    return _explode_eligible_definitions(
        facts.rows.join(last_seen, list(CUSTOMER_KEY), "left"),
        facts,
        definitions,
        build_anchor_sql,
    )


def filter_events_by_definition(
    events: DataFrame, definitions: Sequence[Definition]
) -> DataFrame:
    """Return each event once for every definition whose date range and event filters it matches."""
    names = array(
        *[when(matches_any(d.event_filters, d.dates), lit(d.name)) for d in definitions]
    )
    return (
        _relevant(events, definitions)
        .select(explode(names.cast("array<string>")).alias("definition_name"), "*")
        .filter("definition_name IS NOT NULL")
    )


def definition_features(
    profiles: DataFrame,
    events: DataFrame,
    definitions: Sequence[Definition],
    layout_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Compute labelled features for all definitions, in the ``feature_rows`` or ``feature_maps`` layout.

    Each event carries a match flag per definition, so it is shuffled once however many it matches. It
    is joined only to the anchors of definitions that use its event type.
    """
    anchors = checkpoint(definition_anchors(profiles, events, definitions))
    flags = concat(
        *[
            when(matches_any(d.feature_filters, d.dates), "y").otherwise("n")
            for d in definitions
        ]
    )
    flagged_df = _relevant(events, definitions).select(
        *CUSTOMER_KEY, "event_type", "ts", flags.alias("feeds")
    )
    is_match = expr(f"substring(feeds, {DEFINITION_NUMBER}, 1) = 'y'")
    types_per_definition = (
        sorted({sql.literal(entry.event_type) for entry in d.feature_filters})
        for d in definitions
    )
    type_arrays_sql = ", ".join(
        f"array({', '.join(names)})" for names in types_per_definition
    )
    types = expr(
        f"element_at(CAST(array({type_arrays_sql}) AS array<array<string>>), {DEFINITION_NUMBER})"
    )
    return _with_definition_name(
        layout_fn(flagged_df, anchors, SCHEME, where=is_match, types=types), definitions
    )


def _build_customer_facts(
    profiles: DataFrame, events: DataFrame, definitions: Sequence[Definition]
) -> CustomerFacts:
    return CustomerFacts(
        profiles,
        events,
        [cohort for d in definitions for cohort in (d.eligible, d.target)],
    )


def _explode_eligible_definitions(
    df: DataFrame,
    facts: CustomerFacts,
    definitions: Sequence[Definition],
    anchor_of: Callable[[Definition], str],
) -> DataFrame:
    """Explode each customer into one row, with label and anchor, per definition they are eligible for."""
    stack_rows = [
        f"{number}, {facts.is_member(d.eligible)}, int({facts.is_member(d.target)}), {anchor_of(d)}"
        for number, d in enumerate(definitions, start=1)
    ] or ["0, FALSE, 0, CAST(NULL AS timestamp_ntz)"]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({DEFINITION_NUMBER}, eligible, {LABEL}, anchor_ts)"
    return df.selectExpr(*CUSTOMER_KEY, stack_sql).filter("eligible").drop("eligible")


def _with_definition_name(
    df: DataFrame, definitions: Sequence[Definition]
) -> DataFrame:
    names = lit([definition.name for definition in definitions]).cast("array<string>")
    return df.select(
        element_at(names, col(DEFINITION_NUMBER)).alias("definition_name"), "*"
    )


def _relevant(events: DataFrame, definitions: Sequence[Definition]) -> DataFrame:
    filters = [
        entry for definition in definitions for entry in definition.event_filters
    ]
    return events.filter(
        pushdown_predicate(filters, [definition.dates for definition in definitions])
    )
