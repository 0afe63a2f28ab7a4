"""Skew-aware matching of ordered, time-limited funnels.

For an event that matches step j, ``start_j`` is the latest start time of any match of steps 1..j
ending at that event. It is the maximum ``start_(j-1)`` of the preceding events, so each step costs
one running maximum over the same sorted rows, with no self-join. Tracking only the latest start is
sufficient: if it exceeds the time limit, every earlier start does too.

A hot customer's events are split into chunks, so a match may begin in an earlier chunk.
``needs_j`` is the minimum number of leading steps that must be matched in earlier chunks.
A second pass, over one summary row per chunk, propagates the start times of those partial matches.

One window per step makes the query plan too deep for long funnels, so they fold over each chunk's events instead.

Timestamp ties are broken by ``event_id``. Without that column, steps require strictly increasing timestamps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, count, expr, lit, when

from leafcast.functions import sql
from leafcast.models.filters import Funnel
from leafcast.operators.events import matches_any, pushdown_predicate
from leafcast.operators.ordering import CHUNK, plan_chunks

# customer_id comes first because Spark sorts fastest when the leading key has high cardinality.
_TIMELINE = ("customer_id", "track")
_EVENT_ORDER = ("ts", "event_id")
_STEPS_PER_MASK = 63

MAX_WINDOW_STEPS = 8


def completion_times(events: DataFrame, funnels: Mapping[str, Funnel]) -> DataFrame:
    """Return each customer's earliest completion time, with one column per named funnel.

    Only customers who completed at least one funnel are included. Funnel names must be plain SQL
    identifiers. Scans and shuffles are shared between funnels.
    """
    funnels_by_matcher = defaultdict(dict)
    for name, funnel in funnels.items():
        multi_step_matcher = (
            _ordered_completions
            if len(funnel.steps) <= MAX_WINDOW_STEPS
            else _array_state_completions
        )
        funnels_by_matcher[
            multi_step_matcher if len(funnel.steps) > 1 else _one_step_completions
        ][name] = funnel
    completion_dfs = [
        matcher(events, batch) for matcher, batch in funnels_by_matcher.items()
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            completion_dfs,
        )
        .filter(f"coalesce({', '.join(funnels)}) IS NOT NULL")
        .groupBy("customer_id")
        .agg(*[expr(f"min({name}) AS {name}") for name in funnels])
    )


def funnel_completions(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Return the customers who completed the funnel, with their earliest ``completed_ts``."""
    return completion_times(events, {"completed_ts": funnel})


def step_counts(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Count the customers reaching each step within the time limit, with the step-to-step conversion rate."""
    steps = range(1, len(funnel.steps) + 1)
    prefixes = {f"step_{k}": replace(funnel, steps=funnel.steps[:k]) for k in steps}
    counts_df = completion_times(events, prefixes).agg(
        array(*map(count, prefixes)).alias("reached")
    )
    return counts_df.selectExpr(
        "reached", "posexplode(reached) AS (position, n_customers)"
    ).selectExpr(
        "position + 1 AS step",
        "n_customers",
        "try_divide(n_customers, get(reached, position - 1)) AS step_rate",
    )


def _relevant(events: DataFrame, funnels: Collection[Funnel]) -> DataFrame:
    steps = [step for funnel in funnels for step in funnel.steps]
    return events.filter(
        pushdown_predicate(steps, [funnel.dates for funnel in funnels])
    )


def _one_step_completions(
    events: DataFrame, funnels: Mapping[str, Funnel]
) -> DataFrame:
    return _relevant(events, funnels.values()).select(
        "customer_id",
        *[
            when(matches_any(funnel.steps, funnel.dates), col("ts")).alias(name)
            for name, funnel in funnels.items()
        ],
    )


def _ordered_completions(events: DataFrame, funnels: Mapping[str, Funnel]) -> DataFrame:
    """Compute multi-step completion times with window functions. May return multiple rows per customer."""
    tracks, track_by_funnel = _deduplicate_tracks(funnels)
    n_steps = len(tracks[0].steps)
    matches_df = _match_steps(events, tracks)
    chunk_plan = plan_chunks(matches_df, _TIMELINE, _EVENT_ORDER)

    def completion_sql(name: str, end: str, start: str) -> str:
        time_limit = funnels[name].within
        condition = (
            f"{start} IS NOT NULL"
            if time_limit is None
            else f"{end} - {start} <= {sql.literal(time_limit)}"
        )
        return (
            f"CASE WHEN track = {track_by_funnel[name]} AND {condition} THEN {end} END"
        )

    local_exprs = {
        name: completion_sql(name, "ts", f"start_{len(f.steps)}")
        for name, f in funnels.items()
    }
    if chunk_plan is None:
        starts_df = _with_match_starts(matches_df, _TIMELINE, n_steps)
        return starts_df.selectExpr(
            "customer_id", *[f"{local_exprs[name]} AS {name}" for name in funnels]
        )

    if chunk_plan.has_large_ties():
        # Duplicate events cannot be split across chunks, so deduplicate them before the window shuffle.
        matches_df = matches_df.distinct()
    starts_df = _with_match_starts(
        chunk_plan.assign(matches_df), (*_TIMELINE, CHUNK), n_steps
    )
    lengths = {len(funnel.steps) for funnel in funnels.values()}
    chunks_df = _propagate_starts(
        _summarise_chunks(starts_df, local_exprs, lengths), n_steps
    )
    earliest_exprs = []
    for name, funnel in funnels.items():
        last = len(funnel.steps)
        cross_chunk_exprs = [
            completion_sql(name, f"first_{last}_after_{i}", f"carried[{i}]")
            for i in range(1, last)
        ]
        earliest_exprs.append(
            f"least({name}, {', '.join(cross_chunk_exprs)}) AS {name}"
        )
    return chunks_df.selectExpr("customer_id", *earliest_exprs)


def _array_state_completions(
    events: DataFrame, funnels: Mapping[str, Funnel]
) -> DataFrame:
    """Compute completion times by folding events into a state array, keeping the query plan depth constant.

    Each slot holds one step's ``start`` and ``needs``. An event copies slot j-1 into slot j for every step j
    it matches. ``ends`` holds the earliest time the chunk reaches the last step for each ``needs`` value.
    """
    matches_df = _match_steps(events, list(funnels.values()))
    plan = plan_chunks(matches_df, _TIMELINE, _EVENT_ORDER)
    ts_type = matches_df.schema["ts"].dataType.simpleString()
    masks = ", ".join(name for name in matches_df.columns if name.startswith("hits_"))
    n_steps = f"array({', '.join(str(len(funnel.steps)) for funnel in funnels.values())})[track]"
    time_limits = ", ".join(
        f"CAST({sql.literal(funnel.within)} AS INTERVAL SECOND)"
        for funnel in funnels.values()
    )

    def matches_step_sql(step: str) -> str:
        return f"bit_get(event.masks[({step}) DIV {_STEPS_PER_MASK}], ({step}) % {_STEPS_PER_MASK}) = 1"

    def within_limit_sql(start: str, end: str) -> str:
        return f"({end} - {start} <= array({time_limits})[track]) IS NOT FALSE"

    penultimate_slot = f"state.slots[{n_steps} - 2]"
    prior_start = "get(state.carried, reached.needs - 1)"
    summary_sql = f"""aggregate(
        sort_array(collect_set(struct(ts, event_id, array({masks}) AS masks))),
        struct(transform(sequence(1, {n_steps}), j -> struct(NULL::{ts_type} AS start, j AS needs)) AS slots,
               array()::array<struct<ts: {ts_type}, needs: int>> AS ends),
        (state, event) -> struct(
            transform(state.slots, (slot, j) -> CASE WHEN NOT {matches_step_sql("j")} THEN slot
                WHEN j = 0 THEN struct(event.ts AS start, 0 AS needs) ELSE state.slots[j - 1] END),
            IF({matches_step_sql(f"{n_steps} - 1")} AND {within_limit_sql(f"{penultimate_slot}.start", "event.ts")}
                    AND NOT array_contains(state.ends.needs, {penultimate_slot}.needs),
                concat(state.ends, array(struct(event.ts AS ts, {penultimate_slot}.needs AS needs))), state.ends)))"""
    completion_sql = f"""aggregate(
        sort_array(collect_list(struct({CHUNK}, summary))).summary,
        struct(array()::array<{ts_type}> AS carried, NULL::{ts_type} AS completed),
        (state, chunk) -> struct(
            transform(chunk.slots, reached -> coalesce(reached.start, {prior_start})),
            least(state.completed, array_min(filter(chunk.ends, reached ->
                reached.needs = 0 OR {prior_start} IS NOT NULL AND {within_limit_sql(prior_start, "reached.ts")}).ts))),
        state -> state.completed)"""
    return (
        (plan.assign(matches_df) if plan else matches_df.withColumn(CHUNK, lit(0)))
        .groupBy(*_TIMELINE, CHUNK)
        .agg(expr(summary_sql).alias("summary"))
        .groupBy(*_TIMELINE)
        .agg(expr(completion_sql).alias("completed"))
        .selectExpr(
            "customer_id",
            *[
                f"IF(track = {i}, completed, NULL) AS {name}"
                for i, name in enumerate(funnels)
            ],
        )
    )


def _deduplicate_tracks(
    funnels: Mapping[str, Funnel],
) -> tuple[list[Funnel], dict[str, int]]:
    """Return the distinct step sequences (tracks), longest first, and each funnel's track index.

    A funnel reuses another's track if it is a prefix of that funnel or differs only in its time limit.
    """
    tracks = []
    track_by_prefix = {}
    track_by_funnel = {}
    for name, funnel in sorted(funnels.items(), key=lambda item: -len(item[1].steps)):
        if (funnel.dates, funnel.steps) not in track_by_prefix:
            for length in range(1, len(funnel.steps) + 1):
                track_by_prefix[funnel.dates, funnel.steps[:length]] = len(tracks)
            tracks.append(funnel)
        track_by_funnel[name] = track_by_prefix[funnel.dates, funnel.steps]
    return tracks, track_by_funnel


def _match_steps(events: DataFrame, tracks: Sequence[Funnel]) -> DataFrame:
    """Return one narrow row per track and matching event, with the matched steps encoded in bitmask columns."""

    def mask_sql(track: Funnel, offset: int) -> str:
        steps = track.steps[offset : offset + _STEPS_PER_MASK]
        bits = sql.sum_of(
            [f"IF({step.sql()}, {1 << j}L, 0L)" for j, step in enumerate(steps)]
            or ["0L"]
        )
        return f"IF({track.dates.sql()}, {bits}, 0L)"

    offsets = range(0, max(len(track.steps) for track in tracks), _STEPS_PER_MASK)
    masks = [f"hits_{i}" for i in range(len(offsets))]
    rows = [
        ", ".join([str(i), *(mask_sql(track, offset) for offset in offsets)])
        for i, track in enumerate(tracks)
    ]
    order = [name for name in _EVENT_ORDER if name in events.columns]
    matches_df = (
        _relevant(events, tracks)
        .selectExpr(
            "customer_id",
            *order,
            f"stack({len(rows)}, {', '.join(rows)}) AS (track, {', '.join(masks)})",
        )
        .filter(sql.any_of(f"{name} != 0" for name in masks))
    )
    if "event_id" not in order:
        # Merge events with the same timestamp, so together they advance a match by only one step.
        merged_df = matches_df.groupBy(*_TIMELINE, "ts").agg(
            *[bit_or(name).alias(name) for name in masks]
        )
        matches_df = merged_df.withColumn("event_id", col("ts"))
    return matches_df


def _hits(step: int) -> str:
    mask_index, bit = divmod(step - 1, _STEPS_PER_MASK)
    return f"bit_get(hits_{mask_index}, {bit}) = 1"


def _preceding_window_sql(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def _with_match_starts(
    matches_df: DataFrame, partition_cols: Sequence[str], n_steps: int
) -> DataFrame:
    """Add ``start_j`` and ``needs_j`` for every step, computed within each window partition."""
    window_sql = _preceding_window_sql(partition_cols, _EVENT_ORDER)
    starts_df = matches_df.selectExpr(
        "*",
        f"last(event_id) {window_sql} <=> event_id AS is_copy",
        f"CASE WHEN {_hits(1)} THEN ts END AS start_1",
        f"CASE WHEN {_hits(1)} THEN 0 END AS needs_1",
    )
    for j in range(2, n_steps + 1):
        matches_step = f"{_hits(j)} AND NOT is_copy"
        starts_df = starts_df.selectExpr(
            "*",
            f"CASE WHEN {matches_step} THEN max(start_{j - 1}) {window_sql} END AS start_{j}",
            f"CASE WHEN {matches_step} THEN coalesce(min(needs_{j - 1}) {window_sql}, {j - 1}) END AS needs_{j}",
        )
    return starts_df


def _summarise_chunks(
    starts_df: DataFrame, local_exprs: Mapping[str, str], lengths: Collection[int]
) -> DataFrame:
    """Aggregate each chunk to its local completion times and each step's latest start and minimum ``needs``.

    For each funnel length j, ``first_j_after_i`` is the earliest time the chunk completes a match whose
    first i steps must come from earlier chunks.
    """
    steps = range(1, max(lengths))
    agg_exprs = [
        *[f"min({completion}) AS {name}" for name, completion in local_exprs.items()],
        *[f"max(start_{j}) AS start_{j}" for j in steps],
        *[f"min(needs_{j}) AS needs_{j}" for j in steps],
        *[
            f"min(CASE WHEN needs_{j} = {i} THEN ts END) AS first_{j}_after_{i}"
            for j in lengths
            for i in range(1, j)
        ],
    ]
    return starts_df.groupBy(*_TIMELINE, CHUNK).agg(*map(expr, agg_exprs))


def _propagate_starts(chunks_df: DataFrame, n_steps: int) -> DataFrame:
    """Add the ``carried`` array, where element j is the latest start of a j-step match ending in an earlier chunk."""
    window_sql = _preceding_window_sql(_TIMELINE, [CHUNK])
    chunks_df = chunks_df.withColumn("carried", array(lit(None)))
    for j in range(1, n_steps):
        # A match that needs fewer steps from previous chunks starts no earlier, so the minimum needs_j suffices.
        latest_start = f"max(coalesce(start_{j}, carried[needs_{j}])) {window_sql}"
        chunks_df = chunks_df.withColumn(
            "carried", expr(f"concat(carried, array({latest_start}))")
        )
    return chunks_df
