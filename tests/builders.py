"""Builders for small test inputs. All customers, events and raw lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leafcast.operators.events import filter_valid_events
from leafcast.runtime import create_small_dataframe
from leafcast.sources.event_store import encode_type_dir
from leafcast.sources.warehouse import EVENT_SCHEMA, SCHEMAS

START = datetime(2016, 1, 1)
DAY = 86400


class Event(NamedTuple):
    event_id: int
    customer_id: int | None
    event_type: str | None
    ts: datetime | None
    properties: dict | None
    arrived_at: datetime


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_timeline(*entries: tuple) -> list[Event]:
    """Build events with sequential IDs from (customer, type, seconds[, properties]) tuples."""
    return [
        Event(
            event_id,
            customer,
            event_type,
            timestamp_at(seconds),
            rest[0] if rest else None,
            timestamp_at(seconds),
        )
        for event_id, (customer, event_type, seconds, *rest) in enumerate(entries)
    ]


def make_event_table(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return filter_valid_events(create_small_dataframe(spark, events, EVENT_SCHEMA))


def make_profile_table(
    spark: SparkSession, profiles: dict[int, dict | None]
) -> DataFrame:
    return create_small_dataframe(spark, profiles.items(), SCHEMAS["customer_profiles"])


def make_random_events(
    seed: int,
    n_events: int,
    n_customers: int,
    types: Sequence[str],
    n_moments: int,
    step: float = 60,
) -> list[Event]:
    """Generate shuffled events with tied timestamps, duplicates and nulls. About a third belong to customer 0."""
    rng = random.Random(seed)
    events = []
    for event_id in range(n_events):
        customer = 0 if rng.random() < 1 / 3 else rng.randrange(1, n_customers)
        status = rng.choice(["delivered", "delivered", "opened", "Delivered", None])
        properties = rng.choice(
            [
                None,
                {},
                *[{"status": status}] * 4,
                {"status": status, "n": str(event_id)},
            ]
        )
        ts = timestamp_at(step * rng.randrange(n_moments))
        arrived_at = ts + timedelta(days=rng.choice([0, 0, 0, 1, 20]))
        event = Event(event_id, customer, rng.choice(types), ts, properties, arrived_at)
        if rng.random() < 0.04:
            event = event._replace(
                **{rng.choice(["customer_id", "event_type", "ts"]): None}
            )
        events += [event] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(events)
    return events


def make_raw_line(
    customer: object, event_type: object, timestamp: object, **properties: object
) -> str:
    data = {
        "customer_id": customer,
        "type": event_type,
        "timestamp": timestamp,
        "properties": properties,
    }
    return json.dumps({"type": "add_event", "data": data})


def write_store_file(
    root: Path,
    event_type: str,
    day: str,
    lines: Iterable[str],
    tenant: str = "main/p1",
    name: str = "0.json",
) -> None:
    write_lines(
        root / tenant / "add_event" / encode_type_dir(event_type) / day / name, lines
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_documents(directory: Path) -> list[dict]:
    texts = [
        path.read_text(encoding="utf-8") for path in sorted(directory.rglob("part-*"))
    ]
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def make_property_filter(name: str, *values: str) -> dict:
    return {
        "type": "attribute",
        "attribute": {"type": "property", "property": name},
        "constraint": {
            "type": "string",
            "operator": "equals",
            "operands": list(values),
        },
    }


def step(event_type: str, *tests: dict) -> dict:
    return {"type": event_type, "filter": list(tests)}


def make_funnel(
    *steps: dict | str, minutes: float | None = None, dates: dict | None = None
) -> dict:
    return {
        "type": "funnel_steps",
        "steps": [step(entry) if isinstance(entry, str) else entry for entry in steps],
        "date_filter": dates or {},
        "duration_filter": {
            "enabled": minutes is not None,
            "duration": {"count": minutes or 0, "units": "minutes"},
        },
        "independent_if_reused": True,
    }


def negate_filter(condition: dict) -> dict:
    return {"filter": condition, "negate": True}


def definition(
    eligible: list[list[dict]],
    target: list[list[dict]],
    events: list[dict],
    **overrides: object,
) -> dict:
    def make_cohort_filter(branches: list[list[dict]]) -> dict:
        conditions = [
            [c if "negate" in c else {"filter": c, "negate": False} for c in b]
            for b in branches
        ]
        return {"or_filters": [{"and_filters": branch} for branch in conditions]}

    cohorts = {
        "eligible_customer_filter": make_cohort_filter(eligible),
        "target_customer_filter": make_cohort_filter(target),
    }
    return (
        {"mode": "simple", "date_filter": {}, "event_filters": events}
        | cohorts
        | overrides
    )
