"""Command-line interface for the batch jobs: ``python -m leafcast <job> --help``.

Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``. Output folders must not already exist.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafcast.functions.times import timestamp_literal
from leafcast.models.schemes import LOOK_BACK_DAYS, LOOK_BACK_SECS, churn_scheme
from leafcast.models.tree import Tree
from leafcast.operators import group_trees, scoring
from leafcast.operators.anchors import CHURN_HORIZON, CUSTOMER_KEY
from leafcast.operators.columns import OUTCOME, with_label
from leafcast.operators.events import filter_valid_events
from leafcast.plans import (
    binning_job,
    definition_job,
    feature_jobs,
    incremental,
    problems,
    record_models,
    segmentation,
    snapshots,
    tenant_models,
)
from leafcast.plans.ingest import EventTable
from leafcast.sources import catalog
from leafcast.sources.event_store import DATE_GLOB, TENANT_COLS, EventStore, Tenant

Job = Callable[[SparkSession, argparse.Namespace], object]


def _utc(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _look_back(text: str) -> int | None:
    return None if text == "all" else int(text)


OPTIONS = {
    "store": dict(required=True, help="root folder of the raw event store"),
    "events": dict(
        required=True,
        help="Parquet table of typed events, or an ingested table with --tenant",
    ),
    "ingested": dict(
        required=True, help="folder of the table that the ingest job keeps"
    ),
    "profiles": dict(required=True, help="Parquet table of customer profiles"),
    "records": dict(required=True, help="folder of JSON feature records"),
    "rows": dict(required=True, help="Parquet feature table"),
    "trees": dict(
        required=True,
        nargs="+",
        help="folders of trees, as the training jobs write them",
    ),
    "definition": dict(
        required=True, nargs="+", type=Path, help="JSON files of prediction definitions"
    ),
    "tenant": dict(required=True, nargs=2, metavar=("INSTANCE", "COMPANY")),
    "date-pattern": dict(
        default=DATE_GLOB, help="pattern for the date folders, such as 2016*"
    ),
    "reload": dict(
        nargs="+", metavar="DATE", help="dates to load again, instead of all new ones"
    ),
    "target": dict(required=True, help="the event type that counts as a conversion"),
    "types": dict(
        required=True, nargs="+", help="the event types to build features from"
    ),
    "now": dict(
        required=True, type=_utc, help="the present, as an ISO date or time in UTC"
    ),
    "since": dict(required=True, type=_utc, help="the first day"),
    "horizon-days": dict(
        type=_days, default=CHURN_HORIZON, help="inactivity that counts as churn"
    ),
    "look-back-secs": dict(
        nargs="+",
        type=_look_back,
        default=LOOK_BACK_SECS,
        help="periods to count in, or all",
    ),
    "look-back-days": dict(
        nargs="+", type=int, default=LOOK_BACK_DAYS, help="periods to count in"
    ),
    "counts-only": dict(action="store_true", help="leave out recency and tenure"),
    "label": dict(help="the key that holds the label, if it is not target"),
    "rules": dict(
        help="rules folder of an earlier run, to apply instead of fitting new rules"
    ),
    "table": dict(required=True, help="folder of the stored table to update"),
    "output": dict(required=True, help="new folder for the results"),
}


def conversion_features(spark: SparkSession, args: argparse.Namespace) -> object:
    """Write one tenant's conversion records for each event type."""
    tenant = Tenant(*args.tenant)
    return feature_jobs.run_conversion_job(
        spark,
        args.store,
        tenant,
        args.date_pattern,
        args.target,
        args.types,
        args.output,
        args.look_back_secs,
    )


def churn_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every tenant's churn records."""
    now_epoch_secs = args.now.replace(tzinfo=UTC).timestamp()
    scheme = churn_scheme(
        look_back_days=args.look_back_days, counts_only=args.counts_only
    )
    feature_jobs.run_churn_job(
        spark, args.store, now_epoch_secs, args.output, args.horizon_days, scheme=scheme
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load the raw event store into a typed table."""
    store = EventStore(spark, args.store)
    table = EventTable(spark, args.table)
    if args.reload:
        table.load(store, args.reload)
    return {"loaded": args.reload or table.load_new(store)}


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh a stored conversion feature table with the events that arrived by --now."""
    view = incremental.create_conversion_feature_view(spark, args.table, args.target)
    incremental.load_by_month(
        view,
        _read_events(spark, args).filter(
            col("arrived_at") <= timestamp_literal(args.now)
        ),
    )


def refresh_store(spark: SparkSession, args: argparse.Namespace) -> object:
    """Ingest new and late-arriving files, and refresh every tenant's conversion and churn features."""
    return {
        "loaded": incremental.StoreFeatures(spark, args.table, args.target).refresh(
            EventStore(spark, args.store)
        )
    }


def weekly_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill weekly point-in-time snapshots of churn features."""
    snapshot_dates = snapshots.get_weekly_dates(args.since.date(), args.now.date())
    snapshots.write_snapshots(
        _read_events(spark, args),
        snapshot_dates,
        args.types,
        snapshots.get_snapshot_table(spark, args.table),
    )


def bin_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit bins for JSON feature records, and write the rules and the recoded records."""
    binning_job.run_binning_job(
        spark, args.records, args.output, args.rules, args.label or OUTCOME
    )


def train(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train an annotated tree on JSON feature records."""
    return record_models.run_modelling_job(
        spark, args.records, args.output, args.label
    ).summary()


def train_feature_sets(spark: SparkSession, args: argparse.Namespace) -> object:
    """Bin each feature set that conversion-features wrote, and train an annotated tree on it."""
    results = record_models.run_feature_set_job(
        spark, args.records, args.types, args.output
    )
    return {name: result.summary() for name, result in results.items()}


def scorecard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bin JSON feature records, and write the rules with a logistic regression coefficient for each bin."""
    record_models.run_scorecard_job(spark, args.records, args.output, args.label)


def churn_model(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train an annotated churn tree on typed events."""
    churn_cutoff = args.now - args.horizon_days
    return segmentation.run_churn_model_job(
        _read_events(spark, args), churn_cutoff, args.output
    ).summary()


def store_to_tree(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train one conversion tree per tenant from the raw event store."""
    return _summarize_segmentations(
        tenant_models.run_store_to_tree_job(
            spark, args.store, args.target, args.output
        ),
        TENANT_COLS,
    )


def store_churn_model(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train one churn tree per tenant of an ingested table."""
    events_df = EventTable(spark, args.ingested).typed_events()
    problem = problems.churn(args.now - args.horizon_days)
    return _summarize_segmentations(
        tenant_models.train_tenants(events_df, problem, args.output), TENANT_COLS
    )


def annotate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Annotate stored trees with per-node class counts from a feature table, and write the result."""
    labelled_df = with_label(spark.read.parquet(args.rows))
    segmentation.run_annotation_job(
        labelled_df, _trees(spark, args, "training"), args.output
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a feature table with stored trees, and write each row's leaf, prediction and rule path."""
    trees = _trees(spark, args, "training")
    _write_scores(
        scoring.score(spark.read.parquet(args.rows), trees), trees, args.output
    )


def score_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score customers from their events: with conversion trees given --target, with churn trees given --now."""
    if bool(args.target) == bool(args.now):
        raise ValueError("give either --target or --now")
    [problem], events_df = _problems(args), _read_events(spark, args)
    trees = _trees(spark, args, problem.name)
    scored_df = scoring.score_from_events(
        events_df, problem.anchors(events_df, CUSTOMER_KEY), problem.scheme, trees
    )
    _write_scores(scored_df, trees, args.output)


def score_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each tenant of an ingested table with its own trees: conversion given --target, churn given --now."""
    tenant_models.run_store_scoring_job(
        EventTable(spark, args.ingested), args.trees, _problems(args), args.output
    )


def predict(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run prediction definitions, and write each one's tree, AUC and lift."""
    events_df = _read_events(spark, args)
    profiles_df = spark.read.parquet(args.profiles)
    return _summarize_segmentations(
        definition_job.run_definitions(
            events_df, profiles_df, _read_definition_texts(args), args.output
        ),
        ["definition_name"],
    )


def predict_store(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run prediction definitions for one or every tenant of an ingested table."""
    table = EventTable(spark, args.ingested)
    tenant = args.tenant and Tenant(*args.tenant)
    nodes_df = definition_job.run_tenant_definitions(
        table, _read_definition_texts(args), args.output, tenant
    )
    return _summarize_segmentations(nodes_df, [*TENANT_COLS, "definition_name"])


def _read_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    event_table = EventTable(spark, args.events)
    if event_table.exists() != bool(args.tenant):
        raise ValueError("--tenant is needed for an ingested table, and only for one")
    if args.tenant:
        return event_table.typed_events(Tenant(*args.tenant))
    return filter_valid_events(spark.read.parquet(args.events))


def _problems(args: argparse.Namespace) -> list[problems.Problem]:
    selected_problems = [problems.conversion(args.target)] if args.target else []
    return (
        [*selected_problems, problems.churn(args.now - args.horizon_days)]
        if args.now
        else selected_problems
    )


def _trees(
    spark: SparkSession, args: argparse.Namespace, feature_set: str
) -> list[Tree]:
    if trees := catalog.collect_trees(
        catalog.read_tree_table(spark, *args.trees), feature_set
    ):
        return trees
    raise ValueError(
        f"no {feature_set} tree in {args.trees}; see the jobs score, score-events and score-store"
    )


def _read_definition_texts(args: argparse.Namespace) -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8") for path in args.definition}


def _write_scores(
    scored_df: DataFrame, trees: Sequence[Tree], output_path: str
) -> None:
    explained_df = scoring.with_rule_paths(scored_df, trees)
    explained_df.select(
        "customer_id", *scoring.LEAF_KEY, "prediction", "rule_path"
    ).write.parquet(output_path)


def _summarize_segmentations(
    nodes_df: DataFrame, group_cols: Sequence[str]
) -> dict[str, list]:
    return {
        "/".join(key): result.summary()
        for key, result in group_trees.iter_segmentations(nodes_df, group_cols)
    }


# A trailing question mark makes an option optional for that job.
JOBS: dict[Job, tuple[str, ...]] = {
    conversion_features: (
        "store",
        "tenant",
        "date-pattern",
        "target",
        "types",
        "look-back-secs",
        "output",
    ),
    churn_features: (
        "store",
        "now",
        "horizon-days",
        "look-back-days",
        "counts-only",
        "output",
    ),
    ingest: ("store", "table", "reload"),
    refresh: ("events", "tenant?", "target", "now", "table"),
    refresh_store: ("store", "target", "table"),
    weekly_snapshots: ("events", "tenant?", "types", "since", "now", "table"),
    bin_records: ("records", "label", "rules", "output"),
    train: ("records", "label", "output"),
    train_feature_sets: ("records", "types", "output"),
    scorecard: ("records", "label", "output"),
    churn_model: ("events", "tenant?", "now", "horizon-days", "output"),
    store_to_tree: ("store", "target", "output"),
    store_churn_model: ("ingested", "now", "horizon-days", "output"),
    annotate: ("rows", "trees", "output"),
    score: ("rows", "trees", "output"),
    score_events: (
        "events",
        "tenant?",
        "trees",
        "target?",
        "now?",
        "horizon-days",
        "output",
    ),
    score_store: ("ingested", "trees", "target?", "now?", "horizon-days", "output"),
    predict: ("events", "tenant?", "profiles", "definition", "output"),
    predict_store: ("ingested", "tenant?", "definition", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="leafcast", description="Conversion and churn jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            name = option.removesuffix("?")
            subparser.add_argument(
                f"--{name}",
                **OPTIONS[name] | ({} if name == option else {"required": False}),
            )
    args = parser.parse_args(argv)
    report = args.job(SparkSession.builder.getOrCreate(), args)
    if report is not None:
        print(json.dumps(report, indent=2))
