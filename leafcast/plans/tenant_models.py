"""Per-tenant decision tree training and scoring for the raw event store.

All tenants are processed together in a few passes. Trees are stored as DataFrame rows and are never
all collected on one machine. A tree's ``model_name`` is ``<instance>/<company>``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leafcast.models.segmentation import Segmentation
from leafcast.models.tree import Tree
from leafcast.operators import group_trees
from leafcast.operators.anchors import LABEL
from leafcast.operators.features import feature_maps
from leafcast.operators.skew import skew_aware_join
from leafcast.plans import problems
from leafcast.plans.feature_jobs import TENANT_CUSTOMER_COLS, materialize_parsed_events
from leafcast.plans.ingest import EventTable
from leafcast.plans.problems import Problem
from leafcast.runtime import (
    checkpoint,
    rebalance_for_write,
    distribute_library,
    write_and_read,
)
from leafcast.sources import catalog, files
from leafcast.sources.event_lines import parse_events
from leafcast.sources.event_store import TENANT_COLS, EventStore

_MODEL_KEY_COLS = ["model_name"]


def run_store_to_tree_job(
    spark: SparkSession, data_dir: str, target_type: str, output: str
) -> DataFrame:
    """Parse raw event files and train one conversion tree per tenant with ``train_tenants``."""
    events = materialize_parsed_events(
        parse_events(EventStore(spark, data_dir).read(), keep=TENANT_COLS)
    )
    return train_tenants(events, problems.conversion(target_type), output)


def train_tenants(events: DataFrame, problem: Problem, output: str) -> DataFrame:
    """Train a tree for each tenant on its own event types, and return one row per tenant and node.

    Writes ``features``, partitioned by tenant, and ``trees`` with population counts under ``output``.
    """
    features = rebalance_for_write(
        problem.features(events, TENANT_CUSTOMER_COLS), TENANT_COLS
    )
    trees = group_trees.segment_groups(
        write_and_read(features, files.join(output, "features"), TENANT_COLS),
        TENANT_COLS,
    )
    feature_set = problem.name

    def to_json(names: pa.Array, nodes: pa.Array) -> pa.Array:
        results = zip(
            names.to_pylist(), map(Segmentation.from_nodes, nodes.to_pylist())
        )
        return pa.array(
            result.tree.named(name, feature_set)
            .with_counts(result.population)
            .to_json()
            for name, result in results
        )

    documents = trees.select(arrow_udf(to_json, "string")(_model_name_expr(), "nodes"))
    catalog.write_documents(documents, files.join(output, "trees"))
    return trees.select(*TENANT_COLS, inline("nodes"))


def run_store_scoring_job(
    table: EventTable,
    tree_dirs: Sequence[str],
    problem_specs: Sequence[Problem],
    output: str,
) -> DataFrame:
    """Run ``score_tenants`` for each problem using previously saved trees, then write and return the scores."""
    if not problem_specs:
        raise ValueError("name a conversion target, or the present for churn")
    trees = catalog.read_tree_table(table.spark, *tree_dirs)
    # Conversion trees are trained on all valid lines, including those with out-of-range timestamps.
    events = {
        "conversion": table.events().withColumn("ts", col("epoch_secs")),
        "churn": table.typed_events(),
    }
    scores = [
        score_tenants(events[problem.name], problem, trees) for problem in problem_specs
    ]
    return write_and_read(reduce(DataFrame.union, scores), output)


def score_tenants(events: DataFrame, problem: Problem, trees: DataFrame) -> DataFrame:
    """Return each customer's label, leaf, decision path and ``propensity`` (the leaf's stored positive rate).

    Features are computed only for the event types that a tenant's tree splits on. Raises if a tenant has
    customers but not exactly one tree for the problem.
    """
    routes = checkpoint(_build_tree_routes(trees, problem))
    anchors = checkpoint(problem.anchors(events, TENANT_CUSTOMER_COLS))
    valid_models = routes.groupBy(*_MODEL_KEY_COLS).count().where("count = 1")
    if (
        unmatched := anchors.select(_model_name_expr())
        .distinct()
        .join(valid_models, _MODEL_KEY_COLS, "left_anti")
        .first()
    ):
        raise ValueError(
            f"{unmatched.model_name} has customers, but no single {problem.name} tree to score them"
        )

    required_types = routes.select(
        *_MODEL_KEY_COLS, explode("event_types").alias("event_type")
    )
    filtered_events = skew_aware_join(
        events.select("*", _model_name_expr()),
        required_types,
        required_types.columns,
        "left_semi",
    )
    features = feature_maps(
        filtered_events, anchors, problem.scheme, TENANT_CUSTOMER_COLS
    ).select("*", _model_name_expr())
    return group_trees.assign_leaves(features, routes, _MODEL_KEY_COLS).select(
        *TENANT_COLS,
        lit(problem.name).alias("model"),
        "customer_id",
        LABEL,
        "node_id",
        *group_trees.decision_path_columns(),
        expr("rates[node_id] AS propensity"),
    )


def _build_tree_routes(trees: DataFrame, problem: Problem) -> DataFrame:
    """Flatten a problem's nested trees into routes, with per-node positive rates and the required event types."""
    distribute_library(trees.sparkSession)
    schema = StructType.fromDDL(
        f"{group_trees.ROUTES_SCHEMA}, rates array<double>, event_types array<string>"
    )
    arrow_type = to_arrow_type(schema)
    scheme = problem.scheme

    def flatten_tree(features: list[str], root_json: str) -> dict:
        tree = Tree("", "", tuple(features), json.loads(root_json))
        rates = {node_id: node.counts.rate for node_id, node in tree.nodes.items()}
        split_features = scheme.features_named(tree.split_features).values()
        return group_trees.splits_to_routes(tree.splits) | {
            "rates": list(map(rates.get, range(max(rates) + 1))),
            "event_types": sorted({feature.event_type for feature in split_features}),
        }

    def flatten_batch(features: pa.Array, roots: pa.Array) -> pa.Array:
        return pa.array(
            map(flatten_tree, features.to_pylist(), roots.to_pylist()), arrow_type
        )

    problem_trees = trees.where(col("feature_set") == problem.name)
    return problem_trees.select(
        *_MODEL_KEY_COLS,
        inline(array(arrow_udf(flatten_batch, schema)("features", "tree"))),
    )


def _model_name_expr() -> Column:
    return concat_ws("/", *TENANT_COLS).alias("model_name")
