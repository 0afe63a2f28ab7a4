"""Run prediction definitions end to end: build cohorts and features, fit a tree, and compute AUC and lift.

All definitions and tenants share the same passes over the data, so adding more triggers no extra Spark jobs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    explode,
    expr,
    from_json,
    inline,
    lit,
    split,
    struct,
)

from leafcast.models.definition import parse_definitions
from leafcast.models.segmentation import Segmentation
from leafcast.models.tree import ROOT
from leafcast.operators import group_trees
from leafcast.operators.definitions import SCHEME, definition_features
from leafcast.operators.features import feature_maps
from leafcast.operators.sampling import EVALUATION, TRAINING
from leafcast.plans.ingest import EventTable
from leafcast.runtime import checkpoint, materialize_as_parquet, create_small_dataframe
from leafcast.sources import catalog
from leafcast.sources.event_store import TENANT_COLS, Tenant

_DEFINITION_NAME_COL = "definition_name"

_EMPTY_TREE_SQL = f"""array(struct({ROOT}L AS node_id, string(NULL) AS split_feature, double(NULL) AS threshold,
    {", ".join(f"0L AS {name}" for name in group_trees.COUNT_COLUMNS)}))"""


def run_definitions(
    events_df: DataFrame,
    profiles_df: DataFrame,
    raw_definitions: Mapping[str, str],
    output_path: str,
) -> DataFrame:
    """Run JSON definitions, keyed by name, and write one JSON result per definition to ``output_path``.

    An unsupported definition produces a result with an ``error`` field and does not block the others. Returns
    one row per definition and node, with the node's class counts and the definition's training and evaluation AUC.
    """
    return _run(events_df, profiles_df, raw_definitions, output_path, scope={})


def run_tenant_definitions(
    event_table: EventTable,
    raw_definitions: Mapping[str, str],
    output_path: str,
    tenant: Tenant | None = None,
) -> DataFrame:
    """Run definitions, as in ``run_definitions``, on the ingested events of one tenant or of each tenant separately.

    The store has no profiles, so every customer with an event is treated as a profile without properties.
    A tenant without eligible customers gets a result document, but no rows in the returned DataFrame.
    """
    events_df = event_table.typed_events(tenant)
    # Directory names cannot contain slashes, so this key is unique across tenants and the tenant can be parsed from it.
    customer_key = concat_ws("/", *TENANT_COLS, "customer_id").alias("customer_id")
    # Spark underestimates data extracted from a variant and would broadcast it. Materializing the events
    # with plain types gives accurate size statistics and decodes their properties only once.
    events_df = materialize_as_parquet(
        events_df.select(customer_key, "event_type", "ts", "properties")
    )
    scope = {
        name: split("customer_id", "/")[index] for index, name in enumerate(TENANT_COLS)
    }
    customers_df = checkpoint(events_df.select("customer_id").distinct())
    profiles_df = customers_df.withColumn(
        "properties", lit(None).cast("map<string, string>")
    )
    return _run(events_df, profiles_df, raw_definitions, output_path, scope).filter(
        "n_pos + n_neg > 0"
    )


def build_result_document(segmentation: Segmentation) -> dict:
    """Build the user-facing result document. The tree's counts cover all eligible customers."""
    tree = segmentation.tree.with_counts(segmentation.population)
    node_metadata = {
        node_id: {
            "name": node_id,
            "allowed_attributes": tree.features,
            "expression": node.rule_path,
        }
        | ({"children": []} if node.is_leaf else {})
        for node_id, node in tree.nodes.items()
    }
    statistics = {}
    for split_name, counts in (
        (TRAINING, segmentation.training),
        (EVALUATION, segmentation.evaluation),
    ):
        statistics[f"{split_name}_auc"], statistics[f"{split_name}_lift"] = (
            segmentation.auc_and_lift(counts)
        )
    return {
        "decision_tree": tree.with_keys(node_metadata).root,
        "statistics": statistics,
    }


def _run(
    events_df: DataFrame,
    profiles_df: DataFrame,
    raw_definitions: Mapping[str, str],
    output_path: str,
    scope: dict[str, Column],
) -> DataFrame:
    """Run every definition once per distinct value of the ``scope`` columns, which derive from the customer ID."""
    spark = events_df.sparkSession
    group_cols = [*scope, _DEFINITION_NAME_COL]
    definitions, errors = parse_definitions(raw_definitions)
    features_df = materialize_as_parquet(
        definition_features(
            profiles_df, events_df, definitions, feature_maps
        ).withColumns(scope)
    )
    allowed_features = {
        d.name: sorted(
            SCHEME.features_of(entry.event_type for entry in d.feature_filters)
        )
        for d in definitions
    }

    scopes_df = (
        profiles_df.withColumns(scope).select(*scope).distinct()
        if scope
        else spark.range(1, numPartitions=1)
    )
    results_df = checkpoint(
        scopes_df.select(
            *scope,
            explode(lit(list(allowed_features)).cast("array<string>")).alias(
                _DEFINITION_NAME_COL
            ),
        )
        .join(group_trees.segment_groups(features_df, group_cols), group_cols, "left")
        .withColumn("nodes", coalesce("nodes", expr(_EMPTY_TREE_SQL)))
        .withColumn("document", _result_json_expr(group_cols, allowed_features))
    )
    error_rows = [
        (json.dumps({_DEFINITION_NAME_COL: name, "error": error}),)
        for name, error in errors.items()
    ]
    catalog.write_documents(
        results_df.select("document").union(
            create_small_dataframe(spark, error_rows, "document string")
        ),
        output_path,
    )

    aucs = from_json(
        "document", "statistics struct<training_auc: double, evaluation_auc: double>"
    )["statistics"]
    return results_df.select(*group_cols, inline("nodes"), aucs.alias("aucs")).select(
        *group_cols, *group_trees.NODE_COLUMNS, "aucs.*"
    )


def _result_json_expr(
    group_cols: Sequence[str], allowed_features: Mapping[str, Sequence[str]]
) -> Column:
    def to_json(keys: pa.Array, trees: pa.Array) -> pa.Array:
        return pa.array(
            json.dumps(
                key
                | build_result_document(
                    Segmentation.from_nodes(
                        nodes, allowed_features[key[_DEFINITION_NAME_COL]]
                    )
                )
            )
            for key, nodes in zip(keys.to_pylist(), trees.to_pylist())
        )

    return arrow_udf(to_json, "string")(struct(*group_cols), "nodes")
