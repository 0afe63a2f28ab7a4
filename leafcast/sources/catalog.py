"""Readers and writers for job metadata: trees, bin rules and definitions.

These objects are compiled into query plans, so every loader enforces a limit on their number.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafcast.models.bin_rules import RULE_SCHEMA, BinRule
from leafcast.models.tree import Tree
from leafcast.runtime import Limit, create_small_dataframe
from leafcast.sources.warehouse import SCHEMAS

TREE_LIMIT = Limit("trees", "spark.leafcast.maxTrees", 1000)
DEFINITION_LIMIT = Limit("definitions", "spark.leafcast.maxDefinitions", 1000)
RULE_LIMIT = Limit("bin rules", "spark.leafcast.maxBinRules", 1_000_000)


def collect_trees(df: DataFrame, feature_set: str | None = None) -> list[Tree]:
    """Collect trees from a table with ``model_name``, ``feature_set``, ``features`` and JSON ``tree`` columns."""
    if feature_set is not None:
        df = df.filter(col("feature_set") == feature_set)
    rows = TREE_LIMIT.collect(df)
    trees = (
        Tree(r.model_name, r.feature_set, tuple(r.features), json.loads(r.tree))
        for r in rows
    )
    return sorted(trees, key=lambda tree: tree.name)


def build_trees_table(spark: SparkSession, trees: Iterable[Tree]) -> DataFrame:
    rows = [
        (tree.name, tree.feature_set, tree.features, json.dumps(tree.root))
        for tree in trees
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["tree_models"])


def collect_rules(df: DataFrame) -> list[BinRule]:
    fields = [name for name in BinRule._fields if name in df.columns]
    return [BinRule(**row.asDict()) for row in RULE_LIMIT.collect(df.select(fields))]


def collect_definition_texts(df: DataFrame) -> dict[str, str]:
    definitions_df = df.select("definition_name", "definition")
    return dict(map(tuple, DEFINITION_LIMIT.collect(definitions_df)))


def write_documents(documents_df: DataFrame, path: str) -> None:
    """Write a column of JSON documents to a new directory, with one single-line file per document."""
    documents_df.write.option("maxRecordsPerFile", 1).text(path)


def write_trees(spark: SparkSession, trees: Iterable[Tree], path: str) -> None:
    write_documents(
        create_small_dataframe(
            spark, [(tree.to_json(),) for tree in trees], "value string"
        ).coalesce(1),
        path,
    )


def read_tree_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read any number of saved trees as a DataFrame, without collecting them to the driver."""
    return spark.read.schema(SCHEMAS["tree_models"]).json(list(paths))


def read_trees(
    spark: SparkSession, path: str, feature_set: str | None = None
) -> list[Tree]:
    return collect_trees(read_tree_table(spark, path), feature_set)


def write_rules(spark: SparkSession, rules: Iterable[BinRule], path: str) -> None:
    create_small_dataframe(spark, rules, RULE_SCHEMA).coalesce(1).write.json(path)


def read_rules(spark: SparkSession, path: str) -> list[BinRule]:
    return collect_rules(spark.read.schema(RULE_SCHEMA).json(path))
