"""Small test corpora and helpers shared by the brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafcast.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO",
    "don't\n\nstop ,now\u00a0ÉTÉ été \u2003x \x00 \x1c 12ab",
    "漢字と😀 e\u0301 “quoted”—dash",
    "again " * 3000,
    "x" * 5000,
]


def make_zipf_texts(
    n_texts: int, seed: int = 0, longest: int = 80, vocab_size: int = 400
) -> list[str]:
    """Generate synthetic texts whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(random.Random(rank).choices("aeioutnsrl", k=2 + rank % 7))
        for rank in range(vocab_size)
    ]
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, longest)))
        for _ in range(n_texts)
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_columns: str = "",
    partitions: int = 3,
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding constant ``extra_columns`` to test for column name collisions."""
    return with_extra_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string"), extra_columns
    ).repartition(partitions)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in column_names.split()])


def tokenize_ascii(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
