import math
from collections import Counter

import numpy as np
import pytest

from leafcast.llm import embedding_dedup, queries
from leafcast.llm.embedding_dedup import find_near_duplicate_vectors
from leafcast.runtime import checkpoint, create_small_dataframe
from leafcast.sources.warehouse import read_table
from tests.llm.corpora import find_connected_components, with_extra_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected(spark, vectors, labels, **options):
    vectors_df = checkpoint(
        create_small_dataframe(
            spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
        )
    )
    actual = sorted(
        find_near_duplicate_vectors(
            vectors_df, 0.93, label="label", **options
        ).collect()
    )
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return actual, [
        (i, n - 1, component_ids[i], component_ids[i] == i)
        for i, n in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("length", [3, 64, 300])
def test_high_recall_and_no_false_positives_near_threshold(spark, length):
    rng = np.random.default_rng(5)
    originals = units(rng.standard_normal((400, length)))
    vectors = np.vstack(
        [
            originals,
            7 * rotate_vectors(originals, 0.931, rng),
            rotate_vectors(originals, 0.929, rng),
        ]
    )
    actual, expected = get_actual_and_expected(
        spark, vectors, np.zeros(len(vectors), int)
    )
    assert all(
        actual_row.n_links <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row.n_links for row in actual) >= 0.95 * sum(row[1] for row in expected)


def test_large_duplicate_groups_are_counted_exactly_across_tiles(spark, either_path):
    rng = np.random.default_rng(6)
    originals = units(rng.standard_normal((200, 64)))
    near_duplicates = rotate_vectors(np.tile(originals[0], (150, 1)), 0.995, rng)
    vectors = np.vstack(
        [
            originals,
            near_duplicates,
            near_duplicates[:20],
            np.tile(originals[1], (100, 1)),
        ]
    )
    actual, expected = get_actual_and_expected(
        spark, vectors, rng.integers(2, size=len(vectors)), tile_size=16
    )
    assert actual == expected


def test_recall_holds_with_large_pivot_count():
    pivots = embedding_dedup.choose_pivots(64, 2**14, 0.93)
    assert len(pivots) == 2**14 and embedding_dedup.estimate_recall(pivots, 0.3) < 0.01


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [
        (20, [1e-200, 1e-200], 1),
        (21, [1e200, 1e200], 1),
        (21, [1e200, 1e200], 1),
        (None, [1.0, 1.1], 1),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0], 1),
        (31, [1.0, 1.0], 2),
        (40, [2.0], 1),
        (41, [3.0], 1),
        (42, [-3.0], 1),
    ]
    vectors_df = with_extra_columns(
        create_small_dataframe(spark, rows, SCHEMA), "id node kept n_links"
    )
    assert Counter(
        find_near_duplicate_vectors(vectors_df, 0.93, label="label").collect()
    ) == Counter(
        [(i, 0, i, True) for i in [*range(14), 30, 31, 42]]
        + [
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(40, 1, 40, True), (41, 1, 40, False)]
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0), 0.93).collect() == []


def test_returns_one_row_per_input_vector(spark, odd_warehouse):
    ids = read_table(spark, odd_warehouse, "embeddings").select("vec_id").collect()
    assert sorted(
        queries.embedding_duplicates(spark, odd_warehouse).select("vec_id").collect()
    ) == sorted(ids)
