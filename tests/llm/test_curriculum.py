import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from leafcast.llm import queries
from leafcast.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
    word_count,
)
from leafcast.runtime import create_small_dataframe
from leafcast.sources.warehouse import read_table
from tests.comparing import get_max_task_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    get_physical_plan,
    with_extra_columns,
)

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def brute_force_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sizes.total() - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(plan, docs):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(tokenize_ascii(text))
    targets = brute_force_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (i, len(tokenize_ascii(t))) for i, _, t in docs
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source], rel=1e-12),
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, rng.choice(["falls", "rises", "late", "unlisted"]), rng.randint(1, 9))
        for i in range(4000)
    ]
    docs_df = create_small_dataframe(spark, rows, "doc_id long, source string, n long")
    schedules_df = create_small_dataframe(
        spark,
        [("falls", [4, 2, 0]), ("rises", [0, 2, 2]), ("late", [0, 0, 2])],
        SCHEDULE_SCHEMA,
    )
    ordered_rows = build_training_order(
        plan_curriculum(docs_df, schedules_df, col("n"))
    ).collect()
    assert (
        ordered_rows
        == build_training_order(
            plan_curriculum(docs_df.repartition(5), schedules_df, col("n"))
        ).collect()
    )

    total_size = sum(row[2] for row in rows)
    offset = 0
    quarter_shares = Counter()
    for row in ordered_rows:
        assert row.position == pytest.approx(offset + row.size / 2, abs=10)
        quarter_shares[row.source, min(3, 4 * offset // total_size)] += (
            4 * row.size / total_size
        )
        offset += row.size
    # The weights always sum to 4, so a source's share is its mean weight divided by 4.
    expected_sixteenths = {
        "falls": [14, 10, 6, 2],
        "rises": [2, 6, 8, 8],
        "late": [0, 0, 2, 6],
        "unlisted": [0, 0, 0, 0],
    }
    for source, expected in expected_sixteenths.items():
        assert [
            16 * quarter_shares[source, quarter] for quarter in range(4)
        ] == pytest.approx(expected, abs=0.1)


def test_handles_edge_case_rows_and_capped_sources(spark, either_path):
    sources = [None, "", "B", "a", "\uffff", "😀", "é"]
    rows = [
        (i, sources[i % 7], text)
        for i, text in enumerate(EDGE_CASE_TEXTS + ["some words " * 9] * 60)
    ]
    rows += [(100, "silent", None), (None, "a", "no id"), rows[20], rows[20]]
    docs_df = with_extra_columns(
        create_small_dataframe(spark, rows, "doc_id long, source string, text string"),
        "size row turn offset",
    )

    def build_plan(df):
        return plan_curriculum(
            df,
            assign_schedules_round_robin(df, queries.SCHEDULES),
            word_count(col("text")),
        )

    assert_meets_targets(build_plan(docs_df).collect(), rows)
    assert build_training_order(build_plan(docs_df.limit(0))).collect() == []


def test_hot_key_is_split_across_tasks_without_changing_result(spark, request):
    docs_df = spark.range(24_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id",
        "IF(id % 4 = 1, 'b', NULL) AS source",
        "IF(id % 2 = 0, 3, id % 9) AS n",
    )
    schedules_df = create_small_dataframe(
        spark, [(None, [3, 1]), ("b", [1, 2])], SCHEDULE_SCHEMA
    )
    expected = plan_curriculum(docs_df, schedules_df, col("n")).collect()
    request.getfixturevalue("large")
    split_df = plan_curriculum(docs_df, schedules_df, col("n"))
    assert get_max_task_rows(split_df) < 24_000 / 3
    assert Counter(map(repr, split_df.collect())) == Counter(map(repr, expected))


@pytest.mark.parametrize("schedules", [[[1]], [[1, -1]], [[1, None]], [[1, 1], [1, 1]]])
def test_rejects_invalid_schedules(spark, schedules):
    docs_df = create_small_dataframe(spark, [(1, "a")], "doc_id long, source string")
    with pytest.raises(ValueError):
        plan_curriculum(
            docs_df,
            create_small_dataframe(
                spark, [("a", weights) for weights in schedules], SCHEDULE_SCHEMA
            ),
            lit(1),
        )


def test_corpus_mix_meets_targets_without_python_udfs(spark, odd_warehouse):
    mix_df = queries.curriculum_mix(spark, odd_warehouse)
    assert (
        "rangepartitioning" in get_physical_plan(mix_df)
        and "Python" not in get_physical_plan(mix_df)
        and "Arrow" not in get_physical_plan(mix_df)
    )
    docs_df = read_table(spark, odd_warehouse, "documents").select(
        "doc_id", "source", "text"
    )
    assert_meets_targets(mix_df.collect(), docs_df.collect())
