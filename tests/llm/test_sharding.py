import zlib
from collections import Counter

import pytest

from leafcast.llm import queries
from leafcast.llm.sharding import _assign_rank_ranges, assign_shards, write_shards
from leafcast.sources.warehouse import read_table
from tests.comparing import get_max_task_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, get_physical_plan


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert slots == [
        list(range(len(rows[shard::n_shards]))) for shard in range(n_shards)
    ]


def test_overflow_is_assigned_to_next_available_shard_on_ring():
    rank_ranges = _assign_rank_ranges(
        {0: 7, 1: 3, 3: 1}, owners=[0, 1, 0, 2], capacities=[4, 4, 3]
    )
    assert list(rank_ranges) == [
        (0, 0, 4, 0, 0),
        (1, 0, 3, 1, 0),
        (3, 0, 1, 2, 0),
        (0, 4, 5, 1, 3),
        (0, 5, 7, 2, 1),
    ]


@pytest.mark.parametrize(("slack", "most_elsewhere"), [(0.0, 0.08), (0.25, 0.0)])
def test_adding_a_shard_moves_few_keys_between_existing_shards(
    spark, slack, most_elsewhere
):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(keys_df, n, slack=slack).select("doc_id", "shard").collect())
        for n in (8, 9)
    )
    assert (
        sum(after[key] not in (before[key], 8) for key in before)
        <= most_elsewhere * 20_000
    )
    assert max(Counter(before.values()).values()) <= (1 + slack) * 2500


def test_round_trip_preserves_edge_case_rows_and_hot_key(spark, tmp_path, either_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 8),
        *[(7, "repeated")] * 60,
        *[(None, "no id")] * 5,
    ]
    docs_df = documents(spark, rows, "shard slot arc row hash")
    written = write_shards(
        assign_shards(docs_df, 5, virtual_nodes=2), str(tmp_path / "shards")
    ).collect()
    assert Counter((row.doc_id, row.text, row.arc) for row in written) == Counter(
        (*row, "extra") for row in rows
    )
    assert_shards_balanced_and_contiguous(written, 5)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5
    assert (
        write_shards(
            assign_shards(docs_df.limit(0), 5), str(tmp_path / "empty")
        ).collect()
        == []
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_split_across_tasks(spark, large, hot_key):
    docs_df = spark.range(24_000, numPartitions=16).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS doc_id", "id"
    )
    sharded_df = assign_shards(docs_df, 5)
    assert get_max_task_rows(sharded_df) < 24_000 / 3
    rows = sharded_df.collect()
    assert sorted(row.id for row in rows) == list(range(24_000))
    assert_shards_balanced_and_contiguous(rows, 5)


def test_corpus_is_sharded_evenly_with_one_shuffle(spark, odd_warehouse):
    docs_df = read_table(spark, odd_warehouse, "documents")
    manifest = queries.document_shards(spark, odd_warehouse).collect()
    contents = {doc.doc_id: (doc.text or "").encode() for doc in docs_df.collect()}
    assert sorted(row[:3] for row in manifest) == sorted(
        (i, len(c) + 1, zlib.crc32(c)) for i, c in contents.items()
    )
    assert_shards_balanced_and_contiguous(manifest, 8)
    assert (
        get_physical_plan(assign_shards(docs_df, 8)).count("Exchange hashpartitioning")
        == 1
    )
