import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from leafcast.llm import queries, search
from leafcast.llm.workers import records
from leafcast.sources.warehouse import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_zipf_texts


def brute_force_search(docs, query_rows, k):
    def count_terms(text):
        return Counter(regex.findall(r"[\pL\pM\pN]+", (text or "").lower()))

    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in docs if doc_id is not None
    ]
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)
    mean_length = sum(terms.total() for _, terms in doc_terms) / len(doc_terms)

    def score_bm25(query, terms):
        length_norm = 1.2 * (0.25 + 0.75 * terms.total() / mean_length)
        idf = {
            term: math.log(
                1 + (len(doc_terms) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in query & terms
        }
        return math.fsum(
            query[term] * idf[term] * terms[term] * 2.2 / (terms[term] + length_norm)
            for term in idf
        )

    hits = []
    for query_id, query in (
        (query_id, count_terms(text))
        for query_id, text in query_rows
        if query_id is not None
    ):
        ranked = sorted(
            (-score_bm25(query, terms), doc_id) for doc_id, terms in doc_terms
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return sorted(hits)


def assert_same_hits(actual, expected):
    actual = sorted(actual.collect())
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-6
    )


@pytest.mark.parametrize("k", [1, 7])
def test_hits_match_brute_force_across_shards_and_batches(spark, monkeypatch, k):
    monkeypatch.setattr(search, "QUERIES_PER_BATCH", 40)
    monkeypatch.setattr(search, "_DENSE_TERMS", 10)
    rows = [
        *enumerate(EDGE_CASE_TEXTS + make_zipf_texts(700) + ["the same text"] * 300),
        (None, "no id"),
        (3, "one"),
    ]
    query_rows = [
        *rows[:40],
        *rows[-3:],
        (5000, "unheard"),
        *enumerate(make_zipf_texts(20, seed=1, longest=3), 6000),
    ]
    index = search.build_index(documents(spark, rows, "id score terms", partitions=4))
    hits_df = search.search(index, documents(spark, query_rows, "id batch rank"), k)
    assert_same_hits(hits_df, brute_force_search(rows, query_rows, k))


def test_batches_respect_size_limits_when_all_queries_share_a_key(spark, monkeypatch):
    batches, build_batch = [], search._query_batch
    monkeypatch.setattr(search, "QUERIES_PER_BATCH", 20)
    monkeypatch.setattr(search, "QUERY_BYTES_PER_BATCH", 4000)
    monkeypatch.setattr(
        search,
        "_query_batch",
        lambda batch, index: batches.append(batch) or build_batch(batch, index),
    )
    rows = [(1, "short"), (2, "long")]
    query_rows = [(7, "short")] * 25 + [(7, "long " * 200)] * 6
    hits_df = search.search(
        search.build_index(documents(spark, rows)), documents(spark, query_rows)
    )
    assert_same_hits(hits_df, brute_force_search(rows, query_rows, 10))
    assert all(
        len(batch) <= 20 and len("".join(batch["text"].to_pylist())) < 4000 + 1000
        for batch in batches
    )


def test_short_queries_skip_most_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "_PENDING_HITS", 5)
    rows = list(enumerate(make_zipf_texts(100 * search.BLOCK_SIZE)))
    query_rows = list(enumerate(make_zipf_texts(10, seed=1, longest=2)))
    index = search.build_index(documents(spark, rows, partitions=1))
    batch = search._query_batch(pa.table(list(zip(*query_rows)), ["id", "text"]), index)
    top_k = search.TopK(np.zeros(len(query_rows)), 3)
    [shard] = records(index.shards.toArrow().to_batches())
    assert search.search_shard(
        shard, batch, top_k, index.mean_length, 1.2, 0.75
    ) < 0.5 * 100 * len(query_rows)
    assert top_k.hits()[1].tolist() == [
        hit[2] for hit in brute_force_search(rows, query_rows, 3)
    ]


def test_empty_tables_and_texts_return_no_hits(spark):
    nonempty_df, empty_df, blank_df = (
        documents(spark, rows) for rows in ([(1, "word")], [], [(1, None), (2, "")])
    )
    for docs_df, queries_df in (
        (nonempty_df, empty_df),
        (empty_df, nonempty_df),
        (blank_df, nonempty_df),
        (nonempty_df, blank_df),
    ):
        assert search.search(search.build_index(docs_df), queries_df).collect() == []


def test_corpus_search_matches_brute_force(spark, odd_warehouse):
    rows = (
        read_table(spark, odd_warehouse, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_search(
        rows, [row for row in rows if row.doc_id % 100 == 0], 10
    )
    assert_same_hits(queries.similar_documents(spark, odd_warehouse), expected)
