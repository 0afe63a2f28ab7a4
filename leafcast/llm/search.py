"""Exact BM25 top-k search over a sharded inverted index, pruned by block-max WAND (Ding and Suel, 2011).

Documents are indexed within their input partitions, so no text is shuffled. All posting lists in a shard
share the same block boundaries. The cursors for a whole query batch advance through the blocks together,
so each step of the algorithm can be vectorized:

1. WAND: a block is a pivot for a query if the summed maximum scores of the query's posting lists present
   in that block reach the query's current k-th best score.
2. Block-max: a pivot is pruned if the summed block-level maxima of those lists fall below that score.
3. The block's postings are scored only for the remaining queries.

Every shard scores with corpus-wide statistics, so merging the per-shard top-k results is exact. A few pilot
partitions are searched first, and their k-th best scores are the initial thresholds for the rest.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    spark_partition_id,
)

from leafcast.functions.sql import column
from leafcast.llm.arrays import (
    to_single_list_array,
    decode_varints,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    encode_varints,
)
from leafcast.llm.words import terms
from leafcast.llm.workers import (
    BATCH_BYTES,
    Columns,
    map_batches,
    records,
    slice_batches,
)
from leafcast.operators.ordering import running_totals
from leafcast.runtime import (
    checkpoint,
    rebalance_for_write,
    create_scratch_dir,
    materialize_as_parquet,
    write_and_read,
)
from leafcast.sources import files

BLOCK_SIZE = 64

# Limits on query count and text size per broadcast batch. The last query in a batch may exceed the byte limit.
QUERIES_PER_BATCH = 4096
QUERY_BYTES_PER_BATCH = 12 * 2**20

# The terms most frequent across queries and documents use a dense matrix; the rest use sparse lists.
_DENSE_TERMS = 512
_PENDING_HITS = 2**18

# Term scores are quantized to this step, so sums are exact in any order and identical texts always tie.
_SCORE_STEP = 2.0**-28

_SHARDS = "ids array<long>, lengths array<long>, terms array<string>, n_docs array<int>, docs binary, counts binary"
_HITS = "query int, query_id long, doc_id long, score double"


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized index shards, per-term document frequencies and corpus-wide statistics."""

    shards: DataFrame
    vocabulary: DataFrame
    n_docs: int
    mean_length: float


@dataclass(frozen=True)
class QueryBatch:
    """An inverted index over a batch of queries.

    ``queries[offsets[t]:offsets[t + 1]]`` lists the queries containing term ``t``, and the same slice of
    ``counts`` holds the term frequencies. The leading terms are also stored in ``dense``, a term-by-query matrix.
    """

    ids: np.ndarray
    terms: pa.Array
    idf: np.ndarray
    offsets: np.ndarray
    queries: np.ndarray
    counts: np.ndarray
    dense: np.ndarray


class TopK:
    """Collects the top-k hits per query. ``thresholds`` holds the minimum score a new hit needs for each query."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self._k = k
        self._best = np.maximum(min_scores, _SCORE_STEP)[:, None].repeat(k, axis=1)
        self._hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._n_pending = 0
        self.thresholds = self._best[:, 0]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top-k hits from a score matrix with one row per query and one column per document id."""
        is_competitive = scores.max(axis=1) >= self.thresholds[queries]
        queries = queries[is_competitive]
        scores = scores[is_competitive]
        self._best[queries] = np.partition(
            np.hstack([self._best[queries], scores]), -self._k
        )[:, -self._k :]
        rows, columns = np.nonzero(scores >= self.thresholds[queries, None])
        self._hits.append((queries[rows], ids[columns], scores[rows, columns]))
        self._n_pending += len(rows)
        if self._n_pending > _PENDING_HITS:
            self._hits, self._n_pending = [self.hits()], 0

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, document ids and scores of the top ``k`` hits per query."""
        queries, ids, scores = map(np.concatenate, zip(*self._hits))
        indices = np.flatnonzero(scores >= self.thresholds[queries])
        indices = indices[
            np.lexsort((ids[indices], -scores[indices], queries[indices]))
        ]
        indices = indices[
            np.arange(len(indices))
            - np.searchsorted(queries[indices], queries[indices])
            < self._k
        ]
        return queries[indices], ids[indices], scores[indices]


def build_index(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> InvertedIndex:
    """Build a full-text inverted index on shared storage, using lowercased alphanumeric sequences as terms.

    A null or empty text counts as a document but never matches. Keys are integers, and rows with a null
    key are dropped. Duplicate rows are indexed as separate documents. Other columns are ignored.
    """
    shards = checkpoint(
        map_batches(_select_id_and_text(docs, key, text), _build_index_shards, _SHARDS)
    )
    doc_freqs = shards.select(inline(arrays_zip("terms", "n_docs")))
    vocabulary = materialize_as_parquet(
        doc_freqs.groupBy(col("terms").alias("term")).agg(
            F.sum("n_docs").alias("n_docs")
        )
    )
    n_docs, n_words = (
        shards.select(explode("lengths").alias("n"))
        .selectExpr("count(*)", "sum(n)")
        .first()
    )
    return InvertedIndex(
        shards, vocabulary, n_docs, n_words / n_docs if n_words else 1.0
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Every term occurrence in the query text contributes to the score. The IDF is ln(1 + (N - n + 0.5) / (n + 0.5)).
    Ties are broken by ascending document id. A hit must share a term with the query, so null or empty queries
    return no rows. Queries with a null key are dropped, and duplicate queries each get their own results. An
    empty index or query table returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    spark = queries.sparkSession
    batches = _batch_queries(_select_id_and_text(queries, key, text))
    hits_dir = create_scratch_dir(spark)
    last_batch_id = batches.agg(F.max("batch")).first()[0] or 0

    for batch_id in range(last_batch_id + 1):
        batch = _query_batch(batches.filter(col("batch") == batch_id).toArrow(), index)
        _write_hits(index, batch, files.join(hits_dir, f"batch={batch_id}"), k, k1, b)
    hits = _rank_hits(
        spark.read.schema(f"{_HITS}, batch long").parquet(hits_dir), "batch", "query"
    )
    return hits.filter(col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def search_shard(
    shard: pa.StructScalar,
    batch: QueryBatch,
    top_k: TopK,
    mean_length: float,
    k1: float,
    b: float,
) -> int:
    """Collect a shard's hits into ``top_k`` and return the number of (query, block) pairs scored."""
    ids = shard["ids"].values.to_numpy()
    lengths = shard["lengths"].values.to_numpy()
    query_term_ids = (
        pc.index_in(shard["terms"].values, batch.terms).fill_null(-1).to_numpy()
    )
    term = np.repeat(query_term_ids, shard["n_docs"].values.to_numpy())
    doc, tf = (decode_varints(shard[name].as_buffer()) for name in ("docs", "counts"))
    matched = np.flatnonzero(term >= 0)
    matched = matched[np.argsort(doc[matched] // BLOCK_SIZE, kind="stable")]
    term = term[matched]
    doc = doc[matched]
    tf = tf[matched]

    length_norm = k1 * (1 - b + b * lengths / mean_length)
    impact = (
        np.ceil(batch.idf[term] * tf * (k1 + 1) / (tf + length_norm[doc]) / _SCORE_STEP)
        * _SCORE_STEP
    )
    list_maxima = np.zeros(len(batch.terms))
    np.maximum.at(list_maxima, term, impact)

    n_scored = 0
    for start, end in itertools.pairwise([*run_starts(doc // BLOCK_SIZE), len(doc)]):
        postings = term[start:end], doc[start:end] % BLOCK_SIZE, impact[start:end]
        active_queries, scores = _score_block(
            *postings, batch, list_maxima, top_k.thresholds
        )
        block_doc_ids = ids[doc[start] // BLOCK_SIZE * BLOCK_SIZE :][:BLOCK_SIZE]
        top_k.offer(active_queries, block_doc_ids, scores[:, : len(block_doc_ids)])
        n_scored += len(active_queries)
    return n_scored


def _score_block(
    term: np.ndarray,
    doc: np.ndarray,
    impact: np.ndarray,
    batch: QueryBatch,
    list_maxima: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries that cannot prune this block and their scores for each document in it."""
    starts = run_starts(term)
    term_ids = term[starts]
    sizes = np.diff(starts, append=len(term))
    block_maxima = np.maximum.reduceat(impact, starts)
    dense = np.flatnonzero(term_ids < len(batch.dense))
    sparse = np.flatnonzero(term_ids >= len(batch.dense))
    weights = batch.dense[term_ids[dense]]

    # A cursor is one query's position in one posting list.
    n_cursors = batch.offsets[term_ids[sparse] + 1] - batch.offsets[term_ids[sparse]]
    cursors = concat_ranges(batch.offsets[term_ids[sparse]], n_cursors)
    list_idx = np.repeat(sparse, n_cursors)
    query = batch.queries[cursors]
    query_tf = batch.counts[cursors]

    def can_reach_threshold(maxima: np.ndarray) -> np.ndarray:
        return (
            maxima[dense] @ weights
            + np.bincount(query, query_tf * maxima[list_idx], len(thresholds))
            >= thresholds
        )

    is_active = can_reach_threshold(list_maxima[term_ids])
    if is_active.any():
        is_active &= can_reach_threshold(block_maxima)
    active_queries = np.flatnonzero(is_active)
    active_cursors = np.flatnonzero(is_active[query])

    dense_impacts = np.zeros((len(dense), BLOCK_SIZE))
    postings = concat_ranges(starts[dense], sizes[dense])
    dense_impacts[np.repeat(np.arange(len(dense)), sizes[dense]), doc[postings]] = (
        impact[postings]
    )
    scores = weights[:, active_queries].T @ dense_impacts

    n_postings = sizes[list_idx[active_cursors]]
    postings = concat_ranges(starts[list_idx[active_cursors]], n_postings)
    flat_idx = (
        np.repeat(
            (np.cumsum(is_active) - 1)[query[active_cursors]] * BLOCK_SIZE, n_postings
        )
        + doc[postings]
    )
    sparse_sums = np.bincount(
        flat_idx,
        np.repeat(query_tf[active_cursors], n_postings) * impact[postings],
        scores.size,
    )
    return active_queries, scores + sparse_sums.reshape(scores.shape)


def _select_id_and_text(rows: DataFrame, key: str, text: str) -> DataFrame:
    return (
        rows.select(column(key).cast("long"), column(text).cast("string"))
        .toDF("id", "text")
        .filter("id IS NOT NULL")
    )


def _batch_queries(asked: DataFrame) -> DataFrame:
    """Materialize queries partitioned by ``batch``.

    Splitting on cumulative size bounds every batch regardless of key distribution or text length.
    """
    size_expr = f"greatest(octet_length(text), {math.ceil(QUERY_BYTES_PER_BATCH / QUERIES_PER_BATCH)})"
    queries = materialize_as_parquet(asked.withColumn("all", lit(0)))
    with_cum_size = running_totals(
        queries, ["all"], ["id"], {"size": size_expr}, rescan=True
    )
    batched = with_cum_size.selectExpr(
        "id", "text", f"(cum_size - {size_expr}) DIV {QUERY_BYTES_PER_BATCH} AS batch"
    )
    return materialize_as_parquet(rebalance_for_write(batched, ["batch"]), ["batch"])


def _build_postings(
    codes: np.ndarray, rows: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build posting lists from each word's term code and row index.

    Return the length of each list, plus the concatenated row indices and term frequencies of all lists.
    """
    pairs = np.sort(codes.astype(np.int64) << 32 | rows)
    starts = run_starts(pairs)
    term, row = np.divmod(pairs[starts], 1 << 32)
    return np.bincount(term, minlength=n_terms), row, np.diff(starts, append=len(pairs))


def _build_index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Build index shards, ordering documents by the frequency of their most common term, then by length.

    This tends to group documents of the same language into blocks and keeps block maxima low.
    """
    for batch in slice_batches(batches, BATCH_BYTES):
        words = terms(batch["text"])
        rows = offsets_to_parent_indices(words.bounds)
        lengths = np.diff(words.bounds)
        max_term_freq = np.zeros(len(batch), np.int64)
        np.maximum.at(max_term_freq, rows, np.bincount(words.codes)[words.codes])
        order = np.lexsort((lengths, max_term_freq))
        n_docs, docs, counts = _build_postings(
            words.codes, np.argsort(order)[rows], len(words.distinct)
        )
        yield {
            "ids": to_single_list_array(batch["id"].take(order)),
            "lengths": to_single_list_array(lengths[order]),
            "terms": to_single_list_array(words.distinct),
            "n_docs": to_single_list_array(n_docs),
            "docs": encode_varints(docs),
            "counts": encode_varints(counts),
        }


def _query_batch(asked: pa.Table, index: InvertedIndex) -> QueryBatch:
    words = terms(asked["text"].combine_chunks())
    query_terms = words.distinct.cast(pa.string())
    query_terms_df = index.vocabulary.sparkSession.createDataFrame(
        pa.table({"term": query_terms})
    )
    doc_freqs = index.vocabulary.join(
        broadcast(query_terms_df), "term", "left_semi"
    ).toArrow()
    n_docs = (
        doc_freqs["n_docs"]
        .take(pc.index_in(query_terms, doc_freqs["term"]))
        .fill_null(0)
        .to_numpy()
    )

    order = np.argsort(-n_docs * np.bincount(words.codes), kind="stable")
    sizes, queries, counts = _build_postings(
        np.argsort(order)[words.codes],
        offsets_to_parent_indices(words.bounds),
        len(order),
    )
    offsets = lengths_to_offsets(sizes)
    dense = np.zeros((len(order[:_DENSE_TERMS]), len(asked)))
    rows = offsets_to_parent_indices(offsets[: _DENSE_TERMS + 1])
    dense[rows, queries[: len(rows)]] = counts[: len(rows)]
    idf = np.log1p((index.n_docs - n_docs[order] + 0.5) / (n_docs[order] + 0.5))
    return QueryBatch(
        asked["id"].to_numpy(),
        query_terms.take(order),
        idf,
        offsets,
        queries,
        counts.astype(float),
        dense,
    )


def _write_hits(
    index: InvertedIndex,
    batch: QueryBatch,
    output_dir: str,
    k: int,
    k1: float,
    b: float,
) -> None:
    """Write each task's top-k hits, searching the pilot partitions first and then the rest.

    The pilot uses about sqrt(n) of the n partitions, so both waves write a similar number of hits.
    """
    broadcast_batch = index.shards.sparkSession.sparkContext.broadcast(batch)
    mean_length = index.mean_length

    def run_wave(name: str, shards: DataFrame, min_scores: np.ndarray) -> DataFrame:
        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            top_k = TopK(min_scores, k)
            for shard in records(batches):
                search_shard(shard, broadcast_batch.value, top_k, mean_length, k1, b)
            queries, ids, scores = top_k.hits()
            yield {
                "query": queries,
                "query_id": broadcast_batch.value.ids[queries],
                "doc_id": ids,
                "score": scores,
            }

        return write_and_read(
            map_batches(shards, search_shards, _HITS),
            files.join(output_dir, f"wave={name}"),
        )

    stride = max(1, math.isqrt(index.shards.rdd.getNumPartitions()))
    is_pilot = spark_partition_id() % stride == 0
    min_scores = np.zeros(len(batch.ids))
    pilot_hits = run_wave("pilot", index.shards.filter(is_pilot), min_scores)
    if stride > 1:
        for query, score in (
            _rank_hits(pilot_hits, "query")
            .filter(col("rank") == k)
            .select("query", "score")
            .collect()
        ):
            min_scores[query] = score
        run_wave("rest", index.shards.filter(~is_pilot), min_scores)
    broadcast_batch.destroy()


def _rank_hits(hits: DataFrame, *query: str) -> DataFrame:
    return hits.withColumn(
        "rank",
        row_number().over(Window.partitionBy(*query).orderBy(desc("score"), "doc_id")),
    )
