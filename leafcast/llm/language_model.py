"""Train an n-gram model on a corpus and score it, using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimate of each
order. The weights depend on the frequency of the longest observed context. They are fitted by
expectation-maximisation (EM) on a held-out ("deleted") subset of the training documents, whose counts
are excluded during fitting.

The model is as large as the corpus, so it stays distributed, with no pruning. Documents are stored as
blocks of dictionary-encoded words. For each order, a block's distinct n-grams are shuffled by hash range,
and their global counts are sent back to the block. Even a frequent n-gram is therefore shuffled only once
per block, which avoids skew. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from leafcast.functions.sql import column
from leafcast.llm.arrays import (
    to_single_list_array,
    unflatten_bytes,
    flatten_bytes,
    decode_varints,
    offsets_to_parent_indices,
    run_starts,
    encode_varints,
)
from leafcast.llm.words import extend_ngram_hashes, split_on_whitespace
from leafcast.llm.workers import (
    BATCH_BYTES,
    Columns,
    partition_id_offset,
    map_batches,
    map_cogroups,
    map_groups,
    records,
    slice_batches,
)
from leafcast.runtime import checkpoint, checkpoint_and_release

MAX_ORDER = 4
TOKENS_PER_RANGE = 1_500_000

# Held-out estimates are quantized to half-bit steps, so their histogram is bounded by the order, not the corpus size.
_STEPS_PER_BIT = 2
_NEVER = 255
_FREQUENCY_BUCKETS = 64
_EM_ROUNDS = 30

_END_HASH = np.uint64(1)

_BLOCKS = """block long, deleted boolean, ids array<long>, trains array<boolean>, bounds array<long>,
    hashes binary, codes binary, n_tokens long, train_tokens long, train_docs long"""
_REQUESTS = "range long, block long, deleted boolean, ngrams binary, counts binary"
_REPLIES = (
    "block long, order int, range long, total binary, retained binary, n_types long"
)
_SCORES = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class CorpusStats:
    """Token count, document count and vocabulary size of the training set."""

    tokens: int
    docs: int
    types: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    holdout_modulus: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every document with an n-gram model trained on the rows where ``is_training`` is true.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-sequence (EOS) token is
    appended. Returns one row per document: its integer key, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens``, and two log10 probabilities: ``base_score`` under a unigram model with add-half
    smoothing, and ``score`` under the interpolated model.

    Null or empty text yields only the EOS token, and long text is not truncated. A null ``is_training`` is
    treated as false. Duplicate rows are each counted, and null keys are preserved. If there are no training
    documents, all scores are 0. Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER or holdout_modulus < 2:
        raise ValueError(
            f"the order is 1 to {MAX_ORDER}, and at most every second document is deleted"
        )
    is_training_doc = coalesce(is_training, lit(False))
    input_df = docs.select(
        column(key).cast("long").alias("id"),
        column(text).cast("string").alias("text"),
        is_training_doc.alias("trains"),
        (
            is_training_doc & (pmod(xxhash64(column(key)), lit(holdout_modulus)) == 0)
        ).alias("deleted"),
    )
    blocks_df = checkpoint(map_batches(input_df, _to_blocks, _BLOCKS))
    split_stats = (
        blocks_df.groupBy("deleted")
        .sum("n_tokens", "train_tokens", "train_docs")
        .collect()
    )
    n_ranges = sum(row[1] for row in split_stats) // TOKENS_PER_RANGE + 1

    response_dfs = []
    for ngram_order in range(1, order + 1):
        requests_df = map_batches(
            blocks_df,
            functools.partial(
                _build_count_requests, order=ngram_order, n_ranges=n_ranges
            ),
            _REQUESTS,
        )
        order_responses_df = map_groups(
            requests_df.groupBy("range"),
            functools.partial(_build_count_responses, order=ngram_order),
            _REPLIES,
        )
        response_dfs.append(checkpoint_and_release(order_responses_df))
    vocab_size = response_dfs[0].agg(F.sum("n_types")).first()[0] or 0
    total_stats, retained_stats = (
        CorpusStats(
            sum(row[2] for row in rows), sum(row[3] for row in rows), vocab_size
        )
        for rows in (split_stats, [row for row in split_stats if not row.deleted])
    )

    def build_held_out_histogram(block: pa.Table, responses: pa.Table) -> Columns:
        counts, bounds = _token_counts(block, responses, "retained", order)
        bins, bin_counts = np.unique(
            _encode_estimates(*_estimate_probabilities(counts, bounds, retained_stats)),
            return_counts=True,
        )
        return {"cell": bins, "n": bin_counts}

    def score_block(block: pa.Table, responses: pa.Table) -> Columns:
        counts, bounds = _token_counts(block, responses, "total", order)
        buckets, estimates = _estimate_probabilities(counts, bounds, total_stats)
        interpolated_probs = sum(
            weights[buckets, component] * estimate
            for component, estimate in enumerate(estimates)
        )
        unigram_probs = (counts[0] + 0.5) / (
            total_stats.tokens + 0.5 * (total_stats.types + 1)
        )
        return {
            "id": block["ids"][0].values,
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(np.sign(counts[0]), bounds[:-1]),
            "train_tokens": np.full(len(bounds) - 1, total_stats.tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), bounds[:-1]),
            "score": np.add.reduceat(np.log10(interpolated_probs), bounds[:-1]),
        }

    responses_df = functools.reduce(DataFrame.union, response_dfs)
    held_out_dfs = blocks_df.filter("deleted"), responses_df.filter(
        "retained IS NOT NULL"
    )
    block_histograms_df = map_cogroups(
        *held_out_dfs, "block", build_held_out_histogram, "cell long, n long"
    )
    histogram = block_histograms_df.groupBy("cell").sum("n").toArrow().sort_by("cell")
    weights = fit_weights(
        *_decode_estimates(histogram[0].to_numpy(), order), histogram[1].to_numpy()
    )
    return map_cogroups(
        blocks_df, responses_df, "block", score_block, _SCORES
    ).withColumnRenamed("id", key)


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit interpolation weights per bucket, given the held-out token ``counts`` for each row of ``estimates``.

    Buckets with the same context length are first fitted together. The pooled fit is then a prior with a
    pseudocount of one per bucket, so sparse buckets fall back to it and no usable estimate gets zero weight.
    """
    order = estimates.shape[1] - 1
    usable_mask = np.tri(order + 1)
    pooled_weights = _fit_interpolation_weights(
        buckets // _FREQUENCY_BUCKETS,
        estimates,
        counts,
        usable_mask / usable_mask.sum(axis=1, keepdims=True),
    )
    return _fit_interpolation_weights(
        buckets,
        estimates,
        counts,
        np.repeat(pooled_weights, _FREQUENCY_BUCKETS, axis=0),
    )


def _fit_interpolation_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    weights = prior
    for _ in range(_EM_ROUNDS):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = prior + np.column_stack(
            [np.bincount(buckets, resp, len(prior)) for resp in responsibilities.T]
        )
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    return weights


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    block_ids = itertools.count(partition_id_offset())
    for batch in slice_batches(batches, BATCH_BYTES):
        for is_held_out in pc.unique(batch["deleted"]).to_pylist():
            docs = batch.filter(pc.equal(batch["deleted"], is_held_out))
            words = split_on_whitespace(docs["text"])
            hashes = np.insert(words.hashes(), 0, _END_HASH)
            bounds = words.bounds + np.arange(len(docs) + 1)
            is_training = docs["trains"].to_numpy(zero_copy_only=False)
            yield {
                "block": [next(block_ids)],
                "deleted": [is_held_out],
                "ids": to_single_list_array(docs["id"]),
                "trains": to_single_list_array(is_training),
                "bounds": to_single_list_array(bounds),
                "hashes": [hashes.tobytes()],
                "codes": encode_varints(
                    np.insert(words.codes + 1, words.bounds[1:], 0)
                ),
                "n_tokens": bounds[-1:],
                "train_tokens": [np.diff(bounds)[is_training].sum()],
                "train_docs": [is_training.sum()],
            }


def _distinct_ngrams(
    block: pa.StructScalar, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
    hashes = np.frombuffer(block["hashes"].as_buffer(), np.uint64)
    codes = decode_varints(block["codes"].as_buffer())
    if 1 in orders:
        distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
        yield distinct_hashes, inverse[codes]
    ngrams = token_hashes = hashes[codes]
    for order in range(2, max(orders) + 1):
        ngrams = extend_ngram_hashes(
            ngrams, token_hashes, block["bounds"].values.to_numpy()
        )
        if order in orders:
            yield np.unique(ngrams, return_inverse=True)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_ranges: int
) -> Iterator[Columns]:
    for block in records(batches):
        [(ngrams, inverse)] = _distinct_ngrams(block, [order])
        is_training = block["trains"].values.to_numpy(zero_copy_only=False)
        counts = np.bincount(
            inverse[
                is_training[
                    offsets_to_parent_indices(block["bounds"].values.to_numpy())
                ]
            ],
            minlength=len(ngrams),
        )
        range_ids = (
            (ngrams >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        ).view(np.int64)
        range_starts = run_starts(range_ids)
        offsets = np.append(range_starts, len(ngrams))
        yield {
            "range": range_ids[range_starts],
            "block": pa.repeat(block["block"], len(range_starts)),
            "deleted": pa.repeat(block["deleted"], len(range_starts)),
            "ngrams": unflatten_bytes(ngrams, offsets * ngrams.itemsize),
            "counts": encode_varints(counts, offsets),
        }


def _build_count_responses(requests: pa.Table, order: int) -> Columns:
    """Return the global n-gram counts for each request in a hash range.

    Held-out blocks also receive the ``retained`` counts, which exclude the held-out documents.
    """
    ngram_bytes, byte_offsets = flatten_bytes(requests["ngrams"])
    inverse = np.unique(ngram_bytes.view(np.uint64), return_inverse=True)[1]
    offsets = byte_offsets // 8
    counts = decode_varints(flatten_bytes(requests["counts"])[0])
    is_held_out = requests["deleted"].to_numpy()
    total_counts = np.bincount(inverse, counts).astype(np.int64)
    retained_counts = np.bincount(
        inverse, np.where(is_held_out[offsets_to_parent_indices(offsets)], 0, counts)
    ).astype(np.int64)
    return {
        "block": requests["block"],
        "order": np.full(len(requests), order),
        "range": requests["range"],
        "total": encode_varints(total_counts[inverse], offsets),
        "retained": pc.if_else(
            is_held_out, encode_varints(retained_counts[inverse], offsets), None
        ),
        "n_types": np.where(
            np.arange(len(requests)), 0, np.count_nonzero(total_counts)
        ),
    }


def _token_counts(
    block_table: pa.Table, responses: pa.Table, kind: str, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the per-order counts of the n-gram ending at each token in a block, and the document offsets."""
    [block] = records(block_table.to_batches())
    counts = []
    for ngram_order, (_, inverse) in enumerate(
        _distinct_ngrams(block, range(1, order + 1)), 1
    ):
        order_responses = responses.filter(
            pc.equal(responses["order"], ngram_order)
        ).sort_by("range")
        counts.append(decode_varints(flatten_bytes(order_responses[kind])[0])[inverse])
    return counts, block["bounds"].values.to_numpy()


def _estimate_probabilities(
    counts: list[np.ndarray], bounds: np.ndarray, stats: CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimates: uniform first, then one per n-gram order.

    A bucket encodes the highest order with an observed context and the log2 of that context's count.
    """
    context_counts = np.full(len(counts[0]), stats.tokens)
    buckets = np.zeros(len(context_counts), np.int32)
    estimates = [np.full(len(context_counts), 1 / (stats.types + 1))]
    for order, ngram_counts in enumerate(counts, 1):
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _FREQUENCY_BUCKETS + np.frexp(context_counts)[1],
            buckets,
        )
        # An n-gram's count is the context count of the following token at the next order.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[bounds[:-1]] = stats.docs
    return buckets, estimates


def _encode_estimates(buckets: np.ndarray, estimates: list[np.ndarray]) -> np.ndarray:
    """Pack each token's bucket and quantized estimates into an int64, using one byte per estimate."""
    encoded = buckets.astype(np.int64)
    with np.errstate(divide="ignore"):
        for estimate in estimates:
            encoded = encoded << 8 | np.rint(-_STEPS_PER_BIT * np.log2(estimate)).clip(
                0, _NEVER
            ).astype(np.int64)
    return encoded


def _decode_estimates(encoded: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    quantized = encoded[:, None] >> 8 * np.arange(order, -1, -1) & 255
    return encoded >> 8 * (order + 1), np.where(
        quantized == _NEVER, 0.0, np.exp2(-quantized / _STEPS_PER_BIT)
    )
