"""Toxic passage detection and document scoring using maximal-scoring segments.

Each word is scored by its log-odds of appearing in toxic versus clean text. A single linear scan finds all
maximal segments (Ruzzo and Tompa, 1999). In clean text of n words, the expected number of segments scoring
at least S is about K n exp(-S) (Karlin and Altschul, 1990), which makes scores comparable across text
lengths. A short toxic passage is therefore not diluted by a long surrounding document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    log,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from leafcast.functions.sql import column
from leafcast.llm.arrays import flatten_bytes, offsets_to_parent_indices, run_starts
from leafcast.llm.words import extract_terms_with_spans, extend_ngram_hashes, terms
from leafcast.llm.workers import (
    Columns,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from leafcast.runtime import checkpoint, materialize_as_parquet

# Words too rare to score individually are grouped by prefixes of these lengths.
STEM_LENGTHS = range(3, 9)

# Cap the number of words, the number of stems and the word length, since every executor holds the model.
MAX_TERMS = 200_000
MAX_WORD_LENGTH = 64

# Terms below this threshold reflect topic or language rather than abuse.
MIN_LOG_ODDS = 2.5

# Significance threshold on the expected number of chance passages in clean text of the same length.
MAX_E_VALUE = 0.05

_PASSAGES_SCHEMA = (
    "passages array<struct<start: long, end: long, score: double, e_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Toxic words and stems as (``term``, ``log_odds``), with a negative background log-odds for all other words."""

    words: pa.Table
    stems: pa.Table
    background: float

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Look up each word's log-odds, falling back to its longest stem and then to the background."""
        lookups = [
            (self.words, MAX_WORD_LENGTH),
            *((self.stems, length) for length in reversed(STEM_LENGTHS)),
        ]
        matches = [
            table["log_odds"].take(
                pc.index_in(pc.utf8_slice_codeunits(words, 0, length), table["term"])
            )
            for table, length in lookups
            if len(table)
        ]
        return pc.coalesce(*matches, pa.repeat(self.background, len(words))).to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic calibration that maps document evidence to a toxicity probability."""

    lexicon: Lexicon
    intercept: float
    slope: float

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return _logistic(self.intercept + self.slope * np.log1p(evidence))


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first, last, score), in linear time.

    ``hits`` are (position, positive score) pairs sorted by position. Every other position scores ``background``.
    """
    # Each entry is (first, last, cumulative score before, cumulative score after, link), where the link
    # is the index of the nearest earlier entry with a lower starting score.
    stack: list[tuple[int, int, float, float, int]] = []
    end_score, prev_position = 0.0, -1
    for position, score in hits:
        start_score = end_score + background * (position - prev_position - 1)
        first, end_score, prev_position = position, start_score + score, position
        candidate = len(stack) - 1
        while True:
            while candidate >= 0 and stack[candidate][2] >= start_score:
                candidate = stack[candidate][4]
            if candidate < 0 or stack[candidate][3] >= end_score:
                break
            first, _, start_score, _, link = stack[candidate]
            del stack[candidate:]
            candidate = link
        stack.append((first, position, start_score, end_score, candidate))
    return [
        (first, last, end_score - start_score)
        for first, last, start_score, end_score, _ in stack
    ]


def find_passages(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, list[list[dict]]]:
    """Return the evidence score and significant passages for each text.

    Evidence is the sum of passage scores in excess of the significance threshold. Log-odds need no scale
    factor, and because hits are rare, K is approximated by the penalty for a background word.
    """
    words, starts, ends = extract_terms_with_spans(texts)
    data, offsets = flatten_bytes(texts)
    scores = lexicon.log_odds(words.distinct)
    hits = np.flatnonzero((scores > 0)[words.codes])
    hit_offsets = np.searchsorted(hits, words.bounds)
    evidence = np.zeros(len(texts))
    passages = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(hit_offsets)):
        row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
        log_kn = math.log(
            -lexicon.background * (words.bounds[row + 1] - words.bounds[row])
        )
        byte_offset, end = offsets[row], 0
        for first, last, score in find_maximal_segments(
            zip(row_hits.tolist(), scores[words.codes[row_hits]]), lexicon.background
        ):
            if (e_value := math.exp(log_kn - score)) < MAX_E_VALUE:
                evidence[row] += score - log_kn + math.log(MAX_E_VALUE)
                start = end + _count_utf8_chars(data[byte_offset : starts[first]])
                byte_offset = ends[last]
                end = start + _count_utf8_chars(data[starts[first] : ends[last]])
                passages[row].append(
                    {"start": start, "end": end, "score": score, "e_value": e_value}
                )
    return evidence, passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 200_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose key is labelled 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by key hash. They are broadcast, so the corpus is read
    once without a shuffle. ``prior`` is each term's weight in the Dirichlet prior, which assumes equal
    frequency in toxic and clean texts.

    Null keys and labels are ignored, and a key with both labels is treated as toxic. Duplicates, near
    duplicates and rows sharing a key count as one example. If a class is missing or no term discriminates
    between the classes, the model scores all texts 0.
    """
    sampled_labels = checkpoint(
        labels.select(
            column(key).alias("key"), column(label).try_cast("int").alias("toxic")
        )
        .filter("key IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    texts = docs.select(
        column(key).alias("key"), column(text).cast("string").alias("text")
    )
    labelled = materialize_as_parquet(
        texts.join(broadcast(sampled_labels), "key").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    examples = labelled.join(
        broadcast(_deduplicate_examples(labelled)), "row", "left_semi"
    )
    lexicon = _fit_lexicon(examples, prior)
    if not lexicon.background:
        return ToxicityModel(lexicon, -math.inf, 0.0)

    def compute_log_evidence(texts: pa.Array) -> Columns:
        return {"level": np.log1p(find_passages(texts, lexicon)[0]).round(2)}

    histogram = (
        with_computed_columns(
            examples, col("text"), compute_log_evidence, "level double"
        )
        .groupBy("level", "toxic")
        .count()
    )
    counts = histogram.toArrow().sort_by(
        [("level", "ascending"), ("toxic", "ascending")]
    )
    return ToxicityModel(
        lexicon, *_fit_platt_scaling(*(values.to_numpy() for values in counts.columns))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add the toxicity probability (``score``) and significant ``passages`` without a shuffle.

    Each passage has character offsets (``text[start:end]``), its summed log-odds and its E-value: the
    number of such passages expected by chance in clean text of the same length.

    Null or empty texts have no passages and score the same as texts without toxic words. Long texts are
    not truncated. Duplicate rows are preserved, empty input yields empty output, and existing columns
    with the same names are replaced.
    """

    def score_batch(texts: pa.Array) -> Columns:
        evidence, passages = find_passages(texts, model.lexicon)
        return {"score": model.probability(evidence), "passages": passages}

    return with_computed_columns(
        docs, column(text), score_batch, f"score double, {_PASSAGES_SCHEMA}"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one ``row`` per label and MinHash, then per key, so duplicated toxic texts do not make all their words look toxic."""

    def compute_minhashes(texts: pa.Array) -> Columns:
        words = terms(texts)
        ngrams = hashes = words.hashes()[words.codes]
        non_empty_rows = np.flatnonzero(np.diff(words.bounds))
        minhashes = {}
        for length in range(2, 6):
            ngrams = extend_ngram_hashes(ngrams, hashes, words.bounds)
            minhashes[length] = np.zeros(len(texts), np.int64)
            minhashes[length][non_empty_rows] = np.minimum.reduceat(
                ngrams.view(np.int64), words.bounds[non_empty_rows]
            )
        return {"of_four": minhashes[4], "of_five": minhashes[5]}

    signatures = with_computed_columns(
        examples, col("text"), compute_minhashes, "of_four long, of_five long"
    )
    # Break ties by text hash before row ID so the result does not depend on partitioning or row order.
    deduplicated = signatures.select(
        "key", xxhash64("text").alias("hash"), "row", "toxic", "of_four", "of_five"
    )
    for dedup_keys in (["toxic", "of_four"], ["toxic", "of_five"], ["key"]):
        deduplicated = (
            deduplicated.groupBy(dedup_keys)
            .agg(F.min(struct(*deduplicated.columns)).alias("first"))
            .select("first.*")
        )
    return checkpoint(deduplicated.select("row"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's document frequency per class, so repetition within one text cannot make a word toxic."""
    for batch in slice_batches(batches):
        words = terms(batch["text"])
        pairs = np.sort(offsets_to_parent_indices(words.bounds) << 32 | words.codes)
        rows, codes = np.divmod(pairs[run_starts(pairs)], 1 << 32)
        is_toxic = batch["toxic"].to_numpy()[rows] == 1
        toxic, clean = (
            np.bincount(codes[mask], minlength=len(words.distinct))
            for mask in (is_toxic, ~is_toxic)
        )
        yield {"word": words.distinct, "toxic": toxic, "clean": clean}


def _fit_lexicon(examples: DataFrame, prior: float) -> Lexicon:
    """Select toxic terms with a likelihood-ratio test, corrected for multiple comparisons across the vocabulary."""

    def sum_counts_by_term(df: DataFrame, term: Column) -> DataFrame:
        return df.groupBy(term.alias("term")).agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )

    partial_counts = map_batches(
        examples.select("text", "toxic"),
        _count_words,
        "word string, toxic long, clean long",
    )
    word_counts = checkpoint(
        sum_counts_by_term(partial_counts, substring("word", 1, MAX_WORD_LENGTH))
    )
    total_toxic, total_clean, n_words = word_counts.selectExpr(
        "sum(toxic)", "sum(clean)", "count(*)"
    ).first()
    if not total_toxic or not total_clean:
        return Lexicon(pa.table({}), pa.table({}), 0.0)

    toxic = col("toxic")
    clean = col("clean")
    toxic_share = total_toxic / (total_toxic + total_clean)
    log_odds = log((toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior))
    log_ratio = sum(
        when(
            observed > 0, observed * log(observed / (toxic + clean) / expected_share)
        ).otherwise(0.0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    is_toxic = (log_odds >= MIN_LOG_ODDS) & (log_ratio >= math.log(n_words))

    def select_top_terms(candidates: DataFrame) -> DataFrame:
        scored = candidates.filter(is_toxic).withColumns(
            {"log_odds": log_odds, "log_ratio": log_ratio}
        )
        return scored.orderBy(desc("log_ratio"), "term").limit(MAX_TERMS)

    # Assign each remaining word to its most significant stem, then retest each stem on its assigned words only.
    prefixes = array_distinct(
        array(*[substring("word", 1, length) for length in STEM_LENGTHS])
    )
    word_prefixes = (
        word_counts.filter(~is_toxic)
        .withColumnRenamed("term", "word")
        .withColumn("term", explode(prefixes))
    )
    candidate_stems = select_top_terms(
        sum_counts_by_term(word_prefixes, col("term"))
    ).select("term", "log_ratio")
    stems_by_word = word_prefixes.join(broadcast(candidate_stems), "term").groupBy(
        "word", "toxic", "clean"
    )
    stem_counts = sum_counts_by_term(
        stems_by_word.agg(F.max(struct("log_ratio", "term")).alias("best")),
        col("best.term"),
    )

    tables = (
        select_top_terms(word_counts).toArrow(),
        select_top_terms(stem_counts).toArrow(),
    )
    background_toxic, background_clean = (
        total - pa.concat_tables(tables)[name].to_numpy().sum()
        for name, total in (("toxic", total_toxic), ("clean", total_clean))
    )
    background = math.log(
        (background_toxic / toxic_share + prior)
        / (background_clean / (1 - toxic_share) + prior)
    )
    return Lexicon(*tables, background if background_toxic < total_toxic else 0.0)


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the weights finite for separable classes."""
    n_toxic = counts[labels == 1].sum()
    n_clean = counts[labels == 0].sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(inputs @ weights)
        hessian = inputs.T * (
            counts * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - probabilities)))
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def _count_utf8_chars(utf8: np.ndarray) -> int:
    return int(np.count_nonzero(utf8 >> 6 != 0b10))
