import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from leafcast.llm import language_model, queries
from leafcast.llm.language_model import fit_weights, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    documents,
    make_zipf_texts,
)

START, END = "<start of text>", "<end of text>"


class BruteForceModel:
    def __init__(self, texts):
        self.ngrams = Counter(
            trigram[skip:]
            for text in texts
            for trigram in extract_trigrams(text)
            for skip in range(3)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def probability(self, trigram, weights):
        suffixes = [
            trigram[skip:] for skip in (2, 1, 0) if self.contexts[trigram[skip:-1]]
        ]
        bucket = 64 * len(suffixes) + self.contexts[suffixes[-1][:-1]].bit_length()
        estimates = [
            1 / (len(self.vocabulary) + 1),
            *(self.ngrams[ngram] / self.contexts[ngram[:-1]] for ngram in suffixes),
        ]
        return sum(
            weight * estimate for weight, estimate in zip(weights[bucket], estimates)
        )

    def row(self, text, weights):
        counts = [self.ngrams[trigram[2:]] for trigram in extract_trigrams(text)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(self.vocabulary) + 1)))
            for count in counts
        )
        score = sum(
            math.log10(self.probability(trigram, weights))
            for trigram in extract_trigrams(text)
        )
        return len(counts), np.count_nonzero(counts), total, base_score, score


def extract_trigrams(text):
    tokens = [START, START, *tokenize_ascii(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def test_scores_match_brute_force_and_probabilities_sum_to_one(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(
        language_model,
        "fit_weights",
        lambda *args: fitted.append(fit_weights(*args)) or fitted[0],
    )
    monkeypatch.setattr(language_model, "TOKENS_PER_RANGE", 2000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS + make_zipf_texts(300) + EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
    ]
    docs_df = documents(spark, rows, "id block score trains")
    scored = score_documents(docs_df, col("doc_id") % 4 != 0).collect()

    [weights], model = fitted, BruteForceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 4]
    )
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert row[1:] == pytest.approx(
            model.row(dict(rows)[row.doc_id], weights), rel=1e-9
        )
    for context in [
        (START, START),
        (START, "one"),
        extract_trigrams(rows[10][1])[3][:2],
        ("never", "seen"),
    ]:
        probabilities = [
            model.probability((*context, word), weights)
            for word in [*model.vocabulary, "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_weight_fitting_excludes_held_out_document_counts(spark):
    # Every word is unique, so only the uniform component assigns probability to the words of a held-out document.
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(f"w{doc_id}x{i}" for i in range(30)))
            for doc_id in range(201)
        ],
    )
    unseen_doc = (
        score_documents(docs_df, col("doc_id") < 200).filter("doc_id = 200").first()
    )
    assert unseen_doc.score == pytest.approx(31 * math.log10(1 / 6002), rel=0.05)


def test_expectation_maximisation_recovers_mixture_weights_per_bucket():
    estimates = np.array([[1 / 3, 0.7, 0.0], [1 / 3, 0.2, 0.1], [1 / 3, 0.1, 0.9]])
    mixtures = {2 * 64 + 1: [0.3, 0.6, 0.1], 2 * 64 + 9: [0.3, 0.2, 0.5]}
    counts = np.concatenate(
        [1e6 * estimates @ mixture for mixture in mixtures.values()]
    )
    weights = fit_weights(
        np.repeat(list(mixtures), 3), np.tile(estimates, (2, 1)), counts
    )
    assert weights[list(mixtures)] == pytest.approx(
        np.array(list(mixtures.values())), abs=0.03
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    assert sorted(score_documents(docs_df, lit(False), order=2).collect()) == [
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]
    assert score_documents(docs_df.limit(0), lit(True), order=1).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, odd_warehouse):
    scored = queries.language_model_scores(spark, odd_warehouse).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1)
        for row in scored
    )
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
