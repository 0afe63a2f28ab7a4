import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafcast.llm import queries
from leafcast.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from leafcast.runtime import create_small_dataframe
from leafcast.sources.warehouse import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_zipf_texts,
    with_extra_columns,
)

# Synthetic toxic terms: two whole words, and a stem whose suffixed forms are each too rare to learn individually.
TOXIC_WORDS = ["Grumph", "zögwig"]
TOXIC_STEM = "blagh"


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = itertools.combinations(range(len(scores) + 1), 2)
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = offset + start, offset + end - 1, sum(scores[start:end])
    return [
        *brute_force_segments(scores[:start], offset),
        best,
        *brute_force_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == brute_force_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean = make_zipf_texts(600) + EDGE_CASE_TEXTS
    toxic = [
        f"{rng.choice(TOXIC_WORDS)}, {text} {TOXIC_STEM}{i}!"
        for i, text in enumerate(make_zipf_texts(60, seed=1))
    ]
    toxic += [
        f"{toxic[0]} harmless {' '.join(make_zipf_texts(9, seed=2))} copy{i}"
        for i in range(40)
    ]
    labels = [
        *((doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))),
        (None, 1),
        (1, None),
    ]
    return fit_toxicity(
        documents(
            spark,
            [*enumerate(clean + toxic), (None, "no id"), (0, clean[0])],
            "toxic key level",
        ),
        with_extra_columns(
            create_small_dataframe(spark, labels * 2, "doc_id long, toxic int"), "text"
        ),
    )


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    filler = "é " + " ".join(make_zipf_texts(2000, seed=3))
    text = f"{filler} GRUMPH you grumph “zögwig” {filler}\n{TOXIC_STEM}new, grumph {TOXIC_STEM}er."
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    passage_texts = [text[passage.start : passage.end] for passage in row.passages]
    assert passage_texts == [
        "GRUMPH you grumph “zögwig",
        f"{TOXIC_STEM}new, grumph {TOXIC_STEM}er",
    ]
    assert row.score > 0.9


def test_clean_and_edge_case_rows_get_same_low_score(spark, model):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *make_zipf_texts(50, seed=4), "harmless harmless"]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    docs = documents(spark, rows, "score passages")
    scored_rows = score_toxicity(docs, model).collect()
    [score] = {row.score for row in scored_rows}
    assert (
        len(scored_rows) == len(rows)
        and 0 < score < 0.05
        and not any(row.passages for row in scored_rows)
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_duplicate_rows_count_as_one_training_example(spark):
    clean = make_zipf_texts(300)
    toxic = [f"{text} grumph" for text in make_zipf_texts(30, seed=1)] + [
        "grumph said the harmless gardener"
    ]
    rows = list(enumerate(clean + toxic))
    labels = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id >= len(clean))) for doc_id, _ in rows],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(documents(spark, rows + rows[-1:] * 50), labels)
    scored_df = score_toxicity(
        documents(spark, [(1, "said the harmless gardener"), (2, "grumph you grumph")]),
        model,
    )
    assert {row.doc_id: row.score > 0.3 for row in scored_df.collect()} == {
        1: False,
        2: True,
    }
    assert model == fit_toxicity(documents(spark, rows), labels)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_scores_are_zero_when_a_class_is_missing(spark, labels):
    docs = documents(spark, enumerate(["grumph", "fine", None]))
    model = fit_toxicity(
        docs, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.0] * 3


@pytest.mark.parametrize(("size", "least_recall"), [("sf0.01", 0.7), ("sf0.1", 0.95)])
def test_precision_and_recall_on_held_out_labels(spark, data_root, size, least_recall):
    scores = queries.toxicity_scores(spark, str(data_root / size)).filter("held_out")
    labeled_scores = scores.join(
        read_table(spark, str(data_root / size), "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labeled_scores.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= least_recall * actual_positives
    )
