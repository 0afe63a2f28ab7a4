from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leafcast.llm import queries
from leafcast.llm.tokenizing import TOKEN, resolve_tokenizer_path
from leafcast.runtime import materialize_as_parquet, create_small_dataframe
from leafcast.sources.warehouse import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize_ascii, with_extra_columns


@pytest.fixture(scope="module")
def stages(spark, warehouse):
    """Return the input rows, including edge cases and colliding column names, and the output of each stage."""
    docs_df = read_table(spark, warehouse, "documents")
    edge_cases = [
        (10**6 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "no id", "", "", 0)]
    docs_df = docs_df.union(
        create_small_dataframe(spark, edge_cases, docs_df.schema.toDDL())
    )
    stage_dfs = [
        with_extra_columns(
            docs_df, "score passages document size position part start id row"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_as_parquet(stage(spark, stage_dfs[-1], warehouse)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return dict(
        zip(
            ["input", *dict(corpus_pipeline.STAGES)], (df.collect() for df in stage_dfs)
        )
    )


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(
    spark, warehouse, stages
):
    retained_ids = {row.doc_id for row in stages["toxicity"]}
    outcomes = Counter(
        (row.toxic, row.doc_id in retained_ids)
        for row in read_table(spark, warehouse, "labels").collect()
    )
    assert outcomes[1, False] > 4 * outcomes[1, True] and outcomes[0, False] == 0
    assert (
        Counter(stages["toxicity"]) <= Counter(stages["input"])
        and {None, 10**6} <= retained_ids
    )


def test_deduplication_keeps_one_document_per_text(stages):
    deduplicated = stages["simhash_near_dedup"]
    assert set(deduplicated) <= set(stages["toxicity"]) and len(
        deduplicated
    ) > 0.85 * len(stages["toxicity"])
    assert len({tuple(tokenize_ascii(row.text)) for row in deduplicated}) == len(
        deduplicated
    )


def test_mixing_resamples_documents_and_preserves_total_word_count(stages):
    deduplicated = stages["simhash_near_dedup"]
    sample_counts = Counter(stages["mixing"])
    assert set(sample_counts) < set(deduplicated) and max(sample_counts.values()) in (
        2,
        3,
    )
    word_counts = [
        sum(len(tokenize_ascii(row.text)) for row in rows)
        for rows in (deduplicated, stages["mixing"])
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.03)


def test_packing_includes_every_document_occurrence(stages):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = Counter()
    for doc in stages["mixing"]:
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, queries.END_ID],
            TOKEN,
        )
        expected.update(
            (doc.doc_id, start, ids[start : start + 2048].tobytes())
            for start in range(0, len(ids), 2048)
        )
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.token_ids) for chunk in stages["packing"]
        )
        == expected
    )
    assert None not in {chunk.part for chunk in stages["packing"]}


def test_empty_corpus_produces_empty_output(spark, warehouse, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, warehouse, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
