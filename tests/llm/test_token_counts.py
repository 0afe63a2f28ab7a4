from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from leafcast.llm import queries
from leafcast.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from leafcast.llm.tokenizing import resolve_tokenizer_path
from leafcast.sources.warehouse import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_zipf_texts


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.TOKEN_COUNT_VOCABULARY_FILE)
    )


def count_tokens_with_tokenizer(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[int]:
    reserved_pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved_pieces, *vocabulary.pieces], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(text or "")) for text in texts]


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aab ▁é😀", max_size=14), min_size=1, max_size=8),
)
def test_counts_match_tokenizer_with_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = Vocabulary(tuple(scores.items()), byte_fallback)
    assert TokenCounter(vocabulary).count(
        pa.array(texts)
    ).tolist() == count_tokens_with_tokenizer(vocabulary, texts)


def test_tie_break_prefers_longest_last_piece_over_fewer_pieces():
    tied_vocabulary = Vocabulary(
        (
            ("▁", -1.0),
            ("a", -1.0),
            ("bc", -1.0),
            ("▁ab", -2.0),
            ("c", -1.0),
            ("b", -9.0),
        )
    )
    assert (
        [TokenCounter(tied_vocabulary).count_word("abc")]
        == count_tokens_with_tokenizer(tied_vocabulary, ["abc"])
        == [3]
    )


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + make_zipf_texts(20)),
        (None, "no id"),
        (3, "one"),
    ]
    docs_df = documents(spark, rows, "n_tokens")
    expected = zip(
        rows, count_tokens_with_tokenizer(vocabulary, [text for _, text in rows])
    )
    assert Counter(count_tokens(docs_df, vocabulary).collect()) == Counter(
        (*row, n) for row, n in expected
    )
    assert count_tokens(docs_df.limit(0), vocabulary).collect() == []


def test_corpus_counts_match_unigram_tokenizer_and_approximate_bpe(
    spark, odd_warehouse, vocabulary
):
    ids, texts = zip(
        *read_table(spark, odd_warehouse, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = dict(queries.document_token_counts(spark, odd_warehouse).collect())
    assert counts == dict(zip(ids, count_tokens_with_tokenizer(vocabulary, texts)))
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.TOKEN_COUNT_VOCABULARY_FILE)
    )
    bpe_token_ids = bpe_tokenizer.encode([text or "" for text in texts])
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_token_ids)), rel=0.05)
