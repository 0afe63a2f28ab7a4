import itertools
import random

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from leafcast.llm import arrays, words, workers
from leafcast.llm.components import UnionFind, connected_components
from leafcast.runtime import create_small_dataframe
from tests.llm.corpora import tokenize_ascii, find_connected_components

TEXTS = st.lists(
    st.none() | st.text("aB 1,\n\x0b\x1c\u00a0É漢—😀\u0301", max_size=12), max_size=5
)


def group_tokens_by_text(tokenized: words.TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    return [tokens[start:end] for start, end in itertools.pairwise(tokenized.bounds)]


@given(TEXTS)
def test_word_and_term_tokenization_matches_regex(texts):
    column = pa.array(["not part of the slice", *texts], pa.string())[1:]
    assert group_tokens_by_text(words.split_on_whitespace(column)) == [
        tokenize_ascii(text) for text in texts
    ]
    assert group_tokens_by_text(words.terms(column)) == [
        regex.findall(r"[\pL\pM\pN]+", (text or "").lower()) for text in texts
    ]


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_sequences_round_trip(sequences):
    values = np.array(list(itertools.chain(*sequences)), np.int64)
    encoded = arrays.encode_varints(
        values, arrays.lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert [
        arrays.decode_varints(sequence.as_buffer()).tolist() for sequence in encoded
    ] == sequences


def test_slices_cover_all_rows_with_bounded_size():
    texts = ["abc"] * 9 + [None, "x" * 50, ""] + ["abc"] * 4
    chunks = [texts[row_slice] for row_slice in workers.slices(pa.array(texts), 10)]
    assert sum(chunks, []) == texts and max(chunk.count("abc") for chunk in chunks) <= 4


def test_word_cache_computes_each_word_once_and_handles_overflow(monkeypatch):
    misses = []
    cache = words.WordCache(
        lambda new_words: misses.extend(new_words)
        or pa.array(map(len, new_words), pa.int32())
    )

    def get_lengths(*tokens):
        return cache(pa.array(tokens, pa.large_string())).to_pylist()

    assert (get_lengths("a", "bb"), get_lengths("ccc", "a"), misses) == (
        [1, 2],
        [3, 1],
        ["a", "bb", "ccc"],
    )
    monkeypatch.setattr(words, "MEMO_BYTES", 0)
    assert (get_lengths("a"), get_lengths("bb", "a"), misses[3:]) == (
        [1],
        [2, 1],
        ["bb"],
    )


@given(
    st.lists(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
)
def test_union_find_root_is_smallest_node_in_component(batches):
    union_find = UnionFind(20)
    for edges in batches:
        union_find.link(*np.array(edges).T)
    assert dict(enumerate(union_find.roots)) == find_connected_components(
        range(20), itertools.chain(*batches)
    )


def test_connected_components_on_chain_star_and_random_edges(spark, split_hot_keys):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(60)),
        *((500, spoke) for spoke in range(100, 200)),
        (700, 700),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    nodes_df = spark.range(1000).selectExpr("id AS node", "id + 5 AS first_id")
    actual_df = connected_components(
        nodes_df,
        create_small_dataframe(spark, edges, "node long, other long").repartition(
            24, "other"
        ),
    )
    expected = find_connected_components(itertools.chain(*edges), edges)
    assert sorted(actual_df.collect()) == sorted(
        (node, root + 5) for node, root in expected.items()
    )
