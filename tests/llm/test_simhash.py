import itertools
import random
from collections import Counter

import pytest
import xxhash

from leafcast.llm import queries, simhash
from leafcast.runtime import create_small_dataframe
from leafcast.sources.warehouse import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    documents,
    get_physical_plan,
    make_zipf_texts,
    find_connected_components,
)


def brute_force_fingerprint(text):
    words = tokenize_ascii(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_pairs_within_hamming_distance(fingerprints: dict, radius: int):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d", " ".join(make_zipf_texts(2000))],
    ids=range(len(EDGE_CASE_TEXTS) + 1),
)
def test_fingerprint_matches_brute_force(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == brute_force_fingerprint(
        text
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 4096), (3, 16), (1, 5), (6, 50)])
def test_tiled_comparison_finds_same_components_as_all_pairs(spark, radius, tile_size):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), radius + rng.randint(0, 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes_df = create_small_dataframe(
        spark, {(bits - (bits >> 63 << 64),) for bits in fingerprints}, "node long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.link_similar_fingerprints(
            nodes_df, radius, tile_size
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints,
        find_pairs_within_hamming_distance(
            dict(zip(fingerprints, fingerprints)), radius
        ),
    )


def test_handles_edge_case_rows(spark, split_hot_keys):
    long_text = " ".join(make_zipf_texts(200))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text.upper() + " more"),
        (None, long_text),
        (None, "alone"),
    ]
    rows += [(5, "said twice"), (5, "said twice"), (5, "another text with the same id")]
    docs_df = documents(spark, rows, "id node row fingerprint component_id")
    groups = (
        simhash.find_near_duplicate_groups(docs_df)
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(groups) == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 3), (None, 3), (None, None)] + [(5, 5)] * 3
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and "hashpartitioning(cast(id" not in get_physical_plan(deduplicated_df)
    )
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[index] for index in (0, 2, 5, 6, 8)
    )
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_corpus_duplicate_groups_match_brute_force(
    spark, odd_warehouse, split_hot_keys
):
    docs = read_table(spark, odd_warehouse, "documents").collect()
    fingerprints = {doc.doc_id: brute_force_fingerprint(doc.text) for doc in docs}
    component_ids = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(queries.simhash_duplicates(spark, odd_warehouse).collect()) == expected
    )
