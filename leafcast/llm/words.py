"""Dictionary-encoded tokenization of text slices, so downstream work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leafcast.llm.arrays import (
    GOLDEN_RATIO,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    hash_uint64,
)

MEMO_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: word ``i`` is ``distinct[codes[i]]``, and text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.view(pa.large_string()),
            encoded.indices.to_numpy(),
            bounds,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _extract_runs(data, offsets, (data != 32) & ((data < 9) | (data > 13)))[0]


def terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    return extract_terms_with_spans(texts)[0]


def extract_terms_with_spans(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return ``terms`` along with their start and end byte offsets in the ``flatten_bytes`` buffer."""
    data, offsets = flatten_bytes(texts)
    raw_tokens, starts, ends = _extract_runs(data, offsets, _term_byte_mask(data))
    lowercased = TokenizedTexts.of(
        pc.utf8_lower(raw_tokens.distinct), raw_tokens.bounds
    )
    return (
        TokenizedTexts(
            lowercased.distinct, lowercased.codes[raw_tokens.codes], raw_tokens.bounds
        ),
        starts,
        ends,
    )


def split_before(
    data: np.ndarray, offsets: np.ndarray, is_token_start: np.ndarray
) -> TokenizedTexts:
    """Split flattened texts before each flagged byte, preserving all bytes."""
    is_boundary = np.append(is_token_start, True)
    is_boundary[offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        unflatten_bytes(data, token_offsets), np.searchsorted(token_offsets, offsets)
    )


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lowercased = data | 32
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def extend_ngram_hashes(
    ngrams: np.ndarray, word_hashes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Extend the n-gram hashes ending at each word to (n+1)-gram hashes, without crossing text boundaries."""
    prefix_hashes = np.concatenate([np.zeros(1, np.uint64), ngrams])
    prefix_hashes[bounds] = 0
    return hash_uint64(prefix_hashes[:-1] * GOLDEN_RATIO + word_hashes)


class WordCache:
    """Memoizes an expensive function of distinct words, caching up to ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = self._compute(misses.to_numpy(zero_copy_only=False).tolist())
        self._words, self._results = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._results, computed])
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            # Evict everything but the current slice, since any slice contains the frequent words.
            self._words, self._results = words, results
        return results


def _extract_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    words = unflatten_bytes(data[mask], lengths_to_offsets(ends - starts))
    return TokenizedTexts.of(words, np.searchsorted(starts, offsets)), starts, ends


def _term_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in letters, marks and digits. Each distinct non-ASCII character is looked up once."""
    mask = is_ascii_letter(data) | ((data >= ord("0")) & (data <= ord("9")))
    non_ascii = np.flatnonzero(data >= 0x80)
    char_offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = TokenizedTexts.of(
        unflatten_bytes(data[non_ascii], char_offsets), char_offsets
    )
    is_term_char = pc.match_substring_regex(
        characters.distinct, r"^[\pL\pM\pN]$"
    ).to_numpy(zero_copy_only=False)
    match_indices = np.flatnonzero(is_term_char[characters.codes])
    mask[
        non_ascii[
            concat_ranges(
                char_offsets[match_indices], np.diff(char_offsets)[match_indices]
            )
        ]
    ] = True
    return mask
