"""Token counting for unigram tokenizers without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and a Viterbi pass tracks only the
best score and its token count at each position, so no lattice or backtracking is needed. Counts
match the ``tokenizers`` Unigram model with the Metaspace pre-tokenizer.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from leafcast.functions.sql import column
from leafcast.llm.arrays import flatten_bytes, lengths_to_offsets
from leafcast.llm.words import WordCache, split_before
from leafcast.llm.workers import Columns, with_computed_columns

# Unigram tokenizer conventions: the space marker, and the penalty subtracted from the lowest
# piece score to score an unknown character.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Unigram vocabulary pieces and their log probabilities.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise,
    consecutive unknown characters count as a single token.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the non-special pieces from a SentencePiece model file. Its text normalization is not applied.

        BPE models store merge ranks instead of log probabilities. The ranks are converted to
        probabilities using Zipf's law, which gives a unigram tokenizer over the same pieces.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            (model.id_to_piece(i), model.get_score(i))
            for i in ids
            if not any(fn(i) for fn in special_checks)
        ]
        if all(score.is_integer() for _, score in pieces):
            ranked = sorted(pieces, key=lambda piece: -piece[1])
            harmonic_sum = math.fsum(1 / rank for rank in range(1, len(ranked) + 1))
            pieces = [
                (piece, -math.log(rank * harmonic_sum))
                for rank, (piece, _) in enumerate(ranked, 1)
            ]
        return cls(tuple(pieces), any(map(model.is_byte, ids)))


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._alphabet = frozenset(
            piece for piece, _ in vocabulary.pieces if len(piece) == 1
        )
        self._unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._counts_of = WordCache(
            lambda words: pa.array(map(self.count_word, words), pa.int32())
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Pieces never span a space, so each distinct word is segmented once."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE, " "))
        words = split_before(data, offsets, data == ord(" "))
        counts = self._counts_of(words.distinct).to_numpy()[words.codes]
        return np.diff(lengths_to_offsets(counts)[words.bounds])

    def count_word(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation, breaking ties by the longest final piece.

        Matches are ordered by end position, then longest first, so a strict comparison implements the tie-break.
        """
        word = SPACE + word.removeprefix(" ")
        matches = self._automaton.iter(word)
        unk_score = self._unknown
        if not self._alphabet.issuperset(word):
            unk_matches = [
                (pos, (1, unk_score))
                for pos, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unk_matches], key=lambda match: match[0])

        # Index i covers the prefix ending at character i (inclusive); index -1 is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unk_end = None
        for end, (length, score) in matches:
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                n_tokens = 1
                if score == unk_score:
                    n_tokens = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else int(last_unk_end != end - 1)
                    )
                    last_unk_end = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + n_tokens,
                )
        return counts[len(word) - 1]


@functools.lru_cache(maxsize=1)
def shared_counter(vocabulary: Vocabulary) -> TokenCounter:
    """Return a counter cached per Python worker, so its word cache is reused across tasks."""
    return TokenCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column without a shuffle. BOS and EOS tokens are not counted.

    Null and empty texts have 0 tokens, and long texts are not truncated. Duplicate rows are preserved.
    Empty input returns no rows. An existing ``n_tokens`` column is replaced.
    """
    if not vocabulary.pieces:
        raise ValueError("the vocabulary is empty")

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": shared_counter(vocabulary).count(texts)}

    return with_computed_columns(
        docs, column(text), count_batch_tokens, "n_tokens long"
    )
