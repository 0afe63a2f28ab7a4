"""Token ids from a ``tokenizers`` definition, computed once per distinct word where that is exact."""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from leafcast.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets
from leafcast.llm.words import WordCache, split_before, is_ascii_letter

TOKEN = np.dtype("<u4")

_WORDS_PER_CALL = 2048


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded."""

    def __init__(self, definition: str):
        # A task has one core, and each further thread would only keep a cache of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        self._splits_plainly = (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._ids_of = WordCache(self._encode_each)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of the texts among them."""
        data, offsets = flatten_bytes(texts)
        cuts = (
            _find_safe_split_points(data, offsets)
            if self._splits_plainly
            else np.zeros(len(data), bool)
        )
        for token in self._added_tokens:
            # An added token overrides the split around it, so such a text is encoded in one piece.
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                cuts[offsets[row] : offsets[row + 1]] = False
        words = split_before(data, offsets, cuts)
        ids, ends = flatten_bytes(self._ids_of(words.distinct).take(words.codes))
        return ids.view(TOKEN), ends[words.bounds] // TOKEN.itemsize

    def _encode_each(self, words: list[str]) -> pa.Array:
        ids, lengths = [np.zeros(0, TOKEN)], []
        for some in itertools.batched(words, _WORDS_PER_CALL):
            encoded = [
                one.ids
                for one in self._tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(itertools.chain.from_iterable(encoded), TOKEN))
            lengths += map(len, encoded)
        return unflatten_bytes(
            np.concatenate(ids),
            lengths_to_offsets(np.array(lengths, np.int64)) * TOKEN.itemsize,
        )


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder per Python worker, so that what it remembers serves the next task too."""
    return Encoder(definition)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes before which the byte-level split pattern always splits, whatever surrounds them.

    Those are the ASCII byte that ends a run of letters, and a space or line break before a visible
    character. All white space beyond ASCII starts with the byte C2, E1, E2 or E3.
    """
    letter = is_ascii_letter(data)
    visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    # The start of a text does not follow the white space that ends the one before.
    visible[offsets[offsets < len(data)]] = False
    cuts = np.zeros(len(data), bool)
    cuts[1:] = letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    cuts[:-1] |= ((data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))) & visible[1:]
    return cuts
