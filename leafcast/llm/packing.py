"""Pack documents into fixed-size context windows using best-fit decreasing (Ding et al., 2024).

A document is split into chunks only if it exceeds the window size. Each task packs its own partition,
one batch at a time. A batch holds roughly a million tokens, so larger batches would barely improve packing
efficiency. This avoids shuffling tokens and approximately preserves the order of sorted input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from leafcast.functions.sql import column
from leafcast.llm.arrays import (
    unflatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from leafcast.llm.tokenizing import TOKEN, shared_encoder
from leafcast.llm.workers import (
    Columns,
    arrow_schema,
    partition_id_offset,
    map_batches,
    slice_batches,
)

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class WindowCapacityIndex:
    """Index of windows by remaining capacity, with a segment tree that tracks which capacities are present."""

    def __init__(self, window_size: int):
        self._leaves = 1 << window_size.bit_length()
        self._in_use = [False] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, window_id: int, capacity: int) -> None:
        self._windows.setdefault(capacity, []).append(window_id)
        node = self._leaves + capacity
        while node and not self._in_use[node]:
            self._in_use[node] = True
            node //= 2

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its ID and remaining capacity, or None if none fits."""
        in_use, node = self._in_use, self._leaves + length
        while not in_use[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if in_use[2 * node] else 2 * node + 1

        capacity = node - self._leaves
        window_id = self._windows[capacity].pop()
        in_use[node] = bool(self._windows[capacity])
        while node > 1 and not (in_use[node] or in_use[node ^ 1]):
            node //= 2
            in_use[node] = False
        return window_id, capacity


def best_fit_decreasing(
    lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk a zero-based window ID and an offset in that window. Length ties follow input order."""
    open_windows = WindowCapacityIndex(window_size)
    n_windows = 0
    window_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist()
    ):
        window_id, capacity = open_windows.pop_tightest(length) or (
            n_windows,
            window_size,
        )
        n_windows = max(n_windows, window_id + 1)
        window_ids[chunk_index], offsets[chunk_index] = (
            window_id,
            window_size - capacity,
        )
        if capacity > length:
            open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    window_size: int,
    eos_id: int,
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``window_size`` tokens.

    Returns one row per chunk: the passthrough columns in ``carry``, its ``start`` and ``length`` within
    the document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset``, and ``token_ids`` as
    little-endian 32-bit integers. Sequence IDs are unique but not consecutive, and follow input
    partition order. The chunks of a sequence are contiguous and sorted by offset.

    Null or empty text yields only the EOS token. Long text is split into full windows and a remainder.
    All rows are packed, including duplicates and rows with a null ID. Empty input returns no rows.
    Other columns are ignored, as are passthrough columns whose names collide with an output column.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_sequence_id = partition_id_offset()
        for batch in slice_batches(batches):
            token_ids, bounds = shared_encoder(tokenizer_json).encode(batch["text"])
            token_ids = np.insert(token_ids, bounds[1:], eos_id)
            doc_tokens = np.diff(bounds) + 1
            doc_chunk_offsets = lengths_to_offsets(-(-doc_tokens // window_size))
            doc_indices = offsets_to_parent_indices(doc_chunk_offsets)
            starts = (
                np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
            ) * window_size
            lengths = np.minimum(window_size, doc_tokens[doc_indices] - starts)
            window_ids, offsets = best_fit_decreasing(lengths, window_size)
            sort_indices = np.lexsort((offsets, window_ids))
            yield {
                "carried": batch["carried"].take(doc_indices[sort_indices]),
                "start": starts[sort_indices],
                "length": lengths[sort_indices],
                "doc_tokens": doc_tokens[doc_indices[sort_indices]],
                "sequence_id": base_sequence_id + window_ids[sort_indices],
                "offset": offsets[sort_indices],
                "token_ids": unflatten_bytes(
                    token_ids, lengths_to_offsets(lengths) * TOKEN.itemsize
                ).take(sort_indices),
            }
            base_sequence_id += int(window_ids.max()) + 1

    output_cols = arrow_schema(_PIECE_SCHEMA).names
    passthrough = struct(
        *[column(name) for name in carry if name.lower() not in output_cols]
    )
    input_df = docs_df.select(
        passthrough.alias("carried"), column(text).cast("string").alias("text")
    )
    chunks_df = map_batches(
        input_df,
        pack_partition,
        f"{input_df.select('carried').schema.toDDL()}, {_PIECE_SCHEMA}",
    )
    return chunks_df.select("carried.*", *output_cols)


def build_padded_sequences(
    chunks_df: DataFrame, window_size: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``token_ids`` padded to ``window_size`` and the chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "token_ids")))
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        window_size * TOKEN.itemsize,
        lit(np.array(pad_id, TOKEN).tobytes()),
    )
    sequences_df = chunks_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("token_ids"),
        col("pieces.length").alias("lengths"),
    )
