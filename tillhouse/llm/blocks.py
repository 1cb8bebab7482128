"""Array helpers for the bounded blocks of rows that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of ``text``. A longer text comes alone."""
    for batch in batches:
        offsets = lengths_to_offsets(np.asarray(pc.binary_length(batch["text"])))
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch[start:stop]
            start = stop
            # The allocators would otherwise hold on to the most memory that any block has needed.
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, each closed once it has reached ``size`` bytes."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            batch = pa.concat_batches(held)
            held = []
            held_bytes = 0
            yield batch
    if held:
        yield pa.concat_batches(held)


def with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray | list
) -> pa.RecordBatch:
    """A batch with some columns added at the end, or replaced where they are."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def lists_by_row(
    rows: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """For each of ``n_rows``, the values that the ascending ``rows`` assign to it."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before it, the first included."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def is_repeated(values: np.ndarray) -> np.ndarray:
    _, classes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[classes] > 1


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts laid end to end, without a copy, and their offsets."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)))
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, stored_offsets, data = texts.buffers()
    first = np.frombuffer(stored_offsets, np.int64)[texts.offset]
    return np.frombuffer(data, np.uint8)[first : first + offsets[-1]], offsets


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """The inverse of ``raw_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The runs between ASCII white space, in order: the row that each is in, and the words."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    rows = np.repeat(np.arange(len(texts)), np.asarray(lists.value_lengths()))
    filled = np.asarray(pc.binary_length(words)) > 0
    return rows[filled], words.filter(filled).dictionary_encode()


def window_ranks(symbols: np.ndarray, window: int) -> np.ndarray:
    """The dense rank, in sorted order, of every run of ``window`` non-negative symbols.

    Equal ranks mean equal runs, with no hashing: the ranks of short runs are packed side by side
    into one integer, and sorting those ranks the longer runs that they cover.
    """
    if len(symbols) < window:
        return np.empty(0, np.int64)
    ranks = np.unique(symbols, return_inverse=True)[1]
    length = 1
    while length < window:
        bits = max(int(ranks.max()).bit_length(), 1)
        longer = min(length * (63 // bits), window)
        packed = np.zeros(len(symbols) - longer + 1, np.int64)
        for shift in [*range(0, longer - length, length), longer - length]:
            packed = packed << bits | ranks[shift : shift + len(packed)]
        ranks = np.unique(packed, return_inverse=True)[1]
        length = longer
    return ranks
