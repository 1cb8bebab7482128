"""Packs tokenised documents into training sequences using minimum bin slack bin packing.

The packing plan only needs the histogram of piece lengths, which has at most ``capacity`` rows.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.blocks import lengths_to_offsets, split_text_batches
from tillhouse.llm.documents import select_texts
from tillhouse.llm.tokenizing import ENCODED_AT_ONCE, ModelFile, json_encoder
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.runtime import materialize

ID_TYPE = np.dtype("<u4")

_MIN_GROUPS, _MAX_GROUP_ROWS = 1_024, 20_000
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece with its ``doc_id``, its ``piece`` index, the ``start`` and ``length`` of
    its tokens in the document, and its ``ids`` as little-endian 32-bit integers. Only a document's first
    piece can be shorter than ``capacity``. Null or empty text yields only the end token. Rows with
    null or duplicate ids are processed like any other.
    """
    chunk_fn = partial(
        _chunk_batches,
        file=ModelFile(docs.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    return (
        select_texts(docs)
        .drop("checksum")
        .mapInArrow(
            chunk_fn, "doc_id long, piece int, start long, length long, ids binary"
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. Rows of equal
    length are assigned slots by row hash, and are ranked in small salted groups to handle skewed
    lengths. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed_df = pieces.select(
        col("length").cast("long"),
        xxhash64("*").alias("order"),
        struct("*").alias("row"),
    )
    hashed_df = materialize(hashed_df, "pieces")
    length_counts = dict(
        hashed_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    plan = np.array(list(_plan_slots(length_counts, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots_df = broadcast(
        pieces.sparkSession.createDataFrame(pa.table(list(plan.T), _SLOT_COLUMNS))
    )
    joined_df = _with_rank(hashed_df, length_counts).join(slots_df, "length")
    slot_index = col("rank") - col("first_rank")
    return joined_df.filter((slot_index >= 0) & (col("rank") < col("end_rank"))).select(
        "row.*",
        (col("first_sequence") + call_function("div", slot_index, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": col("parts.doc_id"),
        "offsets": col("parts.offset"),
    }
    return packed.groupBy("sequence_id").agg(parts).withColumns(columns).drop("parts")


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield combinations of lengths, each with the number of bins it fills, until all pieces are packed.

    Each bin takes the longest remaining piece, then the combination that best fills the remaining
    capacity (Fleszar and Hindi, 2002). Later bins would repeat that choice until a length runs out, so
    they are filled in one step: the number of steps depends on the capacity, not on the counts.
    """
    remaining = Counter(length_counts)
    while remaining := +remaining:
        longest = Counter([max(remaining)])
        combination = longest + find_best_fit_combination(
            remaining - longest, capacity - max(remaining)
        )
        num_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        remaining.subtract(
            {length: copies * num_bins for length, copies in combination.items()}
        )
        yield combination, num_bins


def find_best_fit_combination(
    length_counts: Mapping[int, int], free_capacity: int
) -> Counter[int]:
    """Return the available lengths with the largest sum up to ``free_capacity``, saving short ones for later bins."""
    # Subset-sum bitset: bit s is set if some combination of the lengths seen so far sums to s.
    reachable, steps = 1, []
    for length in sorted(
        (length for length in length_counts if length <= free_capacity), reverse=True
    ):
        for _ in range(min(length_counts[length], free_capacity // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & (2 << free_capacity) - 1
        if reachable >> free_capacity:
            break
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def _plan_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows, each mapping a rank range of one length to a range of sequences."""
    next_rank, sequence_id = Counter(), 0
    for combination, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * copies, sequence_id, offset, copies
            next_rank[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins


def _with_rank(df: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among rows of the same length, salting the window to avoid skew."""
    rows_per_group = min(
        sum(length_counts.values()) // _MIN_GROUPS + 1, _MAX_GROUP_ROWS
    )
    groups_per_length = lit(
        [
            math.ceil(length_counts.get(length, 0) / rows_per_group)
            for length in range(max(length_counts, default=0) + 1)
        ]
    )
    salted_df = df.withColumn(
        "salt", pmod("order", groups_per_length[col("length").cast("int")])
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    numbered_df = salted_df.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")),
    )
    ranked_df = numbered_df.join(broadcast_if_small(offsets_df), ["length", "salt"])
    return ranked_df.withColumn("rank", col("earlier") + col("number") - 1)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], file: ModelFile, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, ENCODED_AT_ONCE):
        encoded = json_encoder(file).encode(batch["text"])
        token_counts = np.asarray(encoded.value_lengths()).astype(np.int64) + 1
        ids = np.insert(
            np.asarray(encoded.flatten()).astype(ID_TYPE),
            np.cumsum(token_counts - 1),
            end_id,
        )

        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(piece_counts)[row_indices]
        )
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        byte_offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_indices),
                    [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
                ),
            }
        )
