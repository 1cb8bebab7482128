"""Compute exact token counts, including for documents too large for one task, using overlapping chunks.

Long texts are split into overlapping chunks, which are encoded independently with offsets. Tokens
at either end of a chunk may be incorrect, so adjacent chunks are merged at a stable boundary within
their overlap. A boundary is stable when:

- Both chunks start a pre-token there. The tokenizer carries no state across pre-tokens, so from
  that point the later chunk is tokenized exactly as the full text would be.
- Both chunks have identical complete pre-tokens on either side of it, and none extends into the
  overlap margins, where a truncated word, special token or accent sequence could affect the result.

If any pair of adjacent chunks has no stable boundary, the document is retried with a larger overlap.

Offsets are expensive and only needed in the overlaps. If the tokenizer encodes words independently,
the words between a chunk's two overlaps are counted like a short text, using the word cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    every,
    get,
    lead,
    length,
    map_keys,
    monotonically_increasing_id,
    when,
)
from tokenizers import Encoding, Tokenizer

from tillhouse.llm.blocks import (
    MEGABYTE,
    coalesce_batches,
    run_starts,
    split_text_batches,
    with_columns,
)
from tillhouse.llm.documents import select_texts
from tillhouse.llm.tokenizing import ENCODED_AT_ONCE, ModelFile, json_encoder
from tillhouse.runtime import materialize, get_shuffle_partition_count

_WIDENING = 8
_CHUNK_SCHEMA = "row long, doc_id long, n_bytes long, start long"
# Maps each candidate boundary near one end of a chunk to the number of tokens before it.
_BOUNDARIES = pa.map_(pa.binary(), pa.int64())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size), ``n_tokens`` and ``n_chunks`` for each input row.

    Counts match the tokenizers library's output for the full text, without added special tokens,
    truncation or padding. ``chunk_chars`` and ``overlap_chars`` affect performance but not token
    counts: a text that fits in one chunk is never split or shuffled. Null text is treated as empty,
    and rows with null or duplicate IDs are counted like any other row.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be between 1 and chunk_chars")
    file = ModelFile(docs.sparkSession, tokenizer_path)
    texts_df = select_texts(docs).drop("checksum")
    needs_chunking = length("text") > chunk_chars + overlap_chars
    schema = "doc_id long, n_bytes long, n_tokens long, n_chunks long"
    count_dfs = [
        texts_df.filter(~needs_chunking).mapInArrow(
            partial(_count_single_chunks, file=file), schema
        )
    ]

    pending_df = materialize(
        texts_df.filter(needs_chunking).withColumn(
            "row", monotonically_increasing_id()
        ),
        "long-texts",
    )
    misaligned_df = pending_df
    while not misaligned_df.isEmpty():
        merged_df = materialize(
            _merge_chunk_counts(
                _build_encoded_chunks(pending_df, file, chunk_chars, overlap_chars)
            ),
            "spliced",
        )
        count_dfs.append(merged_df.filter("aligned").drop("row", "aligned"))
        misaligned_df = merged_df.filter("NOT aligned")
        pending_df = pending_df.join(misaligned_df, "row", "left_semi")
        overlap_chars *= _WIDENING
        chunk_chars = max(chunk_chars, 2 * overlap_chars)
    return reduce(lambda left, right: left.unionByName(right), count_dfs)


def _build_encoded_chunks(
    rows: DataFrame, file: ModelFile, step: int, overlap: int
) -> DataFrame:
    chunks_df = rows.mapInArrow(
        partial(_split_into_chunks, step=step, overlap=overlap),
        f"{_CHUNK_SCHEMA}, text string",
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partition_count(rows.sparkSession), "row", "start"
    )
    schema = (
        f"{_CHUNK_SCHEMA}, tokens long, head map<binary, long>, tail map<binary, long>"
    )
    return repartitioned_df.mapInArrow(
        partial(_encode_chunks, file=file, step=step, overlap=overlap), schema
    )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum each chunk's tokens up to its merge boundary, minus the next chunk's tokens before that boundary."""
    chunk_window = Window.partitionBy("row").orderBy("start")
    paired_df = chunks_df.withColumn("next_head", lead("head").over(chunk_window))
    boundary_key = get(array_intersect(map_keys("tail"), map_keys("next_head")), 0)
    is_last = col("next_head").isNull()
    net_tokens = when(is_last, col("tokens")).otherwise(
        col("tail")[boundary_key] - col("next_head")[boundary_key]
    )
    return paired_df.groupBy("row", "doc_id", "n_bytes").agg(
        F.sum(net_tokens).alias("n_tokens"),
        count("*").alias("n_chunks"),
        every(net_tokens.isNotNull()).alias("aligned"),
    )


def _count_single_chunks(
    batches: Iterator[pa.RecordBatch], file: ModelFile
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, ENCODED_AT_ONCE):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": json_encoder(file)
                .encode(batch["text"])
                .value_lengths()
                .cast(pa.int64()),
                "n_chunks": np.ones(len(batch), np.int64),
            }
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    def split_document(document: pa.RecordBatch) -> pa.RecordBatch:
        text = document["text"][0].as_py()
        starts = np.arange(0, max(len(text) - overlap, 1), step)
        chunks = document.select(["row", "doc_id"]).take(np.zeros_like(starts))
        n_bytes = np.full(len(starts), pc.binary_length(document["text"])[0].as_py())
        chunk_texts = pa.array(
            [text[start : start + step + overlap] for start in starts], pa.string()
        )
        return with_columns(chunks, n_bytes=n_bytes, start=starts, text=chunk_texts)

    return coalesce_batches(
        (
            split_document(batch[row : row + 1])
            for batch in batches
            for row in range(len(batch))
        ),
        MEGABYTE,
    )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], file: ModelFile, step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, ENCODED_AT_ONCE):
        encoder = json_encoder(file)
        added_token_lengths = (
            len(token.content)
            for token in encoder.tokenizer.get_added_tokens_decoder().values()
        )
        margin = max(1, overlap // 8, *added_token_lengths)
        chunks = batch["text"].to_pylist()
        middle_spans = [encoder.whole_words(chunk, overlap, step) for chunk in chunks]
        inner_texts = pa.array(
            [chunk[start:stop] for chunk, (start, stop) in zip(chunks, middle_spans)],
            pa.string(),
        )
        inner_token_counts = encoder.encode(inner_texts).value_lengths().to_pylist()
        encode_overlaps = partial(
            _encode_overlaps,
            tokenizer=encoder.tokenizer,
            step=step,
            margin=margin,
            overlap=overlap,
        )
        token_counts, heads, tails = zip(
            *map(encode_overlaps, chunks, middle_spans, inner_token_counts)
        )
        yield with_columns(
            batch.drop_columns("text"),
            tokens=pa.array(token_counts, pa.int64()),
            head=pa.array(heads, _BOUNDARIES),
            tail=pa.array(tails, _BOUNDARIES),
        )


def _encode_overlaps(
    chunk: str,
    middle: tuple[int, int],
    inner_tokens: int,
    tokenizer: Tokenizer,
    step: int,
    margin: int,
    overlap: int,
) -> tuple[int, dict[bytes, int], dict[bytes, int]]:
    """Return a chunk's token count and the candidate boundaries in its head and tail overlaps.

    The ``middle`` span is skipped during encoding; ``inner_tokens`` is its precomputed token count.
    """
    start, stop = middle
    encoding = tokenizer.encode(chunk[:start] + chunk[stop:], add_special_tokens=False)
    head, tail = _find_overlap_boundaries(
        encoding, (0, step - (stop - start)), margin, overlap
    )
    return (
        len(encoding) + inner_tokens,
        head,
        {key: token_index + inner_tokens for key, token_index in tail.items()},
    )


def _find_overlap_boundaries(
    encoding: Encoding, overlap_starts: tuple[int, ...], margin: int, overlap: int
) -> list[dict[bytes, int]]:
    """Return each overlap's pre-token boundaries, excluding those whose pre-tokens extend into a margin.

    Each boundary is keyed by the overlap-relative offsets and IDs of all tokens in its two adjacent
    pre-tokens. The chunk's first and last pre-tokens are ignored because they may be truncated.
    """
    tokens = np.column_stack(
        [np.reshape(encoding.offsets, (-1, 2)), encoding.ids]
    ).astype(np.int32)
    word_starts = run_starts(np.array(encoding.word_ids))
    left_starts = word_starts[1:-2]
    boundaries = word_starts[2:-1]
    right_stops = word_starts[3:]
    boundary_maps = []
    for overlap_start in overlap_starts:
        relative_tokens = tokens - np.array([overlap_start, overlap_start, 0], np.int32)
        is_candidate = (relative_tokens[left_starts, 0] >= margin) & (
            relative_tokens[right_stops - 1, 1] <= overlap - margin
        )
        candidates = zip(
            left_starts[is_candidate].tolist(),
            boundaries[is_candidate].tolist(),
            right_stops[is_candidate].tolist(),
        )
        boundary_maps.append(
            {
                (boundary - start).to_bytes(4)
                + relative_tokens[start:stop].tobytes(): boundary
                for start, boundary, stop in candidates
            }
        )
    return boundary_maps
