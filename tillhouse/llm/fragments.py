"""Shuffle a corpus so that identical windows end up in the same partition.

Consecutive windows that share a minimiser are shuffled as one text fragment, compressed with a
shared dictionary. Hashes are only used for partitioning; the search compares actual content.

Three techniques limit bucket skew. Identical fragments are deduplicated before and after the shuffle.
Common seeds rank last, so near-duplicates are partitioned by the text where they differ. If many distinct
fragments still share a minimiser, its windows fall back to longer seeds, up to the full window. The samples
used to build the seed order and the dictionary affect only performance, never results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.blocks import (
    MEGABYTE,
    coalesce_batches,
    is_repeated,
    split_text_batches,
    with_columns,
)
from tillhouse.llm.documents import KEY, select_texts
from tillhouse.llm.minimisers import SeedOrder, minimiser_runs, seed_hashes
from tillhouse.runtime import materialize, session_settings

_SPAN_COLUMNS = [*KEY, "start", "end"]
_SPAN_SCHEMA = "doc_id long, checksum int, start long, end long"
# ``lead`` is the number of symbols before the seed. Null content marks a confirmed duplicate.
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, lead long, minimiser long, content binary"

_COLLAPSE_BATCH_BYTES = 4 * MEGABYTE
# A minimiser is a hot key if this many distinct sampled fragments share it. A seed is common
# if its count in the sample reaches a quarter of this threshold.
_HOT_SEED_SAMPLE_COUNT = 64
# Limits common and hot seeds to a 32 MB broadcast each. Less frequent seeds beyond it get no special handling.
_MAX_LISTED_SEEDS = 4_000_000
_DICTIONARY_BYTES = 16_384
_DICTIONARY_SAMPLES = 4_000
_DICTIONARY_SAMPLE_CHARS = 500
_ZSTD_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS
# Fragment shuffle files are larger than the corpus and would otherwise stay on disk until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SymbolSequence:
    """A batch of texts concatenated into one sequence of symbols, such as bytes or words."""

    values: np.ndarray
    """Integer encoding of each symbol. Equal symbols always have the same value."""
    offsets: np.ndarray
    """Start offset of each text, followed by the end offset of the last."""
    data: bytes
    places: np.ndarray | None = None
    """Byte offset of each symbol in ``data``, followed by the end offset of the last. None if symbols are bytes."""

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        if self.places is not None:
            starts, ends = self.places[starts], self.places[ends]
        return pa.array(
            [
                self.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )


@dataclass(frozen=True)
class WindowSearch(ABC):
    """Defines how text is tokenised and which windows of ``window`` symbols count as duplicates."""

    window: int
    seed_lengths: Sequence[int]
    one_anchor: bool

    @abstractmethod
    def symbols(self, block: pa.RecordBatch) -> SymbolSequence:
        """Tokenise the texts in a block into symbols."""

    @abstractmethod
    def judge_copies(
        self, fragments: pa.RecordBatch, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given groups of identical fragments, return masks for full duplicates and for fragments still to search."""

    @abstractmethod
    def repeats(
        self, fragments: pa.RecordBatch, contents: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fragment index, start and end of each duplicate span in a batch of complete buckets."""


def find_repeated_spans(
    docs: DataFrame, search: WindowSearch, bucket_rows: int
) -> DataFrame:
    """Return the sorted, merged ``spans`` of repeated symbols for each document that has any."""
    documents = select_texts(docs)
    order = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_seed_order(documents, search, bucket_rows))
    )
    dictionary = _train_dictionary(documents)
    mapper = partial(_map_fragments, search=search, order=order, dictionary=dictionary)
    fragments = documents.mapInArrow(mapper, _FRAGMENT_SCHEMA)
    # Confirmed duplicates need no search, so partition them by span to avoid skew on their shared minimiser.
    partition_key = when(col("content").isNull(), xxhash64(*_SPAN_COLUMNS)).otherwise(
        col("minimiser")
    )
    sorted_fragments = fragments.repartition(partition_key).sortWithinPartitions(
        "minimiser"
    )
    spans = sorted_fragments.mapInArrow(
        partial(_reduce_fragments, search=search, dictionary=dictionary), _SPAN_SCHEMA
    )
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(_merge_spans(spans), "spans")


def union_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two span tables into sorted, merged ``spans`` per document."""
    return materialize(
        _merge_spans(left.unionByName(right).select(*KEY, inline("spans"))), "spans"
    )


def _build_seed_order(
    documents: DataFrame, search: WindowSearch, bucket_rows: int
) -> SeedOrder:
    """Build a seed order that limits each minimiser to roughly ``bucket_rows`` distinct fragments."""

    def hash_shortest_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            for hashes in seed_hashes(
                search.symbols(block).values, search.seed_lengths[0]
            ):
                yield pa.record_batch({"minimiser": hashes.view(np.int64)})

    def extract_fragments_per_length(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            for length in search.seed_lengths[:-1]:
                yield from _extract_fragments(block, search, [length], order)

    hot_threshold = min(_HOT_SEED_SAMPLE_COUNT, bucket_rows)
    sample = documents.sample(hot_threshold / bucket_rows, seed=0)
    common_hashes = _find_frequent_minimisers(
        sample.mapInArrow(hash_shortest_seeds, "minimiser long"),
        count("*"),
        hot_threshold / 4,
    )
    order = SeedOrder.avoiding(common_hashes)
    if not len(common_hashes):
        return order
    fragments = sample.mapInArrow(extract_fragments_per_length, _FRAGMENT_SCHEMA)
    return order._replace(
        crowded=_find_frequent_minimisers(
            fragments, count_distinct(xxhash64("content")), hot_threshold
        )
    )


def _find_frequent_minimisers(
    df: DataFrame, count_expr: Column, min_count: float
) -> np.ndarray:
    counts = (
        df.groupBy("minimiser")
        .agg(count_expr.alias("size"))
        .filter(col("size") >= min_count)
    )
    most_frequent = (
        counts.orderBy(desc("size"), "minimiser")
        .limit(_MAX_LISTED_SEEDS)
        .select("minimiser")
    )
    return np.sort(np.asarray(most_frequent.toArrow()["minimiser"]).view(np.uint64))


def _train_dictionary(documents: DataFrame) -> bytes:
    """Train a zstd dictionary on short text prefixes. Return empty bytes if there are too few samples."""
    prefix = substring("text", 1, _DICTIONARY_SAMPLE_CHARS).cast("binary")
    samples = documents.select(prefix).limit(_DICTIONARY_SAMPLES).collect()
    try:
        trained = zstandard.train_dictionary(
            _DICTIONARY_BYTES, [bytes(row[0]) for row in samples], k=200, d=6, level=1
        )
    except zstandard.ZstdError:
        return b""
    return trained.as_bytes()


def _extract_fragments(
    block: pa.RecordBatch,
    search: WindowSearch,
    seed_lengths: Sequence[int],
    order: SeedOrder,
) -> Iterator[pa.RecordBatch]:
    symbols = search.symbols(block)
    run_batches = minimiser_runs(
        symbols.values,
        symbols.offsets,
        search.window,
        seed_lengths,
        order,
        search.one_anchor,
    )
    for rows, runs, ends in run_batches:
        yield pa.record_batch(
            {
                **{name: block[name].take(rows) for name in KEY},
                "start": runs.first - symbols.offsets[rows],
                "end": ends - symbols.offsets[rows],
                "lead": runs.anchor - runs.first,
                "minimiser": runs.minimiser.view(np.int64),
                "content": symbols.contents(runs.first, ends),
            }
        )


def _map_fragments(
    batches: Iterator[pa.RecordBatch],
    search: WindowSearch,
    order: Broadcast,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    params = zstandard.ZstdCompressionParameters.from_level(
        1, format=_ZSTD_FORMAT, write_dict_id=False
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=params
    )
    fragment_batches = (
        fragments
        for block in split_text_batches(batches)
        for fragments in _extract_fragments(
            block, search, search.seed_lengths, SeedOrder(*order.value)
        )
    )
    for fragments in coalesce_batches(fragment_batches, _COLLAPSE_BATCH_BYTES):
        duplicates, candidates = _collapse_duplicates(fragments, search)
        yield with_columns(duplicates, content=pa.nulls(len(duplicates), pa.binary()))
        yield with_columns(
            candidates,
            content=pa.array(
                map(compressor.compress, candidates["content"].to_pylist()), pa.binary()
            ),
        )


def _reduce_fragments(
    batches: Iterator[pa.RecordBatch], search: WindowSearch, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Search fragments sorted by minimiser. Buffer each batch's last bucket, as it may continue in the next batch."""
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary), format=_ZSTD_FORMAT
    )
    buffered = []
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).select(_SPAN_COLUMNS)
        duplicates, candidates = _collapse_duplicates(
            pa.concat_batches([*buffered, batch.filter(batch["content"].is_valid())]),
            search,
        )
        yield duplicates.select(_SPAN_COLUMNS)
        last_bucket_start = np.searchsorted(
            candidates["minimiser"], batch["minimiser"][-1].as_py()
        )
        yield _search_fragments(candidates[:last_bucket_start], search, decompressor)
        buffered = [candidates[last_bucket_start:]]
    yield from (_search_fragments(bucket, search, decompressor) for bucket in buffered)


def _collapse_duplicates(
    fragments: pa.RecordBatch, search: WindowSearch
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate fragments by content, returning confirmed duplicate spans and the fragments still to search."""
    group_ids = np.asarray(fragments["content"].dictionary_encode().indices)
    is_duplicate, needs_search = search.judge_copies(fragments, group_ids)
    return _merge_consecutive_fragments(
        fragments.filter(is_duplicate)
    ), fragments.filter(needs_search)


def _merge_consecutive_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the spans of consecutive fragments that overlap or are adjacent in the same document."""
    starts = np.asarray(fragments["start"])
    ends = np.asarray(fragments["end"])
    continues_previous = np.zeros(len(fragments), bool)
    continues_previous[1:] = (starts[:-1] < starts[1:]) & (starts[1:] <= ends[:-1])
    for name in KEY:
        continues_previous[1:] &= (
            np.diff(fragments[name].dictionary_encode("encode").indices) == 0
        )
    return with_columns(
        fragments.filter(~continues_previous),
        end=np.maximum.reduceat(ends, np.flatnonzero(~continues_previous)),
    )


def _search_fragments(
    fragments: pa.RecordBatch,
    search: WindowSearch,
    decompressor: zstandard.ZstdDecompressor,
) -> pa.RecordBatch:
    candidates = fragments.filter(is_repeated(np.asarray(fragments["minimiser"])))
    if not len(candidates):
        return candidates.select(_SPAN_COLUMNS)
    contents = [
        decompressor.decompress(compressed)
        for compressed in candidates["content"].to_pylist()
    ]
    rows, starts, ends = search.repeats(candidates, contents)
    offsets = np.asarray(candidates["start"])[rows]
    return pa.record_batch(
        [*candidates.select(KEY).take(rows).columns, offsets + starts, offsets + ends],
        _SPAN_COLUMNS,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. With starts and ends sorted separately, an end before the next start marks a gap."""
    spans_by_doc = spans.groupBy(KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    sorted_bounds = spans_by_doc.select(
        *KEY,
        sort_array("spans.start").alias("starts"),
        sort_array("spans.end").alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(get("ends", i - 1) < start, lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return sorted_bounds.select(
        *KEY, arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )
