"""Remove passages that already appear in an earlier document, using super-k-mer partitioning.

This follows k-mer counters such as KMC 2 (Deorowicz et al., 2015), with words as the symbols:
consecutive windows that share a minimiser are shuffled to its bucket as one packed string, and
sorting the windows within each bucket finds the exact duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull

from tillhouse.llm.blocks import (
    lengths_to_offsets,
    run_starts,
    split_words,
    split_text_batches,
    window_ranks,
    with_columns,
)
from tillhouse.llm.documents import KEY, sanitise_text, join_findings
from tillhouse.llm.fragments import SymbolSequence, WindowSearch, find_repeated_spans

_MINIMISER_WORDS = 5
_WORD = re.compile(rb"\S+")


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    minimiser_words: int = _MINIMISER_WORDS,
    bucket_rows: int = 16_384,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original
    input, before any removal. Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` as word offsets, and the remaining words joined by spaces as ``text``.
    ``minimiser_words`` and ``bucket_rows`` affect performance only.

    Null text is treated as empty, and no words are removed from text shorter than a window.
    Duplicates within a document are kept. Rows with the same id are not deduplicated against each
    other, and rows with a null id are returned but excluded from matching.
    """
    spans = _find_word_spans(docs, window_words, minimiser_words, bucket_rows)
    joined_df = join_findings(docs, spans).select(
        col("doc.doc_id").cast("long").alias("doc_id"),
        coalesce("found.spans", array()).alias("spans"),
        sanitise_text("doc.text").alias("text"),
    )
    return joined_df.mapInArrow(
        _remove_word_spans,
        f"{joined_df.schema.toNullable().toDDL()}, n_words long, n_removed long",
    )


def locate_repeated_passages(
    docs: DataFrame, window_words: int = 50, bucket_rows: int = 16_384
) -> DataFrame:
    """Return the ``spans`` that ``remove_repeated_passages`` would remove, as byte offsets per affected document.

    Each span runs from the start of its first word to the end of its last, with the original whitespace.
    """
    if window_words < 1:
        raise ValueError("A passage must have at least one word")
    spans = _find_word_spans(
        docs, window_words, min(_MINIMISER_WORDS, window_words), bucket_rows
    )
    matched_df = join_findings(docs, spans).filter(isnotnull("found"))
    return matched_df.select(
        "found.*", sanitise_text("doc.text").alias("text")
    ).mapInArrow(_to_byte_spans, spans.schema)


def _find_word_spans(
    docs: DataFrame, window_words: int, minimiser_words: int, bucket_rows: int
) -> DataFrame:
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("minimiser_words must be between 1 and window_words")
    seed_lengths = sorted(
        {minimiser_words, max(minimiser_words, window_words * 4 // 5), window_words}
    )
    search = _EarlierPassageSearch(window_words, seed_lengths, one_anchor=False)
    return find_repeated_spans(
        docs.filter(col("doc_id").isNotNull()), search, bucket_rows
    )


class _EarlierPassageSearch(WindowSearch):
    """Search for word windows that also appear in a document with a smaller id."""

    def symbols(self, batch: pa.RecordBatch) -> SymbolSequence:
        documents = [
            text.split() for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        words = list(chain.from_iterable(documents))
        data = b" ".join([*words, b""])
        return SymbolSequence(
            values=np.fromiter(
                map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
            ),
            offsets=lengths_to_offsets([len(document) for document in documents]),
            data=data,
            places=np.append(
                0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
            ),
        )

    def judge_copies(
        self, fragments: pa.RecordBatch, class_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        has_earlier = _has_earlier_occurrence(
            class_ids, np.asarray(fragments["doc_id"])
        )
        locations = fragments.select(["doc_id", "checksum", "start", "end"]).to_pandas(
            use_threads=False
        )
        is_duplicate_row = locations.duplicated().to_numpy()
        return has_earlier & ~is_duplicate_row, ~has_earlier & ~is_duplicate_row

    def repeats(
        self, fragments: pa.RecordBatch, contents: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, words = split_words(pa.array(contents, pa.large_string()))
        ranks = window_ranks(np.asarray(words.indices), self.window)
        starts = np.flatnonzero(rows[: len(ranks)] == rows[self.window - 1 :])
        starts = starts[
            _has_earlier_occurrence(
                ranks[starts], np.asarray(fragments["doc_id"])[rows[starts]]
            )
        ]

        run_offsets = run_starts(starts + rows[starts] - np.arange(len(starts)))
        span_starts = starts[run_offsets]
        window_counts = np.diff(run_offsets, append=len(starts))
        relative_starts = span_starts - np.searchsorted(rows, rows[span_starts])
        return (
            rows[span_starts],
            relative_starts,
            relative_starts + window_counts + self.window - 1,
        )


def _has_earlier_occurrence(class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose equivalence class has a member with a smaller document id."""
    min_doc_ids = np.full(class_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, class_ids, doc_ids)
    return doc_ids > min_doc_ids[class_ids]


def _remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts, n_words, n_removed = [], [], []
        for text, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            words = text.split()
            boundaries = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(words),
            ]
            remaining_words = list(
                chain.from_iterable(
                    words[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
            texts.append(b" ".join(remaining_words))
            n_words.append(len(words))
            n_removed.append(len(words) - len(remaining_words))
        yield with_columns(
            batch,
            text=pa.array(texts, pa.string()),
            n_words=n_words,
            n_removed=n_removed,
        )


def _to_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        byte_spans = []
        for text, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            starts, ends = np.fromiter(
                (word.span() for word in _WORD.finditer(text)), (np.int64, 2)
            ).T
            byte_spans.append(
                [
                    {"start": starts[span["start"]], "end": ends[span["end"] - 1]}
                    for span in spans
                ]
            )
        yield with_columns(
            batch.select(KEY), spans=pa.array(byte_spans, batch["spans"].type)
        )
