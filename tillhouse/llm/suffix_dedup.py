"""Remove long duplicate byte sequences using a sparse, distributed suffix array.

Only suffixes at minimiser anchors are sorted: every window contains an anchor, at the same offset
in each occurrence. Suffixes that start with the same seed are shuffled to the same task, which sorts
both the suffixes and the reversed prefixes before their anchors. A window is a duplicate if and only
if the bytes around another anchor match those around its own, in both directions, up to its bounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    substring,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.blocks import is_repeated, to_byte_buffer
from tillhouse.llm.documents import columns_with_text, sanitise_text, join_findings
from tillhouse.llm.fragments import (
    SymbolSequence,
    WindowSearch,
    find_repeated_spans,
    union_spans,
)
from tillhouse.llm.substring_dedup import locate_repeated_passages
from tillhouse.llm.suffix_sort import sort_suffixes


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_rows: int = 16_384
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents, and are detected on the original input. Returns each row's ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the remaining bytes as ``kept``,
    which may contain partial characters. ``bucket_rows`` affects performance only.

    Null text is treated as empty, and nothing is removed from text shorter than ``min_bytes``. Matching
    ignores ids, so rows with a null id are processed normally and duplicate rows match each other.
    """
    text = sanitise_text("doc.text").cast("binary")
    spans = coalesce("found.spans", array())
    return join_findings(docs, _find_byte_spans(docs, min_bytes, bucket_rows)).select(
        col("doc.doc_id").cast("long").alias("doc_id"),
        octet_length(text).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(text, spans, whole_characters=False).alias("kept"),
    )


def cut_repeated_text(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_rows: int = 16_384,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``docs`` with the ``remove_repeated_bytes`` spans removed from the text and ``n_chars`` recomputed.

    Characters that partly overlap a span are removed entirely, so the text stays valid UTF-8. All
    rows are kept, even if their text becomes empty, and null text stays null.

    Byte matching misses a duplicate passage if its words are short or its line breaks differ. Set
    ``passage_words`` to also remove every sequence of that many words that appears in a document with
    a smaller id, regardless of whitespace. Both kinds of duplicate are detected on the original input.
    """
    spans = _find_byte_spans(docs, min_bytes, bucket_rows)
    if passage_words is not None:
        spans = union_spans(
            spans, locate_repeated_passages(docs, passage_words, bucket_rows)
        )
    text = sanitise_text("doc.text").cast("binary")
    deduped_text = _remove_spans(
        text, coalesce("found.spans", array()), whole_characters=True
    )
    return join_findings(docs, spans).select(
        columns_with_text(docs, deduped_text.cast("string"))
    )


def _find_byte_spans(docs: DataFrame, min_bytes: int, bucket_rows: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    seed_lengths = sorted(
        {max(min_bytes * percent // 100, 1) for percent in (6, 80, 95, 100)}
    )
    search = _RepeatedBytesSearch(min_bytes, seed_lengths, one_anchor=True)
    return find_repeated_spans(docs, search, bucket_rows)


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(text)))

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _nearest_char_boundary(data, start, 1)
                end = _nearest_char_boundary(data, end, -1)
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        return array_join(zip_with(starts, ends, extract_segment), "").cast("binary")

    # Wrap the text in a single-element array so it is converted once rather than once per segment.
    return transform(array(text), concat_segments)[0]


def _nearest_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the given direction."""
    candidates = [offset + direction * step for step in range(4)]
    continuation_flags = [
        substring(data, (candidate + 1).cast("int"), 1).between(b"\x80", b"\xbf")
        for candidate in candidates
    ]
    return coalesce(
        *(
            when(~is_continuation, candidate)
            for is_continuation, candidate in zip(continuation_flags, candidates)
        )
    )


class _RepeatedBytesSearch(WindowSearch):
    """Search for byte windows that also occur at any other position in the corpus."""

    def symbols(self, batch: pa.RecordBatch) -> SymbolSequence:
        data, offsets = to_byte_buffer(batch["text"])
        return SymbolSequence(data, offsets, data.tobytes())

    def judge_copies(
        self, fragments: pa.RecordBatch, class_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, counts = np.unique(
            class_ids, return_index=True, return_counts=True
        )
        return counts[class_ids] > 1, first_indices[class_ids] == np.arange(
            len(class_ids)
        )

    def repeats(
        self, fragments: pa.RecordBatch, contents: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seeds = np.asarray(fragments["minimiser"])
        anchors = np.asarray(fragments["lead"])
        anchored_contents = list(zip(contents, anchors.tolist()))
        forward_index = sort_suffixes(
            [content[anchor:] for content, anchor in anchored_contents], seeds
        )
        backward_index = sort_suffixes(
            [content[:anchor][::-1] for content, anchor in anchored_contents], seeds
        )
        max_forward_lcp = forward_index.longest_matches()
        max_backward_lcp = backward_index.longest_matches()

        # Every window in a fragment contains its anchor, so the duplicate windows form one contiguous span.
        starts, ends = anchors.copy(), anchors.copy()
        for bytes_before in range(self.window):
            bytes_after = self.window - bytes_before
            rows = np.flatnonzero(
                (max_backward_lcp >= bytes_before) & (max_forward_lcp >= bytes_after)
            )
            if len(rows):
                window_keys = backward_index.classes(rows, bytes_before) * (
                    len(seeds) + 1
                ) + forward_index.classes(rows, bytes_after)
                rows = rows[is_repeated(window_keys)]
                starts[rows] = anchors[rows] - bytes_before
                ends[rows] = np.maximum(ends[rows], anchors[rows] + bytes_after)
        rows = np.flatnonzero(starts < ends)
        return rows, starts[rows], ends[rows]
