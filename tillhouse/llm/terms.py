"""Term extraction and feature selection for binary document classification.

Terms are lowercased alphanumeric words, plus their prefixes as stems, so that inflections missing
from the training examples can still be matched. Stems are marked with a trailing asterisk.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, ln, try_divide

from tillhouse.llm import blocks
from tillhouse.runtime import materialize

STEM_LENGTHS = range(3, 8)
_MAX_TERM_CHARS = 64
_MIN_EXAMPLES = 3
_BLOCK_BYTES = 4 * blocks.MEGABYTE
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_TO_SPACES = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS))
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"


def select_significant_terms(
    examples: DataFrame, max_terms: int, false_discovery_rate: float
) -> list[str]:
    """Return the terms in ``text`` that are associated with a 0/1 ``label``, most significant first.

    Each term that appears in at least three examples is scored with the Chernoff bound on its binomial
    p-value. The Benjamini-Hochberg procedure then decides how many to select, up to ``max_terms``.
    A ``false_discovery_rate`` of 1 selects the top terms regardless of significance.
    """
    term_counts = examples.select("label", "text").mapInArrow(
        _count_terms_by_label, "term string, holders long, positives long"
    )
    term_counts = term_counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("positives").alias("positives")
    )
    is_candidate = (col("holders") >= _MIN_EXAMPLES) & (
        F.length("term") <= _MAX_TERM_CHARS
    )
    term_counts = materialize(term_counts.filter(is_candidate), "terms")
    n_terms, total_count, positive_count = term_counts.agg(
        count("*"), F.sum("holders"), F.sum("positives")
    ).first()
    if not n_terms:
        return []

    # Longer texts contain more terms, so expected counts use each class's share of terms, not of examples.
    score = lit(0.0)
    for observed, class_total in (
        (col("positives"), positive_count),
        (expr("holders - positives"), total_count - positive_count),
    ):
        expected = col("holders") * (class_total / total_count)
        score += coalesce(observed * ln(try_divide(observed, expected)), lit(0.0))
    ranked_df = term_counts.select("term", F.round(score, 9).alias("surprise")).orderBy(
        desc("surprise"), "term"
    )
    top_terms = ranked_df.limit(max_terms).toArrow()
    if false_discovery_rate >= 1:
        return top_terms["term"].to_pylist()
    thresholds = false_discovery_rate * np.arange(1, len(top_terms) + 1) / n_terms
    n_significant = (
        np.flatnonzero(np.exp(-np.asarray(top_terms["surprise"])) <= thresholds).max(
            initial=-1
        )
        + 1
    )
    return top_terms["term"][:n_significant].to_pylist()


def term_vectors(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``text`` with a sparse vector: ascending vocabulary indices in ``terms`` and their ``counts``.

    Only the longest matching stem of each word is counted, so the stems do not outweigh the word itself.
    """

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary_array = pa.array(vocabulary, pa.string())
        for batch in blocks.split_text_batches(batches, _BLOCK_BYTES):
            row_indices, words = _words(batch["text"])
            word_ids, *stem_ids = (
                pc.index_in(terms, vocabulary_array)
                for terms in _words_and_stems(words.dictionary)
            )
            term_ids = np.array(
                [
                    ids.fill_null(-1).take(words.indices)
                    for ids in (word_ids, pc.coalesce(*stem_ids))
                ]
            )
            row_term_keys, counts = np.unique(
                (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            row_indices, term_ids = np.divmod(row_term_keys, 2**32)
            yield blocks.with_columns(
                batch.drop_columns("text"),
                terms=blocks.lists_by_row(
                    row_indices, term_ids.astype(np.int32), len(batch)
                ),
                counts=blocks.lists_by_row(
                    row_indices, counts.astype(np.int32), len(batch)
                ),
            )

    passthrough_schema = df.drop("text").schema.toNullable().toDDL()
    return df.mapInArrow(
        vectorise_batches, f"{passthrough_schema}, terms array<int>, counts array<int>"
    )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in blocks.split_text_batches(batches, _BLOCK_BYTES):
        word_rows, words = _words(batch["text"])
        is_positive = np.asarray(batch["label"]) == 1
        for terms in map(pc.dictionary_encode, _words_and_stems(words.dictionary)):
            term_ids = np.asarray(terms.indices.fill_null(-1).take(words.indices))
            row_term_keys = np.sort(
                word_rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0]
            )
            term_rows, term_ids = np.divmod(
                row_term_keys[blocks.run_starts(row_term_keys)], 2**32
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "holders": np.bincount(term_ids, minlength=len(terms.dictionary)),
                    "positives": np.bincount(
                        term_ids[is_positive[term_rows]],
                        minlength=len(terms.dictionary),
                    ),
                }
            )


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    data, offsets = blocks.to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    )
    normalised = np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8)
    return blocks.split_words(
        blocks.from_byte_buffer(normalised, offsets).cast(pa.string())
    )


def _words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems from longest to shortest. A stem is null unless the word is longer."""
    yield words
    lengths = pc.utf8_length(words)
    for length in reversed(STEM_LENGTHS):
        yield pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_replace_slice(words, length, 2**31, "*"),
            None,
        )
