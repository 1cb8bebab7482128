"""Computes the word, line and character counts used by the quality rules in one pass over the data."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.blocks import (
    split_words,
    split_text_batches,
    window_ranks,
    with_columns,
)

_REPEAT_WINDOW = 3
_UTF8_LEAD_BYTES = {*range(0x80), *range(0xC0, 0x100)}
# Byte values included in each character count column.
_COUNTED_BYTES = {
    "word_chars": _UTF8_LEAD_BYTES - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_punctuation": set(string.punctuation.encode()),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
}
COUNT_COLUMNS = [
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
]


def with_text_counts(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not contain nulls, with ``COUNT_COLUMNS``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split
    on line feeds, ignoring blank ones; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    schema = ", ".join(
        [
            df.drop("text").schema.toNullable().toDDL(),
            *(f"{name} long" for name in COUNT_COLUMNS),
        ]
    )
    return df.mapInArrow(_compute_text_counts, schema)


def _compute_text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        counts = {
            **_word_counts(batch["text"]),
            **_line_counts(texts),
            **_character_counts(texts),
        }
        yield with_columns(
            batch.drop_columns("text"), **{name: counts[name] for name in COUNT_COLUMNS}
        )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    row_indices, words = split_words(texts)
    # Give each text its own range of word ids so that windows can't match across texts.
    word_ids = row_indices * len(words.dictionary) + np.asarray(words.indices)
    ranks = window_ranks(word_ids, _REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    in_repeat = np.zeros(len(row_indices), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    is_first = np.diff(np.sort(word_ids), prepend=-1) > 0
    indices_by_column = {
        "n_words": row_indices,
        "n_distinct_words": row_indices[is_first],
        "n_repeat_words": row_indices[in_repeat],
    }
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in indices_by_column.items()
    }


def _line_counts(texts: list[bytes]) -> dict[str, list[int]]:
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _character_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    return {
        name: histograms[:, sorted(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }
