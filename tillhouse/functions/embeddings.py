"""Text embedding with a pluggable encoder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillhouse.functions.vectors import as_list_array, pack_vectors
from tillhouse.runtime import get_or_create_worker_cached

EMBEDDING_DIM = 384

# Takes a batch of texts and returns one vector for each. It is pickled and runs on the executors.
TextEncoder = Callable[[list[str]], ArrayLike]

_WORD_BREAK = r"[^\p{L}\p{N}]+"
# Hash each term into several buckets so that a single collision doesn't look like a shared word.
_BUCKETS_PER_TERM = 4
# Numeric tokens distinguish profiles but say little about query intent.
_NUMERIC_TERM_WEIGHT = 0.2
# Limits each batch's embedding matrix to a few megabytes.
_ENCODE_BATCH_SIZE = 2_000


def hashed_words(texts: list[str], ignored: Sequence[str] = ()) -> np.ndarray:
    """Encode texts by signed feature hashing of unigrams and bigrams, skipping ``ignored`` stop words.

    This is an offline substitute for a sentence model. It captures lexical overlap, not semantics.
    """
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(pa.array(texts, pa.string())), _WORD_BREAK
    )
    keep_mask = pc.invert(pc.is_in(token_lists.flatten(), pa.array(["", *ignored])))
    tokens = token_lists.flatten().filter(keep_mask)
    rows = np.asarray(token_lists.value_parent_indices().filter(keep_mask))
    vocabulary = tokens.dictionary_encode()
    hashes = pd.util.hash_array(np.asarray(vocabulary.dictionary))[
        np.asarray(vocabulary.indices)
    ]
    weights = np.where(np.asarray(pc.utf8_is_digit(tokens)), _NUMERIC_TERM_WEIGHT, 1.0)

    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    hashes = np.concatenate(
        [hashes, hashes[bigram_starts] * 31 + hashes[bigram_starts + 1]]
    )
    weights = np.concatenate(
        [weights, np.minimum(weights[bigram_starts], weights[bigram_starts + 1])]
    )
    rows = np.concatenate([rows, rows[bigram_starts]])

    matrix = np.zeros((len(texts), EMBEDDING_DIM))
    for _ in range(_BUCKETS_PER_TERM):
        hashes = pd.util.hash_array(hashes)
        flat_indices = rows * EMBEDDING_DIM + (hashes % EMBEDDING_DIM).astype(np.int64)
        np.add.at(
            matrix.ravel(), flat_indices, np.where(hashes >> 63, -weights, weights)
        )
    # Signed weights can cancel out. A bias of half the smallest weight can't, so no vector is zero.
    matrix[:, 0] += _NUMERIC_TERM_WEIGHT / 2
    return matrix


class SentenceModel:
    """A ``TextEncoder`` that requires the optional sentence-transformers package on the executors.

    The model is loaded once per worker process and reused across tasks.
    """

    def __init__(self, name_or_path: str):
        self.name_or_path = name_or_path

    def __call__(self, texts: list[str]) -> ArrayLike:
        return get_or_create_worker_cached(
            "sentence-model", self.name_or_path, self._load
        )(texts)

    def _load(self) -> TextEncoder:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "SentenceModel needs sentence-transformers on every executor"
            ) from error
        return SentenceTransformer(self.name_or_path).encode


def embed(
    text: Column | str, encoder: TextEncoder = hashed_words, pack: bool = False
) -> Column:
    """Embed non-null text as a unit vector of ``EMBEDDING_DIM`` floats. Invalid encoder output fails the job.

    With ``pack``, vectors are returned as binary, which is far cheaper to transfer and store than an array.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        matrix = np.asarray(encoder(texts.to_pylist()), dtype=np.float64)
        if matrix.shape != (len(texts), EMBEDDING_DIM):
            raise ValueError(
                f"The encoder must give {EMBEDDING_DIM} values for each text"
            )
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if not (np.isfinite(norms) & (norms > 0)).all():
            raise ValueError("The encoder gave a vector that is zero or not finite")
        return as_list_array((matrix / norms).astype(np.float32))

    @arrow_udf("binary" if pack else "array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        batches = (
            encode_batch(texts.slice(start, _ENCODE_BATCH_SIZE))
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [pack_vectors(batch) if pack else batch for batch in batches]
        )

    return encode(text)
