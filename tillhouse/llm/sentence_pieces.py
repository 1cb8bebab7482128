"""SentencePiece encoding and decoding built on the tokenizers library, verified against SentencePiece."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.blocks import split_text_batches
from tillhouse.llm.documents import select_texts
from tillhouse.llm.piece_model import SPACE_MARKER, PieceKind, PieceModel
from tillhouse.llm.tokenizing import (
    ENCODED_AT_ONCE,
    CachingEncoder,
    ModelFile,
    set_tokenizer_threads,
)
from tillhouse.runtime import get_or_create_worker_cached

_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, threads: int = 2, verify: bool = True
) -> DataFrame:
    """Encode each row's full text and return ``doc_id`` and token ``ids``, without BOS or EOS tokens.

    Each task encodes its batches using ``threads`` threads. ``verify`` adds two columns: ``parity``
    (SentencePiece produces the same ids) and ``round_trip`` (decoding the ids reproduces the text).
    The round trip fails if normalisation changes the text or the text contains the marker U+2581.
    When two segmentations tie under a unigram model, the libraries may break the tie differently,
    which shows up in ``parity``.

    Null or empty text produces no ids. Control pieces such as ``<s>`` are encoded as plain text, while
    user-defined pieces get their own ids. Rows with a null or duplicate ``doc_id`` are encoded normally.
    """
    schema = "doc_id long, ids array<int>" + (
        ", parity boolean, round_trip boolean" if verify else ""
    )
    encode = partial(
        _encode_batches,
        file=_validate_and_broadcast_model(docs, model_path),
        threads=threads,
        verify=verify,
    )
    return select_texts(docs).drop("checksum").mapInArrow(encode, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``text``.

    A null list is treated as empty, and control pieces are skipped. Null or out-of-vocabulary ids
    decode to the unknown piece. Byte pieces that do not form valid UTF-8 each decode to U+FFFD.
    """
    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(
        partial(
            _decode_batches, file=_validate_and_broadcast_model(encoded_df, model_path)
        ),
        "doc_id long, text string",
    )


class _Codec:
    """Encoder and decoder for a SentencePiece model, cached per worker."""

    def __init__(self, content: bytes):
        self.original = SentencePieceProcessor(model_proto=content)
        self._model = model = PieceModel.parse(content)
        self._normalize = model.normalizer()
        self._encoder = CachingEncoder(
            model.segmenter(), b" " if model.is_wordwise else b""
        )
        self._surfaces = np.array(model.surfaces(), object)
        self._kinds = np.array([piece.kind for piece in model.pieces])

    @classmethod
    def of(cls, file: ModelFile) -> _Codec:
        return get_or_create_worker_cached(
            "tokenizer", file.digest, lambda: cls(file.read())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(
            pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        )

    def decode(self, ids: np.ndarray) -> str:
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._model.unknown_id
        )
        ids = ids[self._kinds[ids] != PieceKind.CONTROL]
        while (
            self._model.trims_spaces
            and len(ids)
            and self._model.pieces[ids[0]].text == SPACE_MARKER
        ):
            ids = ids[1:]
        raw_bytes = b"".join(self._surfaces[ids].tolist())
        text = _ESCAPED_BYTE.sub("\ufffd", raw_bytes.decode(errors="surrogateescape"))
        has_space_prefix = len(ids) and self._model.pieces[ids[0]].text.startswith(
            SPACE_MARKER
        )
        return (
            text[1:]
            if has_space_prefix
            and (self._model.dummy_prefix or self._model.trims_spaces)
            else text
        )


def _validate_and_broadcast_model(df: DataFrame, path: str) -> ModelFile:
    """Broadcast the model file, failing before any task starts if the model is unsupported."""
    file = ModelFile(df.sparkSession, path)
    PieceModel.parse(file.read())
    return file


def _encode_batches(
    batches: Iterator[pa.RecordBatch], file: ModelFile, threads: int, verify: bool
) -> Iterator[pa.RecordBatch]:
    set_tokenizer_threads(threads)
    for batch in split_text_batches(batches, ENCODED_AT_ONCE):
        codec = _Codec.of(file)
        columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        if verify:
            pairs = list(
                zip(
                    batch["text"].to_pylist(),
                    columns["ids"].to_numpy(zero_copy_only=False),
                )
            )
            columns["parity"] = [
                codec.original.encode(text) == ids.tolist() for text, ids in pairs
            ]
            columns["round_trip"] = [codec.decode(ids) == text for text, ids in pairs]
        yield pa.record_batch(columns)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], file: ModelFile
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codec = _Codec.of(file)
        decoded = (
            codec.decode(np.asarray(ids.values.fill_null(-1))) for ids in batch["ids"]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(decoded, pa.string())}
        )
