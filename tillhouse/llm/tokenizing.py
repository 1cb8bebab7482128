"""Broadcast tokenizers to executors and encode text with a per-worker LRU word cache."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.blocks import (
    MEGABYTE,
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    split_text_batches,
)
from tillhouse.runtime import get_or_create_worker_cached

# Encoding batch size in bytes, large enough to amortize the cost of scanning the word cache.
ENCODED_AT_ONCE = 2 * MEGABYTE

_MAX_MODEL_BYTES = 64 * MEGABYTE
_REMEMBERED_BYTES = 5 * MEGABYTE
_LIBRARY_BATCH_BYTES = MEGABYTE // 64
# Terminates each word when many are encoded as one string. Input containing it is slower but still correct.
_MARKER = " \x01 "

# Tokenizer steps that never let a token span a word and the whitespace after it.
_WORDWISE_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


class ModelFile:
    """A local vocabulary file, broadcast so that executors need no copy of their own."""

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).stat().st_size > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        content = Path(path).read_bytes()
        self.digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def read(self) -> bytes:
        return self._content.value


def json_encoder(file: ModelFile) -> CachingEncoder:
    """Return this worker's cached encoder for a ``tokenizers`` JSON file, with truncation and padding disabled."""

    def load_encoder() -> CachingEncoder:
        tokenizer = Tokenizer.from_buffer(file.read())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(file.read())
        if not _supports_per_word_encoding(config):
            return CachingEncoder(tokenizer, b"")
        return CachingEncoder(
            tokenizer,
            b" \n",
            _token_bytes(tokenizer, config),
            _marker_id(tokenizer, config),
        )

    set_tokenizer_threads(1)
    return get_or_create_worker_cached("tokenizer", file.digest, load_encoder)


def set_tokenizer_threads(count: int) -> None:
    """Limit the ``tokenizers`` thread pool so that each worker doesn't start one thread per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if count > 1 else "false"
    os.environ["RAYON_NUM_THREADS"] = str(count)


class CachingEncoder:
    """Encodes texts word by word, with an LRU cache of each word's token ids.

    Texts are split where one of the ``separators`` follows a word. The tokenizer itself must also
    split at those positions. Without separators, each text is encoded whole.

    The library's per-text overhead exceeds the cost of encoding a word, so cache misses are batched.
    Given ``token_bytes`` (the byte length of each token), words are concatenated and the ids split by offset.
    For tokenizers that drop whitespace, a marker follows each word and the ids are split on ``marker_id``.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        separators: bytes,
        token_bytes: np.ndarray | None = None,
        marker_id: int | None = None,
    ):
        self.tokenizer = tokenizer
        self._separators = separators
        self._token_bytes = token_bytes
        self._marker_id = marker_id
        self._words = pa.array([], pa.string())
        self._ids = to_id_list_array([])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        data, offsets = to_byte_buffer(texts)
        boundaries = self._cuts(data, offsets)
        words = from_byte_buffer(data, boundaries).cast(pa.string()).dictionary_encode()
        ids_by_word = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )

    def whole_words(self, text: str, start: int, stop: int) -> tuple[int, int]:
        """Return the character range from the first to the last word boundary in ``text[start:stop]``.

        The range may be empty. Encoding it separately changes neither its ids nor those of the remaining text.
        """
        data = np.frombuffer(text[start:stop].encode(), np.uint8)
        boundaries = self._cuts(data, np.empty(0, np.int64))
        # A separator at offset 0 may follow whitespace, so it isn't a safe boundary.
        boundaries = boundaries[boundaries > 0]
        if not len(boundaries):
            return 0, 0
        first, last = (
            start + len(data[:boundary].tobytes().decode())
            for boundary in boundaries[[0, -1]]
        )
        return first, last

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in self._separators:
            is_boundary[:-1] |= data == separator
        # Never split after a character that may be whitespace: up to U+0020, U+0080-00BF or U+1000-3FFF.
        is_boundary[1:] &= data > 0x20
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, words: pa.Array) -> Iterable[pa.ListArray]:
        if self._token_bytes is not None:
            encode = self._encode_joined
        else:
            encode = (
                self._encode_each if self._marker_id is None else self._encode_marked
            )
        for batch in split_text_batches(
            [pa.record_batch({"text": words})], _LIBRARY_BATCH_BYTES
        ):
            yield encode(batch["text"])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return to_id_list_array([encoding.ids for encoding in encodings])

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words in bulk, concatenating adjacent ones only where that preserves their boundary."""
        data, offsets = to_byte_buffer(words)
        must_split = (offsets == 0) | ~np.isin(offsets, self._cuts(data, offsets[:0]))
        ids = self._encode_each(from_byte_buffer(data, offsets[must_split])).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[np.asarray(ids)]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_marked(self, words: pa.Array) -> pa.ListArray:
        """Encode marker-delimited words in bulk, falling back to one at a time if any yields the marker id."""
        ids = np.asarray(
            self._encode_each(pa.array([_MARKER.join([*words.to_pylist(), ""])])).values
        )
        marker_positions = np.flatnonzero(ids == self._marker_id)
        if len(marker_positions) != len(words):
            return self._encode_each(words)
        offsets = np.append(0, marker_positions - np.arange(len(marker_positions)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, marker_positions)
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words`` and move those words to the front of the cache."""
        positions = pc.index_in(self._words, words)
        hits = np.asarray(positions.drop_null())
        misses = np.delete(np.arange(len(words)), hits)
        ids = pa.concat_arrays(
            [
                self._ids.filter(positions.is_valid()),
                *self._encode_new(words.take(misses)),
            ]
        )
        ids = ids.take(np.argsort(np.append(hits, misses)))

        self._words, self._ids = self._words.filter(
            positions.is_null()
        ), self._ids.filter(positions.is_null())
        self._words = pa.concat_arrays([words, self._words])
        n_retained = np.searchsorted(
            pc.cumulative_sum(pc.binary_length(self._words)), _REMEMBERED_BYTES
        )
        self._words, self._ids = (
            self._words[:n_retained],
            pa.concat_arrays([ids, self._ids])[:n_retained],
        )
        pa.default_memory_pool().release_unused()
        return ids


def to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(ids) for ids in id_lists]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1])
    )


def _token_bytes(tokenizer: Tokenizer, config: dict) -> np.ndarray | None:
    """Return byte lengths indexed by token id, or None unless tokens are known to cover every input byte."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or (config["pre_tokenizer"]["type"], model.get("type")) != ("ByteLevel", "BPE")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token["lstrip"] or not token["content"].isascii() for token in added_tokens
        )
    ):
        return None
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _marker_id(tokenizer: Tokenizer, config: dict) -> int | None:
    """Return the marker's id if a per-word BPE tokenizer drops whitespace and has a dedicated token for the marker."""
    pre_tokenizer = config["pre_tokenizer"].get(
        "pretokenizers", [config["pre_tokenizer"]]
    )[0]
    if (
        pre_tokenizer["type"] == "ByteLevel"
        or config["model"].get("type") != "BPE"
        or config["model"].get("unk_token")
    ):
        return None
    ids = tokenizer.encode(_MARKER, add_special_tokens=False).ids
    return ids[0] if len(ids) == 1 else None


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding the whole text."""

    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return [] if step is None else step.get(sequence_key, [step])

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and any(matches_any(step, _WORDWISE_SPLITTERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not config["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not any(token["rstrip"] for token in config["added_tokens"])
    )
