from collections import Counter
from functools import cache
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    prose,
    collect_rows,
)
from tillhouse.llm import token_counts, tokenizing
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizing import CachingEncoder, json_encoder, get_tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TRICKY_PARTS = [
    *" \n\t\r\x1f\x85\xa0 　aZé茶😀İΣ7'!̣́",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def _load_reference_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def _load_encoder(name):
    return json_encoder(
        Mock(digest=name, read=Path(get_tokenizer_path(name)).read_bytes)
    )


def _expected_counts(tokenizer, rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return Counter(
        (n, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for n, text in texts
    )


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TRICKY_PARTS)).map("".join), min_size=1))
def test_per_word_encoding_preserves_token_ids(name, texts):
    expected = [
        _load_reference_tokenizer(name).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        CachingEncoder(_load_reference_tokenizer(name), b" \n")
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TRICKY_PARTS)).map("".join), min_size=1))
def test_concatenating_uncached_words_preserves_token_ids(texts):
    expected = [
        _load_reference_tokenizer(FILES[0]).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert _load_encoder(FILES[0]).encode(pa.array(texts)).to_pylist() == expected


def test_uncached_words_are_batched_into_one_tokenizer_input(monkeypatch):
    encoder = _load_encoder(FILES[0])
    text = " ".join(f"word{n}" for n in range(1_000))
    monkeypatch.setattr(encoder, "tokenizer", Mock(wraps=encoder.tokenizer))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        _load_reference_tokenizer(FILES[0]).encode(text).ids
    ]
    assert (
        sum(
            len(call.args[0])
            for call in encoder.tokenizer.encode_batch_fast.call_args_list
        )
        == 1
    )


@pytest.mark.parametrize(
    "parts",
    [TRICKY_PARTS, [*TRICKY_PARTS, "\x01", " \x01 "]],
    ids=["plain", "with_markers"],
)
@settings(deadline=None, max_examples=300)
@given(st.data())
def test_end_markers_on_uncached_words_preserve_token_ids(parts, data):
    texts = data.draw(
        st.lists(st.lists(st.sampled_from(parts)).map("".join), min_size=1)
    )
    expected = [
        _load_reference_tokenizer(FILES[1]).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert _load_encoder(FILES[1]).encode(pa.array(texts)).to_pylist() == expected


def test_uncached_words_are_batched_when_tokenizer_drops_whitespace(monkeypatch):
    encoder = _load_encoder(FILES[1])
    text = " ".join(f"Word{n}" for n in range(1_000))
    monkeypatch.setattr(encoder, "tokenizer", Mock(wraps=encoder.tokenizer))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        _load_reference_tokenizer(FILES[1]).encode(text).ids
    ]
    assert (
        sum(
            len(call.args[0])
            for call in encoder.tokenizer.encode_batch_fast.call_args_list
        )
        == 1
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 300)
    tokenizer = _load_reference_tokenizer(FILES[0])
    encoder = CachingEncoder(tokenizer, b" \n")
    for text in map(prose, [1, 2, 1, 3]):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(TRICKY_PARTS), min_size=30).map("".join),
    st.integers(0, 30),
    st.integers(30, 150),
)
def test_extracting_whole_words_preserves_token_ids(name, text, start, stop):
    def encode(part):
        return (
            _load_reference_tokenizer(name).encode(part, add_special_tokens=False).ids
        )

    first, last = CachingEncoder(_load_reference_tokenizer(name), b" \n").whole_words(
        text, start, stop
    )
    assert start < first <= last < stop or first == last == 0
    assert encode(text[:first]) + encode(text[first:last]) + encode(
        text[last:]
    ) == encode(text)
    assert encode(text[:first]) + encode(text[last:]) == encode(
        text[:first] + text[last:]
    )


@pytest.mark.parametrize("name", FILES)
def test_cached_words_between_overlaps_are_not_retokenized(monkeypatch, name):
    encoder = CachingEncoder(Mock(wraps=_load_reference_tokenizer(name)), b" \n")
    chunk = prose(0, 4_000)[: 16_384 + 256]
    encoder.encode(pa.array([chunk]))
    encoder.tokenizer.reset_mock()
    monkeypatch.setattr(token_counts, "json_encoder", lambda file: encoder)
    (encoded,) = token_counts._encode_chunks(
        [pa.record_batch({"text": [chunk]})], None, step=16_384, overlap=256
    )

    full_encoding = _load_reference_tokenizer(name).encode(
        chunk, add_special_tokens=False
    )
    head, tail = (
        list(boundaries.items())
        for boundaries in token_counts._find_overlap_boundaries(
            full_encoding, (0, 16_384), 32, 256
        )
    )
    assert (
        head
        and tail
        and encoded.to_pylist()
        == [{"tokens": len(full_encoding), "head": head, "tail": tail}]
    )
    tokenizer_inputs = [
        "".join(args[0])
        for method, args, _ in encoder.tokenizer.method_calls
        if method.startswith("encode")
    ]
    assert sum(map(len, tokenizer_inputs)) < 3 * 256


@pytest.mark.parametrize("name", FILES)
def test_edge_case_chunk_boundaries_preserve_token_counts(spark, name):
    rng = Random(0)
    rows = [
        (n, "".join(rng.choices(TRICKY_PARTS, k=rng.randrange(2_000))))
        for n in range(60)
    ]
    result = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(name),
        chunk_chars=100,
        overlap_chars=80,
    )
    assert collect_rows(result, "doc_id", "n_bytes", "n_tokens") == _expected_counts(
        _load_reference_tokenizer(name), rows
    )
    assert max(collect_rows(result, "n_chunks")) > (20,)


def test_overlap_widens_when_it_has_no_stable_token_boundary(spark):
    middle_sections = [prose(0, 500), "ab" * 2_000, " " * 4_000, "e" + "̣́" * 2_000]
    rows = [
        (n, f"{prose(1, 2_000)} {middle[:3_000]} {prose(2, 2_000)}")
        for n, middle in enumerate(middle_sections)
    ]
    result = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(FILES[1]),
        chunk_chars=1_000,
        overlap_chars=100,
    )
    assert collect_rows(result, "doc_id", "n_bytes", "n_tokens") == _expected_counts(
        _load_reference_tokenizer(FILES[1]), rows
    )
    baseline_count, *widened_counts = (
        n_chunks for _, n_chunks in sorted(collect_rows(result, "doc_id", "n_chunks"))
    )
    assert all(1 < n_chunks < baseline_count for n_chunks in widened_counts)


def test_counts_are_exact_when_tokenizer_crosses_word_boundaries_or_truncates(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(FILES[0]))
    regex_splitter = pre_tokenizers.Split(Regex(r"\d{1,3}|[a-z]+ *"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [regex_splitter, pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    rows = [(1, "a  b   c"), (2, "".join(Random(0).choices("0123456789", k=1_000)))]
    expected = _expected_counts(tokenizer, rows)
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    result = count_tokens(
        documents(spark, rows), str(tmp_path / "tokenizer.json"), 100, 50
    )
    assert collect_rows(result, "doc_id", "n_bytes", "n_tokens") == expected


def test_edge_case_rows_and_empty_input(spark):
    result = count_tokens(edge_case_documents(spark), get_tokenizer_path(FILES[1]))
    assert collect_rows(result, "doc_id", "n_bytes", "n_tokens") == _expected_counts(
        _load_reference_tokenizer(FILES[1]), EDGE_CASE_ROWS
    )
    assert not collect_rows(
        count_tokens(documents(spark, []), get_tokenizer_path(FILES[1]))
    )
