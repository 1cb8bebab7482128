import struct
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    collect_rows,
)
from tillhouse.llm.piece_model import PieceKind, PieceModel
from tillhouse.llm.sentence_pieces import _Codec, decode_pieces, encode_pieces
from tillhouse.llm.tokenizing import get_tokenizer_path

MODEL = "piece_bpe_32k.model"
PARTS = [*" ▁\n\t\r\0abé茶😀𐍈7.=-", " " * 9, "the", "<s>", "</s>", "<unk>", "<0x41>"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), min_size=1)
# Characters that the standard normalisation maps replace, compose or remove.
NORMALISATION_CHARS = [
    *"AeＡﬁÅ①㍿ｶﾞ¨\x01\xa0\u0301\u0323\u1100\u1161\u11a8\u200b\u200d\u3000"
]
USER_DEFINED = ["<mask>", "<mask>7", "▁<extra>", "ﬁ①", "b.a", "\n\n"]


def _encode_field(field_number, value):
    """Encode a protobuf field holding a varint, a 32-bit float or a byte string shorter than 128 bytes."""
    if isinstance(value, bytes):
        wire_type = 2
        payload = bytes([len(value)]) + value
    else:
        wire_type, payload = (
            (5, struct.pack("<f", value))
            if isinstance(value, float)
            else (0, bytes([value]))
        )
    tag = field_number << 3 | wire_type
    return bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7]) + payload


def _build_unigram_model(byte_fallback, dummy_prefix, trims_spaces, extra_pieces=()):
    """Serialize a hand-built unigram model with synthetic scores."""
    texts = [*"▁abéthe7.<>s", "ab", "▁a", "▁the", "th", "b.", "unk"]
    pieces = [
        ("<unk>", 0.0, PieceKind.UNKNOWN),
        ("<s>", 0.0, PieceKind.CONTROL),
        ("</s>", 0.0, PieceKind.CONTROL),
        *extra_pieces,
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceKind.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -Random(text).uniform(1, 9), PieceKind.NORMAL) for text in texts]
    piece_fields = (
        _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, kind),
        )
        for text, score, kind in pieces
    )
    trainer_spec = _encode_field(
        2, _encode_field(3, 1) + _encode_field(35, byte_fallback)
    )
    return (
        b"".join(piece_fields)
        + trainer_spec
        + _encode_field(
            3, _encode_field(3, dummy_prefix) + _encode_field(4, trims_spaces)
        )
    )


def _with_character_map(model, rule, trims_spaces):
    """Return the model with one of SentencePiece's built-in character maps appended."""
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": trims_spaces,
    }
    return (
        model
        + SentencePieceNormalizer(rule_name=rule, **options).serialized_model_proto()
    )


def _assert_parity(codec, parts, may_tie=False):
    """Assert parity with SentencePiece. With ``may_tie``, allow reordered pieces that decode to the same text."""
    rng = Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5_000)]
    for text, ids in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        expected = codec.original.encode(text)
        assert ids == expected or (
            may_tie and Counter(ids) == Counter(expected)
        ), ascii(text)
        assert codec.decode(np.array(ids, int)) == codec.original.decode(
            expected
        ), ascii(text)


@cache
def _make_codec(options):
    return _Codec(
        _build_unigram_model(*options)
        if options
        else Path(get_tokenizer_path(MODEL)).read_bytes()
    )


@pytest.mark.parametrize(
    "options",
    [(), (1, 1, 0), (0, 1, 1), (1, 0, 0)],
    ids=["bpe", "unigram", "trimmed", "bare"],
)
@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_ids_and_decoded_texts_match_sentencepiece(options, texts):
    codec = _make_codec(options)
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert encoded == [codec.original.encode(text) for text in texts]
    for ids in encoded:
        assert codec.decode(np.array([1, *ids, 2])) == codec.original.decode(
            [1, *ids, 2]
        )


def test_tie_breaking_on_repeated_spaces_matches_sentencepiece():
    texts = [" " * length + suffix for length in range(70) for suffix in ("", "the")]
    assert _make_codec(()).encode(pa.array(texts)).to_pylist() == _make_codec(
        ()
    ).original.encode(texts)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trims_spaces", [False, True])
def test_standard_character_map_preserves_accents(rule, trims_spaces):
    codec = _Codec(
        _with_character_map(_build_unigram_model(1, 1, 0), rule, trims_spaces)
    )
    assert (
        codec.decode(np.asarray(codec.encode(pa.array(["ﬁ\u0301"])).values))
        == "fi\u0301"
    )
    _assert_parity(codec, PARTS + NORMALISATION_CHARS)


@pytest.mark.parametrize("is_unigram", [False, True])
@pytest.mark.parametrize("rule", [None, "nmt_nfkc"])
def test_user_defined_pieces_are_not_split_or_normalised(is_unigram, rule):
    model = (
        _build_unigram_model(1, 1, 0)
        if is_unigram
        else Path(get_tokenizer_path(MODEL)).read_bytes()
    )
    model += b"".join(
        _encode_field(
            1,
            _encode_field(1, text.encode()) + _encode_field(3, PieceKind.USER_DEFINED),
        )
        for text in USER_DEFINED
    )
    codec = _Codec(_with_character_map(model, rule, True) if rule else model)
    assert (
        codec.original.piece_to_id("ﬁ①") in codec.encode(pa.array(["aﬁ①b"]))[0].as_py()
    )
    _assert_parity(
        codec, PARTS + NORMALISATION_CHARS + 4 * USER_DEFINED, may_tie=is_unigram
    )


@pytest.mark.parametrize(
    "text, kind, why",
    [("<old>", PieceKind.UNUSED, "unused"), ("a b", PieceKind.USER_DEFINED, "spaces")],
)
def test_rejects_model_with_unsupported_pieces(text, kind, why):
    with pytest.raises(ValueError, match=why):
        PieceModel.parse(_build_unigram_model(0, 1, 1, [(text, 0.0, kind)]))


def test_reports_failed_round_trip_for_text_containing_whitespace_marker(spark):
    encoded_df = encode_pieces(
        documents(spark, [(1, "a▁b")]), get_tokenizer_path(MODEL)
    )
    assert list(collect_rows(encoded_df, "parity", "round_trip")) == [(True, False)]


def test_spark_tasks_apply_character_map(spark, tmp_path):
    (path := tmp_path / "mapped.model").write_bytes(
        _with_character_map(_build_unigram_model(1, 1, 0), "nmt_nfkc", True)
    )
    encoded_df = encode_pieces(documents(spark, [(1, " Ａ\u3000 ①\u0323 ")]), str(path))
    assert list(collect_rows(encoded_df, "parity", "round_trip")) == [(True, False)]
    assert list(collect_rows(decode_pieces(encoded_df, str(path)))) == [
        (1, "A 1\u0323")
    ]


def test_decoding_malformed_utf8_byte_pieces_preserves_valid_characters():
    codec, rng = _make_codec(()), Random(0)
    # The bytes of these characters are deliberately shuffled to produce malformed UTF-8.
    byte_piece_ids = [
        codec.original.piece_to_id(f"<0x{byte:02X}>")
        for byte in "\n é茶😀".encode() + b"\xed\xa0\xc0"
    ]
    for _ in range(3_000):
        ids = rng.choices(
            [*byte_piece_ids, *codec.original.encode("the")], k=rng.randrange(8)
        )
        assert codec.decode(np.array(ids, int)) == codec.original.decode(ids), ids


def test_decodes_null_control_and_out_of_range_ids(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(1, 2)), (3, array(-1, NULL, 32000)) AS t (doc_id, ids)"
    )
    assert sorted(collect_rows(decode_pieces(ids_df, get_tokenizer_path(MODEL)))) == [
        (1, ""),
        (2, ""),
        (3, " ⁇ " * 3),
    ]


def test_round_trips_edge_cases_and_empty_input(spark):
    path = get_tokenizer_path(MODEL)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    encoded_df = encode_pieces(edge_case_documents(spark), path)
    expected = Counter(
        (doc_id, tuple(_make_codec(()).original.encode(text)), True, True)
        for doc_id, text in texts
    )
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), row.parity, row.round_trip)
            for row in encoded_df.collect()
        )
        == expected
    )
    assert collect_rows(decode_pieces(encoded_df, path)) == Counter(texts)
    assert not collect_rows(
        decode_pieces(encode_pieces(documents(spark, []), path, verify=False), path)
    )
