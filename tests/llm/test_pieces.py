"""Tests that the converted tokenizer matches `sentencepiece` token IDs and round-trips text."""

import os
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ratecraft.llm.inputs import PIECE_MODEL
from ratecraft.llm.piece_decoder import PieceDecoder
from ratecraft.llm.piece_model import BPE, UNIGRAM, PieceKind, PieceModel
from ratecraft.llm.pieces import PieceTokenizer
from ratecraft.llm.word_encoder import WordEncoder
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    to_sorted_tuples,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def tokenizer(spark, model_path):
    return PieceTokenizer.load(spark, model_path.as_uri())


@pytest.fixture(scope="module")
def original(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def encoder(model_path):
    return PieceModel.parse(model_path.read_bytes()).encoder()


@pytest.fixture(scope="module", params=["published", UNIGRAM, BPE])
def forgetful_and_original(request, model_path):
    is_published = request.param == "published"
    serialized = (
        model_path.read_bytes()
        if is_published
        else make_tiny_model(request.param, True)
    )
    small_cache_encoder = WordEncoder(PieceModel.parse(serialized), max_chars=200)
    return small_cache_encoder, SentencePieceProcessor(model_proto=serialized)


def field(field_number, value):
    """Serialize a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_tiny_model(algorithm, byte_fallback):
    """A tiny model, made up for the tests, that squeezes spaces and has a user's symbol."""
    texts = "▁ab ab ▁a ba aba ▁b ▁ a b < > 0 x 4 1 s".split()
    pieces = [("<unk>", 0.0, PieceKind.UNKNOWN), ("<s>", 0.0, PieceKind.CONTROL)]
    pieces += [("[sep]", 0.0, PieceKind.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceKind.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -((rank + 2) ** 0.7), PieceKind.NORMAL)
        for rank, text in enumerate(texts)
    ]
    piece_fields = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, byte_fallback)
    return (
        b"".join(piece_fields)
        + field(2, trainer_spec)
        + field(3, field(1, b"identity"))
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(max_size=8) | st.sampled_from([" ", " " * 13, "▁", "the", "<s>", "\n"])
    )
)
def test_token_ids_match_sentencepiece(encoder, original, parts):
    assert encoder.encode("".join(parts)).ids == original.encode("".join(parts))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab ab ▁é.漢\n\N{NO-BREAK SPACE}") | st.text(), max_size=6))
def test_word_caching_and_eviction_preserve_token_ids(forgetful_and_original, texts):
    small_cache_encoder, reference = forgetful_and_original
    expected = [reference.encode(text) for text in texts]
    assert [ids.tolist() for ids in small_cache_encoder.encode(texts)] == expected


def test_each_word_is_looked_up_once_per_batch(model_path, original):
    lookups = []

    class RecordingCache(dict):
        def get(self, word):
            lookups.append(word)
            return super().get(word)

    encoder = WordEncoder(PieceModel.parse(model_path.read_bytes()))
    encoder._known = RecordingCache()
    texts = ["été to be.\nOr " * 500 + "été", "to été"]
    assert [ids.tolist() for ids in encoder.encode(texts)] == original.encode(texts)
    assert len(lookups) == 3


def test_decoding_arbitrary_ids_matches_reference_decoder(model_path):
    decoder = PieceModel.parse(model_path.read_bytes()).decoder()
    # Random IDs cover control tokens, invalid UTF-8 byte sequences and out-of-vocabulary IDs.
    rng = np.random.default_rng(0)
    encoded = [
        rng.integers(0, upper_bound, n % 6)
        for upper_bound in (300, 60_000)
        for n in range(600)
    ]
    expected = decoder.decode_batch(
        [ids.tolist() for ids in encoded], skip_special_tokens=False
    )
    assert PieceDecoder(decoder).decode(encoded) == expected
    assert PieceDecoder(decoder).decode(encoded[:1]) == [""]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_converted_unigram_and_bpe_models_match_sentencepiece(algorithm, byte_fallback):
    serialized = make_tiny_model(algorithm, byte_fallback)
    PieceTokenizer(serialized)
    converted = PieceModel.parse(serialized).encoder()
    reference = SentencePieceProcessor(model_proto=serialized)
    for text in [
        "  abab  ba aba ",
        "a[sep]b [sep] ",
        "<s> <0x41>",
        "aéé b?",
        "   ",
        "ab▁",
    ]:
        assert converted.encode(text).ids == reference.encode(text), text


def test_edge_case_documents_round_trip(frame, tokenizer, original):
    docs = make_edge_case_documents()
    encoded_df = tokenizer.encode(
        with_conflicting_columns(frame(DOCUMENTS_SCHEMA, docs)), parity_every=1
    )
    for row in encoded_df.collect():
        assert row.ids == original.encode(row.text or "") and row.n_tokens == len(
            row.ids
        )
        assert row.round_trip and row.parity and row["a.b c"] == "mine"
    decoded_df = tokenizer.decode(encoded_df.drop("text")).select("doc_id", "text")
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in docs
    )


def test_every_row_is_validated_with_actual_decoder(frame, tokenizer, model_path):
    docs = frame(
        DOCUMENTS_SCHEMA, [(doc_id, f"text {doc_id}") for doc_id in range(20)]
    ).coalesce(1)
    check_columns = "round_trip", "parity"
    assert (
        tokenizer.encode(docs).select(*check_columns).collect() == [(True, True)] * 20
    )
    faulty_tokenizer = PieceTokenizer(model_path.read_bytes())
    faulty_tokenizer._decoder = PieceModel.parse(make_tiny_model(BPE, False)).decoder()
    assert (
        faulty_tokenizer.encode(docs).select(*check_columns).collect()
        == [(False, False)] * 20
    )


def test_literal_space_marker_fails_round_trip_check(frame, tokenizer):
    assert (
        not tokenizer.encode(frame(DOCUMENTS_SCHEMA, [(1, "a▁b")])).first().round_trip
    )


def test_decode_skips_control_null_and_out_of_range_ids(frame, tokenizer, original):
    ids = [1, *original.encode("so it is"), None, -4, 10**6, 2]
    decoded_df = tokenizer.decode(frame("ids array<int>", [(ids,), (None,), ([],)]))
    assert sorted(row.text for row in decoded_df.collect()) == ["", "", "so it is"]


def test_empty_input_returns_no_rows(frame, tokenizer):
    assert (
        tokenizer.decode(tokenizer.encode(frame(DOCUMENTS_SCHEMA, []))).collect() == []
    )


@pytest.mark.parametrize(
    "serialized", [b"", b"\x0a\x7f cut short", make_tiny_model(3, False)]
)
def test_rejects_invalid_or_unsupported_models(serialized):
    with pytest.raises(ValueError):
        PieceTokenizer(serialized)
