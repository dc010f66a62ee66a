import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerostrata.llm import queries, tokenizing
from aerostrata.llm.bpe import BpeCodec, decode_ids, encode_texts
from aerostrata.llm.tokenizing import DocumentEncoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, sorted_rows

FRAGMENTS = [
    *" \n\t\r'!aeé\u00a0\u2003\u0301Σ1",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
texts = st.lists(
    st.none()
    | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    )
)


@pytest.fixture(scope="module")
def word_vocabulary():
    return read_vocabulary(queries.WORD_VOCABULARY)


@pytest.fixture(
    scope="module", params=[queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
def codec_and_library(request):
    vocabulary = read_vocabulary(request.param)
    return BpeCodec(vocabulary), Tokenizer.from_str(vocabulary)


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(batch=texts)
@example(batch=EDGE_CASE_TEXTS)
def test_bpe_codec_matches_reference_tokenizer(codec_and_library, batch):
    codec, tokenizer = codec_and_library
    ids = codec.encode(pa.array(batch, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        round_trip(tokenizer, text) for text in batch
    ]


@settings(max_examples=300, deadline=None)
@given(batch=texts)
@example(batch=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(
    byte_vocabulary, byte_ids, batch
):
    ids, offsets = DocumentEncoder(byte_vocabulary, end_id=2).encode(
        pa.array(batch, pa.string())
    )
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        [*byte_ids(text), 2] for text in batch
    ]


def test_full_word_cache_does_not_change_token_ids(
    byte_vocabulary, byte_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    encoder = DocumentEncoder(byte_vocabulary, end_id=2)
    for _, text in make_edge_case_documents():
        assert encoder.encode(pa.array([text], pa.string()))[0].tolist() == [
            *byte_ids(text),
            2,
        ]


def test_other_tokenizers_fall_back_to_whole_text_encoding(word_vocabulary):
    ids, _ = DocumentEncoder(word_vocabulary, end_id=7).encode(
        pa.array(EDGE_CASE_TEXTS)
    )
    tokenizer = Tokenizer.from_str(word_vocabulary)
    assert ids.tolist() == [
        token_id
        for text in EDGE_CASE_TEXTS
        for token_id in (*round_trip(tokenizer, text)[0], 7)
    ]


def test_round_trip_handles_edge_cases_and_column_name_collisions(
    odd, word_vocabulary, clashing, untouched
):
    tokenizer = Tokenizer.from_str(word_vocabulary)
    encoded = encode_texts(clashing(odd, "ids", "decoded"), word_vocabulary)
    actual = decode_ids(
        encoded.withColumn("numbers", encoded["ids"]), word_vocabulary
    ).collect()
    expected = [
        (doc_id, *round_trip(tokenizer, text))
        for doc_id, text in make_edge_case_documents()
    ]
    assert sorted_rows(
        (row.doc_id, row.numbers, row.decoded) for row in actual
    ) == sorted_rows(expected)
    assert untouched(actual)


def test_decode_skips_null_and_unknown_ids(codec_and_library):
    codec, tokenizer = codec_and_library
    id_lists = pa.array([[None, 500, 999_999, -4, 501], None, [], [999_999]])
    assert codec.decode(id_lists).to_pylist() == [
        tokenizer.decode([500, 501]),
        "",
        "",
        "",
    ]


def test_encode_empty_input_returns_no_rows(no_documents, word_vocabulary):
    assert encode_texts(no_documents, word_vocabulary, decode_too=True).collect() == []


def test_rejects_unsupported_tokenizer_options(word_vocabulary):
    config = json.loads(word_vocabulary)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(json.dumps(config))


def test_round_trip_query_matches_reference_digests_on_sample_data(
    spark, sample_dir, word_vocabulary
):
    tokenizer = Tokenizer.from_str(word_vocabulary)
    expected = []
    for row in queries.read_corpus_table(spark, sample_dir, "documents").collect():
        ids, decoded = round_trip(tokenizer, row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted_rows(
        queries.bpe_round_trip(spark, sample_dir).collect()
    ) == sorted_rows(expected)
