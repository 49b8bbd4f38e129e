import base64

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pergola.llm import chunks
from pergola.llm.bpe import SPLIT_PATTERN, BpeModel, decode_documents, encode_documents
from pergola.llm.queries import ENCODING_RANKS
from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    parametrize_corpora,
    generate_text,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def model():
    return BpeModel.from_rank_file(chunks.resolve_tokenizer_path(ENCODING_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = chunks.resolve_tokenizer_path(ENCODING_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def cache(model):
    return chunks.ChunkCache(
        model.encoder(), [len(token) for token in model.tokens().to_pylist()]
    )


@parametrize_corpora
def test_encoding_matches_tiktoken_and_round_trips(spark, model, expected_ids, rows):
    encoded_df = encode_documents(
        create_documents_df(spark, rows), model, with_decoded=True
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(encoded_df, "doc_id ids decoded", expected)
    assert_rows(
        decode_documents(encoded_df, model),
        "doc_id decoded",
        [(doc_id, raw) for doc_id, _, raw in expected],
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\xa0 　.,!'stAé9日😀\x00", max_size=25),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_preserves_token_ids(cache, expected_ids, texts):
    ids, offsets = cache.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(expected_ids, texts))


def test_splitting_matches_tiktoken_across_unicode(cache, expected_ids):
    text = "".join(
        f"{chr(codepoint)}'s "
        for codepoint in range(0, 0x40000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert cache.encode(pa.array([text]))[0].tolist() == expected_ids(text)


def test_encoding_is_correct_after_full_cache_resets(cache, expected_ids, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_CACHE_BYTES", 100)
    for text in (generate_text(1, 6000), generate_text(2, 50), generate_text(1, 60)):
        assert cache.encode(pa.array([text]))[0].tolist() == expected_ids(text)


def test_token_unreachable_by_merges_only_matches_whole_pre_token():
    assert BpeModel.from_ranks({**BYTE_VOCAB, b"abc": 256}).encoder()(
        ["abc", "abcd"]
    ) == [[256], list(b"abcd")]


def test_null_ids_decode_to_null(spark, model):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None]), (3, [])], "doc_id int, ids array<int>"
    )
    assert_rows(
        decode_documents(encoded_df, model),
        "doc_id decoded",
        [(1, None), (2, None), (3, b"")],
    )


def test_invalid_utf8_is_read_as_replacement_character(spark, model):
    # The 0xFF byte is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert_rows(
        encode_documents(invalid_df, model, with_decoded=True),
        "decoded",
        [("a�b".encode(),)],
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**BYTE_VOCAB, b"ab": 300}])
def test_rejects_incomplete_vocabularies(ranks):
    with pytest.raises(ValueError):
        BpeModel.from_ranks(ranks)
