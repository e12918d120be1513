"""Test BPE-dropout tokenization against SentencePiece and with lossless round trips."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from courtlab.frames import create_small_dataframe
from courtlab.llm import merges
from courtlab.llm.pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    Vocabulary,
    decode_pieces,
    encode_pieces,
)
from tests.helpers import assert_rows
from tests.llm.corpus import generate_text, make_documents_df

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\r\n\tb\x00",
    "🏀梦ﬁＡ",
    " " * 700,
    "ha" * 900,
    "x = 1;\r",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def test_encoding_without_dropout_matches_sentencepiece(vocabulary):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    texts = [
        *EDGE_CASE_TEXTS,
        "The quick brown fox isn't international.",
        generate_text(0, 2000),
    ]
    encoded = vocabulary.encode(texts, [0] * len(texts), 0.0)
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=model_file).encode(
        texts
    )


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(f"the \n{SPACE_MARKER}"), min_size=1), st.floats(0, 1)
)
def test_round_trip_is_lossless_at_any_dropout(vocabulary, texts, dropout):
    assert (
        vocabulary.decode(vocabulary.encode(texts, [7] * len(texts), dropout)) == texts
    )


def test_merge_candidates_are_skipped_at_dropout_rate(vocabulary):
    (ids,) = vocabulary.encode([" ".join("a" * 20_000)], [1], 0.1)
    assert len(ids) - 20_000 == pytest.approx(2000, rel=0.08)
    assert len(vocabulary.encode(["merges"], [1], 1.0)[0]) == len(" merges")


def test_vectorized_merges_match_heap_based_merges(vocabulary, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500)]
    keys = [2**64 - 1 - i for i in range(len(texts))]
    vectorized_ids = vocabulary.encode(texts, keys, 0.3).to_pylist()
    monkeypatch.setattr(merges, "_LONGEST_SCANNED", 1)
    for text, key, ids in zip(texts, keys, vectorized_ids, strict=True):
        assert vocabulary.encode([text], [key], 0.3).to_pylist() == [ids]


def test_chunking_long_texts_preserves_encoding(vocabulary, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500)]
    keys = [2**64 - 1] * len(texts)
    unchunked_ids = vocabulary.encode(texts, keys, 0.3)
    monkeypatch.setattr("courtlab.llm.pieces._SLICE_BYTES", 50)
    assert vocabulary.encode(texts, keys, 0.3) == unchunked_ids


def test_pieces_vary_by_key_and_seed_but_not_by_partitioning(spark, vocabulary):
    shared_text = generate_text(2, 200)
    rows = [
        (1, shared_text),
        (1, shared_text),
        (2, shared_text),
        (None, shared_text),
        (3, None),
        (4, generate_text(3, 50_000)),
    ]
    docs_df = make_documents_df(
        spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 5)], "piece_ids", "decoded", "other"
    )

    def encode_and_verify(df, seed):
        result = decode_pieces(
            encode_pieces(df, vocabulary, seed=seed), vocabulary
        ).collect()
        assert len(result) == len(rows) + len(EDGE_CASE_TEXTS)
        assert all(row.decoded == row.text and row.round_trip for row in result)
        assert {row.other for row in result} == {"other"}
        return {row.doc_id: row.piece_ids for row in result}

    baseline = encode_and_verify(docs_df, 1)
    assert baseline[1] != baseline[2] and baseline[3] is None and baseline[5] == []
    assert encode_and_verify(docs_df.coalesce(1), 1) == baseline
    assert encode_and_verify(docs_df, 2)[1] != baseline[1]


def test_decode_skips_control_null_and_out_of_range_ids(spark, vocabulary):
    (hello_ids,) = vocabulary.encode(["hello"], [0], 0.0).to_pylist()
    ids_df = create_small_dataframe(
        spark, [([1, None, *hello_ids, -5, 10**6, 2],)], "piece_ids array<int>"
    )
    assert_rows(decode_pieces(ids_df, vocabulary).select("decoded"), [("hello",)])
