"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from platetrace.llm import byte_bpe, queries
from platetrace.llm.merges import MergeTable, merge_bytes
from tests.comparison import physical_plan, collect_sorted
from tests.llm import corpora


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_documents_match_tiktoken_and_round_trip(spark, odd_corpus, library):
    expected = []
    for doc_id, text in corpora.texts_by_id(odd_corpus).items():
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))

    assert collect_sorted(queries.byte_bpe_round_trip(spark, odd_corpus)) == sorted(
        expected
    )


@settings(deadline=None, database=None)
@given(piece=st.text("aaabentsé中", min_size=1, max_size=80))
def test_merges_are_applied_in_rank_order(vocabulary, library, piece):
    assert merge_bytes(piece.encode(), vocabulary.ranks) == library.encode_ordinary(
        piece
    )


def test_batch_encoding_matches_tiktoken_for_varied_piece_lengths(vocabulary, library):
    rng = Random(0)
    pieces = ["".join(rng.choices("aaabentsé中", k=1 + n % 40)) for n in range(4000)]
    pieces += [char * n for char in "a-0 " for n in range(1, 40)]

    token_ids = MergeTable(vocabulary.ranks).encode(pa.array(["skipped", *pieces])[1:])

    assert token_ids.to_pylist() == list(map(library.encode_ordinary, pieces))


def test_piece_in_vocabulary_is_encoded_without_intermediate_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}

    assert MergeTable(ranks).encode(pa.array(["abc", "abca"])).to_pylist() == [
        [256],
        [97, 98, 99, 97],
    ]


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(1, 0), (2, 2), (7, 3), (64, 16)]
)
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, library, chunk_chars, overlap_chars
):
    rng = Random(chunk_chars)
    parts = [
        "'ll",
        "'s",
        "'",
        "l",
        " ",
        "   ",
        "\n",
        "word",
        "12",
        "😀",
        "é",
        "!?",
        "z" * 90,
    ]
    texts = ["".join(rng.choices(parts, k=n)) for n in range(80)] * 2
    docs = corpora.with_colliding_columns(
        corpora.make_documents_df(spark, texts, ids=[None] * len(texts))
    )

    encoded = byte_bpe.encode(docs, vocabulary, "text", chunk_chars, overlap_chars)

    expected = sorted((text, library.encode_ordinary(text)) for text in texts)
    assert collect_sorted(encoded.select("text", "token_ids")) == expected
    corpora.assert_colliding_columns_preserved(encoded)


def test_round_trip_plan_encodes_only_once(spark, vocabulary):
    docs = corpora.make_documents_df(spark, ["é 😀", None])

    decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)

    assert physical_plan(decoded).count("by_slice(coalesce(") == 1
    assert collect_sorted(decoded.select("decoded")) == [(b"",), ("é 😀".encode(),)]


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [-1],
        [len(vocabulary.ranks)],
    ]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    )

    decoded = collect_sorted(byte_bpe.decode(df, vocabulary).select("n", "decoded"))

    assert [content for _, content in decoded] == [b"\xc3", b"", None, None, None, None]
