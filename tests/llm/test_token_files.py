"""Tests for Elias-Fano sequences and the token shards that use them."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from platetrace.llm import piece_cache, queries
from platetrace.llm.elias_fano import SortedSequence, pack_sorted
from platetrace.llm.task_files import open_file
from platetrace.llm.token_files import TokenShard, read_token_files, write_token_files
from platetrace.llm.words import split_words
from tests.comparison import collect_sorted
from tests.llm import corpora


@pytest.fixture(scope="module")
def word_bpe():
    return queries.tokenizer_path(queries.WORD_BPE_FILE)


def reference_token_ids(tokenizer_path, texts, end_id):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)), st.integers(1, 300))
def test_select_returns_every_packed_number(numbers, repeats):
    values = np.repeat(np.array(sorted(numbers), np.uint64), repeats)
    sequence = SortedSequence(pack_sorted(values))

    assert np.array_equal(sequence.select(np.arange(len(sequence))[::-1]), values[::-1])


def test_packed_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))

    assert 8 * len(pack_sorted(offsets)) / len(offsets) < np.log2(1000) + 2.5


def test_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        pack_sorted(np.array([2, 1]))
    with pytest.raises(IndexError):
        SortedSequence(pack_sorted(np.array([1, 2]))).select(np.array([2]))


def test_full_cache_evicts_newer_words_without_changing_token_ids(spark, monkeypatch):
    def encode_uncached(uncached_words):
        words = uncached_words.to_pylist()
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], piece_cache.ID_LISTS)

    monkeypatch.setattr(piece_cache, "_MAX_BYTES", 5000)
    cache = piece_cache.PieceCache(spark)
    cache_misses = []
    for seed in [*range(10), 5]:
        texts = ["", f"the {corpora.random_text(100, seed)} the"]

        token_ids = cache.encode(split_words(pa.array(texts)), encode_uncached)

        assert token_ids.to_pylist() == [
            list(text.replace(" ", "").encode()) for text in texts
        ]
    assert cache_misses.count("the") == 1 and len(cache_misses) > len(set(cache_misses))


def test_shards_match_full_text_tokenization(spark, odd_corpus, word_bpe):
    doc_ids, texts = zip(*sorted(corpora.texts_by_id(odd_corpus).items()))
    token_ids = reference_token_ids(word_bpe, list(texts), end_id=1)
    token_counts = list(map(len, token_ids))
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]

    actual = collect_sorted(queries.token_shards(spark, odd_corpus))

    assert actual == list(
        zip(doc_ids, accumulate(token_counts, initial=0), token_counts, checksums)
    )


@pytest.mark.parametrize("end_id", [50_256, 70_000])
def test_small_shards_order_extreme_duplicate_and_null_doc_ids(spark, tmp_path, end_id):
    tokenizer_path = queries.tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "a b%20c")
    doc_ids = [-(2**63), *range(-5, 15), 20, 20, 2**63 - 1, None, None]
    texts = [f"Text  number {doc_id}" for doc_id in doc_ids]
    docs_df = corpora.with_colliding_columns(
        corpora.make_documents_df(spark, texts[::-1], doc_ids[::-1])
    )
    token_ids = reference_token_ids(tokenizer_path, texts, end_id)

    shards = collect_sorted(
        write_token_files(docs_df, output_dir, tokenizer_path, end_id, shard_tokens=15)
    )

    tokens_df = read_token_files(spark, output_dir).select(
        "start", "doc_id", "token_ids"
    )
    assert collect_sorted(tokens_df) == list(
        zip(accumulate(map(len, token_ids), initial=0), doc_ids, token_ids)
    )
    assert len(shards) > 6
    with open_file(f"{output_dir}/files/{shards[-1][0]}") as file:
        shard = TokenShard(file)
        assert shard[len(shard) - 1].tolist() == token_ids[-1]


def test_ignores_orphaned_staging_files_and_rejects_overwrite(
    spark, tmp_path, word_bpe
):
    (tmp_path / "_staging").mkdir()
    # Simulate a partially written shard left by a lost executor.
    (tmp_path / "_staging" / "00000000-00000-lost.tokens").write_bytes(b"\x01\x00")
    docs_df = corpora.make_documents_df(spark, ["a", "b"])
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))

    write_token_files(docs_df, str(tmp_path), word_bpe, end_id=1)

    with pytest.raises(AnalysisException):
        write_token_files(docs_df, str(tmp_path), word_bpe, end_id=1)
    assert collect_sorted(read_token_files(spark, str(tmp_path)).select("doc_id")) == [
        (0,),
        (1,),
    ]
