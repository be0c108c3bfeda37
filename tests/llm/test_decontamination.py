"""Tests for Wu-Manber search and benchmark contamination detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platetrace.llm.corpus import Corpus
from platetrace.llm.decontamination import find_contamination
from platetrace.llm.words import assign_ngram_ids
from platetrace.llm.wu_manber import PatternSet
from tests.comparison import physical_plan, collect_sorted
from tests.llm import corpora


def make_pattern_set(patterns):
    count, length = patterns.shape
    return PatternSet(patterns.ravel(), np.arange(count) * length, length)


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(st.integers(1, 13), st.integers(2, 4), st.integers(0, 900), st.integers(0, 99))
def test_search_matches_brute_force(pattern_length, alphabet_size, text_length, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(40, pattern_length)), axis=0)
    symbols = rng.integers(alphabet_size, size=text_length)
    pattern_ids = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    windows = (
        (start, tuple(symbols[start : start + pattern_length]))
        for start in range(text_length)
    )

    matches = sorted(zip(*make_pattern_set(patterns).search(symbols)))

    assert matches == [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    patterns = make_pattern_set(rng.integers(5000, size=(2000, 13)))

    assert len(patterns.stops(rng.integers(5000, size=100_000))) < 500


@pytest.mark.parametrize("other_words, contaminated", [(247, True), (248, False)])
def test_contamination_threshold_is_five_percent_of_words(
    spark, other_words, contaminated
):
    item_text = corpora.random_text(30, seed=1)
    passage = ", ".join(item_text.upper().split()[5:18])
    docs = corpora.make_documents_df(
        spark, [f"{corpora.random_text(other_words, seed=2)} {passage}"]
    )

    row = find_contamination(docs, items(spark, (4, item_text))).first()

    assert row.hit_positions == list(range(other_words, other_words + 13))
    assert (row.n_hit, row.item_ids, row.contaminated) == (13, ["4"], contaminated)


def test_twelve_word_overlap_and_cross_document_passage_do_not_match(spark):
    words = corpora.random_text(20, seed=1).split()
    docs = corpora.make_documents_df(
        spark, [" ".join(words[:12]), " ".join(words[12:])]
    ).coalesce(1)

    result = find_contamination(docs, items(spark, (1, " ".join(words))))

    assert collect_sorted(result.select("n_words", "n_hit")) == [(8, 0), (12, 0)]


def test_item_ids_are_deduplicated_and_sorted_lexicographically(spark):
    benchmark = items(
        spark, (9, "a b"), (10, "a b"), (10, "b c"), (None, "d"), (11, "é")
    )

    row = find_contamination(
        corpora.make_documents_df(spark, ["A b-c d É"]), benchmark
    ).first()

    assert (row.n_words, row.n_hit, row.item_ids) == (5, 4, ["10", "9"])


def test_sharded_benchmark_index_matches_single_index(spark, odd_corpus):
    corpus = Corpus(spark, odd_corpus)
    docs = corpora.with_colliding_columns(corpus.documents)
    unsharded = find_contamination(docs, corpus.benchmark)
    sharded = find_contamination(docs, corpus.benchmark, part_bytes=4000)

    assert "Exchange" not in physical_plan(unsharded) and "Join" in physical_plan(
        sharded
    )
    assert collect_sorted(sharded) == collect_sorted(unsharded)
    corpora.assert_colliding_columns_preserved(sharded)


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        corpora.make_documents_df(spark, ["some words", None]), items(spark)
    )

    assert collect_sorted(result.select("n_words", "contaminated")) == [
        (0, False),
        (2, False),
    ]


@pytest.mark.parametrize("largest_id", [0, 1, 2**31 - 1])
def test_assigns_one_id_per_distinct_ngram(largest_id):
    word_ids = np.random.default_rng(0).choice([0, largest_id], 5000).astype(np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, 13)

    ngram_ids = assign_ngram_ids(word_ids, np.arange(len(windows)), 13)

    assert (
        ngram_ids.tolist()
        == np.unique(windows, axis=0, return_inverse=True)[1].ravel().tolist()
    )


def test_window_length_can_exceed_max_shift(spark):
    item_text = corpora.random_text(400, seed=1)
    docs = corpora.make_documents_df(
        spark, [f"{corpora.random_text(700, seed=2)} {item_text}", item_text[:2000]]
    )

    result = find_contamination(docs, items(spark, (1, item_text)), window_words=300)

    assert collect_sorted(result.select("doc_id", "n_hit")) == [(0, 400), (1, 0)]
