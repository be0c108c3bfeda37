"""Tests for rule-based quality statistics, the isolation forest and threshold calibration."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from platetrace.llm import queries
from platetrace.llm.corpus import Corpus
from platetrace.llm.isolation_forest import IsolationForest
from platetrace.llm.quality import calibrate_threshold, score_quality
from tests.comparison import collect_sorted
from tests.llm import corpora

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_reference(spark, odd_corpus):
    texts = corpora.texts_by_id(odd_corpus)

    rows = collect_sorted(queries.document_quality(spark, odd_corpus))

    assert [row[:7] for row in rows] == [
        (doc_id, *reference_statistics(texts[doc_id])) for doc_id in sorted(texts)
    ]
    assert not any(failed and kept for *_, failed, kept, _ in rows)


def test_threshold_generalizes_to_held_out_labels(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)

    scored_df = score_quality(corpus.documents, corpus.labels.filter("doc_id % 2 = 0"))

    holdout_df = scored_df.filter("NOT base_failed").join(
        corpus.labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted(holdout_df.select("quality", "kept")))
    assert confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(9 * confusion_matrix[0, True], 10)


def test_only_fixed_rules_apply_without_labels(spark):
    phrase = "a b c d e"
    texts = [
        corpora.random_text(9, 1),
        corpora.random_text(10, 2),
        "$$$ " + corpora.random_text(12, 3).upper(),
    ]
    texts += [
        f"{phrase} {corpora.random_text(word_count, 4)} {phrase}"
        for word_count in (39, 40)
    ]
    docs_df = corpora.with_colliding_columns(corpora.make_documents_df(spark, texts))

    scored_df = score_quality(docs_df, spark.createDataFrame([], LABELS_SCHEMA))

    kept_flags = [
        kept for _, kept in collect_sorted(scored_df.select("doc_id", "kept"))
    ]
    assert kept_flags == [False, True, True, False, True]


def test_threshold_is_midpoint_between_high_and_low_quality_scores(spark):
    scored_df = spark.createDataFrame(
        enumerate([0.3, 0.4, 0.6, 0.7]), ["doc_id", "anomaly_score"]
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 1), (2, 0), (3, None), (None, 0)], LABELS_SCHEMA
    )

    assert calibrate_threshold(scored_df, labels_df) == pytest.approx(0.5, abs=0.001)
    assert calibrate_threshold(scored_df, labels_df.filter("quality = 1")) == math.inf


def test_outliers_have_high_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.fit(points, trees=100, tree_points=256)

    inlier_score, outlier_score = forest.scores(np.array([[0.0, 0, 0], [6, -6, 6]]))

    assert inlier_score < 0.45 and outlier_score > 0.7
    constant_forest = IsolationForest.fit(np.ones((50, 3)), trees=5, tree_points=256)
    assert constant_forest.scores(points[:1]) == pytest.approx(0.5)
