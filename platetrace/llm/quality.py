"""Filter low-quality text with two heuristic rules and an isolation forest on their statistics."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.llm.batches import as_struct, map_slices
from platetrace.llm.columns import text_or_empty
from platetrace.llm.isolation_forest import IsolationForest
from platetrace.llm.words import (
    WHITE_SPACE,
    Words,
    hash_ngrams,
    assign_ngram_ids,
    split_words,
)
from platetrace.scale.scratch import materialize

_WINDOW_WORDS = 5
_SCORE_STEPS = 10_000
_SMOOTHING = 0.15
_SCORING_BATCH_SIZE = 4096

# Each statistic counts the matches of a pattern within words.
_WORD_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_marks": r"[^\pL\pM\pN]",
    "n_letterless_words": r"^\PL+$",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_echo_words",
    *_WORD_PATTERNS,
)


def compute_rule_statistics(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and these counts over each full text, all 0 if it is null or has no words.

    - ``n_words``, ``word_chars``: words, split on ASCII whitespace, and their total length;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_marks``: non-alphanumeric characters within words;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by repeated 5-grams, including the first occurrence;
    - ``n_letterless_words``, ``n_upper_words``: words without letters, and uppercase words;
    - ``n_echo_words``: words identical to the previous word.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    stats = map_slices(_count, text_or_empty(text), schema)
    return docs.select(doc_id, *(stats[name] for name in STATISTICS)).toDF(
        "doc_id", *STATISTICS
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    n_trees: int = 100,
    docs_per_tree: int = 256,
) -> DataFrame:
    """Return :func:`compute_rule_statistics` plus ``base_failed, anomaly_score, kept`` per row.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty
    texts) or if more than ``max_repeat_percent`` of its words are in repeated 5-grams. Other texts
    are kept unless their score exceeds the threshold that best separates the labelled documents.
    Duplicate rows are preserved.

    Args:
        labels: ``doc_id, quality``, where 1 is good and 0 is low quality. Other values and null ids
            are ignored. Unless both classes occur among the texts that pass the base rules, all of
            those texts are kept.
        n_trees, docs_per_tree: each tree is fitted on ``docs_per_tree`` documents, sampled by hash
            from the full input.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats = materialize(compute_rule_statistics(docs, doc_id, text), "rule-statistics")
    forest = _fit_forest(stats, n_trees, docs_per_tree)
    scored = stats.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
            "anomaly_score": _anomaly_score(forest),
        }
    )
    threshold = calibrate_threshold(scored.filter(~F.col("base_failed")), labels)
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    )


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the ``anomaly_score`` rejection threshold that minimizes errors on all labelled rows.

    Only a histogram is collected to the driver. Error counts are smoothed over nearby thresholds,
    with a wider window for fewer labels, so that one noisy label cannot determine the result. Ties
    resolve to the middle threshold. Returns infinity unless both classes are present.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    score_bin = F.ceil(F.col("anomaly_score") * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    bin_counts = (
        scored.join(valid_labels, "doc_id").groupBy("quality", score_bin).count()
    )
    for quality, bin_index, count in bin_counts.collect():
        histogram[quality, bin_index] = count
    if not histogram.any(axis=1).all():
        return math.inf
    false_positives, true_positives = histogram.cumsum(axis=1)
    radius = math.ceil(
        _SMOOTHING * _SCORE_STEPS / math.sqrt(histogram.sum(axis=1).min())
    )
    errors = np.pad(
        false_positives + true_positives[-1] - true_positives, radius, mode="edge"
    )
    errors = np.convolve(errors, np.ones(2 * radius + 1, np.int64), mode="valid")
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _build_rate_features() -> list[Column]:
    """Normalize counts to rates so that length alone does not make a document anomalous."""

    def rate(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return [
        rate("word_chars", "n_words"),
        rate("n_symbols", "n_words"),
        rate("n_marks", "word_chars"),
        rate("n_letterless_words", "n_words"),
        rate("n_upper_words", "n_words"),
        rate("n_echo_words", "n_words"),
        rate("n_repeat_words", "n_words"),
        rate("n_dup_lines", "n_words"),
    ]


def _fit_forest(stats: DataFrame, n_trees: int, docs_per_tree: int) -> IsolationForest:
    sample_size = n_trees * docs_per_tree
    sample_key = F.xxhash64(*stats.columns) / 2.0**64 + 0.5
    sample = (
        stats.filter(sample_key * stats.count() <= sample_size)
        .distinct()
        .orderBy(sample_key)
        .limit(sample_size)
    )
    features = np.column_stack(sample.select(_build_rate_features()).toArrow().columns)
    return IsolationForest.fit(features, n_trees, docs_per_tree)


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _SCORING_BATCH_SIZE):
                rows = batch[start : start + _SCORING_BATCH_SIZE]
                yield pa.array(
                    forest.scores(rows.flatten().to_numpy().reshape(len(rows), -1))
                )

    return score(F.array(_build_rate_features()))


def _count(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return words.totals(vocabulary_values.to_numpy(zero_copy_only=False)[words.ids])

    equals_next_word = (words.ids == np.roll(words.ids, -1)) & (words.words_left() > 1)
    return as_struct(
        n_words=words.counts(),
        word_chars=sum_per_text(pc.utf8_length(words.vocabulary)),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text.as_buffer().to_pybytes()) for text in texts]
        ),
        n_repeat_words=words.totals(_flag_repeated_windows(words)),
        n_upper_words=sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        n_echo_words=words.totals(equals_next_word),
        **{
            name: sum_per_text(pc.count_substring_regex(words.vocabulary, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _flag_repeated_windows(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    Hashing filters out most n-grams, and the remaining candidates are compared exactly.
    """
    starts = np.flatnonzero(words.words_left() >= _WINDOW_WORDS)
    text_indices = words.text_of(starts)
    hashes = hash_ngrams(words.ids, starts, _WINDOW_WORDS) + text_indices.astype(
        np.uint64
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    is_candidate = pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)

    starts = starts[is_candidate]
    text_indices = text_indices[is_candidate]
    ngram_ids = assign_ngram_ids(words.ids, starts, _WINDOW_WORDS)
    group_ids = np.unique(text_indices << 32 | ngram_ids, return_inverse=True)[1]
    starts = starts[np.bincount(group_ids)[group_ids] > 1]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(_WINDOW_WORDS):
        covered[starts + offset] = True
    return covered
