"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

Detection and redaction are row-level Spark SQL expressions. They run no Python on the executors
and require no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.llm.boosting import BoostedTrees
from platetrace.llm.columns import bind, running, text_or_empty, unique_column_name
from platetrace.llm.pii_candidates import PII_KINDS, features, generate_candidates

_HOLDOUT_MODULUS = 3
_THRESHOLDS = np.arange(1, 100) / 100


@dataclass(frozen=True)
class Detector:
    """Boosted trees and, per PII kind, the minimum calibrated probability for redacting a span."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_detector(
    examples: DataFrame,
    max_candidates: int = 50_000,
    n_trees: int = 60,
    depth: int = 5,
    false_negative_cost: float = 2.0,
) -> Detector:
    """Fit a detector on at most ``max_candidates`` candidates, hash-sampled from annotated texts.

    A third of the texts is held out to calibrate the probabilities and select each kind's
    lowest-cost threshold. A false negative costs ``false_negative_cost`` times a false positive.

    Args:
        examples: ``text`` and its ground-truth ``spans`` as structs of ``kind, start, end``; null
            means no spans. For synthetic data, see
            :func:`platetrace.llm.pii_examples.generate_synthetic_examples`.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    candidates = F.explode(generate_candidates(text_or_empty("text"))).alias(
        "candidate"
    )
    sample = (
        examples.withColumn("draw", F.xxhash64("text"))
        .select("draw", "spans", candidates)
        .orderBy("draw", candidate["generator"], candidate["start"])
        .limit(max_candidates)
        .select(
            features(candidate),
            F.coalesce(F.exists("spans", matches_candidate), F.lit(False)),
            candidate["kind"],
            F.pmod("draw", _HOLDOUT_MODULUS) == 0,
        )
        .collect()
    )
    if len({(label, is_holdout) for _, label, _, is_holdout in sample}) < 4:
        raise ValueError(
            "the examples hold too few true and false candidates to learn from"
        )
    feature_matrix, labels, kinds, is_holdout = map(np.array, zip(*sample))
    model = BoostedTrees.fit(
        feature_matrix[~is_holdout], labels[~is_holdout], n_trees, depth
    )
    model = model.calibrated(feature_matrix[is_holdout], labels[is_holdout])

    def select_threshold(mask: np.ndarray) -> float:
        is_redacted = model.probabilities(feature_matrix[mask]) >= _THRESHOLDS[:, None]
        costs = np.where(
            labels[mask], false_negative_cost * ~is_redacted, is_redacted
        ).sum(axis=1)
        best_thresholds = _THRESHOLDS[costs == costs.min()]
        return float(best_thresholds[len(best_thresholds) // 2])

    return Detector(
        model,
        {kind: select_threshold(is_holdout & (kinds == kind)) for kind in PII_KINDS},
    )


def find_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text"
) -> DataFrame:
    """Add ``spans``: structs of ``kind, start, end, certain``, sorted by start, kind and end.

    Offsets are zero-based code points and ``end`` is exclusive. Well-formed email addresses, IPv4
    addresses, card numbers that pass the Luhn check and international phone numbers are ``certain``
    and always included, even if they overlap. Any other candidate is included if the model accepts
    it and no included span contains it. Null and empty texts have no spans. Duplicate rows are
    preserved.
    """
    temp_col = unique_column_name(docs, "candidates")
    featurized = F.transform(
        generate_candidates(text_or_empty(text)),
        lambda candidate: candidate.withField(
            "features", F.when(~candidate["certain"], features(candidate))
        ),
    )
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold}D"
        for kind, threshold in detector.thresholds.items()
    )
    meets_threshold = f"{detector.trees.probability_sql('found.features')} >= CASE found.kind {threshold_cases} END"
    accepted = F.expr(
        f"filter({temp_col}, found -> found.certain OR {meets_threshold})"
    )
    return (
        docs.withColumn(temp_col, featurized)
        .withColumn("spans", _prune_and_sort_spans(accepted))
        .drop(temp_col)
    )


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder, using the first span's kind. A null text stays null.
    """

    def replace_spans(inputs: Column) -> Column:
        utf32_text = inputs["wide"]
        pii_spans = inputs["found"]
        max_ends = inputs["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so that decoding does not strip a slice's leading U+FEFF.
            content = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), content), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            is_disjoint = span["start"] >= max_ends[i]
            return F.when(
                is_disjoint,
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32_text), 2)
        )
        return F.concat_ws("", F.transform(pii_spans, build_segment), suffix)

    def redact_text(pii_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 is rescanned for every span.
        inputs = F.struct(
            F.encode(text_or_empty(text), "UTF-32").alias("wide"),
            pii_spans.alias("found"),
            _running_max_end(pii_spans).alias("covered"),
        )
        return F.when(F.size(pii_spans) > 0, bind(inputs, replace_spans)).otherwise(
            F.col(text)
        )

    return docs.withColumn(text, bind(F.col(spans), redact_text))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _prune_and_sort_spans(candidates: Column) -> Column:
    """Drop uncertain spans contained in another span and sort the rest."""

    def select_fields(span: Column, *names: str) -> list[Column]:
        return [span[name].alias(name) for name in names]

    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(PII_KINDS), span["kind"]).alias("rank")
        sort_key = (*select_fields(span, "start"), -span["end"], ~span["certain"], rank)
        return F.struct(*sort_key, *select_fields(span, "end", "kind", "certain"))

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            )

        return bind(_running_max_end(spans), filter_spans)

    def project_spans(spans: Column, *names: str) -> Column:
        return F.transform(spans, lambda span: F.struct(*select_fields(span, *names)))

    pruned_spans = bind(
        F.sort_array(F.transform(candidates, add_sort_key)), drop_nested_spans
    )
    sorted_spans = F.sort_array(
        project_spans(pruned_spans, "start", "rank", "end", "kind", "certain")
    )
    return project_spans(sorted_spans, "kind", "start", "end", "certain")
