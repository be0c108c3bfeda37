"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.scale.ranking import top_per_group

_MAX_LABELS = 1000


def sample_per_label(df: DataFrame, label: str, text: str, limit: int) -> DataFrame:
    """Return ``label, text, place`` for a sample of 1 to ``limit`` distinct texts per label.

    Texts are sampled by hash, so the result depends only on the labels and texts. The first scan
    estimates each label's distinct count, so the second shuffles few more texts than requested.
    """
    sample_key = F.xxhash64(text) / 2.0**64 + 0.5
    df = df.select(label, text, sample_key).toDF("label", "text", "draw")
    cutoff = F.greatest(limit / F.approx_count_distinct("draw"), F.min("draw"))
    cutoffs = df.groupBy("label").agg(cutoff).take(_MAX_LABELS + 1)
    if len(cutoffs) > _MAX_LABELS:
        raise ValueError(f"{label} has more than {_MAX_LABELS} different values")
    cutoff_map = F.create_map(*(F.lit(value) for row in cutoffs for value in row))
    sampled = df.filter(
        F.col("draw") <= cutoff_map.cast("map<string, double>")[F.col("label")]
    )
    return top_per_group(sampled.distinct(), ["label"], ["draw"], limit, "place").drop(
        "draw"
    )
