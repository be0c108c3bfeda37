"""Exact percentiles computed from value counts, so no task holds all the rows of a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.scale.scratch import materialize

FREQUENCY = "frequency"


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Count rows per distinct value as :data:`FREQUENCY`, summing that column if it exists."""
    count = F.sum(FREQUENCY) if FREQUENCY in df.columns else F.count("*")
    return df.groupBy(*columns).agg(count.alias(FREQUENCY))


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    extra: Sequence[Column] = (),
    band_width: float | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles for each group.

    For a group of n non-null values, this is the ceil(percent * n / 100)-th smallest value.

    Args:
        df: individual values, or their :func:`value_counts`.
        keys: the grouping columns, which must not be null.
        percents: a mapping from output column name to percentile.
        extra: additional aggregates over the group's distinct values and their :data:`FREQUENCY`.
        band_width: set this for high-cardinality values. They are then sorted in parallel in
            bands of this width, and only the per-band totals are combined in a single task.
    """
    counts_df = value_counts(df, *keys, value_col)
    if band_width is None:
        counts_df = _with_cumulative_counts(counts_df, keys, value_col)
    else:
        counts_df = _with_cumulative_counts_by_band(
            counts_df, keys, value_col, band_width
        )
    percentile_aggs = [
        F.min(
            F.when(F.col("_up_to") * 100 >= F.col("_size") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return counts_df.groupBy(*keys).agg(*percentile_aggs, *extra)


def _with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the inclusive cumulative count ``_up_to`` and the group's total count ``_size``."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "_up_to": F.sum(FREQUENCY).over(cumulative_window),
            "_size": F.sum(FREQUENCY).over(group_window),
        }
    )


def _with_cumulative_counts_by_band(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, band_width: float
) -> DataFrame:
    counts_df = materialize(
        counts_df.withColumn("_band", F.rint(F.col(value_col) / band_width)), "counts"
    )
    band_keys = [*keys, "_band"]
    band_totals_df = counts_df.groupBy(*band_keys).agg(
        F.sum(FREQUENCY).alias(FREQUENCY)
    )
    offsets_df = _with_cumulative_counts(band_totals_df, keys, "_band").select(
        *band_keys, "_size", (F.col("_up_to") - F.col(FREQUENCY)).alias("_below")
    )
    band_cumulative_count = F.sum(FREQUENCY).over(
        Window.partitionBy(*band_keys).orderBy(value_col)
    )
    return counts_df.join(offsets_df, band_keys).withColumn(
        "_up_to", F.col("_below") + band_cumulative_count
    )
