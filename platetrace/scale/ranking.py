"""Rankings that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.scale.parallelism import shuffle_partitions
from platetrace.scale.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global rank by sorting range partitions in parallel and adding their offsets.

    Only the row count of each partition is collected to the driver.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    # Range boundaries can change on recomputation, so materialize the partition assignment.
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = F.lit(
        list(
            accumulate(
                (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=0
            )
        )
    )
    local_rank = (
        F.row_number()
        .over(Window.partitionBy("_range").orderBy(*order_by))
        .cast("bigint")
    )
    return partitioned_df.withColumn(
        rank_col, offsets[F.col("_range")] + local_rank
    ).drop("_range")
