"""Fan-out operations that distribute rows across tasks before expanding them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.scale.parallelism import shuffle_partitions
from platetrace.scale.scratch import materialize

_MIN_CHUNK_ROWS = 1000
_TILE_SIDE_ROWS = 1000
_TILES_PER_TASK = 4


def explode_symmetric_pair(
    col_a: str, col_b: str, output_cols: tuple[str, str]
) -> Column:
    """Return a generator expression that emits the pair in both orders, as ``output_cols``."""
    return F.inline(
        F.array(
            *(
                _named_struct(pair, output_cols)
                for pair in ((col_a, col_b), (col_b, col_a))
            )
        )
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, or none for an empty range.

    A range of n integers is first split into about sqrt(n) chunks, distributed across tasks.
    """
    chunk_size = F.greatest(F.ceil(F.sqrt(end - start)), F.lit(_MIN_CHUNK_ROWS))
    chunk_starts = F.when(start <= end, F.sequence(start, end, chunk_size))
    chunks_df = df.withColumn("_chunk", F.explode(chunk_starts))
    chunk_values = F.sequence("_chunk", F.least(F.col("_chunk") + chunk_size - 1, end))
    return (
        chunks_df.repartition(shuffle_partitions(df.sparkSession), *chunks_df.columns)
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_chunk")
    )


def num_tiles(group_size: Column) -> Column:
    """Return the number of tiles along one side of the join for a group of this size."""
    return F.ceil(group_size / _TILE_SIDE_ROWS)


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    ids: tuple[str, str],
    on: Sequence[str] = (),
    shape: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Join on the ``on`` columns, salting both sides to tile each group's cross product.

    Each tile has its own join key, so no task holds a whole group and nothing is broadcast.

    Args:
        ids: one column from ``left_df`` and one from ``right_df``, hashed to assign the tile.
        shape: the number of salt buckets for a group's left and right rows. Each must be
            constant within the group. Defaults to enough to occupy every shuffle partition.
    """
    num_partitions = shuffle_partitions(left_df.sparkSession)
    default_buckets = F.lit(math.ceil(math.sqrt(_TILES_PER_TASK * num_partitions)))
    salt_buckets = dict(
        zip(("_left_part", "_right_part"), shape or (default_buckets, default_buckets))
    )

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.withColumn(salt_col, F.pmod(F.xxhash64(id_col), salt_buckets[salt_col]))
            .withColumn(
                replica_col,
                F.explode(
                    F.sequence(F.lit(0).cast("bigint"), salt_buckets[replica_col] - 1)
                ),
            )
            .repartition(num_partitions, *on, *salt_buckets)
        )

    left_df = salt_and_replicate(left_df, ids[0], "_left_part", "_right_part")
    right_df = salt_and_replicate(right_df, ids[1], "_right_part", "_left_part")
    return left_df.join(right_df.hint("merge"), [*on, *salt_buckets]).drop(
        *salt_buckets
    )


def pairs_with_equal_signature(
    df: DataFrame,
    id_col: str,
    attributes_df: DataFrame | None = None,
    pair_filter: Column | None = None,
) -> DataFrame:
    """Return the distinct pairs ``<id_col>_a < <id_col>_b`` that share a ``signature``.

    Intended for signatures with few chance collisions. Signatures with a single ID, the vast
    majority, are dropped before the join, and frequent ones are distributed across tasks.

    Args:
        attributes_df: one row per ID. ``pair_filter`` sees each column ``c`` as ``c_a``, ``c_b``.
        pair_filter: a predicate evaluated during the join, so rejected pairs are never shuffled.
    """
    sizes_df = (
        df.groupBy("signature")
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > 1)
    )
    candidates_df = materialize(
        df.select("signature", id_col).join(sizes_df, "signature"), "signatures"
    )
    if attributes_df is not None:
        candidates_df = candidates_df.join(attributes_df, id_col)
    col_a = f"{id_col}_a"
    col_b = f"{id_col}_b"
    join_keys = ["signature", "_size"]
    tiles_per_side = num_tiles(F.col("_size"))
    left_df, right_df = (
        candidates_df.toDF(
            *(c if c in join_keys else f"{c}_{side}" for c in candidates_df.columns)
        )
        for side in "ab"
    )
    pairs_df = tiled_join(
        left_df,
        right_df,
        ids=(col_a, col_b),
        on=join_keys,
        shape=(tiles_per_side, tiles_per_side),
    )
    is_ordered = F.col(col_a) < F.col(col_b)
    return (
        pairs_df.filter(is_ordered if pair_filter is None else is_ordered & pair_filter)
        .select(col_a, col_b)
        .distinct()
    )


def _named_struct(columns: tuple[str, str], field_names: tuple[str, str]) -> Column:
    return F.struct(
        *(F.col(column).alias(name) for column, name in zip(columns, field_names))
    )
