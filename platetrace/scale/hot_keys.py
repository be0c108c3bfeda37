"""Detect hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.scale.parallelism import shuffle_partitions

_SAMPLE_FRACTION = 0.01
_SAMPLE_SEED = 17
# Fewer hits than this indicate sampling noise or a key too small to matter.
_MIN_SAMPLE_HITS = 10
# Bounds on N, where a key is hot above 1/N of the rows. N also caps the number of hot keys.
_MIN_PARTITIONS = 16
_MAX_PARTITIONS = 20_000


def hot_key_predicate(df: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a predicate for keys that would fill over half a shuffle partition, or None if none do.

    Scans only the key columns and shuffles a 1% sample. The predicate only controls how a key's
    rows are distributed across tasks; query results are the same whichever keys it matches.
    """
    return hot_key_predicates(df, keys)[0]


def hot_key_predicates(
    df: DataFrame, *groupings: Sequence[Column | str]
) -> list[Column | None]:
    """Compute :func:`hot_key_predicate` for several sets of grouping keys in a single scan."""
    threshold_divisor = min(
        max(2 * shuffle_partitions(df.sparkSession), _MIN_PARTITIONS), _MAX_PARTITIONS
    )
    key_hashes = [F.xxhash64(*keys) for keys in groupings]
    hits_df = (
        df.sample(_SAMPLE_FRACTION, _SAMPLE_SEED)
        .select(F.posexplode(F.array(key_hashes)).alias("choice", "key_hash"))
        .groupBy("choice", "key_hash")
        .agg(F.count("*").alias("hits"))
    )
    sample_size = hits_df.agg(F.sum("hits") / len(groupings)).scalar()
    hot_keys = hits_df.filter(
        (F.col("hits") * threshold_divisor > sample_size)
        & (F.col("hits") >= _MIN_SAMPLE_HITS)
    ).collect()
    hot_hashes = (
        sorted(row.key_hash for row in hot_keys if row.choice == i)
        for i in range(len(groupings))
    )
    return [
        key_hash.isin(hashes) if hashes else None
        for key_hash, hashes in zip(key_hashes, hot_hashes)
    ]
