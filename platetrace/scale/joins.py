"""Broadcast and Bloom filter helpers that avoid shuffling the large side of a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.scale.scratch import materialize

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_HASHED_ROW = 64
_BLOOM_FILTER_WORDS = 1 << 19


def estimate_hash_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` as a hash table, in bytes."""
    return F.sum(F.octet_length(F.concat_ws("", *df.columns)) + _BYTES_PER_HASHED_ROW)


def fits_broadcast(size: int) -> bool:
    return size <= _MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the limit."""
    df = materialize(df, purpose)
    (size_bytes,) = df.agg(estimate_hash_table_bytes(df)).first()
    return F.broadcast(df) if fits_broadcast(size_bytes or 0) else df


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows with a null-safe match in ``keys_df``, plus some false positives.

    Each key sets two bits in a fixed-size Bloom filter, which is broadcast regardless of key count.
    The false positive rate is about 1% for one million keys and 20% for ten million.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(bit_hash, F.lit(64)).cast("int"),
        )
        for bit_hash in (key_hash, F.shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")
