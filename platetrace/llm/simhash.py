"""Group near-duplicate documents by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks and match in all others.
Fingerprints are therefore bucketed by combinations of blocks and compared only within a bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.graphs.components import connected_components
from platetrace.llm.batches import map_slices, iter_slices
from platetrace.llm.columns import row_key, text_or_empty, unique_column_name
from platetrace.scale.scratch import materialize

_BITS = 64
_SEED = 42
_SHARED_BLOCKS = 3
_SHINGLE_BATCH_SIZE = 50_000
_BUCKET_KEYS = ["mask", "masked"]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates, so a tie gives 0. A text shorter
    than a shingle is treated as one shingle. A text that is null or has no words hashes to 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(content, shingle_words) for content in contents], pa.int64()
        )

    return map_slices(compute, text_or_empty(text), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicate rows.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. Texts without words are grouped like any others.
    """
    fingerprints = _compute_fingerprints(docs, doc_id, text, shingle_words)
    representatives = _select_representatives(fingerprints, max_distance)
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by the hash of the
    text, then arbitrarily.
    """
    key_col = unique_column_name(docs, "row_key")
    representatives = _select_representatives(
        _compute_fingerprints(docs, doc_id, text, shingle_words), max_distance
    )
    keys_to_keep = representatives.filter("leads").select(
        F.col("leader.row_key").alias(key_col)
    )
    distinct_docs = docs.withColumn(key_col, row_key(doc_id, text)).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 2048
) -> DataFrame:
    """Build edges ``a, b`` between near duplicates, given distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    Buckets are never truncated. Any bucket with more than ``max_bucket`` fingerprints is split by
    applying the pigeonhole principle to the bits that vary within it, until every sub-bucket fits.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError("max_bucket must be at least two to the power of max_distance")
    masks = F.lit(_build_block_masks(max_distance)).cast("array<bigint>")
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    small_buckets = []
    while True:
        entries = entries.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        candidates = materialize(_find_candidate_buckets(entries), "simhash-buckets")
        small_bucket_entries = entries.join(
            candidates.filter(F.col("size") <= max_bucket), _BUCKET_KEYS, "left_semi"
        )
        small_buckets.append(
            small_bucket_entries.groupBy(_BUCKET_KEYS).agg(
                F.collect_list("fingerprint").alias("all")
            )
        )
        oversized = candidates.filter(F.col("size") > max_bucket)
        if oversized.isEmpty():
            break
        refined_masks = oversized.select(
            *_BUCKET_KEYS, _refine_masks(max_distance).alias("finer")
        )
        split_entries = entries.join(refined_masks, _BUCKET_KEYS).select(
            "fingerprint", F.explode("finer")
        )
        entries = materialize(
            split_entries.toDF("fingerprint", "mask").distinct(), "simhash-entries"
        )
    buckets = reduce(DataFrame.unionByName, small_buckets).select("all")
    return buckets.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "a bigint, b bigint",
    )


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + n : start + n + _SHINGLE_BATCH_SIZE] for n in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _compute_fingerprints(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int
) -> DataFrame:
    fingerprints = docs.select(
        doc_id, row_key(doc_id, text), fingerprint(text, shingle_words)
    )
    return materialize(
        fingerprints.toDF("doc_id", "row_key", "fingerprint"), "fingerprints"
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's representative row, ``leader``.

    ``leads`` is true if the representative row has that fingerprint.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first_rows = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    first_rows = materialize(first_rows, "distinct-fingerprints")
    edges = materialize(
        link_fingerprints(first_rows, max_distance).distinct(), "simhash-links"
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        first_rows.join(components, "fingerprint"), "linked-fingerprints"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = members.join(representatives, "component").select(
        "fingerprint", "leader"
    )
    representative = F.coalesce("leader", "first")
    return first_rows.join(assignments, "fingerprint", "left").select(
        "fingerprint",
        representative.alias("leader"),
        (representative == F.col("first")).alias("leads"),
    )


def _build_block_masks(max_distance: int) -> list[int]:
    """Build a bitmask for each combination of blocks that a near-duplicate pair may share.

    Distance 3 gives 20 masks of about 32 bits. Four single 16-bit blocks would suffice in theory,
    but would put billions of unrelated fingerprints into 65,536 buckets.
    """
    n_blocks = max_distance + _SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(offset, _BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, _SHARED_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket_stats = entries.groupBy(_BUCKET_KEYS).agg(
        F.count("*").alias("size"), varying_bits.alias("varying")
    )
    return bucket_stats.filter(F.col("size") > 1)


def _refine_masks(max_distance: int) -> Column:
    """Build ``max_distance + 1`` masks: a bucket's constant bits plus one block of varying bits."""
    all_bits = F.expr(f"transform(sequence(0, {_BITS - 1}), n -> shiftleft(1L, n))")
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_mask(block: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, i: i % (max_distance + 1) == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not("varying"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(max_distance + 1)))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances in each bucket and emit one edge per matched member, not per pair."""
    for buckets in (
        chunk for batch in batches for chunk in iter_slices(batch.column(0))
    ):
        fingerprints = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        left = np.arange(len(fingerprints))
        for offset in range(1, sizes.max()):
            left = left[left + offset < bucket_ends[left]]
            differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(differing_bits) <= max_distance]
            _union_sets(roots, nodes[matches], nodes[matches + offset])
        has_parent = values[roots] != values
        yield pa.record_batch({"a": values[roots][has_parent], "b": values[has_parent]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
