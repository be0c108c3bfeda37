"""Find plates with similar device-hour footprints using MinHash LSH and exact verification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import HOUR_S, slot_number
from platetrace.operators.passages import filter_sightings
from platetrace.scale.fanout import pairs_with_equal_signature
from platetrace.scale.scratch import materialize

_HASHES_PER_BAND = 3
# Aggregating bands in sets of this size is faster than aggregating one very wide row.
_BANDS_PER_SET = 8
# The low bits of each MinHash value identify the footprint member that produced it.
_MEMBER_BITS = 0xFFFF
_BITMAP_WORDS = 8


def similar_plates(
    passages: DataFrame,
    min_similarity: float = 0.5,
    min_footprint: int = 10,
    bands: int = 32,
) -> DataFrame:
    """Find pairs of plates with similar footprints, i.e. sets of (device, hour) values.

    ``shared`` and the Jaccard ``similarity`` are exact. A pair of similarity s is found with
    probability about ``1 - (1 - s**3) ** bands``: 98% at 0.5 by default, and always if the
    footprints are equal. Raise ``bands``, in steps of eight, to search for lower similarities.
    """
    # Partition and sort by plate so each plate's wide aggregates complete before any shuffle.
    footprints = materialize(
        filter_sightings(passages)
        .select("plate", "device_id", slot_number("pass_time", HOUR_S).alias("hour"))
        .repartition("plate")
        .distinct()
        .sortWithinPartitions("plate"),
        "footprints",
    )
    signatures = materialize(
        _compute_signatures(footprints, min_footprint, bands), "minhashes"
    )
    candidates = materialize(
        _find_candidate_pairs(signatures, footprints, min_similarity), "candidates"
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    plates = candidates.select(F.explode(F.array("plate_a", "plate_b")).alias("plate"))
    footprints = footprints.join(
        materialize(plates.distinct(), "plates"), "plate", "left_semi"
    )
    return (
        candidates.join(footprints.withColumnRenamed("plate", "plate_a"), "plate_a")
        .join(
            footprints.withColumnRenamed("plate", "plate_b"),
            ["hour", "device_id", "plate_b"],
        )
        .groupBy("plate_a", "plate_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .select(
            "plate_a",
            "plate_b",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def _find_candidate_pairs(
    signatures: DataFrame, footprints: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate pairs that share a signature, with ``size_a`` and ``size_b``.

    Pairs are pruned with size and bitmap filters. Each member flips one bit of its plate's bitmap,
    so the Hamming distance between two bitmaps is a lower bound on the size of the footprints'
    symmetric difference (Sandes, Teodoro and Melo, Information Systems 2020).
    """
    words = [
        F.expr(f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))")
        for word in range(_BITMAP_WORDS)
    ]
    bitmaps = materialize(
        footprints.withColumn(
            "bit", F.pmod(F.hash("device_id", "hour"), 64 * _BITMAP_WORDS)
        )
        .groupBy("plate")
        .agg(F.count("*").alias("size"), F.array(*words).alias("bitmap")),
        "bitmaps",
    )
    a, b = F.col("bitmap_a"), F.col("bitmap_b")
    hamming_dist = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(_BITMAP_WORDS)
    )
    total_size = F.col("size_a") + F.col("size_b")
    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_similarity
    )
    bitmap_filter = (total_size - hamming_dist) / (
        total_size + hamming_dist
    ) >= min_similarity
    sizes = bitmaps.select("plate", "size")
    return (
        pairs_with_equal_signature(
            signatures, "plate", bitmaps, size_filter & bitmap_filter
        )
        .join(sizes.toDF("plate_a", "size_a"), "plate_a")
        .join(sizes.toDF("plate_b", "size_b"), "plate_b")
    )


def _compute_signatures(
    footprints: DataFrame, min_footprint: int, bands: int
) -> DataFrame:
    """Return ``plate, signature`` rows for each MinHash band and each whole-footprint hash.

    All aggregates are incremental, so no task holds a full footprint in memory.
    """
    names = [
        [f"min_{band}_{n}" for n in range(_HASHES_PER_BAND)]
        for band in range(_BANDS_PER_SET)
    ]
    minhash_exprs = [
        F.expr(
            f"min(xxhash64(member, {seed}) & ~{_MEMBER_BITS} | member & {_MEMBER_BITS}) {name}"
        )
        for seed, name in enumerate(name for band in names for name in band)
    ]
    band_sets = F.lit(list(range(0, bands, _BANDS_PER_SET)))
    signatures = F.array("whole", *map(_band_signature, names))
    return (
        footprints.withColumn("band_set", F.explode(band_sets))
        .withColumn("member", F.xxhash64("device_id", "hour", "band_set"))
        .groupBy("plate", "band_set")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor("member").alias("whole"),
            *minhash_exprs,
        )
        .filter(F.col("size") >= min_footprint)
        .select("plate", F.explode(signatures).alias("signature"))
        .filter(F.isnotnull("signature"))
    )


def _band_signature(minima: list[str]) -> Column:
    """Hash a band's MinHash values, or return null if they all come from one footprint member.

    A single-member signature could match every plate seen at a busy device in that hour.
    """
    members = ", ".join(f"{name} & {_MEMBER_BITS}" for name in minima)
    return F.when(
        F.expr(f"least({members}) != greatest({members})"), F.xxhash64(*minima)
    )
