"""Tests that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from platetrace.operators import similarity, sketches
from platetrace.plans import estimates
from tests import town
from tests.comparison import fetch_rows, collect_sorted


def make_plate_range_passages(spark, device, start, stop):
    """Build one raw passage at the device for each plate number in [start, stop)."""
    template = town.make_passages_df(spark, [town.read("", device, 0)]).drop("plate")
    plate_numbers = F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
    return template.withColumn("n", plate_numbers).withColumn(
        "plate", F.col("n").cast("string")
    )


def test_distinct_plates_at_every_grain(spark, data_dir):
    exact = fetch_rows(
        "SELECT device_id, pass_time::DATE AS day, count(*), count(DISTINCT plate) "
        "FROM sightings GROUP BY CUBE (device_id, day)",
        data_dir,
    )

    result = estimates.approx_distinct_plates(spark, data_dir)

    rows = collect_sorted(result.drop("grain"))
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - expected[3]) <= max(0.05 * expected[3], 1)
        for row, expected in zip(rows, exact)
    )
    grains = result.select(
        "grain", F.isnull("device_id"), F.isnull("pass_date")
    ).distinct()
    assert collect_sorted(grains) == [
        ("all", True, True),
        ("day", True, False),
        ("device", False, True),
        ("device_day", False, False),
    ]


def test_speed_percentiles_are_within_rank_error(spark, data_dir):
    exact = fetch_rows(
        "SELECT device_id, hour(pass_time), list_sort(list(speed)) FROM usable WHERE speed > 0 "
        "GROUP BY ALL",
        data_dir,
    )

    result = collect_sorted(estimates.approx_speed_percentiles(spark, data_dir))

    assert [row[:3] for row in result] == [(*row[:2], len(row[2])) for row in exact]
    for row, (_, _, speeds) in zip(result, exact):
        tolerance = 0.01 * len(speeds) + 1
        for quantile, speed in zip((0.5, 0.85, 0.95), row[3:]):
            min_rank = bisect_left(speeds, speed) + 1
            max_rank = bisect_right(speeds, speed)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(speeds)
                <= max_rank + tolerance
            )


def test_frequent_plates_are_all_reported(spark, data_dir):
    exact = dict(
        fetch_rows(
            "SELECT plate, count(*) FROM passages WHERE plate NOT NULL GROUP BY 1",
            data_dir,
        )
    )
    total = sum(exact.values())

    result = collect_sorted(estimates.approx_frequent_plates(spark, data_dir))

    assert {row[0] for row in result} >= {
        plate for plate in exact if exact[plate] >= total / 1000
    }
    for plate, estimate, is_placeholder in result:
        assert abs(estimate - exact[plate]) <= total / 2000 <= exact[plate]
        assert is_placeholder == (plate in ("00000000", "null"))


def test_frequent_plates_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    plate = F.when(row_id % 1000 == 0, "frequent").when(row_id % 2100 == 1, "too rare")
    passages = spark.range(600_000).select(
        plate.otherwise(row_id.cast("string")).alias("plate")
    )

    [(reported_plate, estimate, _)] = collect_sorted(sketches.frequent_plates(passages))

    assert reported_plate == "frequent" and abs(estimate - 600) <= 300


def test_device_overlap_for_every_pair(spark, data_dir):
    device_rows = fetch_rows(
        "SELECT device_id, list(DISTINCT plate) FROM sightings GROUP BY 1", data_dir
    )
    plates = {device: set(plate_list) for device, plate_list in device_rows}

    result = collect_sorted(estimates.approx_device_overlap(spark, data_dir))

    assert [row[:2] for row in result] == [
        (a, b) for a in plates for b in plates if a < b
    ]
    for a, b, estimate in result:
        overlap = len(plates[a] & plates[b])
        union_size = len(plates[a] | plates[b])
        assert abs(estimate - overlap) <= 1 + 0.001 * union_size + 0.05 * math.sqrt(
            overlap * union_size
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    passages = make_plate_range_passages(spark, "A", 0, 100_000).union(
        make_plate_range_passages(spark, "B", 70_000, 150_000)
    )

    [(_, _, overlap)] = collect_sorted(sketches.device_overlap(passages))
    distinct_counts = sketches.distinct_plate_estimates(
        sketches.daily_plate_sketches(passages)
    )

    assert abs(overlap - 30_000) <= 1 + 150 + 0.05 * math.sqrt(30_000 * 150_000)
    assert (
        abs(distinct_counts.filter("grain = 'all'").first().plates_estimate - 150_000)
        <= 7_500
    )


def test_similar_plates_have_exact_scores_and_high_recall(spark, medium_dir):
    exact = fetch_rows(
        """
        WITH footprints AS (
            SELECT *, count(*) OVER (PARTITION BY plate) AS size
            FROM (SELECT DISTINCT plate, device_id, date_trunc('hour', pass_time) AS h FROM points)
            QUALIFY size >= 10
        )
        SELECT a.plate AS plate_a, b.plate AS plate_b, count(*) AS shared,
            shared / (a.size + b.size - shared) AS similarity
        FROM footprints a JOIN footprints b USING (device_id, h)
        WHERE a.plate < b.plate
        GROUP BY a.plate, b.plate, a.size, b.size
        HAVING similarity >= 0.5
        """,
        medium_dir,
    )

    result = collect_sorted(estimates.approx_similar_plates(spark, medium_dir))

    assert set(result) <= set(exact)
    assert len(set(result)) == len(result) >= 0.9 * len(exact) > 0


def test_identical_footprints_match_unless_below_min_size(spark):
    hour_counts = {"": 10, "twin": 10, "small": 9, "small twin": 9, "null": 10}
    passages = [
        town.read(plate, "A", 3600 * hour)
        for plate in hour_counts
        for hour in range(hour_counts[plate])
    ]

    result = similarity.similar_plates(
        town.make_passages_df(spark, passages * 2), bands=1
    )

    assert collect_sorted(result) == [("", "twin", 10, 1.0)]
