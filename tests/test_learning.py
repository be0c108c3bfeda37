"""Tests that models beat their baselines on held-out data, with no post-cutoff data leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from platetrace.learning import clone_classifier, habits
from platetrace.plans import models
from tests import town
from tests.comparison import fetch_rows, assert_same_rows, collect_sorted

CUTOFF = datetime(2024, 3, 4)


def test_forecast_beats_seasonal_naive_baseline(spark, small_dir):
    counts = fetch_rows(
        "SELECT device_id, date_trunc('hour', pass_time), count(plate) FROM counted GROUP BY ALL",
        small_dir,
    )
    observed = {(device, hour): count for device, hour, count in counts}
    devices = fetch_rows(
        "SELECT DISTINCT device_id FROM counted WHERE ingest_time < '2024-03-04'",
        small_dir,
    )

    result = collect_sorted(models.forecast_hourly_flow(spark, small_dir))

    device_hours = [
        (device, CUTOFF.replace(hour=hour))
        for (device,) in devices
        for hour in range(24)
    ]
    assert [row[:3] for row in result] == [
        (*hour, observed.get(hour, 0)) for hour in device_hours
    ]
    last_week = [
        observed.get((device, hour.replace(month=2, day=26)), 0)
        for device, hour in device_hours
    ]
    actual, predicted = np.array([row[2:] for row in result]).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).sum() <= np.abs(last_week - actual).sum()


def test_travel_time_model_beats_per_link_median_baseline(spark, small_dir):
    held_out = fetch_rows(
        """
        WITH training AS (FROM legs WHERE pass_time < '2024-03-04')
        SELECT plate, prev_time, prev_device_id, device_id, duration_s,
            coalesce(typical, (SELECT median(duration_s) FROM training))
        FROM legs
        LEFT JOIN (
            SELECT prev_device_id, device_id, median(duration_s) AS typical
            FROM training
            GROUP BY ALL
        ) USING (prev_device_id, device_id)
        WHERE prev_time >= '2024-03-04'
        """,
        small_dir,
    )

    result = collect_sorted(models.predict_travel_time(spark, small_dir))

    assert [row[:5] for row in result] == [row[:5] for row in held_out]
    model_error, baseline_error = (
        sum(abs(row[5] - row[4]) for row in rows) for rows in (result, held_out)
    )
    assert model_error <= 0.95 * baseline_error


def test_clone_classifier_meets_min_auc_on_test_split(spark, medium_dir):
    result = collect_sorted(models.classify_cloned_plates(spark, medium_dir))

    assert [row[:1] for row in result] == fetch_rows(
        "SELECT DISTINCT plate FROM sightings", medium_dir
    )
    assert all(0 <= row[3] <= 1 for row in result)
    cloned_scores, genuine_scores = (
        np.array([row[3] for row in result if row[1:3] == ("test", label)])
        for label in (True, False)
    )
    roc_auc = (np.sign(cloned_scores[:, None] - genuine_scores[None, :]).mean() + 1) / 2
    assert roc_auc >= 0.88


def test_labels_use_latest_non_null_verdict_in_their_split(spark):
    review_rows = [
        (1, "both", "2024-03-10", False),
        (2, "both", "2024-03-13", True),
        (3, "tie", "2024-03-10", False),
        (4, "tie", "2024-03-10", True),
        (5, "late", "2024-03-11", None),
        (6, "late", "2024-03-12", True),
        (7, "open", "2024-03-10", None),
    ]
    reviews = spark.createDataFrame(
        review_rows, "review_id bigint, plate string, day string, is_cloned boolean"
    ).withColumn("reviewed_at", F.to_timestamp("day"))

    assert collect_sorted(
        clone_classifier.build_plate_labels(reviews, "2024-03-12")
    ) == [
        ("both", "train", False),
        ("late", "test", True),
        ("tie", "train", True),
    ]


def test_reviews_after_cutoff_do_not_affect_scores(spark, odd_dir, tmp_path):
    tables = town.build_edge_case_tables()
    tables["reviews"] = [
        row for row in tables["reviews"] if row[2] < datetime(2024, 3, 12)
    ]
    input_dirs = (odd_dir, town.write_dataset(tmp_path, **tables))

    scores = [
        models.classify_cloned_plates(spark, d).select("plate", "score")
        for d in input_dirs
    ]

    assert collect_sorted(scores[0]) == collect_sorted(scores[1])


def test_forecast_uses_full_history(spark, tmp_path):
    """Of the 30 weekdays since the oldest row, the latest 14 each have one passage."""
    monday = 2 * 86_400
    recent = [town.read("P1", "A", monday - days * 86_400) for days in range(1, 21)]
    forecasts = []
    for device in "AB":
        oldest = town.read("P1", device, monday - 42 * 86_400)
        input_dir = town.write_dataset(tmp_path / device, [oldest, *recent])
        forecast = models.forecast_hourly_flow(spark, input_dir)
        forecasts.append(
            forecast.filter("device_id = 'A' AND hour(hour_start) = 8").first()
        )

    assert [row.predicted_count for row in forecasts] == [0.5, 0.0]


def test_rows_ingested_after_cutoff_do_not_affect_forecast(spark, odd_dir, tmp_path):
    tables = town.build_edge_case_tables()
    tables["passages"] = [row for row in tables["passages"] if row[-1] < CUTOFF]
    input_dirs = (odd_dir, town.write_dataset(tmp_path, **tables))

    forecasts = [
        models.forecast_hourly_flow(spark, d).drop("actual_count") for d in input_dirs
    ]

    assert assert_same_rows(*forecasts) > 0


def test_legs_after_cutoff_do_not_affect_travel_time_predictions(
    spark, odd_dir, tmp_path
):
    tables = town.build_edge_case_tables()
    tables["passages"] += [
        town.read("crawler", f"D{n % 9}", 150_000 + 1700 * n) for n in range(30)
    ]
    input_dirs = (odd_dir, town.write_dataset(tmp_path, **tables))

    predictions = [
        models.predict_travel_time(spark, d).filter("plate != 'crawler'")
        for d in input_dirs
    ]

    assert assert_same_rows(*predictions) > 0


def compute_inertia(profiles, labels):
    clusters = (profiles[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_kmeans(profiles, num_clusters, seed):
    rng = np.random.default_rng(seed)
    centroids = profiles[[rng.integers(len(profiles))]]

    def squared_distances():
        return ((profiles[:, None] - centroids[None]) ** 2).sum(axis=2)

    while len(centroids) < num_clusters:
        min_sq_dist = squared_distances().min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(profiles, p=min_sq_dist / min_sq_dist.sum())]
        )
    labels = None
    while not np.array_equal(labels, labels := squared_distances().argmin(axis=1)):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels


def test_habit_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, small_dir, tmp_path
):
    plate_hours = fetch_rows(
        "SELECT plate, list(hour(pass_time)) FROM points GROUP BY 1", small_dir
    )
    counts = {
        plate: np.bincount(hours, minlength=24)
        for plate, hours in plate_hours
        if len(hours) >= 20
    }
    profiles = np.array([count / count.sum() for count in counts.values()])

    result = collect_sorted(
        models.cluster_plate_habits(spark, small_dir, out_dir=str(tmp_path))
    )

    assert [row[:3] for row in result] == [
        (p, c.sum(), c.argmax()) for p, c in counts.items()
    ]
    labels = np.array([row[3] for row in result])
    best_inertia = min(
        compute_inertia(profiles, reference_kmeans(profiles, 6, seed))
        for seed in range(10)
    )
    assert compute_inertia(profiles, labels) <= 1.2 * best_inertia
    summaries = collect_sorted(spark.read.parquet(str(tmp_path / "habits")))
    assert [row[:2] for row in summaries] == [
        (n, (labels == n).sum()) for n in range(6)
    ]
    assert summaries[0][2] == pytest.approx(profiles[labels == 0].mean(axis=0))


@pytest.mark.parametrize("kinds", [2, 7])
def test_identical_profiles_share_cluster_and_no_cluster_is_empty(spark, kinds):
    passages = [
        town.read(f"{profile_no}-{plate_no}", "A", 3600 * profile_no + offset_s)
        for profile_no in range(kinds)
        for plate_no in range(1, 30 if profile_no == 0 else 3)
        for offset_s in range(20 + plate_no)
    ]

    clustered = habits.cluster_profiles(
        habits.build_hourly_profiles(town.make_passages_df(spark, passages))
    )

    pairs = collect_sorted(clustered.select("busiest_hour", "cluster_no").distinct())
    assert len(pairs) == kinds
    assert {cluster_no for _, cluster_no in pairs} == set(range(min(kinds, 6)))
