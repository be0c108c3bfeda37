"""Score the probability that each plate is cloned, using officers' verdicts as training labels.

Warnings alone miss clones whose vehicles are rarely on the road at the same time. Such a plate
still combines two travel patterns: it has many trips and origins relative to its device count,
and jumps between devices that no road connects.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between
from platetrace.intervals import TimestampLike, to_utc
from platetrace.operators.detection import warning_condition
from platetrace.operators.hops import measure_hops
from platetrace.operators.tracks import track_steps
from platetrace.scale.scratch import materialize
from platetrace.settings import TRIP_GAP_S

# A move counts as a jump if its transition probability from the source device is below this.
_JUMP_SHARE = 0.005
_REGULARISATION = 0.001
_MAX_ITERATIONS = 50
_ROWS_PER_TRAINING_TASK = 100_000
# Round scores for reproducibility: further digits depend on task completion order.
_SCORE_DIGITS = 6


def build_plate_labels(reviews: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Return ``plate, split, label`` from the latest verdict, preferring pre-cutoff reviews."""
    is_train = F.col("reviewed_at") < F.lit(to_utc(cutoff))
    return (
        reviews.filter(F.isnotnull("is_cloned"))
        .groupBy("plate")
        .agg(
            F.when(F.bool_or(is_train), "train").otherwise("test").alias("split"),
            F.max_by("is_cloned", F.struct(is_train, "reviewed_at", "review_id")).alias(
                "label"
            ),
        )
    )


def build_plate_features(passages: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per sighted plate with log-scaled count features describing its track."""
    steps = track_steps(passages).withColumnRenamed("prev_pass_time", "prev_time")
    is_same_trip = F.coalesce(
        seconds_between("prev_time", "pass_time") <= TRIP_GAP_S, F.lit(False)
    )
    link_key = ["prev_device_id", "device_id"]
    steps = materialize(
        measure_hops(steps, locations).select(
            "plate",
            "pass_time",
            *link_key,
            warning_condition().alias("impossible"),
            (~is_same_trip).alias("starts_trip"),
            (is_same_trip & (F.col("prev_device_id") != F.col("device_id"))).alias(
                "moves"
            ),
        ),
        "steps",
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("prev_device_id"))
    transitions = (
        steps.filter("moves")
        .groupBy(*link_key)
        .count()
        .select(*link_key, share.alias("share"))
    )
    is_jump = F.col("moves") & (F.col("share") < _JUMP_SHARE)

    def count_distinct(column: Column | str) -> Column:
        return F.size(F.collect_set(column))

    counts = {
        "points": F.count("*"),
        "days": count_distinct(F.to_date("pass_time")),
        "hours": count_distinct(F.hour("pass_time")),
        "devices": count_distinct("device_id"),
        "trips": F.count_if("starts_trip"),
        "origins": count_distinct(F.when(F.col("starts_trip"), F.col("device_id"))),
        "jumps": F.count_if(is_jump),
        "impossible_steps": F.count_if("impossible"),
        "impossible_jumps": F.count_if(is_jump & F.col("impossible")),
    }
    return (
        steps.join(materialize(transitions, "turnings"), link_key, "left")
        .groupBy("plate")
        .agg(*(F.log1p(count).alias(name) for name, count in counts.items()))
    )


def score_plates(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the ``train`` split only and return ``plate, split, label, score`` for every plate.

    If either class is missing from the training set, every plate gets the smoothed positive rate.
    """
    plates = materialize(
        features.join(labels, "plate", "left").fillna("unlabelled", ["split"]),
        "plate-features",
    )
    train_df = plates.filter(F.col("split") == "train")
    num_examples, num_cloned = train_df.agg(F.count("*"), F.count_if("label")).first()
    if num_cloned in (0, num_examples):
        score = F.lit((num_cloned + 1) / (num_examples + 2))
    else:
        # A deterministic row order makes the fit independent of the input partitioning.
        train_df = (
            train_df.repartition(num_examples // _ROWS_PER_TRAINING_TASK + 1, "plate")
            .sortWithinPartitions("plate")
            .withColumn("target", F.col("label").cast("double"))
        )
        plates = (
            _build_pipeline(features.drop("plate").columns)
            .fit(train_df)
            .transform(plates)
        )
        score = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    return plates.select("plate", "split", "label", score.alias("score"))


def _build_pipeline(feature_names: list[str]) -> Pipeline:
    """Build a logistic regression pipeline with degree-2 polynomial features.

    Squared and interaction terms help separate high-activity clones from even more active taxis.
    """
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_names, outputCol="counts"),
            StandardScaler(inputCol="counts", outputCol="scaled", withMean=True),
            PolynomialExpansion(inputCol="scaled", outputCol="features", degree=2),
            LogisticRegression(
                labelCol="target", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS
            ),
        ]
    )
