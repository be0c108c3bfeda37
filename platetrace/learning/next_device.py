"""Predict a vehicle's next device from its last two with a second-order Markov model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.intervals import TimestampLike, to_utc
from platetrace.operators.tracks import last_steps_are_legs, track_steps


def next_device_model(passages: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Return the most frequent next device per device pair, splitting train/test at ``cutoff``."""
    is_train = F.col("pass_time") < F.lit(to_utc(cutoff))
    transitions = (
        track_steps(passages, depth=2)
        .filter(last_steps_are_legs(2))
        .groupBy("prev2_device_id", "prev_device_id", "device_id")
        .agg(F.count_if(is_train), F.count_if(~is_train))
        .toDF("prev_device_id", "device_id", "next_device_id", "trained", "tested")
    )
    top_transition = F.min(
        F.struct(-F.col("trained"), "next_device_id", "trained", "tested")
    )
    return (
        transitions.groupBy("prev_device_id", "device_id")
        .agg(
            top_transition.next_device_id.alias("next_device_id"),
            F.try_divide(top_transition.trained, F.sum("trained")).alias("probability"),
            F.sum("trained").alias("train_triples"),
            F.sum("tested").alias("test_triples"),
            top_transition.tested.alias("test_hits"),
        )
        .filter(F.col("train_triples") > 0)
    )
