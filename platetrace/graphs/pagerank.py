"""Weighted PageRank."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.scale.scratch import materialize

_CHECKPOINT_INTERVAL = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """``node, score`` for the edges ``source, target, weight``; the scores sum to 1.

    The walk follows an edge with probability ``damping`` and otherwise, or if there is none,
    jumps to any node. The errors of all scores together stay below ``tolerance``.

    Jumps reach all nodes alike, so the scores are proportional to the solution of
    ``visits = 1 + damping * visits that arrive over edges``. Iterating that needs no total between
    steps, so several steps share one job, and the result is scaled once at the end.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must be between 0 and 1")
    leaving = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    moves = edges.join(leaving, "source").select(
        F.col("source").alias("node"),
        "target",
        damping * F.col("weight") / F.col("leaving"),
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # A loop that is never taken keeps a node without arriving edges in the table.
    loops = nodes.select("node", "node", F.lit(0.0))
    moves = materialize(moves.union(loops).toDF("node", "target", "chance"), "moves")

    shrinking = damping**_CHECKPOINT_INTERVAL
    visits = nodes.withColumn("visits", F.lit(1 / (1 - damping)))
    for _ in range(math.ceil(math.log(tolerance * (1 - damping) / 4, shrinking))):
        visits = visits.withColumn("before", F.col("visits"))
        for _ in range(_CHECKPOINT_INTERVAL):
            visits = _run_iteration(visits, moves)
        visits = materialize(visits, "visits")
        change = F.sum(F.abs(F.col("visits") - F.col("before")))
        total, change = visits.agg(F.sum("visits"), change).first()
        if total is None or 2 * change * shrinking <= tolerance * total * (
            1 - shrinking
        ):
            break
    return visits.select("node", (F.col("visits") / total).alias("score"))


def _run_iteration(visits: DataFrame, moves: DataFrame) -> DataFrame:
    stays = F.col("node") == F.col("target")
    return (
        visits.join(moves, "node")
        .groupBy("target")
        .agg(
            1 + F.sum(F.col("visits") * F.col("chance")),
            F.max(F.when(stays, F.col("before"))),
        )
        .toDF("node", "visits", "before")
    )
