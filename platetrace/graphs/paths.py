"""All-pairs shortest paths, using Bellman-Ford from all sources at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.scale.scratch import materialize

_CHECKPOINT_INTERVAL = 4
# Pack a path's (cost, edge count) into one integer, preserving addition and lexicographic order.
_EDGE_BITS = 24


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, cost, edges)`` for every reachable pair of distinct nodes.

    The input must have one row per ``(source, target)``, with a positive integer ``cost``. The
    output column ``edges`` is the smallest edge count among the minimum-cost paths.
    """
    weight = F.col("cost").cast("bigint") * (1 << _EDGE_BITS) + 1
    edges = edges.filter(F.col("source") != F.col("target"))
    edges = edges.select("source", "target", weight.alias("weight"))
    # Zero-cost self-loops carry known paths forward, so each iteration scans its input only once.
    self_loops = edges.select("target").distinct().select("target", "target", F.lit(0))
    steps = materialize(edges.union(self_loops).toDF("target", "next", "step"), "steps")

    paths = edges.withColumn("improved", F.lit(True))
    while not paths.filter("improved").isEmpty():
        for _ in range(_CHECKPOINT_INTERVAL):
            paths = _extend_paths(paths, steps)
        paths = materialize(paths, "paths")
    return paths.select(
        "source",
        "target",
        F.shiftright("weight", _EDGE_BITS).alias("cost"),
        (F.col("weight") % (1 << _EDGE_BITS)).cast("int").alias("edges"),
    )


def _extend_paths(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Extend each newly improved path by one edge and keep the minimum weight per node pair."""
    is_self_loop = F.col("step") == 0
    min_weight = F.min(F.col("weight") + F.col("step"))
    previous_weight = F.min(F.when(is_self_loop, F.col("weight")))
    return (
        paths.join(steps, "target")
        .filter((is_self_loop | F.col("improved")) & (F.col("next") != F.col("source")))
        .groupBy("source", "next")
        .agg(min_weight, ~min_weight.eqNullSafe(previous_weight))
        .toDF("source", "target", "weight", "improved")
    )
