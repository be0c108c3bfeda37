"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.scale.fanout import explode_symmetric_pair
from platetrace.scale.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``.

    ``component`` is the minimum node id in the component. Each iteration maps every node to the
    node with the lowest hash among itself and its neighbours. This shrinks any graph by a constant
    factor on average, so even a long chain takes O(log n) iterations over ever smaller tables.
    """
    remaining_edges = edges.select("a", "b")
    mappings: list[DataFrame] = []
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(
            materialize(_elect_leaders(remaining_edges, seed=len(mappings)), "leaders")
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, mappings[-1]), "edges"
        )
    return label_by_min_node(mappings)


def label_by_min_node(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive ``(node, leader)`` mappings and label components by minimum node id."""
    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        roots = mapping.join(roots.toDF("leader", "root"), "leader", "left").select(
            "node", F.coalesce("root", "leader").alias("leader")
        )
    roots = materialize(roots, "roots")
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return roots.join(component_ids, "leader").select("node", "component")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("draw"), F.col(node).alias("leader")
        )

    return (
        edges.select(explode_symmetric_pair("a", "b", ("node", "neighbour")))
        .groupBy("node")
        .agg(F.min(F.least(sort_key("node"), sort_key("neighbour"))).alias("winner"))
        .select("node", "winner.leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    endpoint_cols = ("leader_a", "leader_b")
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter(F.col("leader_a") != F.col("leader_b"))
        .select(
            F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
        )
        .distinct()
    )
