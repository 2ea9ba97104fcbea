"""Distributed connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.runtime.workspace import materialize_step


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge ``(a, b)`` to another node. ``component`` is an arbitrary member's id.

    Each iteration maps every node to a leader, the lowest-hash node among itself and its neighbours, and
    contracts the edges onto these leaders. Reseeding the hash each time shrinks paths as well as clusters,
    so the number of iterations is logarithmic. Neighbours are reduced by partial aggregation and never
    collected, and each iteration is materialized, so a lost executor costs at most one iteration.
    """
    edges = _materialize_edges(raw_edges)
    labels = edges.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).limit(0)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize_step(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        for end in ("a", "b"):
            edges = (
                edges.join(leaders.withColumnRenamed("node", end), end)
                .drop(end)
                .withColumnRenamed("leader", end)
            )
        edges = _materialize_edges(edges)
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize_step(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), end) for end in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))
