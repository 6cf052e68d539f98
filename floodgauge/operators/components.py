"""Connected components by iterative graph contraction.

Each iteration merges every node into the neighbour with the smallest hash and keeps only the edges
between different groups. Reseeding the hash each iteration shrinks the graph by a constant factor
regardless of topology, so a chain of n nodes needs about log n iterations rather than n (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).

High-degree nodes only go through aggregations and joins. Aggregates are materialised before being
joined back, because Spark splits a skewed join only when both sides come directly from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from floodgauge.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``least``) and ``size``.

    ``edges`` has the endpoint columns ``a`` and ``b``. A self-loop includes a node without
    connecting it to any other. Each iteration is materialised to the shared work directory, which
    truncates the lineage and survives executor loss.
    """
    edges = materialise(edges.select("a", "b"), "edges")
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialise(_choose_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges = materialise(_contract_edges(edges, leader_mappings[-1]), "edges")

    # Later iterations are smaller, so propagate the labels from the last iteration to the first.
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        labels = mapping.join(labels.toDF("leader", "final"), "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    labels = materialise(labels, "labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return labels.join(materialise(components, "components"), "leader").drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "left"), "a")
        .join(leaders.toDF("b", "right"), "b")
        .filter(col("left") != col("right"))
        .select(least("left", "right").alias("a"), greatest("left", "right").alias("b"))
        .distinct()
    )
