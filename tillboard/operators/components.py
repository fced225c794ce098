"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillboard.operators.joins import salted_join, count_copies
from tillboard.session import materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to every ``node`` in a two-column edge list.

    The ID is one of the component's nodes, not necessarily the smallest. Nodes with only self-loops
    are excluded. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration
    merges every node into its first neighbour in a reseeded hash order, which shrinks even a long
    path by a constant factor. High-degree nodes sort first, so a star graph of any size contracts
    in one iteration.
    """
    # Use temporary tables because checkpoints would square the plan's size estimate on every
    # iteration, until computing that estimate took longer than processing the graph.
    with temporary_tables(edges.sparkSession) as save_table:
        edges = save_table(_symmetrize_edges(edges))
        mappings: list[DataFrame] = []
        while not edges.isEmpty():
            mappings.append(save_table(_leaders(edges, seed=len(mappings))))
            edges = save_table(_contract_edges(edges, mappings[-1]))

        components = mappings.pop() if mappings else edges
        for leaders in reversed(mappings):
            leader_components = components.toDF("leader", "component")
            components = salted_join(
                leaders, leader_components, ["leader"], "left"
            ).select("node", F.coalesce("component", "leader"))
        return materialize(components.toDF("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops."""
    edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    directions = F.array(
        F.struct(F.col("one").alias("node"), F.col("other").alias("neighbour")),
        F.struct(F.col("other").alias("node"), F.col("one").alias("neighbour")),
    )
    return edges.select(F.inline(directions)).distinct()


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader (itself or a neighbour) by top degree bucket, then seeded hash."""
    sort_key = F.struct(
        -F.floor(F.log2("copies")), F.xxhash64(F.lit(seed), "node"), "node"
    )
    return (
        salted_join(edges, count_copies(edges, "node"), ["node"])
        .select(
            F.explode(F.array("node", "neighbour")).alias("follower"),
            sort_key.alias("place"),
        )
        .groupBy(F.col("follower").alias("node"))
        .agg(F.min("place")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = edges.filter(F.col("node") < F.col("neighbour"))
    edges = salted_join(edges, leaders.toDF("node", "one"), ["node"])
    edges = salted_join(edges, leaders.toDF("neighbour", "other"), ["neighbour"])
    return _symmetrize_edges(edges.select("one", "other"))
