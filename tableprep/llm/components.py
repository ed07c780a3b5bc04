"""Connected components of a large graph as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.joins import broadcast_if_small
from tableprep.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``: ``node``, ``component``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest neighbour it has. The
    number of rounds grows with the logarithm of the longest chain. Each round
    is written to the shared folder, which cuts the lineage and survives lost
    executors. Nodes without links, self links and nulls are left out.
    """
    edges = materialize(_tidy(links.select("a", "b")), "components")
    before = None
    while True:
        edges = materialize(_tidy(_to_smallest(_to_smallest(edges, larger=True), larger=False)), "components")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself.

    The smallest neighbours are stored before they are joined, so that Spark can split the join at nodes with very many links.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = broadcast_if_small(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a")
        return moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    lowest = broadcast_if_small(edges.groupBy("a").agg(F.min("b").alias("low")))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b")))
