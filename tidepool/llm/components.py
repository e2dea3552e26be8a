"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import stage


def connected(links: DataFrame) -> DataFrame:
    """Columns (node, root): each linked node and the smallest node that it can reach.

    ``links`` has two columns of one ordered type.  Each round points every node
    at the smallest node beside it, once from larger to smaller neighbours and
    once the other way, which takes a number of rounds that grows with the
    logarithm of the graph.  Every round is written as a table in the shared
    folder, so a lost executor never replays earlier rounds.  Links with a NULL
    end are ignored; an empty input gives an empty result.
    """
    a, b = links.columns
    ends = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    edges, mark = stage(ends.distinct(), "links"), None
    while (found := _mark(edges)) != mark:
        mark = found
        edges = stage(_towards_smallest(_towards_smallest(edges, larger=True), larger=False), "links")
    return edges


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the smallest node beside it."""
    around = edges
    if larger:
        around = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = around.groupBy("node").agg(F.min("root").alias("least")).select(
        F.col("node").alias("_at"), F.least("node", "least").alias("least")
    )
    joined = around.join(smallest, F.col("node") == F.col("_at"))
    if larger:
        linked = joined.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        linked = joined.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            smallest.select(F.col("_at").alias("node"), F.col("least").alias("root"))
        )
    return linked.where("node != root").distinct()
