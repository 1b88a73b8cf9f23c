"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemescope.session import cut_lineage

# Edges that are worth a task of their own. Each task of a shuffle leaves files, however little it has to write.
_TASK_EDGES = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each end of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours
    link to its smallest neighbour, then so do its smaller ones. The number of
    rounds grows with the logarithm of the graph's size. Edges with a null end
    and edges from a node to itself are left out. Both steps use plain joins and
    minima, so a node with very many neighbours is no single task's work. The
    number of tasks grows with the number of edges, up to that of shuffle partitions.
    """
    known = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    known, before = cut_lineage(known), None
    tasks = 1 + known.count() // _TASK_EDGES
    known = known.coalesce(tasks)
    while True:
        both = known.union(known.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = (both.join(least, "a").filter("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .coalesce(tasks).distinct().coalesce(tasks))
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        # a node's smaller neighbours join its smallest, and so does the node
        known = cut_lineage(stars.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least.select("a", F.col("m").alias("b"))).coalesce(tasks).distinct().coalesce(tasks))
        now = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        known.select("b", "b").distinct().coalesce(tasks))
