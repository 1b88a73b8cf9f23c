"""Near-duplicate vectors by dual traversal of cover trees.

All pairs of vectors with a cosine of at least a threshold are found exactly.
On unit vectors the cosine is a distance, so the triangle inequality applies.
Equal vectors are merged first. The others are dealt into blocks of bounded
size by their nearest pivot, and each block gets a cover tree: nested levels of
centres, with radii that halve, each with the distance to its farthest vector.
Two trees are descended together; a pair of nodes whose balls are too far apart
is dropped with all that lies below it. Blocks are joined pair by pair, so no
task holds more than two of them, however many vectors are alike.

Pruning works as far as the vectors form groups. Vectors without any structure
have to be compared block by block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemescope.llm.components import connected_components
from schemescope.session import cut_lineage

# Radii of the levels of centres below the root; a unit sphere has diameter 2.
RADII = (1.0, 0.5, 0.25)
_SLACK = 1e-4  # distances are first taken in single precision


@dataclass
class Level:
    """Centres (positions of vectors), the place of each one's parent in the level above, and covering radii."""

    centres: np.ndarray
    parents: np.ndarray
    reach: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of very small or large components stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(points: np.ndarray) -> list[Level]:
    """Levels from coarse to fine for unit vectors; the last level holds every vector, with radius 0.

    Centres of one level are centres of the next. No two centres of a level lie
    within its radius, and every vector lies within it of its centre.
    """
    n = len(points)
    apart = _distances(points.astype(np.float32), points.astype(np.float32))
    levels: list[Level] = []
    centres: list[int] = []
    owners = []  # for each level, the place of each vector's centre
    for radius in RADII:
        nearest = np.full(n, np.inf, dtype=np.float32)
        owner = np.zeros(n, dtype=np.int64)
        for place, c in enumerate(centres):
            closer = apart[c] < nearest
            nearest[closer], owner[closer] = apart[c][closer], place
        for i in range(n):
            if nearest[i] > radius:
                closer = apart[i] < nearest
                nearest[closer], owner[closer] = apart[i][closer], len(centres)
                centres.append(i)
        owner[centres] = np.arange(len(centres))
        owners.append(owner)
        levels.append(Level(np.array(centres), np.zeros(len(centres), dtype=np.int64), np.zeros(len(centres))))
    levels.append(Level(np.arange(n), np.zeros(n, dtype=np.int64), np.zeros(n)))
    owners.append(np.arange(n))
    # parents from fine to coarse; a node reaches as far as the farthest vector below it
    below = owners[-1]
    for k in range(len(RADII) - 1, -1, -1):
        fine, coarse = levels[k + 1], levels[k]
        fine.parents = owners[k][fine.centres]
        below = fine.parents[below]
        np.maximum.at(coarse.reach, below, apart[coarse.centres[below], np.arange(n)])
    return levels


def _children(level: Level, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a level ordered by parent, and where each of ``size`` parents' nodes begin."""
    order = np.argsort(level.parents, kind="stable")
    return order, np.searchsorted(level.parents[order], np.arange(size + 1))


def linked_pairs(a: np.ndarray, tree_a: list[Level], b: np.ndarray, tree_b: list[Level],
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of unit vectors with a cosine of ``threshold`` or more."""
    limit = np.sqrt(max(2 - 2 * threshold, 0)) + _SLACK
    small_a, small_b = a.astype(np.float32), b.astype(np.float32)
    top_a, top_b = tree_a[0], tree_b[0]
    apart = _distances(small_a[top_a.centres], small_b[top_b.centres])
    i, j = np.nonzero(apart <= limit + top_a.reach.astype(np.float32)[:, None] + top_b.reach.astype(np.float32))
    for up_a, up_b, low_a, low_b in zip(tree_a, tree_b, tree_a[1:], tree_b[1:]):
        order_a, first_a = _children(low_a, len(up_a.centres))
        order_b, first_b = _children(low_b, len(up_b.centres))
        n_a, n_b = np.diff(first_a)[i], np.diff(first_b)[j]
        if (n_a * n_b).sum() > len(a) * len(b) // 16:  # so much is alike that one product is cheaper
            return np.nonzero(a @ b.T >= threshold)
        total = n_a * n_b
        at = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
        wide = np.repeat(n_b, total)
        i, j = (order_a[np.repeat(first_a[i], total) + at // wide], order_b[np.repeat(first_b[j], total) + at % wide])
        bound = limit + low_a.reach[i] + low_b.reach[j]
        near = np.concatenate([_SHORT, *(
            np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", small_a[low_a.centres[i[s:s + 50_000]]],
                                                 small_b[low_b.centres[j[s:s + 50_000]]]), 0)) <= bound[s:s + 50_000]
            for s in range(0, len(i), 50_000))]).astype(bool)
        i, j = i[near], j[near]
    exact = np.concatenate([_SHORT, *(
        np.einsum("ij,ij->i", a[i[s:s + 50_000]], b[j[s:s + 50_000]]) >= threshold
        for s in range(0, len(i), 50_000))]).astype(bool)
    return i[exact], j[exact]


_SHORT = np.zeros(0, dtype=bool)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position in the component of each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def _usable(vector: Column) -> Column:
    """Not null, with finite components only, and not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _deal(classes: DataFrame, block_size: int, pivots: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(classes with their ``block``, pairs of blocks i <= j that may hold links)."""
    spark = classes.sparkSession
    drawn = [r.v for r in classes.orderBy(F.xxhash64("v"), "node").select("v").limit(pivots).collect()]
    by_size = {n: unit(np.array([v for v in drawn if len(v) == n])) for n in {len(v) for v in drawn}}

    @F.pandas_udf("cell long, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        """Nearest pivot and the distance to it; a length that no pivot has gets a cell of its own."""
        sizes = vectors.map(len).to_numpy()
        cell, away = -sizes.astype(np.int64), np.full(len(sizes), 2.0)
        for n in set(sizes.tolist()) & by_size.keys():
            rows = np.flatnonzero(sizes == n)
            apart = _distances(unit(np.stack(vectors.iloc[rows].to_list())), by_size[n])
            cell[rows], away[rows] = n * pivots + apart.argmin(axis=1), apart.min(axis=1)
        return pd.DataFrame({"cell": cell, "away": away})

    dealt = cut_lineage(classes.withColumn("near", nearest("v")).select("node", "copies", "v", "near.*"))
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("reach")).orderBy("cell").collect()
    first, blocks = {}, 0
    for c in cells:
        first[c.cell] = (blocks, -(-c.n // block_size))
        blocks += first[c.cell][1]
    limit = np.sqrt(max(2 - 2 * threshold, 0)) + _SLACK
    near = []
    for x in cells:
        for y in cells:
            if x.cell > y.cell or (x.cell < 0 or y.cell < 0) and x.cell != y.cell:
                continue
            if x.cell >= 0 and x.cell // pivots != y.cell // pivots:
                continue
            if x.cell >= 0:
                centres = by_size[x.cell // pivots]
                apart = _distances(centres[[x.cell % pivots]], centres[[y.cell % pivots]])[0, 0]
                if apart > x.reach + y.reach + limit:
                    continue
            near.append((*first[x.cell], *first[y.cell]))
    table = spark.createDataFrame([(k, *v) for k, v in first.items()], "cell long, first int, parts int")
    placed = dealt.join(F.broadcast(table), "cell").select(  # as many rows as there are cells
        (F.col("first") + F.pmod(F.xxhash64("node"), F.col("parts"))).cast("int").alias("block"), "node", "copies", "v")
    pairs = (spark.createDataFrame(near, "a int, n int, b int, m int")
             .select(F.explode(F.sequence("a", F.col("a") + F.col("n") - 1)).alias("i"), "b", "m")
             .select("i", F.explode(F.sequence("b", F.col("b") + F.col("m") - 1)).alias("j")).filter("i <= j"))
    return placed, pairs.repartition(max(blocks, 1), "j")  # else few tasks would get all of these small rows


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block: its classes and their cover tree, packed."""
    vectors = np.stack(rows["v"].to_list())
    tree = cover_tree(unit(vectors))
    packed = pickle.dumps((rows["node"].to_numpy(), rows["copies"].to_numpy(), vectors, tree))
    return pd.DataFrame({"block": rows["block"].iloc[:1], "packed": [packed]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, block_size: int = 4096,
                           pivots: int = 64) -> DataFrame:
    """Links and groups of similar vectors (vec_id, embedding).

    Columns: vec_id, n_links (other vectors with a cosine of ``threshold`` or
    more), component_id (smallest id reachable by links) and kept (true for one id
    of each group). A vector that is null, empty, zero or has null or non-finite
    components, or no id, links with nothing, and vectors of different lengths
    never link. Repeated rows count as vectors of their own.
    """
    kind = next(f.dataType.elementType for f in vectors.schema if f.name == "embedding")
    exact = "array<float>" if isinstance(kind, T.FloatType) else "array<double>"
    rows = vectors.select("vec_id", F.col("embedding").cast(exact).alias("v"))
    usable = rows.filter(F.col("vec_id").isNotNull() & _usable(F.col("v"))).withColumn(
        "same", F.struct(F.xxhash64("v"), F.hash("v")))
    classes = usable.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
                                         F.any_value("v").alias("v"))
    placed, pairs = _deal(classes.select("node", "copies", "v"), block_size, pivots, threshold)
    blocks = cut_lineage(placed.groupBy("block").applyInPandas(_plant, "block int, packed binary"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, j, left, right in zip(batch["i"], batch["j"], batch["left"], batch["right"]):
                nodes_a, copies_a, a, tree_a = pickle.loads(left)
                nodes_b, copies_b, b, tree_b = pickle.loads(right)
                x, y = linked_pairs(unit(a), tree_a, unit(b), tree_b, threshold)
                if i == j:
                    x, y = x[x < y], y[x < y]
                    nodes, copies = nodes_a, copies_a
                else:
                    y = y + len(nodes_a)
                    nodes, copies = np.concatenate([nodes_a, nodes_b]), np.concatenate([copies_a, copies_b])
                links = (np.bincount(x, copies[y], len(nodes)) + np.bincount(y, copies[x], len(nodes))).astype(np.int64)
                at = np.flatnonzero(links)
                yield pd.DataFrame({"node": nodes[at], "links": links[at], "root": nodes[_roots(len(nodes), x, y)[at]]})

    found = cut_lineage(pairs.join(blocks.select(F.col("block").alias("j"), F.col("packed").alias("right")), "j")
                        .join(blocks.select(F.col("block").alias("i"), F.col("packed").alias("left")), "i")
                        .mapInPandas(compare, "node long, links long, root long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    of_class = (classes.select("same", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
                .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", F.when(F.col("vec_id").isNotNull() & _usable(F.col("v")),
                                         F.struct(F.xxhash64("v"), F.hash("v"))).alias("same"))
            .join(of_class, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))
