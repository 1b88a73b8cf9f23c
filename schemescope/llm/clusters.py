"""Clusters of vectors around centroids, with scalar lookup tables.

Components are turned into integers, so distances and means are exact. Vectors are
kept in blocks that store each dimension as codes into the list of values that
occur there. In every pass a table holds the squared difference of each such value
to each centroid; a distance is then a sum of table entries, without any
multiplication per vector. Blocks send back counts and sums per cluster only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemescope.session import cut_lineage

_ROWS = 8192  # vectors of a block
_LONG = 1 << 63
_SAFE = 1 << 27  # with components up to this size, distances and a block's sums fit 64 bits


def scaled_integers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) for each x. A result beyond 64 bits is the nearest 64-bit integer."""
    small = np.abs(values) * scale <= _SAFE
    if small.all():
        return np.floor(values * scale).astype(np.int64)
    # Python's integers stay exact; above 2**53 a floating-point number is an integer itself
    exact = [math.floor(x * scale) if abs(x) < 2.0 ** 53 else int(x) * scale for x in values.ravel().tolist()]
    out = np.empty(len(exact), dtype=object)
    out[:] = [min(max(x, -_LONG), _LONG - 1) for x in exact]
    return out.reshape(values.shape)


@dataclass
class Block:
    """Vectors as codes: ``values`` lists what occurs in each dimension, one after another, ``sizes`` entries each."""

    codes: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Block:
        found = [np.unique(column, return_inverse=True) for column in vectors.T]
        codes = np.stack([c.ravel().astype(np.uint16) for _, c in found])
        return cls(codes, np.concatenate([v for v, _ in found]), np.array([len(v) for v, _ in found]))

    def nearest(self, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance to it) of each vector; ties go to the smaller number."""
        kind = self.values.dtype if max(abs(x) for c in centroids for x in c) <= _SAFE else object
        total = np.zeros((self.codes.shape[1], len(centroids)), dtype=kind)
        columns = np.array(centroids, dtype=kind).T
        for codes, values, centres in zip(self.codes, np.split(self.values, np.cumsum(self.sizes)[:-1]), columns):
            table = (values.astype(kind)[:, None] - centres[None, :]) ** 2
            total += table[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> list[tuple[int, int, list[int]]]:
        """(cluster, vectors in it, sum of each component) for the clusters that have any."""
        out = []
        for c in range(k):
            inside = np.flatnonzero(cluster == c)
            if len(inside):
                parts = zip(self.codes[:, inside], np.split(self.values, np.cumsum(self.sizes)[:-1]))
                out.append((c, len(inside), [int(values[codes].sum()) for codes, values in parts]))
        return out

    @classmethod
    def read(cls, row: dict) -> Block:
        sizes = np.array(row["sizes"])
        values = np.array(row["values"], dtype=np.int64)
        if len(values) and max(abs(int(values.min())), abs(int(values.max()))) > _SAFE:
            values = values.astype(object)
        return cls(np.frombuffer(row["codes"], dtype=np.uint16).reshape(len(sizes), -1), values, sizes)


def _encode(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Blocks of the usable vectors: ids, codes, values, sizes."""
    id_type = vectors.schema["vec_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                flat = part.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                block = Block.of(scaled_integers(flat.reshape(-1, dims), scale))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("vec_id")),
                    "codes": pa.array([block.codes.tobytes()], pa.binary()),
                    "values": pa.array([block.values.tolist()], pa.list_(pa.int64())),
                    "sizes": pa.array([block.sizes.tolist()], pa.list_(pa.int32()))})

    schema = T.StructType([T.StructField("ids", T.ArrayType(id_type)), T.StructField("codes", T.BinaryType()),
                           T.StructField("values", T.ArrayType(T.LongType())),
                           T.StructField("sizes", T.ArrayType(T.IntegerType()))])
    return vectors.select("vec_id", "v").mapInArrow(encode, schema)


def _first_centroids(vectors: DataFrame, k: int, seed: int, scale: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest hashes; copies of a row are taken in any order."""
    drawn = (vectors.filter(F.col("vec_id").isNotNull())
             .select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "v")
             .orderBy("hash", "v").limit(k).collect())
    return [[int(x) for x in scaled_integers(np.array(r.v, dtype=np.float64), scale)] for r in drawn]


def _next_centroids(blocks: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Componentwise floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    k = len(centroids)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row)
                found = [(c, n, d, str(s)) for c, n, sums in block.sums(block.nearest(centroids)[0], k)
                         for d, s in enumerate(sums)]
                yield pa.RecordBatch.from_pydict(dict(zip(("cluster", "n", "dim", "total"), map(list, zip(*found)))),
                                                 schema=pa.schema([("cluster", pa.int32()), ("n", pa.int64()),
                                                                   ("dim", pa.int32()), ("total", pa.string())]))

    sums = (blocks.mapInArrow(reduce, "cluster int, n long, dim int, total string").groupBy("cluster", "dim")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    moved = [list(c) for c in centroids]
    for r in sums:  # k rows for each dimension
        moved[r.cluster][r.dim] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Cluster of each vector (vec_id, embedding) after ``rounds`` rounds of k-means on integers.

    Only vectors with exactly ``dims`` components, all of them finite, take part;
    others are left out. Each component x counts as floor(``scale`` * x).
    Columns: vec_id, cluster, distance (squared, to the cluster's centroid),
    cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid_sha256 (of its components, comma-joined). Repeated rows count as vectors
    of their own; a vector without an id is clustered but never a first centroid.
    With fewer than ``k`` vectors there are fewer clusters. A distance or sum beyond
    64 bits is null.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
              .filter((F.size("v") == dims) & finite))
    centroids = _first_centroids(usable, k, seed, scale)
    id_type = vectors.schema["vec_id"].dataType
    schema = T.StructType([T.StructField("vec_id", id_type), T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    if not centroids:
        found = vectors.sparkSession.createDataFrame([], schema)
    else:
        blocks = cut_lineage(_encode(usable, dims, scale))
        for _ in range(rounds):
            centroids = _next_centroids(blocks, centroids)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, row in enumerate(batch.select(["codes", "values", "sizes"]).to_pylist()):
                    cluster, distance = Block.read(row).nearest(centroids)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("ids")[i].values, pa.array(cluster, pa.int32()),
                         pa.array([d if d < _LONG else None for d in distance.tolist()], pa.int64())],
                        names=["vec_id", "cluster", "distance"])

        found = cut_lineage(blocks.mapInArrow(assign, schema))
    whole = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")))
    per_cluster = {r.cluster: r.total for r in found.groupBy("cluster").agg(whole.alias("total")).collect()}
    everything = None if None in per_cluster.values() else sum(per_cluster.values())
    facts = [(c, *(None if t is None or t >= _LONG else int(t) for t in (total, everything)),
              hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, total in per_cluster.items()]
    table = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
