"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join is exact and works in steps that each cut down what the next one sees:

1. Texts with equal shingle sets form one node.
2. In any common order, similar sets must share one of the first few shingles or, of very
   similar sets, pairs of neighbouring ones, so nodes meet on those only. Texts of one language share many a shingle by
   chance, and the more the larger the corpus, but hardly a pair. Frequent shingles come
   last in that order; they are counted over all texts.
3. Each set is a point: its shingles are hashed into groups and counted. The summed
   minima of two points, or of the corners of two boxes of points, bound how much
   the sets can have in common. Large sets have more groups, as the bound says nothing
   once most groups are full. A tree of such boxes finds nodes that may be similar.
   Only as many pairs are kept as it takes to connect them into families.
4. Similar texts lie in one family. The text of each node travels to its family, where
   a tree of finer counts picks the pairs whose sets are compared. Nodes that are
   connected already aren't compared again, so links grow with the number of texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemescope.llm.components import connected_components
from schemescope.llm.rows import row_key
from schemescope.session import bounded_broadcast, cut_lineage

# Groups of shingles whose counts are a point's coordinates. To find families a set has the fewest groups that
# hold _GROUP_SHINGLES each on average, or the most there are; within a family there are finer ones.
GROUPS = [128 << k for k in range(8)]
_GROUP_SHINGLES = 8
FINE_GROUPS = 1024
_FANOUT = 32
# Pairs of points that are looked at together, and counts of theirs that are held at once.
_CHUNK, _CHUNK_COUNTS = 30_000, 4_000_000
# Nodes of a key and shingles of a family that are searched at once; larger ones are split into parts.
# The counts of a node take as much memory as some shingles more.
_PART_NODES, _PART_SHINGLES, _NODE_SHINGLES = 4000, 2_000_000, FINE_GROUPS // 4


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    Words are separated by white space and compared without the case of A-Z. A text
    of fewer than ``words`` words has its whole sequence as one shingle; a null or
    blank text has none.
    """
    split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    sizes = np.array([len(s) for s in split], dtype=np.int64)
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = [w for s in split for w in s]
    hashed = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, dtype=np.uint64)

    def combine(parts: list[np.ndarray]) -> np.ndarray:
        h = np.full(len(parts[0]), len(parts), dtype=np.uint64)
        for p in parts:
            h = (h ^ p) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return h

    n = len(hashed) - words + 1
    runs = combine([hashed[i:i + n] for i in range(words)]) if n > 0 else None
    out, start = [], 0
    for size in sizes.tolist():
        if size >= words:
            out.append(np.unique(runs[start:start + size - words + 1]))
        elif size:
            out.append(combine([hashed[i:i + 1] for i in range(start, start + size)]))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
        start += size
    return out


def _slices(batches: Iterator[pd.DataFrame], chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The batches in parts of bounded text size."""
    for b in batches:
        part = b["text"].str.len().fillna(0).cumsum().to_numpy(dtype=np.int64) // chars
        for _, rows in b.groupby(part, sort=False):
            yield rows


def _sets_of(rows: pd.DataFrame, words: int) -> list[np.ndarray]:
    """Shingle sets of the texts of ``rows``. Words take many times the memory of their text, so few texts are split at a time."""
    return [s for part in _slices(iter([rows]), 500_000) for s in shingle_sets(part["text"].tolist(), words)]


def frequent_shingles(docs: DataFrame, words: int, share: float = 0.002, most: int = 50_000) -> np.ndarray:
    """Sorted hashes of up to ``most`` shingles that more than about ``share`` of all texts hold.

    A shingle that is frequent overall is frequent in some slice of the texts, so
    slices report their frequent ones only. The list decides the order in which
    shingles are joined, and so the speed; the result doesn't depend on it.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            sets = _sets_of(rows, words)
            values, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= max(3, share * len(rows))
            yield pd.DataFrame({"shingle": values[often].view(np.int64), "n": n[often]})

    top = (docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(most).collect())
    return np.sort(np.array([r.shingle for r in top], dtype=np.int64).view(np.uint64))


def _contained(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def joining_keys(ordered: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, one of which any other set that is similar enough has too. ``ordered`` are its shingles in the common order.

    A shingle that only this set has parts two pairs of neighbours, one that only the other
    parts one. So a set of n keeps one of its first 2 * (1 - similarity) * n + 1 pairs,
    and the first that it keeps is among the first of the other set as well. For a
    similarity below 90 % these are many; half as many single shingles are the keys then.
    """
    n = len(ordered)
    if percent < 90:
        return ordered[:n - -(-percent * n // 100) + 1] if n else ordered
    first = 2 * (100 - percent) * n // 100 + 1
    pairs = (ordered[:-1][:first] * np.uint64(0x9E3779B97F4A7C15)) ^ ordered[1:][:first]
    return (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document: row, node (of its shingle set), n, counts by group, and the keys to join on."""
    frequent = frequent_shingles(docs, words)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            out = []
            for s in _sets_of(rows, words):
                often = _contained(s, frequent)
                node = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                out.append((node, len(s), _packed_counts(s, _groups_of(len(s))),
                            joining_keys(np.concatenate([s[~often], s[often]]), percent).view(np.int64)))
            yield rows[["id", "known", "h"]].assign(
                **dict(zip(("node", "n", "counts", "keys"), map(list, zip(*out)))))

    # pandas would turn ids beside a null into floating-point numbers
    key = [F.coalesce("row.id", F.lit(0)).cast("long").alias("id"), F.col("row.id").isNotNull().alias("known"), "row.h"]
    return docs.select(row_key().alias("row"), "text").select(*key, "text").mapInPandas(
        profile, "id long, known boolean, h long, node long, n long, counts binary, keys array<long>").select(
        F.struct(F.when(F.col("known"), F.col("id")).alias("id"), "h").alias("row"), "node", "n", "counts", "keys")


def _groups_of(n: int) -> int:
    """Number of groups of a set of ``n`` shingles."""
    return next((g for g in GROUPS if n <= _GROUP_SHINGLES * g), GROUPS[-1])


def _size_bands(n: Column, percent: int) -> Column:
    """Bands of size in which a set of ``n`` shingles may meet similar ones; two similar sets share a band."""
    step = math.log(100 / percent) * 1.0001 + 1e-6  # a little more than the largest ratio, so that rounding parts no pair
    band = F.floor(F.log(n) / step)
    return F.array(band - 1, band)


def _packed_counts(shingles: np.ndarray, groups: int) -> bytes:
    counts = np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _counts(packed: pd.Series, groups: int) -> np.ndarray:
    """Counts of each set, a row of bytes each. 255 stands for any count from there on. Finer groups are put together."""
    out = np.empty((len(packed), groups), dtype=np.uint8)
    sizes = packed.map(len).to_numpy()
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        counts = np.frombuffer(b"".join(packed.iloc[own]), dtype=np.uint8).reshape(len(own), -1, groups)
        out[own] = counts[:, 0] if size == groups else np.minimum(counts.sum(axis=1, dtype=np.uint32), 255)
    return out


def _most_common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Upper bound of what the sets of each row of ``x`` and ``y`` have in common; unlimited where both counts are 255."""
    least = np.minimum(x, y)
    return least.sum(axis=1, dtype=np.int64) + ((least.max(axis=1) == 255).astype(np.int64) << 40)


def _possible(common: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles that share ``common`` can reach the similarity."""
    return common * (100 + percent) >= percent * (n + m)


class CountTree:
    """Packed R-tree over count vectors. Points lie in order of their slot; only points of one slot are compared.

    ``names`` are the numbers by which pairs and components know the points; without them it's their positions.
    """

    def __init__(self, slots: np.ndarray, sizes: np.ndarray, counts: np.ndarray, percent: int, names: np.ndarray | None = None):
        order = np.lexsort((counts[:, 0], sizes, slots))
        self.order = order if names is None else names[order]
        self.percent = percent
        slots, sizes, counts = slots[order], sizes[order], counts[order]
        self.levels = [(slots, slots, sizes, counts)]  # first and last slot, smallest size, largest counts
        while len(self.levels[-1][0]) > 1:
            first, last, least, most = self.levels[-1]
            at = np.arange(0, len(first), _FANOUT)
            self.levels.append((first[at], np.maximum.reduceat(last, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at)))

    def _near(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        first, last, least, most = self.levels[level]
        near = (first[j] <= last[i]) & (first[i] <= last[j])
        rest, step = np.flatnonzero(near), max(1, _CHUNK_COUNTS // most.shape[1])
        for s in range(0, len(rest), step):
            part = rest[s:s + step]
            x, y = i[part], j[part]
            near[part] = _possible(_most_common(most[x], most[y]), least[x], least[y], self.percent)
        return near

    def _descend(self, level: int, i: np.ndarray, j: np.ndarray, apart: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == 0:
            yield self.order[i], self.order[j]
            return
        size = len(self.levels[level - 1][0])
        step = max(1, _CHUNK // _FANOUT ** 2)
        k = np.arange(_FANOUT ** 2)
        for s in range(0, len(i), step):
            x = (i[s:s + step, None] * _FANOUT + k // _FANOUT).ravel()
            y = (j[s:s + step, None] * _FANOUT + k % _FANOUT).ravel()
            inside = (x < size) & (y < size) & (x <= y)
            if level == 1:
                inside &= x < y
            x, y = x[inside], y[inside]
            if level == 1:  # points that are connected already need no comparison
                other = apart[self.order[x]] != apart[self.order[y]]
                x, y = x[other], y[other]
            near = self._near(level - 1, x, y)
            if near.any():
                yield from self._descend(level - 1, x[near], y[near], apart)

    def pairs(self, components: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Names of points of one slot and of different components whose sets may be similar.

        The caller may join components between two steps; their points then meet no more.
        """
        root = np.zeros(1, dtype=np.int64)
        if len(self.order) > 1:
            yield from self._descend(len(self.levels) - 1, root, root, components)


class _Components:
    """Components of the points of one task, which links join."""

    def __init__(self, names: np.ndarray):
        self.of = np.unique(names, return_inverse=True)[1]

    def join(self, i: int, j: int) -> bool:
        """Whether ``i`` and ``j`` were apart until now."""
        a, b = self.of[i], self.of[j]
        if a != b:
            self.of[self.of == b] = a
        return bool(a != b)


def _pairs_of(node: np.ndarray, found: list[tuple[int, int]]) -> pd.DataFrame:
    i, j = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": node[i], "b": node[j]})


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with a slot for each pair of the ``parts`` that the rows of one ``key`` are dealt into by node.

    Any two rows of a key meet in some slot. A key of one part has one slot.
    """
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("slot", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("own", "other", "parts"))


def _connecting_pairs(members: DataFrame, counts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect the nodes which share a key and a band, may be similar and lie in different components.

    Nodes with one key in common often have many. So nodes that keys connect are searched together, and their counts
    travel once. Only where this would bring very many together, each key and band is searched for itself.
    A very frequent key is split into parts, and each pair of parts is searched on its own.
    """
    placed = (members.join(groups, "node", "left")
              .select(F.xxhash64("key", "band").alias("place"), "node", "n", F.coalesce("component", "node").alias("component")))
    apart = placed.groupBy("place").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi")
    placed = cut_lineage(placed.join(apart.select("place", "lo"), "place"))
    circles = connected_components(placed.select(F.col("component").alias("a"), F.col("lo").alias("b"))).toDF("component", "circle")
    members = placed.select("node", "component").distinct().join(circles, "component")
    small = members.groupBy("circle").count().filter(F.col("count") <= _PART_NODES).select("circle")
    together = circles.join(small, "circle")
    placed = cut_lineage(placed.join(together, "component", "left").select(
        F.coalesce("circle", "place").alias("place"), "node", "n", "component").distinct())
    still = placed.groupBy("place").agg(F.ceil(F.count("*") / _PART_NODES).cast("int").alias("parts"))
    dealt = cut_lineage(_dealt(placed.join(still, "place"), "place").select("node", "n", "component", "slot"))
    least = _GROUP_SHINGLES * GROUPS[0]  # larger sets have more counts
    tasks = max(1, (dealt.agg(F.sum(F.greatest("n", F.lit(least)))).first()[0] or 0) // (20_000 * least))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        slots, sizes = rows["slot"].to_numpy(), rows["n"].to_numpy()
        groups = rows["counts"].map(len).groupby(slots).transform("min").to_numpy()
        known, found = _Components(rows["component"].to_numpy()), []
        for g in np.unique(groups).tolist():
            own = np.flatnonzero(groups == g)
            tree = CountTree(slots[own], sizes[own], _counts(rows["counts"].iloc[own], g), percent, own)
            found += [(i, j) for x, y in tree.pairs(known.of) for i, j in zip(x.tolist(), y.tolist()) if known.join(i, j)]
        return _pairs_of(rows["node"].to_numpy(), found)

    return (dealt.join(counts, "node").withColumn("task", F.pmod("slot", F.lit(tasks)))
            .groupBy("task").applyInPandas(search, "a long, b long"))


def _links(families: DataFrame, docs: DataFrame, profiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of similar nodes (a, b) that connect all similar nodes of each family.

    A large family is split into parts, and each pair of parts is searched on its own.
    """
    nodes = cut_lineage(profiles.join(families, "node").groupBy("component", "node", "n", "row").agg(F.count("*").alias("copies"))
                        .groupBy("component", "node", "n").agg(F.min(F.struct("row", "copies")).alias("first"))
                        .select("component", "node", "n", "first.*"))
    sizes = nodes.groupBy("component").agg(F.sum(F.col("n") + _NODE_SHINGLES).alias("n"), F.max("copies").alias("copies")).withColumn(
        "parts", F.ceil(F.col("n") / _PART_SHINGLES).cast("int"))
    sent, copies = sizes.agg(F.sum(F.col("n") * F.col("parts")), F.max("copies")).first()
    tasks = max(1, (sent or 0) // _PART_SHINGLES)
    wanted = nodes.join(sizes.select("component", "parts"), "component").select("row", "node", "component", "parts")
    texts = docs.select(row_key().alias("row"), "text").join(bounded_broadcast(wanted), "row")
    if (copies or 0) > 1:  # rows may repeat an id and a text
        texts = texts.groupBy("node", "component", "parts").agg(F.first("text").alias("text"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sets = _sets_of(rows, words)
        n = np.array([len(s) for s in sets])
        tree = CountTree(rows["slot"].to_numpy(), n, _counts(pd.Series([_packed_counts(s, FINE_GROUPS) for s in sets]),
                                                             FINE_GROUPS), percent)
        codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(n)[:-1])
        marked = np.zeros(max(int(c.max()) for c in codes) + 1, dtype=bool)
        known, found = _Components(rows["node"].to_numpy()), []
        for x, y in tree.pairs(known.of):
            order = np.argsort(x, kind="stable")
            last = -1
            for i, j in zip(x[order].tolist(), y[order].tolist()):
                if known.of[i] == known.of[j]:
                    continue
                if i != last:
                    if last >= 0:
                        marked[codes[last]] = False
                    marked[codes[i]], last = True, i
                common = np.count_nonzero(marked[codes[j]])
                if 100 * common >= percent * (n[i] + n[j] - common):
                    known.join(i, j)
                    found.append((i, j))
            if last >= 0:
                marked[codes[last]] = False
        return _pairs_of(rows["node"].to_numpy(), found)

    return (_dealt(texts, "component").select("node", "text", "slot", F.pmod("slot", F.lit(tasks)).alias("task"))
            .groupBy("task").applyInPandas(search, "a long, b long"))


def _one_of_each_node(profiles: DataFrame) -> DataFrame:
    """One profile of each node. Only those of nodes with several texts are shuffled."""
    repeated = cut_lineage(profiles.groupBy("node").count().filter("count > 1").select("node"))
    repeated = bounded_broadcast(repeated)
    return profiles.join(repeated, "node", "left_anti").union(
        profiles.join(repeated, "node", "left_semi").dropDuplicates(["node"]))


def _least_row() -> Column:
    """Row with the smallest id; one without an id only if no row has any."""
    return F.min_by("row", F.struct(F.col("row.id").isNull(), "row"))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group of each document (doc_id, text) under links of a Jaccard similarity of ``percent`` or more.

    Columns: row (key of the document), n_shingles and group, the smallest key
    that links reach, itself included; keys without an id come last. A document without words links with
    nothing. Repeated rows give repeated results.
    """
    profiles = cut_lineage(_profiles(docs, words, percent))
    points = _one_of_each_node(profiles.filter("n > 0").select("node", "n", "counts", "keys"))
    holders = Window.partitionBy("key")
    members = cut_lineage(points.select("node", F.explode("keys").alias("key"))
                          .withColumns({"lo": F.min("node").over(holders), "hi": F.max("node").over(holders)})
                          .filter("lo <> hi").drop("hi"))
    sizes, counts = points.select("node", "n"), points.select("node", "counts")

    @F.pandas_udf("boolean")
    def possible(x: pd.Series, y: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        common, groups = np.zeros(len(x), dtype=np.int64), np.minimum(x.map(len), y.map(len)).to_numpy()
        for g in np.unique(groups).tolist():
            own = np.flatnonzero(groups == g)
            common[own] = _most_common(_counts(x.iloc[own], g), _counts(y.iloc[own], g))
        return pd.Series(_possible(common, n.to_numpy(), m.to_numpy(), percent))

    stars = (members.filter("node <> lo").select(F.col("node").alias("a"), F.col("lo").alias("b")).distinct()
             .join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b")
             .filter(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
             .join(counts.toDF("a", "x"), "a").join(counts.toDF("b", "y"), "b")
             .filter(possible("x", "y", "n", "m")).select("a", "b"))
    stars = cut_lineage(stars)
    meeting = members.join(sizes, "node").select("key", "node", "n", F.explode(_size_bands(F.col("n"), percent)).alias("band"))
    rest = _connecting_pairs(meeting, counts, connected_components(stars), percent)
    families = connected_components(stars.union(rest))
    links = _links(families, docs, profiles, words, percent)

    groups = connected_components(links)
    least = (profiles.join(groups, "node").groupBy("component").agg(_least_row().alias("least")))
    alike = profiles.filter("n > 0").groupBy("node").agg(_least_row().alias("same"))
    named = (alike.join(groups.join(least, "component"), "node", "left")
             .select("node", F.coalesce("least", "same").alias("group")))
    return profiles.join(named, "node", "left").select(
        "row", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("row")).alias("group"))


def similarity_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group of each document by id: doc_id, n_shingles, component_id (smallest doc_id of the group)."""
    return similar_texts(docs, words, percent).select(
        F.col("row.id").alias("doc_id"), "n_shingles", F.coalesce("group.id", "row.id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest id.

    Columns stay as they are. Of rows that repeat an id and a text one stays;
    every document without words stays.
    """
    groups = cut_lineage(similar_texts(docs, words, percent).filter("n_shingles > 0").select("row", "group"))
    gone = cut_lineage(groups.filter("row <> group").select("row").distinct())
    repeated = cut_lineage(groups.filter("row = group").groupBy("row").count().filter("count > 1").select("row"))
    left = docs.join(bounded_broadcast(gone), row_key() == gone["row"], "left_anti")
    if repeated.isEmpty():
        return left
    repeated = bounded_broadcast(repeated)
    twice = left.join(repeated, row_key() == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, row_key() == repeated["row"], "left_anti").unionByName(twice)
