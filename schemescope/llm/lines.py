"""Removal of lines that many documents repeat, such as menus, footers and notices.

Lines are compared by 128-bit hashes. Those that enough documents hold are dealt into
shards, and each shard gets a minimal perfect hash: it gives every line a place of
its own in arrays of fingerprints, counts and last documents, without storing a key.
Documents send the hashes of their lines to these arrays, packed by shard, and get
back the numbers of the lines to drop; lines themselves are never joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemescope.llm.rows import row_key
from schemescope.session import cut_lineage

_BLANK = b"\x20\x09\x0a\x0b\x0c\x0d"
_CHARS = 4_000_000  # text handled at once
_NO_ID = -(1 << 63)  # stands for a null id: smaller than all others


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """64 well-mixed bits of each key (two 64-bit halves), other ones for each level."""
    h = keys[:, 0] ^ (keys[:, 1] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class PerfectHash:
    """Gives each of n distinct keys a number of its own from 0 to n - 1, in about three bits a key.

    Each level has one bit for every place. A key that is alone at its place is
    settled there; the others go on to the next level. A key's number is the count of
    settled places before its own. Any other key gets some number, or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.starts = np.cumsum([0] + [int(bits.sum()) for bits in levels])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = (_mixed(keys, len(levels)) % np.uint64(len(keys))).astype(np.int64)
            alone = np.bincount(place, minlength=len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def number(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (_mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            settled = bits[place]
            out[left[settled]] = self.starts[level] + (np.cumsum(bits) - 1)[place[settled]]
            left = left[~settled]
        return out

    def pack(self) -> tuple[list[int], bytes]:
        return [len(b) for b in self.levels], b"".join(np.packbits(b).tobytes() for b in self.levels)

    @classmethod
    def unpack(cls, sizes: list[int], packed: bytes) -> PerfectHash:
        levels, at = [], 0
        for n in sizes:
            width = -(-n // 8)
            levels.append(np.unpackbits(np.frombuffer(packed, np.uint8, width, at), count=n).astype(bool))
            at += width
        return cls(levels)


def _keys(text: str, min_chars: int) -> tuple[list[int], list[bytes]]:
    """(number, hash) of each line whose key has at least ``min_chars`` characters."""
    at, hashes = [], []
    for i, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(_BLANK).lower()  # bytes.lower changes A-Z only
            if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= min_chars):
                at.append(i)
                hashes.append(hashlib.blake2b(key, digest_size=16).digest())
    return at, hashes


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Slices of documents: for each long line the document's id and text hash, the line's number and its own hash."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch["text"].str.len().fillna(0).cumsum().to_numpy(dtype=np.int64) // _CHARS
            for _, rows in batch.groupby(part, sort=False):
                found = [_keys(t, min_chars) for t in rows["text"].fillna("")]
                doc = np.repeat(np.arange(len(rows)), [len(at) for at, _ in found])
                yield pd.DataFrame({
                    "ids": [rows["id"].to_numpy()[doc].tobytes()], "texts": [rows["hash"].to_numpy()[doc].tobytes()],
                    "numbers": [np.array([i for at, _ in found for i in at], dtype=np.int64).tobytes()],
                    "keys": [b"".join(h for _, hashes in found for h in hashes)]})

    # pandas would turn a column of ids with nulls into floating-point numbers
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), row_key()["h"].alias("hash"),
                       "text").mapInPandas(read, "ids binary, texts binary, numbers binary, keys binary")


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.int64)


def _line_keys(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.uint64).reshape(-1, 2)


def _repeated(slices: DataFrame, min_docs: int) -> DataFrame:
    """Lines that at least ``min_docs`` documents hold: hash (h, f), n (documents) and last (largest id)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                keys = _line_keys(r.keys).view(np.int64)
                rows = pd.DataFrame({"h": keys[:, 0], "f": keys[:, 1], "id": _numbers(r.ids), "text": _numbers(r.texts)})
                yield (rows.drop_duplicates().groupby(["h", "f"], as_index=False, sort=False)
                       .agg(n=("id", "size"), last=("id", "max")))

    return (slices.mapInPandas(count, "h long, f long, n long, last long").groupBy("h", "f")
            .agg(F.sum("n").alias("n"), F.max("last").alias("last")).filter(F.col("n") >= min_docs))


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: its perfect hash, and arrays in the order of the numbers that this gives."""
    keys = np.ascontiguousarray(rows[["h", "f"]].to_numpy()).view(np.uint64)
    found = PerfectHash.build(keys)
    order = np.argsort(found.number(keys))
    sizes, bits = found.pack()
    arrays = {c: [rows[c].to_numpy()[order].tobytes()] for c in ("f", "n", "last")}
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "sizes": [sizes], "bits": [bits], **arrays})


def _answer(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The lines that documents asked for and have to drop."""
    out = [pd.DataFrame({"id": [], "hash": [], "dropped": []}, dtype=object)]  # numbers beside it stay whole
    for shard in index.itertuples(index=False):
        places = PerfectHash.unpack(shard.sizes, shard.bits)
        for r in asked.itertuples(index=False):
            keys, ids = _line_keys(r.keys), _numbers(r.ids)
            at = places.number(keys)
            gone = (at >= 0) & (_numbers(shard.f)[at] == keys[:, 1].view(np.int64)) & (_numbers(shard.last)[at] != ids)
            lines = pd.DataFrame({"id": ids[gone], "hash": _numbers(r.texts)[gone], "dropped": _numbers(r.numbers)[gone]})
            out.append(lines.groupby(["id", "hash"], as_index=False, sort=False).agg(list))
    return pd.concat(out)


def lines_to_drop(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, load: int = 1_000_000) -> DataFrame:
    """Numbers of the lines that each document loses, from 0: row (key of the document) and ``dropped``.

    Documents that lose nothing are left out. One group of a task answers for about ``load``
    lines: a shard with lines that very many documents hold is copied for several groups.
    """
    slices = cut_lineage(_hashed_lines(docs, min_chars))
    total = slices.agg(F.coalesce(F.sum(F.octet_length("keys")), F.lit(0))).first()[0] // 16
    shards = max(1, -(-total // load))
    lines = _repeated(slices, min_docs).withColumn("shard", F.pmod("h", F.lit(shards)).cast("int"))
    lines = cut_lineage(lines)
    busy = lines.groupBy("shard").agg((F.sum("n") / load).cast("int").alias("more")).filter("more > 0").collect()
    copies = {r.shard: r.more + 1 for r in busy}  # fewer than ``shards``
    index = lines.groupBy("shard").applyInPandas(
        _index, "shard int, sizes array<long>, bits binary, f binary, n binary, last binary")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The lines of each slice, packed by shard."""
        for batch in batches:
            for r in batch.itertuples(index=False):
                keys = _line_keys(r.keys)
                shard = keys[:, 0].view(np.int64) % shards
                some = int(keys[0, 1] % np.uint64(1 << 31)) if len(keys) else 0  # deals slices out among copies
                order = np.argsort(shard, kind="stable")
                found, first = np.unique(shard[order], return_index=True)
                for s, at in zip(found.tolist(), np.split(order, first[1:])):
                    yield pd.DataFrame({"shard": [s], "copy": [some % copies.get(s, 1)], "keys": [keys[at].tobytes()],
                                        **{c: [_numbers(getattr(r, c))[at].tobytes()] for c in ("ids", "texts", "numbers")}})

    many = F.create_map(*[F.lit(x) for pair in copies.items() for x in pair]) if copies else F.create_map().cast("map<int,int>")
    index = index.withColumn("copy", F.explode(F.sequence(
        F.lit(0), F.coalesce(F.try_element_at(many, F.col("shard")), F.lit(1)) - 1)))
    asked = slices.mapInPandas(ask, "shard int, copy int, keys binary, ids binary, texts binary, numbers binary")
    answers = asked.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInPandas(
        _answer, "id long, hash long, dropped array<int>")
    key = F.struct(F.nullif(F.col("id"), F.lit(_NO_ID)).alias("id"), F.col("hash").alias("h"))
    # rows that are repeated ask as often as they occur
    return answers.groupBy(key.alias("row")).agg(F.array_distinct(F.flatten(F.collect_list("dropped"))).alias("dropped"))


def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers; null for those that lose none."""
    def kept(text: str | None, gone: np.ndarray | None) -> str | None:
        if text is None:
            return None
        out = set(gone.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in out)
    return pd.Series([kept(t, g) for t, g in zip(texts, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Takes lines that at least ``min_docs`` documents repeat out of all of them but the last.

    ``docs`` has doc_id and text. Lines are compared without white space at both ends
    and without the case of A-Z; those of fewer than ``min_chars`` characters stay. The
    document with the largest id keeps its copies of the line. Columns: doc_id, ``kept``
    (the text that stays), n_lines (before) and n_dropped. A null or empty text is one
    empty line. Each row counts as a document. A row without an id keeps a line only if
    no other document that holds it has an id.
    """
    gone = lines_to_drop(docs, min_chars, min_docs)
    j = docs.select("doc_id", "text", row_key().alias("row")).join(gone, "row", "left")
    loses = F.col("dropped").isNotNull()
    rest = F.pandas_udf(_without, "string")(F.when(loses, F.col("text")), F.when(loses, F.col("dropped")))
    return j.select("doc_id", F.coalesce(rest, "text", F.lit("")).alias("kept"),
                    (F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)) + 1)
                    .cast("long").alias("n_lines"),
                    F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
