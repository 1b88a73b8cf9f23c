"""Packing of documents into training sequences of several lengths.

Context lengths form tiers (powers of two up to the longest). A document fills
as many of the longest windows as it can; what remains goes to the shortest tier
that holds it. Each window opens with one remainder. Its gap is filled with the
largest shorter remainders that fit, and the last few tokens with a cut from one
more, so windows are full and most remainders stay whole. Windows of one tier
form step groups with the same number of tokens, so that training steps are
balanced.

Each task packs the documents that it reads; nothing is shuffled. Only the last
windows of a task can be short.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies of this kind split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "tier int, step_group long")


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for the byte-level vocabulary in the JSON text of a tokenizer file.

    Merges apply in the order of their ids, which gives the same ids as the
    file's own library at a multiple of its speed.
    """
    spec = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@dataclass
class Rest:
    """Tokens of a document that no window holds yet."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    doc_tokens: int

    def cut(self, n: int) -> tuple["Rest", "Rest | None"]:
        """The first ``n`` tokens, and the others if there are any."""
        if n >= len(self.ids):
            return self, None
        return (Rest(self.doc_id, self.ids[:n], self.start, self.doc_tokens),
                Rest(self.doc_id, self.ids[n:], self.start + n, self.doc_tokens))


class Pool:
    """Remainders by length, with the largest that fits a gap found in one step."""

    def __init__(self):
        self.by_length: dict[int, list[Rest]] = {}
        self.lengths = 0  # bit n is set if there is a remainder of n tokens
        self.tokens = 0

    def add(self, rest: Rest) -> None:
        n = len(rest.ids)
        self.by_length.setdefault(n, []).append(rest)
        self.lengths |= 1 << n
        self.tokens += n

    def take(self, most: int) -> Rest | None:
        """The largest remainder of at most ``most`` tokens."""
        n = (self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1
        if n < 1:
            return None
        rest = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths ^= 1 << n
        self.tokens -= n
        return rest


class Packer:
    """Packs a stream of documents; ``rows`` collects the pieces of finished windows."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.longest = self.tiers[-1]
        self.next_id = self.first_id = first_id
        self.pool = Pool()
        self.windows = dict.fromkeys(self.tiers, 0)
        self.rows: list[tuple] = []

    def window(self, tier: int, pieces: list[Rest]) -> None:
        k = self.tiers.index(tier)
        group = self.windows[tier] // max(1, self.step_tokens // tier)
        offset = 0
        for p in pieces:
            self.rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, self.next_id, offset,
                              tier, self.first_id + group * len(self.tiers) + k))
            offset += len(p.ids)
        self.windows[tier] += 1
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        rest: Rest | None = Rest(doc_id, ids, 0, len(ids))
        while rest and len(rest.ids) >= self.longest:
            piece, rest = rest.cut(self.longest)
            self.window(self.longest, [piece])
        if rest:
            self.pool.add(rest)

    def fill(self, keep: int) -> None:
        """Close windows until the pool holds fewer than ``keep`` tokens."""
        while self.pool.tokens >= max(keep, self.tiers[0]):
            first = self.pool.take(self.longest)
            tier = next(t for t in self.tiers if t >= len(first.ids))
            while tier > self.pool.tokens + len(first.ids):  # the last ones of a task: a shorter window can be filled
                tier = self.tiers[self.tiers.index(tier) - 1]
            piece, rest = first.cut(tier)
            pieces, gap = [piece], tier - len(piece.ids)
            if rest:
                self.pool.add(rest)
            while gap:
                more = self.pool.take(gap) or self.pool.take(self.longest)
                piece, rest = more.cut(gap)
                pieces.append(piece)
                gap -= len(piece.ids)
                if rest:
                    self.pool.add(rest)
            self.window(tier, pieces)

    def finish(self) -> None:
        """Fill the last windows; fewer tokens than the shortest tier are left for one padded window."""
        self.fill(0)
        last = []
        while rest := self.pool.take(self.longest):
            last.append(rest)
        if last:
            self.window(self.longest, last)


def pack_documents(docs: DataFrame, vocabulary: str, tiers: tuple[int, ...] = (128, 256, 512, 1024),
                   end_id: int = 0, step_tokens: int = 65_536, pool_tokens: int = 400_000) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their places in sequences.

    Each document is its token ids followed by ``end_id``; a null text counts as
    empty, so it is one token. Each token lies in exactly one piece. Repeated rows
    are packed as documents of their own. Columns: doc_id, start (tokens of the
    document before the piece), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id, offset (in the sequence),
    tier (the window's length) and step_group (windows of one tier that make up
    one training step). An empty table gives no pieces.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_tokenizer(vocabulary)
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 40)

        def rows() -> pd.DataFrame:
            out = pd.DataFrame(packer.rows, columns=[c.split()[0] for c in SCHEMA.split(", ")], dtype=object)
            packer.rows = []
            return out.astype({c: "Int64" for c in out.columns})

        for b in batches:
            for doc_id, known, text in b.itertuples(index=False):
                ids = encoder.encode(text or "", allowed_special="all")
                ids.append(end_id)
                packer.add(int(doc_id) if known else None, np.array(ids, dtype="<u4"))
                if packer.pool.tokens > 2 * pool_tokens:
                    packer.fill(pool_tokens)
                if len(packer.rows) > 20_000:
                    yield rows()
        packer.finish()
        yield rows()

    # pandas would turn ids beside a null into floating-point numbers
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.col("doc_id").isNotNull(),
                       "text").mapInPandas(pack, SCHEMA)
