"""Removal of passages that an earlier document holds, by suffix arrays.

Every stretch of ``size`` bytes that also starts in a document with a smaller id
is removed. The corpus is packed into shards of some megabytes, and three steps
decide about all stretches exactly:

1. Each stretch has an anchor, the smallest hash of the short strings in it, so
   equal stretches have equal anchors. Shards report their anchors; those that
   only one document holds settle most of the corpus.
2. Stretches with a shared anchor are sent to the anchor's bucket, as runs of text
   and without the copies within a shard. There a suffix array, built by
   prefix-doubling refinement, and the common prefixes of its neighbours show which
   stretches are equal and which document is the first to hold them. Large buckets
   are sorted in parts, which are merged by binary search.
3. The answers, one bit per stretch, return to the shards, which cut the documents.

Shards of a large corpus travel in packs, whose text for a bucket is one piece. So the
number of packs is bounded, and pieces grow with the corpus, not with its square.

An anchor that very many documents share is no single bucket's load: its
stretches are dealt by their own hash instead. Each then brings its whole text along,
some twenty times what a run needs, so this is left to anchors that would fill a
good part of a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemescope.session import cut_lineage

_GRAM = 16  # bytes of the strings that anchors are chosen from
_LAST = np.iinfo(np.int64).max
_RUN = 512  # stretches in a run at most
_PART = 4_000_000  # bytes that one suffix array covers at most
_HOT = 20_000  # documents with an anchor whose runs, of some 80 bytes each, still fit a bucket
_PACK = 32  # shards in a pack at most
_HELD = 64_000_000  # bytes of text that are held for the buckets before they are sent
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BORDERS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)  # smallest numbers of 2 to 8 bytes


def _pressed(text: bytes) -> bytes:
    return zstandard.compress(text, 3)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position; sizes are put together from powers of two."""
    power, factor, width = _mix(data.astype(np.uint64) + _ODD), _ODD, 1
    out, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                part = power[done:]
                n = len(data) - (done + width) + 1
                out = part[:n].copy() if out is None else out[:n] * factor + part[:n]
                done += width
            if width * 2 > size:
                return _mix(out)
            power = power[:-width] * factor + power[width:]
            factor, width = factor * factor, width * 2


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _anchors(data: np.ndarray, size: int, block: int = 100_000) -> np.ndarray:
    """Anchor of the stretch at each position, a number of 48 bits. Blocks keep the arrays in the processor's cache."""
    n = len(data) - size + 1
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(
        _window_minima(_string_hashes(data[i:min(i + block, n) + size - 1], _GRAM), size - _GRAM + 1) >> np.uint64(16)
        for i in range(0, n, block))])


def _pack_keys(keys: np.ndarray) -> bytes:
    """Keys of 48 bits as 6 bytes each."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack_keys(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


@dataclass
class Shard:
    """Texts of some documents, end to end, and the runs of stretches that share an anchor."""

    ids: np.ndarray
    sizes: np.ndarray
    data: np.ndarray
    size: int

    @classmethod
    def unpack(cls, ids: bytes, sizes: bytes, text: bytes, size: int) -> "Shard":
        return cls(np.frombuffer(ids, dtype=np.int64), np.frombuffer(sizes, dtype=np.int64),
                   np.frombuffer(zstandard.decompress(text), dtype=np.uint8), size)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, number of stretches, document's place, anchor) of each run."""
        ends = np.cumsum(self.sizes)
        n = len(self.data) - self.size + 1
        if n <= 0:
            return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
        anchors = _anchors(self.data, self.size)
        change = np.ones(n, dtype=bool)
        change[1:] = anchors[1:] != anchors[:-1]
        begins = ends - self.sizes
        change[begins[begins < n]] = True
        stops = np.maximum(ends - self.size + 1, begins)  # stretches from here on would leave the document
        change[stops[stops < n]] = True
        start = np.flatnonzero(change)
        count = np.diff(np.append(start, n))
        doc = np.searchsorted(ends, start, side="right")
        inside = start + self.size <= ends[doc]
        start, count, doc = start[inside], count[inside], doc[inside]
        return start, count, doc, anchors[start]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors and the number of documents that have each."""
        _, _, doc, key = self.runs()
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        return np.unique(key[new], return_counts=True)

    def candidates(self, shared: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs with a shared anchor, as (start, count, document's place, key); stretches of hot anchors stand alone."""
        start, count, doc, key = self.runs()
        known = _member(key, shared)
        start, count, doc, key = start[known], count[known], doc[known], key[known]
        often = _member(key, hot)
        pieces = np.where(often, count, -(-count // _RUN))
        at = np.repeat(np.arange(len(start)), pieces)
        step = np.where(often, 1, _RUN)[at]
        nth = np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        new_start = start[at] + nth * step
        new_count = np.minimum(step, count[at] - nth * step)
        new_key = key[at]
        alone = np.flatnonzero(often[at])
        if len(alone):
            new_key[alone] = _string_hashes(self.data, self.size)[new_start[alone]] >> np.uint64(16)
        return new_start, new_count, doc[at], new_key

    def distinct(self, start: np.ndarray, count: np.ndarray, doc: np.ndarray, key: np.ndarray,
                 buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of equal text in the shard are sent once.

        Returns the place of each run among those sent, and for those sent one run
        that shows the text, the smallest document id and the bucket, by bucket.
        """
        text = _text_hashes(self.data, start, start + count + self.size - 1)
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((self.ids[doc], text, count, key, bucket))
        new = np.ones(len(order), dtype=bool)
        k, c, t = key[order], count[order], text[order]
        new[1:] = (k[1:] != k[:-1]) | (c[1:] != c[:-1]) | (t[1:] != t[:-1])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        first = order[new]
        return place, first, self.ids[doc[first]], bucket[first]


def _totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of ``n`` for each."""
    order = np.argsort(keys)
    distinct, at = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(n[order].astype(np.int64), at) if len(at) else np.zeros(0, dtype=np.int64)


def _powers(n: int, base: int = int(_ODD)) -> np.ndarray:
    """1, base, base squared and so on, as 64-bit numbers that wrap around."""
    out = np.ones(n, dtype=np.uint64)
    done, factor = 1, np.uint64(base)
    with np.errstate(over="ignore"):
        while done < n:
            m = min(done, n - done)
            out[done:done + m] = out[:m] * factor
            done, factor = done * 2, factor * factor
    return out


def _inverse_powers(n: int) -> np.ndarray:
    return _powers(n, pow(int(_ODD), -1, 1 << 64))


def _text_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each text ``start`` to ``end``, wherever it stands."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mix(data.astype(np.uint64) + _ODD) * _powers(len(data)))])
    return (sums[end] - sums[start]) * _inverse_powers(len(data))[start]


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    out = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(data)]
    return out


def suffix_array(data: np.ndarray, words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes (8 times a power of two) that follow each.

    All suffixes are sorted by their first 8 bytes (``words``). Each round sorts
    the groups that are still tied by the rank of what follows, which doubles the
    length that the order covers; suffixes that stand alone are left as they are.
    """
    n = len(data)
    order = np.argsort(words)
    rank = np.empty(n, dtype=np.int64)
    new = np.ones(n, dtype=bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = first
    covered = 8
    while covered < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        suffix = order[tied]
        after = suffix + covered
        key = (first[tied].astype(np.uint64) << np.uint64(32)) | np.where(
            after < n, rank[np.minimum(after, n - 1)] + 1, 0).astype(np.uint64)
        by_key = np.argsort(key)
        key, suffix = key[by_key], suffix[by_key]
        order[tied] = suffix
        new[tied[1:]] = key[1:] != key[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[suffix] = first[tied]
        covered *= 2
    wanted = np.zeros(n, dtype=bool)
    wanted[starts] = True
    return order[wanted[order]]


def common_prefixes(words: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, ``depth`` at most.

    By Kasai's rule a suffix shares at least one byte less than the suffix to its
    left did, so most of a comparison is saved. The rule needs the neighbour's own
    right neighbour in the order, and an order that tells the two apart; else the
    comparison starts anew. Runs (``starts``, ``counts``) are walked side by side,
    and 8 bytes are compared at once.
    """
    n = len(words)
    before = np.full(n + 1, -2, dtype=np.int64)
    before[order[:1]] = -1
    before[order[1:]] = order[:-1]
    words = np.concatenate([words, np.zeros(depth, dtype=np.uint64)])
    shared = np.zeros(n, dtype=np.int64)
    by_length = np.argsort(-counts, kind="stable")
    starts, counts = starts[by_length], counts[by_length]
    length, last = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), -1, dtype=np.int64)
    for step in range(int(counts[0]) if len(counts) else 0):
        live = int(np.searchsorted(-counts, -step, side="left"))
        at = starts[:live] + step
        other, held, left = before[at], length[:live], last[:live]
        holds = (other == left + 1) | ((held < depth) & (before[left + 1] != -2))
        reach = np.where(holds & (left >= 0) & (other >= 0), np.maximum(held - 1, 0), 0)
        grows = np.flatnonzero(other >= 0)
        while len(grows):
            differ = words[at[grows] + reach[grows]] ^ words[other[grows] + reach[grows]]
            equal = np.full(len(grows), 8, dtype=np.int64)
            some = np.flatnonzero(differ)
            equal[some] = 7 - np.searchsorted(_BYTE_BORDERS, differ[some], side="right")
            reach[grows] += equal
            grows = grows[(equal == 8) & (reach[grows] < depth)]
        length[:live], last[:live] = np.minimum(reach, depth), other
        shared[at] = length[:live]
    return shared[order]


def _first_holders(data: np.ndarray, counts: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs that stand end to end in ``data``: (class of each stretch, one stretch and smallest id of each class)."""
    begins = np.cumsum(counts + size - 1) - (counts + size - 1)
    run = np.repeat(np.arange(len(counts)), counts)
    starts = begins[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    depth = 8
    while depth < size:
        depth *= 2
    words = _words(data)
    order = suffix_array(data, words, starts, depth)
    new = common_prefixes(words, order, begins, counts, depth) < size
    new[:1] = True
    owner = np.zeros(len(data), dtype=np.int64)
    owner[starts] = ids[run]
    least = np.minimum.reduceat(owner[order], np.flatnonzero(new)) if len(order) else np.zeros(0, dtype=np.int64)
    kind = np.zeros(len(data), dtype=np.int64)
    kind[order] = np.cumsum(new) - 1
    return kind[starts], order[new], least


def earlier_holders(data: np.ndarray, counts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Whether a smaller id than its own run's holds each stretch. Runs stand end to end in ``data``.

    Runs of equal text are merged. Only runs that may share a stretch with a run of
    another text need to be sorted.
    """
    lengths = counts + size - 1
    begins = np.cumsum(lengths) - lengths
    text = _text_hashes(data, begins, begins + lengths)
    order = np.lexsort((ids, text, counts))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[order[1:]] != text[order[:-1]]) | (counts[order[1:]] != counts[order[:-1]])
    kind = np.empty(len(order), dtype=np.int64)
    kind[order] = np.cumsum(new) - 1
    first = order[new]  # of each text, the run with the smallest id
    several = np.flatnonzero(_may_share(data, begins[first], lengths[first], size))
    least = np.repeat(ids[first], counts[first])
    offset = np.cumsum(counts[first]) - counts[first]
    if len(several):
        runs = first[several]
        at = _ranges(offset[several], counts[runs])
        least[at] = _smallest_holders(data[_ranges(begins[runs], lengths[runs])], counts[runs], ids[runs], size)
    return least[_ranges(offset[kind], counts)] < np.repeat(ids, counts)


def _may_share(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Whether each run, all of different texts, may have a stretch in common with another.

    A common stretch holds the common anchor, and half of what else it holds lies
    on one side of it. So two such runs agree on that much text to the left or to the
    right of the anchor. An anchor that a run holds twice leaves open where the
    stretches meet; all of its runs count.
    """
    hashes = _string_hashes(data, _GRAM) >> np.uint64(16)
    first = begins[:, None] + np.arange(size - _GRAM + 1)
    place = first[:, 0] + hashes[first].argmin(axis=1)
    anchor = hashes[place]
    inside = lengths - _GRAM + 1
    again = hashes[_ranges(begins, inside)] == np.repeat(anchor, inside)
    twice = np.add.reduceat(again, np.cumsum(inside) - inside, dtype=np.int64) > 1
    out = _member(anchor, np.unique(anchor[twice]))
    side = (size - _GRAM + 1) // 2
    for left in (place - side, place):
        fits = np.flatnonzero((left >= begins) & (left + side + _GRAM <= begins + lengths))
        _, same, n = np.unique(_text_hashes(data, left[fits], left[fits] + side + _GRAM), return_inverse=True, return_counts=True)
        out[fits] |= n[same] > 1
    return out


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``count`` numbers from ``start``, one range after the other."""
    return np.arange(int(count.sum())) + np.repeat(start - (np.cumsum(count) - count), count)


def _smallest_holders(data: np.ndarray, counts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Smallest id that holds each stretch, with one suffix array for each part of the data."""
    lengths = counts + size - 1
    part = (np.cumsum(lengths) - lengths) // _PART
    found = []
    for p in np.unique(part):
        own = np.flatnonzero(part == p)
        begin = int(lengths[:own[0]].sum())
        text = data[begin:begin + int(lengths[own].sum())]
        found.append((text, *_first_holders(text, counts[own], ids[own], size)))
    if len(found) == 1:
        return found[0][3][found[0][1]]
    # the classes of all parts are merged in the order of their text
    strings = [_strings(text, example, size) for text, _, example, _ in found]
    every = np.concatenate(strings)
    order = np.argsort(every, kind="stable")
    merged = every[order]
    new = np.ones(len(merged), dtype=bool)
    new[1:] = merged[1:] != merged[:-1]
    least = np.minimum.reduceat(np.concatenate([f[3] for f in found])[order], np.flatnonzero(new))
    return np.concatenate([least[np.searchsorted(merged[new], s)][f[1]] for f, s in zip(found, strings)])


def _strings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The stretches as fixed-length strings; no byte of UTF-8 is 255, so adding 1 keeps zeros apart from padding."""
    windows = np.lib.stride_tricks.sliding_window_view(data, size)[starts] + np.uint8(1)
    return np.ascontiguousarray(windows).view(f"S{size}").ravel()


def _run_texts(data: np.ndarray, start: np.ndarray, length: np.ndarray, block: int = 20_000) -> bytes:
    """The texts of runs, end to end. Blocks keep the positions of single bytes few."""
    return b"".join(data[_ranges(start[i:i + block], length[i:i + block])].tobytes() for i in range(0, len(start), block))


def _pack_shards(docs: DataFrame, shard_bytes: int, together: int) -> DataFrame:
    """Packs of up to ``together`` shards: an array of their ids, of their documents' sizes and of their texts."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        texts: list[bytes] = []
        shards: list[tuple[bytes, bytes, bytes]] = []
        held = 0

        def close() -> None:
            shards.append((np.array(ids, dtype=np.int64).tobytes(), np.array([len(t) for t in texts], dtype=np.int64).tobytes(),
                           _pressed(b"".join(texts))))

        def row() -> pd.DataFrame:
            columns = dict(zip(("ids", "sizes", "text"), ([list(c)] for c in zip(*shards))))
            return pd.DataFrame({"shard": [number], "n_bytes": [sum(len(s[2]) for s in shards)], **columns})

        for b in batches:
            for i, t in zip(b["doc_id"].tolist(), b["text"]):
                ids.append(i)
                texts.append((t or "").encode("utf-8", "surrogatepass"))
                held += len(texts[-1])
                if held >= shard_bytes:
                    close()
                    ids, texts, held = [], [], 0
                    if len(shards) == together:
                        yield row()
                        number, shards = number + 1, []
        if ids:
            close()
        if shards:
            yield row()

    # pandas would turn ids beside a null into floating-point numbers
    exact = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id")
    return docs.select(exact, "text").mapInPandas(
        pack, "shard long, n_bytes long, ids array<binary>, sizes array<binary>, text array<binary>")


def _parts(bucket: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(bucket, begin, end) of each stretch of equal numbers in sorted bucket numbers."""
    at = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
    yield from zip(bucket[at].tolist(), at.tolist(), [*at[1:].tolist(), len(bucket)])


def remove_repeats(docs: DataFrame, size: int = 50, shard_bytes: int = 4_000_000, bucket_bytes: int = 1_500_000,
                   hot: int = _HOT, packs: int = 256) -> DataFrame:
    """What is left of each document (doc_id, text) without the passages of earlier ones.

    Texts are compared as UTF-8 bytes. A byte goes if any stretch of ``size`` bytes
    around it also starts in a document with a smaller id; stretches are judged on
    the full texts and never cross documents. Columns: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 (of the remaining bytes) and kept
    (the remaining bytes). A null text is empty. Documents that share an id are not
    earlier than each other; a null id counts as the largest. More than ``packs``
    shards are packed together.
    """
    n_text = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = cut_lineage(_pack_shards(docs, shard_bytes, min(_PACK, 1 + n_text // (packs * shard_bytes))))
    buckets = max(64, (shards.agg(F.sum("n_bytes")).first()[0] or 0) // bucket_bytes)  # compressed; each gets several times that

    def unpack(r) -> Iterator[Shard]:
        return (Shard.unpack(*s, size) for s in zip(r.ids, r.sizes, r.text))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                key, n = _totals(*map(np.concatenate, zip(*(s.anchors() for s in unpack(r)))))
                bucket = (key % np.uint64(buckets)).astype(np.int64)
                by_bucket = np.argsort(bucket, kind="stable")
                key, n = key[by_bucket], n[by_bucket].astype(np.uint32)
                yield pd.DataFrame([(k, r.shard, _pack_keys(key[i:j]), n[i:j].tobytes())
                                    for k, i, j in _parts(bucket[by_bucket])],
                                   columns=["bucket", "shard", "keys", "n"])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack_keys(k) for k in rows["keys"]]
        distinct, n = _totals(np.concatenate(keys), np.frombuffer(b"".join(rows["n"]), dtype=np.uint32))
        often, many = distinct[n > 1], distinct[n > hot]
        return pd.DataFrame({"shard": rows["shard"], "shared": [_pack_keys(k[_member(k, often)]) for k in keys],
                             "hot": [_pack_keys(k[_member(k, many)]) for k in keys]})

    known = cut_lineage(
        shards.mapInPandas(anchors, "bucket int, shard long, keys binary, n binary")
        .groupBy("bucket").applyInPandas(shared, "shard long, shared binary, hot binary")
        .groupBy("shard").agg(F.collect_list("shared").alias("shared"), F.collect_list("hot").alias("hot")))

    def sent(r) -> Iterator[tuple[Shard, tuple[np.ndarray, ...], tuple[np.ndarray, ...]]]:
        """Each shard of a pack, its candidate runs, and how they are sent; the same on every call."""
        keys = [np.sort(_unpack_keys(b"".join(x if x is not None else []))) for x in (r.shared, r.hot)]
        for s in unpack(r):
            runs = s.candidates(*keys)
            yield s, runs, s.distinct(*runs, buckets)

    def pieces(shard: int, nth: int, texts: list[tuple]) -> pd.DataFrame:
        """One piece for each bucket of the runs of some shards, each (text, counts, ids, and where buckets begin in these)."""
        rows = []
        for k in range(buckets):
            runs = [(t[a[k]:a[k + 1]], c[b[k]:b[k + 1]], i[b[k]:b[k + 1]]) for t, c, i, a, b in texts if b[k] < b[k + 1]]
            if runs:
                text, counts, ids = map(b"".join, zip(*runs))
                rows.append((k, shard, nth, _pressed(text), counts, ids))
        return pd.DataFrame(rows, columns=["bucket", "shard", "nth", "text", "counts", "ids"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                texts, held, nth = [], 0, 0
                for s, (start, count, _, _), (_, first, ids, bucket) in sent(r):
                    start, count = start[first], count[first]
                    begins = np.searchsorted(bucket, np.arange(buckets + 1))
                    bytes_before = np.append(0, np.cumsum(count + size - 1))
                    texts.append((_run_texts(s.data, start, count + size - 1), count.astype(np.int64), ids,
                                  bytes_before[begins].tolist(), begins.tolist()))
                    held += len(texts[-1][0])
                    if held >= _HELD:
                        yield pieces(r.shard, nth, texts)
                        texts, held, nth = [], 0, nth + 1
                if texts:
                    yield pieces(r.shard, nth, texts)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(map(zstandard.decompress, rows["text"])), dtype=np.uint8)
        counts = [np.frombuffer(c, dtype=np.int64) for c in rows["counts"]]
        earlier = earlier_holders(data, np.concatenate(counts),
                                  np.frombuffer(b"".join(rows["ids"]), dtype=np.int64), size)
        sizes = [int(c.sum()) for c in counts]
        parts = np.split(earlier, np.cumsum(sizes)[:-1])
        return pd.DataFrame({"shard": rows["shard"], "answer": [
            {"bucket": int(k), "nth": int(i), "n": n, "earlier": np.packbits(p).tobytes()}
            for k, i, n, p in zip(rows["bucket"], rows["nth"], sizes, parts)]})

    whole = shards.join(known, "shard", "left")
    answers = (whole.mapInPandas(send, "bucket int, shard long, nth int, text binary, counts binary, ids binary")
               .groupBy("bucket").applyInPandas(compare, "shard long, answer struct<bucket:int,nth:int,n:long,earlier:binary>")
               .groupBy("shard").agg(F.sort_array(F.collect_list("answer")).alias("answers")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                answers = r.answers if r.answers is not None else []  # of each bucket, in the order of the shards
                earlier = np.concatenate([np.zeros(0, dtype=np.uint8), *(
                    np.unpackbits(np.frombuffer(a["earlier"], dtype=np.uint8), count=a["n"]) for a in answers)]).astype(bool)
                total = np.zeros(buckets, dtype=np.int64)
                for a in answers:
                    total[a["bucket"]] += a["n"]
                unread = np.cumsum(total) - total  # where the next shard's answers of each bucket begin
                for s, (start, count, doc, _), (place, first, ids, bucket) in sent(r):
                    sizes = count[first]
                    own = np.zeros(buckets, dtype=np.int64)
                    np.add.at(own, bucket, sizes)
                    offset = np.cumsum(sizes) - sizes + (unread - (np.cumsum(own) - own))[bucket]
                    unread += own
                    run = np.repeat(np.arange(len(start)), count)
                    nth = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                    gone = earlier[offset[place[run]] + nth] | (s.ids[doc[run]] > ids[place[run]])
                    begins = (start[run] + nth)[gone]
                    cover = np.zeros(len(s.data) + 1, dtype=np.int64)
                    np.add.at(cover, begins, 1)
                    np.add.at(cover, begins + size, -1)
                    removed = np.cumsum(cover[:-1]) > 0
                    yield _documents(s, removed)

    return whole.join(answers, "shard", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _documents(s: Shard, removed: np.ndarray) -> pd.DataFrame:
    rows, begin = [], 0
    for i, n in zip(s.ids.tolist(), s.sizes.tolist()):
        gone = removed[begin:begin + n]
        kept = s.data[begin:begin + n][~gone].tobytes()
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((None if i == _LAST else i, n, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        begin += n
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                        dtype=object).astype({c: "Int64" for c in ("doc_id", "n_bytes", "n_removed", "n_spans")})
