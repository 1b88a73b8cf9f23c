"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted without loss in counting quotient filters. Each word that is
frequent enough gets a 32-bit id, so a phrase is a short row of ids. These are mixed
by an invertible permutation; its leading bits, the quotient, choose a filter, and the
filter keeps the full remainder beside a count. Nothing collides, and the permutation
takes a counter back to its phrase. Tasks build sorted filters of their own text,
which are merged quotient by quotient.

A phrase is never more frequent than a part of it. So texts are read once for each
length, and only places where all shorter phrases may be frequent are counted. These
are looked up in a bitmap of fixed size, which may let others pass but misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemescope.session import cut_lineage

# Characters that end a piece of text; phrases don't cross them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_PIECES = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")
_CHARS = 8_000_000  # text of one block
_MAP_BITS = 26
_MIX = (0x7FEB352D, 0x846CA68B)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(_MIX[0])
    x = (x ^ (x >> np.uint32(15))) * np.uint32(_MIX[1])
    return x ^ (x >> np.uint32(16))


def permute(ids: np.ndarray) -> np.ndarray:
    """Mixes the rows of 32-bit ids (one column for each word) so that all bits depend on all words."""
    out = ids.astype(np.uint32)
    for _ in range(2):
        for i in range(out.shape[1]):
            out[:, i] += _mix(out[:, i - 1] + np.uint32(i))
    return out


def unpermute(mixed: np.ndarray) -> np.ndarray:
    """The rows that :func:`permute` was given."""
    out = mixed.astype(np.uint32)
    for _ in range(2):
        for i in reversed(range(out.shape[1])):
            out[:, i] -= _mix(out[:, i - 1] + np.uint32(i))
    return out


def merge_filter(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct rows of ``keys``, with their counts added up."""
    if not len(keys):
        return keys, counts
    wide = np.zeros((len(keys), 4), dtype=np.uint64)
    wide[:, :keys.shape[1]] = keys
    high, low = wide[:, 0] << np.uint64(32) | wide[:, 1], wide[:, 2] << np.uint64(32) | wide[:, 3]
    order = np.lexsort((low, high)) if keys.shape[1] > 2 else np.argsort(high, kind="stable")
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]))
    return keys[order[first]], np.add.reduceat(counts[order], first)


def _tokens(texts: list[str]) -> list[bytes]:
    """Words in order, with a full stop for the end of each piece and text."""
    joined = "\n".join(texts).encode("utf-8", "surrogatepass").lower()  # bytes.lower changes A-Z only
    return joined.translate(_PIECES).replace(b".", b" . ").split()


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts of one language as blocks: block, lang, words (distinct), counts and codes (places in ``words``)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                part = rows["text"].str.len().cumsum().to_numpy(dtype=np.int64) // _CHARS
                for _, some in rows.groupby(part, sort=False):
                    tokens = np.array(_tokens(some["text"].tolist()) + [b"."], dtype=object)
                    codes, words = pd.factorize(tokens)
                    yield pd.DataFrame({"lang": [lang], "words": [[w.decode("utf-8", "surrogatepass") for w in words]],
                                        "counts": [np.bincount(codes)], "codes": [codes.astype(np.int32).tobytes()]})

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(read, "lang string, words array<string>, counts array<long>, codes binary").withColumn(
        "block", F.monotonically_increasing_id())


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``id``: 1, 2, ... over all rows."""
    rows = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).cast("int")
    sizes = {r.part: r.n for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    starts, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        starts.append(total)
        total += sizes.get(p, 0)
    if total >= 1 << 32:
        raise ValueError(f"{total} frequent words: 32-bit ids don't suffice; raise min_count")
    start = F.element_at(F.lit(starts or [0]).cast("array<long>"), part + 1)
    return rows.withColumn("id", start + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at")


def _encode(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Each block as ids of its words in order; 0 stands for rare words and the ends of pieces."""
    known = (blocks.select("block", "lang", F.posexplode("words").alias("at", "word")).join(words, ["lang", "word"])
             .groupBy("block").agg(F.collect_list("at").alias("at"), F.collect_list("id").alias("ids")))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                codes = np.frombuffer(r.codes, dtype=np.int32)
                table = np.zeros(codes.max() + 1, dtype=np.uint32)
                table[r.at] = r.ids
                yield pd.DataFrame({"ids": [table[codes].tobytes()]})

    return blocks.select("block", "codes").join(known, "block").drop("block").mapInPandas(encode, "ids binary")


def _bit(mixed: np.ndarray) -> np.ndarray:
    return (mixed[:, 0] >> np.uint32(32 - _MAP_BITS)).astype(np.int64)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each value of the leading bits of a permuted phrase, set if a phrase of the table has it."""
    width = 20  # bits of a slice's positions: few slices, as each is a group of its own
    rows = phrases.select(F.shiftright("bit", width).alias("slice"), F.col("bit").bitwiseAND((1 << width) - 1).alias("bit"))

    def draw(some: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << width, dtype=bool)
        bits[some["bit"].to_numpy()] = True
        return pd.DataFrame({"slice": some["slice"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    out = np.zeros((1 << (_MAP_BITS - width), 1 << width >> 3), dtype=np.uint8)
    for r in rows.distinct().groupBy("slice").applyInPandas(draw, "slice int, bits binary").collect():
        out[r.slice] = np.frombuffer(r.bits, dtype=np.uint8)
    return out.ravel()


def _count(encoded: DataFrame, n: int, shorter: np.ndarray | None, min_count: int, quotients: int) -> DataFrame:
    """Phrases of ``n`` words that occur ``min_count`` times: ids, count and the ``bit`` of their permutation."""
    def filter_parts(held: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        """One sorted filter of permuted phrases, cut by quotient."""
        keys = np.concatenate([np.zeros((0, n), dtype=np.uint32), *held])
        keys, counts = merge_filter(keys, np.ones(len(keys), dtype=np.int64))
        found, first = np.unique((keys[:, 0].astype(np.int64) * quotients) >> 32, return_index=True)
        for q, k, c in zip(found.tolist(), np.split(keys, first[1:]), np.split(counts, first[1:])):
            yield pd.DataFrame({"quotient": [q], "keys": [k.tobytes()], "counts": [c.astype(np.uint32).tobytes()]})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for packed in batch["ids"]:
                ids = np.frombuffer(packed, dtype=np.uint32)
                if len(ids) < n:
                    continue
                good = ids != 0
                if shorter is not None:  # where a phrase of n - 1 words stands that may be frequent
                    at = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(good, n - 1).all(axis=1))
                    bit = _bit(permute(ids[at[:, None] + np.arange(n - 1)]))
                    good = np.zeros(len(ids), dtype=bool)
                    good[at[(shorter[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]] = True
                at = np.flatnonzero(good[:-1] & good[1:])
                at = at[at <= len(ids) - n]
                held.append(permute(ids[at[:, None] + np.arange(n)]))
                size += len(at)
                if size > 3_000_000:
                    yield from filter_parts(held)
                    held, size = [], 0
        yield from filter_parts(held)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(filters["keys"]), dtype=np.uint32).reshape(-1, n)
        keys, counts = merge_filter(keys, np.frombuffer(b"".join(filters["counts"]), dtype=np.uint32).astype(np.int64))
        often = counts >= min_count
        return pd.DataFrame({"ids": list(unpermute(keys[often]).astype(np.int64)), "count": counts[often],
                             "bit": _bit(keys[often])})

    # a number of partitions of our own, as small filters would all be put into one task; it changes no result
    return (encoded.mapInPandas(build, "quotient int, keys binary, counts binary")
            .repartition(min(quotients, 20_000), "quotient").groupBy("quotient")
            .applyInPandas(merge, "ids array<long>, count long, bit int"))


def frequent_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(words, phrases, totals): everything of up to ``longest`` words that occurs ``min_count`` times in a language.

    ``words`` has lang, word, id and count; ``phrases`` the lang, ids and count of phrases of
    one word or more; ``totals`` the number of words in each language.
    """
    blocks = cut_lineage(_blocks(docs))
    counts = (blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
              .select("lang", F.col("w.words").alias("word"), F.col("w.counts").alias("n")).filter("word <> '.'"))
    words = cut_lineage(_numbered(counts.groupBy("lang", "word").agg(F.sum("n").alias("count"))
                                  .filter(F.col("count") >= min_count)))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    encoded = cut_lineage(_encode(blocks, words.select("lang", "word", "id")))
    size = encoded.agg(F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()[0] // 4
    found, shorter = [], None
    for n in range(2, longest + 1):
        level = cut_lineage(_count(encoded, n, shorter, min_count, max(1, size // 1_000_000)))
        shorter = _bitmap(level)
        found.append(level.select("ids", "count"))
    phrases = found[0]
    for level in found[1:]:
        phrases = phrases.union(level)
    langs = words.select("lang", F.col("id").alias("first"))
    phrases = (phrases.withColumn("first", F.element_at("ids", 1)).join(langs, "first").select("lang", "ids", "count")
               .union(words.select("lang", F.array("id"), "count")))
    return words, cut_lineage(phrases), totals


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language (text, lang) by how firmly their words belong together.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two; with ``l`` and ``r``
    occurrences of the parts, the cut scores floor(2000000 * a / (l + r)), and the lowest
    cut counts. A phrase is left out if a longer one that occurs ``min_count`` times holds it and
    accounts for ``covered`` percent of its occurrences. Columns: lang, rank, phrase, a, l, r,
    n (words in the language) and score. Words are compared without the case of A-Z; a null
    language is ``und``, a null text is empty, and repeated rows count each time.
    """
    words, phrases, totals = frequent_phrases(docs, longest, min_count)
    size = F.size("ids")
    whole = phrases.filter(size > 1).select("ids", "lang", F.col("count").alias("a"))
    inside = (whole.filter(size > 2).select("a", "ids", F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
              .select("a", "ids", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("at"))
              .select(F.slice("ids", F.col("at"), F.col("n")).alias("ids"), "a")
              .groupBy("ids").agg(F.max("a").alias("longer")))
    left = whole.join(inside, "ids", "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    part = phrases.select("ids", "count")
    cuts = (left.select("lang", "ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("head", F.slice("ids", F.lit(1), F.col("k")))
            .withColumn("tail", F.slice("ids", F.col("k") + 1, size - F.col("k")))
            .join(part.toDF("head", "l"), "head").join(part.toDF("tail", "r"), "tail")
            .withColumn("score", F.expr("cast(2000000 as decimal(38,0)) * a div (l + r)")))  # whole numbers throughout
    best = (cuts.groupBy("lang", "ids").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
            .select("lang", "ids", "cut.*"))
    named = (best.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
             .groupBy("ids").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                                          lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(named, "ids").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
