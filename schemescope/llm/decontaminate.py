"""Benchmark decontamination: an exact set join of benchmark windows with documents.

A window is a run of words of a benchmark item. A document that holds a window
must hold each of its words, so one word is enough to find the candidates: the
rarest one, counted over all documents. Documents are joined on that word only.
Its place in the window fixes where the window would have to start; windows that
would stick out of the text are dropped, and the others are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemescope.llm.rows import ascii_lower, row_key
from schemescope.session import bounded_broadcast, cut_lineage

# Everything but digits, letters and characters beyond ASCII separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words of a text in order; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), _BETWEEN), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the items (item_id, text): ``window`` and the items ``item_ids`` that hold it.

    An item of fewer than ``size`` words is one window; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.filter(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.slice("words", F.col("at"), size).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def anchored_windows(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds the rarest word of each window in all documents, ``anchor``, and its place in the window, ``offset``.

    Windows with a word that no document holds can't occur and are dropped.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("word"))
              .join(bounded_broadcast(vocabulary), "word").groupBy("word").count())
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("offset", "word"))
    return (placed.join(counts, "word", "left").groupBy("window")
            .agg(F.first("item_ids").alias("item_ids"), F.min(F.struct(
                F.coalesce("count", F.lit(0)).alias("count"), "offset", "word")).alias("rarest"))
            .filter("rarest.count > 0")
            .select("window", "item_ids", F.col("rarest.word").alias("anchor"), F.col("rarest.offset").alias("offset")))


def find_windows(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Each place where a window stands: row (key of the document), start, end (in words from 0) and item_ids."""
    windows = cut_lineage(anchored_windows(benchmark_windows(benchmark, size), docs))  # counted, then joined
    places = (docs.select(row_key().alias("row"), words_of(F.col("text")).alias("words"))
              .select("row", F.size("words").alias("n"), "words", F.posexplode("words").alias("at", "anchor"))
              # the words around the anchor that a window can reach; a broadcast join cuts them for matches only
              .select("row", "n", "at", "anchor", F.least("at", F.lit(size - 1)).alias("before"),
                      F.slice("words", F.greatest(F.col("at") - (size - 2), F.lit(1)), 2 * size - 1).alias("near")))
    start = F.col("at") - F.col("offset")
    return (places.join(bounded_broadcast(windows), "anchor")
            .filter((start >= 0) & (start + F.size("window") <= F.col("n")))
            .filter(F.slice("near", F.col("before") - F.col("offset") + 1, F.size("window")) == F.col("window"))
            .select("row", start.alias("start"), (start + F.size("window")).alias("end"), "item_ids"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Columns: doc_id,
    n_words, n_hit (words inside any occurring window), n_items, items_sha256 (of
    their ids, sorted as strings, comma-joined) and contaminated. Null and empty
    texts have no words. Repeated rows give repeated results; an item with a null
    id marks words but isn't counted.
    """
    # occurrences of one document, in order: each adds the words that no earlier one covered
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, s: F.struct(F.greatest(a["upto"], s["end"]).alias("upto"),
                              (a["n"] + F.greatest(s["end"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n")))
    hits = (find_windows(docs, benchmark, size).groupBy("row")
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_ids").alias("items"))
            .select("row", covered["n"].alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", row_key().alias("row"),
                        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
            .join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.coalesce("items", none), ",").cast("binary"), 256).alias("items_sha256"),
                    F.col("hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item. Columns stay as they are."""
    hits = cut_lineage(find_windows(docs, benchmark, size).select("row").distinct())
    return docs.join(bounded_broadcast(hits), row_key() == hits["row"], "left_anti")  # texts stay where they are
