"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts, full-width forms
and digits used as letters become the letters that they stand for. The lexicon
holds beginnings of words, so inflected and compounded forms match as well.
Exception phrases are harmless words that begin like an entry; they cancel its
match. A text's weight is divided by a slow function of its length, so that a
long text isn't condemned for one stray word.

Entries, weights and exceptions are learned from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of other scripts that look like Latin ones, above the letters that they are read as.
_LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвнαεοριντυκχ",
                            "aeopcyxijsdhkmtbhaeopivtukx")
# Digits above the letters that they replace.
_DIGITS = str.maketrans("013457", "oieast")
# Lengths of the beginnings of words that can become entries.
_LENGTHS = range(3, 11)


class _Folding(dict):
    """Translation table that is filled as characters turn up. What is neither letter nor digit becomes a space."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower().translate(_LOOKALIKES).translate(_DIGITS)
        self[code] = char if char.isalnum() else "" if unicodedata.category(chr(code)) in ("Cf", "Mn") else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Folded text with a space before and after it, so that each word starts after a space."""
    return f" {(text or '').translate(_FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """``weights`` by beginning of a word, harmless ``exceptions`` in full, and the ``threshold`` of a toxic text."""

    weights: tuple[tuple[str, float], ...] = ()
    exceptions: tuple[str, ...] = ()
    threshold: float = 1.0

    def weight(self, text: str | None) -> float:
        """Weight of the matches in one text, normalised by its length."""
        if not self.weights:
            return 0.0
        folded = fold(text)
        found: dict[int, float] = {}
        harmless = set()
        for end, (size, w) in _automaton(self.weights, self.exceptions).iter(folded):
            if w:
                found[end - size] = max(w, found.get(end - size, 0.0))
            else:
                harmless.add(end - size)
        return sum(w for start, w in found.items() if start not in harmless) / math.log2(2 + len(folded) / 500)

    def score(self, text: str | None) -> float:
        """0 for a text without matches, 0.5 at the threshold, towards 1 beyond it."""
        w = self.weight(text)
        return w / (w + self.threshold) if w > 0 else 0.0


@lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for entry, w in weights:
        a.add_word(f" {entry}", (len(entry), w))
    for phrase in exceptions:
        a.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
    a.make_automaton()
    return a


def _beginnings(text: str | None) -> set[str]:
    out: set[str] = set()
    for w in set(fold(text).split()):
        out.update(w[:n] for n in _LENGTHS if len(w) >= n)
        out.add(f"{w} ")
    return out


def _document_counts(rows: DataFrame, wanted: frozenset[str] | None, least: int) -> dict[str, int]:
    """Number of rows that hold each beginning or word; those of ``wanted``, or all that ``least`` rows hold."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for b in batches:
            for t in b["text"]:
                seen.update(_beginnings(t) if wanted is None else _beginnings(t) & wanted)
            if len(seen) > 200_000:  # partial sums; the aggregation adds them up
                yield pd.DataFrame(seen.items(), columns=["entry", "n"])
                seen = Counter()
        yield pd.DataFrame(seen.items(), columns=["entry", "n"]).astype({"entry": object, "n": "int64"})

    return {r.entry: r.n for r in rows.select("text").mapInPandas(count, "entry string, n long")
            .groupBy("entry").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
            .orderBy(F.desc("n"), "entry").limit(200_000).collect()}


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, entries: int = 500) -> Lexicon:
    """Lexicon from labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most about ``max_rows`` labelled documents are read, drawn by a hash of
    their id. An entry must be far more frequent in toxic documents than in clean
    ones; of nested beginnings the shortest such one is taken. Without toxic
    examples the lexicon is empty and no text is toxic.
    """
    labelled = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    total = labelled.count()
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, max_rows / max(total, 1)))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # two numbers for each of the drawn rows
    toxic, clean = rows.filter("toxic = 1"), rows.filter("toxic = 0")
    n_toxic, n_clean = (drawn.filter(f"toxic = {k}").count() for k in (1, 0))
    if not n_toxic:
        return Lexicon()
    in_toxic = _document_counts(toxic, None, max(2, n_toxic // 1000))
    in_clean = _document_counts(clean, frozenset(in_toxic), 1)

    def odds(entry: str) -> float:
        return math.log((in_toxic[entry] + 0.1) / (n_toxic + 1)) - math.log((in_clean.get(entry, 0) + 0.5) / (n_clean + 1))

    def telling(entry: str) -> bool:
        """Most rows with the entry are toxic, beyond what a handful of mislabelled rows would give."""
        a, b = in_toxic[entry], in_clean.get(entry, 0)
        return a - 2 * math.sqrt(a) > b and odds(entry) > 2

    chosen: dict[str, float] = {}
    for entry in sorted(in_toxic, key=lambda e: (len(e), e)):
        if telling(entry) and not any(entry[:n] in chosen for n in range(len(entry))):
            chosen[entry] = odds(entry)
    best = sorted(chosen, key=lambda e: (-in_toxic[e], e))[:entries]
    exceptions = sorted(w[:-1] for w in in_clean if w.endswith(" ") and in_clean[w] > in_toxic[w]
                        and any(w[:n] in chosen for n in _LENGTHS))
    plain = Lexicon(tuple((e, round(chosen[e], 3)) for e in sorted(best)), tuple(exceptions))

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([plain.weight(t) for t in texts], dtype="float64")

    found = [(r.w, r.toxic) for r in rows.select("toxic", weight("text").alias("w")).collect()]
    return replace(plain, threshold=_best_threshold(found))


def _best_threshold(found: list[tuple[float, int]]) -> float:
    """Weight that splits labelled documents, given as (weight, toxic), with the fewest errors."""
    found = sorted(found)
    errors = sum(not toxic for _, toxic in found)
    least, best = len(found) + 1, 1.0
    for (w, toxic), (following, _) in zip(found, [*found[1:], (found[-1][0] + 1, 0)] if found else []):
        errors += 1 if toxic else -1
        if following > w and errors < least:
            least, best = errors, (w + following) / 2
    return best


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of each text; 0 for null, empty and harmless ones, 0.5 and more for toxic ones."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more. Columns stay as they are."""
    return docs.filter(toxicity_score(F.col("text"), lexicon) < 0.5)


def toxicity_report(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score and verdict of each document: doc_id, score, predicted (1 if the score is 0.5 or more)."""
    return docs.select("doc_id", toxicity_score(F.col("text"), lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
