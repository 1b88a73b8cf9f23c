"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text accepts exactly the
substrings of that text. A new text is parsed against each automaton into the
longest phrases that the language's sample contains. Text in the sample's
language reuses long stretches, so the language that needs the fewest phrases
per character wins.

The automata are hash tables of integers. A batch of texts is cut into lanes of
equal length that advance together, some numpy steps per character.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANE = 512
# Symbol 0 ends texts and lanes, 1 stands between words, 2 is any letter that all samples lack.
_END, _GAP, _RARE = 0, 1, 2


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class Transitions:
    """Next state for a state and a symbol, -1 where there is none.

    A hash table with open addressing: its size follows the number of transitions,
    however many symbols there are. States are numbered in steps of ``width``, so
    state plus symbol is the key.
    """

    def __init__(self, moves: list[dict[int, int]], width: int):
        self.width = width
        self.stop = len(moves) * width  # a state that nothing leads on from
        key = np.repeat(np.arange(len(moves)) * width, [len(m) for m in moves])
        key += np.fromiter(chain.from_iterable(moves), dtype=np.int64, count=len(key))
        to = np.fromiter(chain.from_iterable(m.values() for m in moves), dtype=np.int64, count=len(key)) * width
        bits = (4 * len(key) + 1).bit_length()  # mostly free, so few keys collide
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.to = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, -1, dtype=np.int64)
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = key[free]
            placed = self.keys[slot] == key
            self.to[slot[placed]] = to[placed]
            key, to, slot = key[~placed], to[~placed], (slot[~placed] + 1) & self.last

    def _slot(self, key: np.ndarray) -> np.ndarray:
        mixed = key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed >>= self.shift
        return mixed.view(np.int64)

    def __getitem__(self, at: tuple[np.ndarray | int, np.ndarray | int]) -> np.ndarray:
        key = np.atleast_1d(np.add(*at, dtype=np.int64))
        slot = self._slot(key)
        out = self.to.take(slot)
        rest = np.flatnonzero(self.keys.take(slot) != key)
        key, slot = key.take(rest), slot.take(rest)
        while len(rest):
            found = self.keys.take(slot)
            out[rest] = np.where(found == key, self.to.take(slot), -1)
            more = np.flatnonzero((found != key) & (found >= 0))
            rest, key, slot = rest.take(more), key.take(more), (slot.take(more) + 1) & self.last
        return out


def suffix_automaton(symbols: list[int], width: int) -> Transitions:
    """Transitions of the suffix automaton of one sequence: they accept its substrings."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return Transitions(moves, width)


@dataclass
class LanguageModel:
    """Symbol of each character and one suffix automaton per language.

    Every letter of any sample has a symbol of its own.
    """

    languages: list[str]
    symbol_of: np.ndarray
    tables: list[Transitions]

    def symbols(self, text: str) -> np.ndarray:
        """Letters as symbols; everything else collapses to one gap between words."""
        out = self.symbol_of[_codes(text)]
        gap = out == _GAP
        keep = ~gap
        keep[1:] |= gap[1:] & ~gap[:-1]
        return out[keep]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(phrases per text and language, symbols per text)."""
        parts = [self.symbols(t) for t in texts]
        sizes = np.array([len(p) for p in parts])
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(texts)), lanes)
        block = np.zeros((int(lanes.sum()), LANE), dtype=np.int32)
        flat, start = block.reshape(-1), 0
        for p, n in zip(parts, lanes):
            flat[start:start + len(p)] = p
            start += n * LANE
        steps = np.ascontiguousarray(block.T)
        padding = lanes * LANE - sizes
        counts = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        for k, table in enumerate(self.tables):
            restart = table[0, np.arange(table.width)]
            restart[restart < 0] = table.stop  # a letter that the sample lacks is a phrase of its own
            state = np.zeros(len(owner), dtype=np.int64)
            ended = np.zeros(len(owner), dtype=np.int64)
            for column in steps:
                state = table[state, column]
                end = np.flatnonzero(state < 0)  # a phrase ends and the next one starts with this symbol
                ended[end] += 1
                state[end] = restart.take(column.take(end))
            counts[:, k] = np.bincount(owner, weights=ended + 1, minlength=len(texts)) - padding
        return counts, sizes

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """(language, score) of each text; ``und`` and 0 if it is null or has no letter.

        The score is the winner's lead: 1 minus its phrases over those of the runner-up.
        Equal counts go to the language that sorts first.
        """
        whole = [t or "" for t in texts]
        counts, sizes = self.phrases(whole)
        best = counts.argmin(axis=1)
        ordered = np.sort(counts, axis=1)
        second = ordered[:, 1] if counts.shape[1] > 1 else ordered[:, 0] * 2
        score = np.where(second > 0, 1 - ordered[:, 0] / np.maximum(second, 1), 0.0)
        has_letter = np.array([s > 0 and any(c.isalpha() for c in t) for t, s in zip(whole, sizes)], dtype=bool)
        return ([self.languages[b] if ok else "und" for b, ok in zip(best, has_letter)],
                np.where(has_letter, score, 0.0))


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Model from one text per language."""
    languages = sorted(samples)
    symbol_of = np.array([_RARE if chr(c).isalpha() else _GAP for c in range(0x110000)], dtype=np.int32)
    codes = np.unique(_codes("".join(samples.values())))
    letters = codes[symbol_of[codes] == _RARE]
    symbol_of[letters] = np.arange(len(letters)) + 3
    model = LanguageModel(languages, symbol_of, [])
    for k in languages:
        model.tables.append(suffix_automaton(model.symbols(samples[k]).tolist(), len(letters) + 3))
    return model


def labelled_samples(docs: DataFrame, chars: int = 40_000, longest: int = 20_000) -> dict[str, str]:
    """About ``chars`` characters of labelled text for each language.

    Each language gives its distinct texts in the order of a hash until there is
    enough, so the draw is the same on every run and copies of a text count once.
    Texts are first summed up by the length of their hash in bits. These sums tell
    how long hashes must be allowed to get, so no language's rows meet in one task.
    One document gives at most ``longest`` characters.
    """
    rows = docs.filter(F.col("text").isNotNull() & (F.trim("text") != "") & F.col("lang").isNotNull()).select(
        "lang", "text", F.least(F.length("text"), F.lit(longest)).alias("size"),
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")).withColumn("bits", F.length(F.bin("draw")))
    sums = (rows.groupBy("lang", "draw", "bits").agg(F.max("size").alias("size"))
            .groupBy("lang", "bits").agg(F.sum("size").alias("size"))
            .withColumn("up_to", F.sum("size").over(Window.partitionBy("lang").orderBy("bits"))))
    enough = sums.groupBy("lang").agg(F.coalesce(
        F.min(F.when(F.col("up_to") >= chars, F.col("bits"))), F.max("bits")).alias("most"))
    drawn = (rows.join(F.broadcast(enough), "lang").filter("bits <= most")
             .select("lang", "draw", F.substring("text", 1, longest).alias("text")).distinct().collect())
    out: dict[str, list[str]] = {r.lang: [] for r in drawn}
    for r in sorted(drawn, key=lambda r: (r.lang, r.draw, r.text)):
        if sum(map(len, out[r.lang])) < chars:
            out[r.lang].append(r.text)
    return {k: "\n".join(v)[:chars] for k, v in out.items()}


@lru_cache(maxsize=1)
def _model_of(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """Built once per worker process: the samples are small to send, the tables are not."""
    return build_model(dict(samples))


def language_of(text: Column, samples: dict[str, str]) -> Column:
    """Struct of lang_pred and score for each text, by the model of the samples; without samples ``und`` and 0."""
    if not samples:
        return F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    given = tuple(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = _model_of(given)
        names: list[str] = []
        scores: list[float] = []
        batch: list[str | None] = []
        size = 0
        for i, t in enumerate(texts):
            batch.append(t)
            size += len(t or "")
            if size > 4_000_000 or i == len(texts) - 1:  # bounds the memory that one step takes
                found, lead = model.predict(batch)
                names += found
                scores += lead.tolist()
                batch, size = [], 0
        return pd.DataFrame({"lang_pred": names, "score": scores}, columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predicted language of every row of ``docs``: doc_id, lang_pred, score.

    ``labelled`` (text, lang) is what the model learns from. Without any labelled
    text each prediction is ``und`` with score 0.
    """
    guess = language_of(F.col("text"), labelled_samples(labelled))
    return docs.select("doc_id", guess.alias("g")).select("doc_id", "g.*")
