"""Licence scan: matching statistics over a suffix automaton of licence texts.

One generalised suffix automaton holds the words of all templates, which are passages
from all parts of a licence, so a later page is recognised too. A file's
words stream through it once; at each word the automaton knows the longest
stretch ending there that some template contains. Short name phrases are
reported wherever they stand in full. Long stretches of a template are chained
in order, with small gaps for edits, into spans; a template that is covered well
enough gives its label.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of licences and the labels that they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Passages of public licences, as their texts have them, by the label that each of them gives.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
        "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
        "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such "
        "Derivative Works in Source or Object form"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"),
    "cc-by-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "gpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version",
        "The licenses for most software and other practical works are designed to take away your freedom to share and "
        "change the works. By contrast, the GNU General Public License is intended to guarantee your freedom to share "
        "and change all versions of a program"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS"),
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
        "sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE"),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means"),
}

# Bytes of a word: digits, letters, and all of a character beyond ASCII. A-Z become a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Span:
    """Words ``start`` to ``end`` (exclusive) of a file hold the share ``coverage`` of a label's template."""

    label: str
    start: int
    end: int
    coverage: float


class LicenseAutomaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, tuple[str, ...]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> last word of one occurrence
        self.sizes: list[int] = []
        self.labels: list[str] = []
        for label, passages in templates.items():
            for text in passages:
                self._add(len(self.labels), words_of(text))
                self.labels.append(label)
        marks = []
        for phrase, label in phrases.items():
            self._add(len(self.labels), words_of(phrase))
            self.labels.append(label)
            marks.append((words_of(phrase), label))
        order = sorted(range(1, len(self.moves)), key=lambda s: -self.length[s])
        for s in order:  # a suffix of a stretch stands wherever the stretch does
            for t, end in self.ends[s].items():
                self.ends[self.link[s]].setdefault(t, end)
        self.vocabulary = set().union(*(m.keys() for m in self.moves))
        self.phrases: list[tuple[tuple[int, str], ...]] = [()] * len(self.moves)
        whole = defaultdict(list)
        for phrase, label in marks:
            state = 0
            for w in phrase:
                state = self.moves[state][w]
            whole[state].append((len(phrase), label))
        for s in reversed(order):
            self.phrases[s] = (*whole[s], *self.phrases[self.link[s]])

    def _add(self, template: int, words: list[bytes]) -> None:
        self.sizes.append(len(words))
        last = 0
        for at, w in enumerate(words):
            last = self._extend(last, w)
            self.ends[last].setdefault(template, at)

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.moves) - 1

    def _split(self, p: int, w: bytes, q: int) -> int:
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.moves[q]))
        while p >= 0 and self.moves[p].get(w) == q:
            self.moves[p][w] = copy
            p = self.link[p]
        self.link[q] = copy
        return copy

    def _extend(self, last: int, w: bytes) -> int:
        q = self.moves[last].get(w)
        if q is not None:  # an earlier template holds this stretch too
            return q if self.length[q] == self.length[last] + 1 else self._split(last, w, q)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and w not in self.moves[p]:
            self.moves[p][w] = new
            p = self.link[p]
        if p >= 0:
            q = self.moves[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, w, q)
        return new

    def scan(self, words: list[bytes], least: int = 4) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Phrases as (start, end, label), and maximal matches of ``least`` words or more as (start, end, state)."""
        phrases, matches = [], []
        moves, link, length = self.moves, self.link, self.length
        state = n = 0
        before = -2
        for i in [i for i, w in enumerate(words) if w in self.vocabulary]:
            w = words[i]
            if i != before + 1:
                if n >= least:
                    matches.append((before + 1 - n, before + 1, state))
                state = n = 0
            elif w not in moves[state]:
                if n >= least:
                    matches.append((i - n, i, state))
                while state and w not in moves[state]:
                    state = link[state]
                    n = length[state]
            state, n, before = moves[state][w], n + 1, i
            for size, label in self.phrases[state]:
                if size <= n:
                    phrases.append((i + 1 - size, i + 1, label))
        if n >= least:
            matches.append((before + 1 - n, before + 1, state))
        return phrases, matches

    def chain(self, matches: list[tuple[int, int, int]], gap: int = 8) -> list[Span]:
        """Matches that follow each other in a file and in a template, joined into one span per run."""
        by_template = defaultdict(list)
        for start, end, state in matches:
            for t, last in self.ends[state].items():
                by_template[t].append((start, end, last + 1 - (end - start), last + 1))
        spans = []
        for t, found in by_template.items():
            run = covered = upto = 0
            first = None
            for start, end, a, b in [*found, (1 << 60, 1 << 60, 0, 0)]:
                if first is None or start - run > gap or a < upto - gap or b <= upto:
                    if first is not None:
                        spans.append(Span(self.labels[t], first, run, covered / self.sizes[t]))
                    first, covered, upto = start, 0, 0
                covered += b - max(a, upto)
                run, upto = end, b
        return spans


@lru_cache(maxsize=1)
def default_automaton() -> LicenseAutomaton:
    return LicenseAutomaton(PHRASES, TEMPLATES)


def license_spans(text: str | None, least_coverage: float = 0.6) -> tuple[int, list[Span], list[Span]]:
    """(number of words, phrase spans, template spans) of one file."""
    words, automaton = words_of(text), default_automaton()
    phrases, matches = automaton.scan(words)
    named = [Span(label, start, end, 1.0) for start, end, label in phrases]
    return len(words), named, [s for s in automaton.chain(matches) if s.coverage >= least_coverage]


def scan_licenses(text: Column) -> Column:
    """Struct per text: number of words, and all spans with their labels, in words from 0."""
    @F.pandas_udf("n_words long, spans array<struct<label:string,start:long,end:long,coverage:double,by_name:boolean>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            n, named, covered = license_spans(t)
            rows.append((n, [{"label": s.label, "start": s.start, "end": s.end, "coverage": min(s.coverage, 1.0),
                              "by_name": by_name} for found, by_name in ((named, True), (covered, False))
                             for s in found]))
        return pd.DataFrame(rows, columns=["n_words", "spans"])

    return scan(text)


def license_report(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each document.

    Columns: doc_id, n_words, n_base (places of a licence's name), first_word
    and last_word (smallest and largest start of those places, else null),
    base_labels, labels (with those of quoted templates; distinct, sorted,
    comma-joined) and score (best coverage of a template, 1 for a name). A null
    or empty text has no words, no labels and score 0.
    """
    found = docs.select("doc_id", scan_licenses(F.col("text")).alias("r")).select("doc_id", "r.*")
    named = F.filter("spans", lambda s: s["by_name"])
    starts = F.transform(named, lambda s: s["start"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))
