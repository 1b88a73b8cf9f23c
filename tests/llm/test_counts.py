"""Clusters, phrases and repeated lines, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from schemescope.llm import clusters, lines, phrases

BIG = 2 ** 60 + 1


def nearest(v, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))


def test_clusters(spark):
    rng = random.Random(5)
    good = {i: [rng.gauss(i % 5, 0.3) for _ in range(4)] for i in range(300)}
    good |= {BIG: good[7], 301: good[7], 302: [3e6, 0.0, -1.0, 0.5]}
    bad = [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 1.0, 1.0]), (404, [1.0, math.nan, 1.0, 1.0]),
           (405, [math.inf] * 4), (None, good[3])]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*good.items(), *bad]],
                                  "vec_id long, embedding array<double>, cluster string").repartition(3)
    ints = {i: [math.floor(1024 * x) for x in v] for i, v in good.items()} | {None: [math.floor(1024 * x) for x in good[3]]}
    first = sorted(good, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:6]
    centroids = [ints[i] for i in first]
    for _ in range(4):
        groups = defaultdict(list)
        for v in ints.values():
            groups[nearest(v, centroids)[1]].append(v)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old
                     for c, old in enumerate(centroids)]
    want = {i: nearest(v, centroids) for i, v in ints.items()}
    per_cluster = Counter()
    for d, c in want.values():
        per_cluster[c] += d
    got = clusters.cluster_vectors(table, k=6, rounds=4, dims=4).collect()
    assert len(got) == len(want)
    for r in got:
        d, c = want[r.vec_id]
        text = ",".join(map(str, centroids[c]))
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) == (
            c, d, per_cluster[c], sum(per_cluster.values()), hashlib.sha256(text.encode()).hexdigest())


def test_clusters_of_few_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert clusters.cluster_vectors(spark.createDataFrame([], schema), dims=2).count() == 0
    few = clusters.cluster_vectors(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1e300, 0.0])], schema), dims=2)
    assert {r.vec_id: (r.distance, r.inertia) for r in few.collect()} == {1: (0, 0), 2: (0, 0)}
    one = clusters.cluster_vectors(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1e300, 0.0])], schema), k=1, dims=2)
    assert {(r.distance, r.inertia) for r in one.collect()} == {(None, None)}


def brute_collocations(docs, min_count, top):
    total, counts = Counter(), defaultdict(Counter)
    for text, lang in docs:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    out = {}
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, longer in often.items():
            for n in range(2, len(p)):
                covered |= {q for i in range(len(p) - n + 1) if 100 * longer >= 80 * often[q := p[i:i + n]]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, total[lang], -score)
    return out


def test_collocations(spark):
    rng = random.Random(2)
    words = ["New", "york", "city", "of", "the", "état", " ", "x" * 300, "日本", "a\x00b", "rare"]
    docs = []
    for i in range(150):
        text = [rng.choice(["new york city", "New\tYORK", "state of the art", rng.choice(words), rng.choice(words)])
                for _ in range(rng.randrange(60))]
        docs.append((rng.choice([" ", "  "]).join(text).replace("of the", rng.choice(["of the", "of, the", "of\nthe"])),
                     rng.choice(["en", "en", "fr", None])))
    docs += [(None, "en"), ("", "de"), ("...", None), (docs[0][0], docs[0][1]), ("one " * 5000, "it")]
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in docs], "text string, lang string, id int, word string")
    for top in (2000, 7):
        got = phrases.collocations(table.repartition(5), min_count=12, top=top).collect()
        assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == brute_collocations(docs, 12, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_phrases_are_permuted_without_loss():
    rng = np.random.default_rng(1)
    for n in (2, 3, 4):
        ids = rng.integers(0, 2 ** 32, (1000, n), dtype=np.uint32)
        ids[:500] %= 50
        assert (phrases.unpermute(phrases.permute(ids)) == ids).all()
        keys, counts = phrases.merge_filter(phrases.permute(np.concatenate([ids, ids[:300]])), np.arange(1300))
        want = Counter()
        for row, c in zip(np.concatenate([ids, ids[:300]]).tolist(), range(1300)):
            want[tuple(row)] += c
        assert dict(zip(map(tuple, phrases.unpermute(keys).tolist()), counts.tolist())) == want


def brute_lines(docs, min_chars, min_docs):
    def key(line):
        stripped = line.strip("\x20\x09\x0a\x0b\x0c\x0d")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)
    holders = defaultdict(list)
    for i, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    out = {}
    for i, text in docs:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(split), len(split) - len(kept))
    return out


def test_repeated_lines(spark):
    rng = random.Random(3)
    common = ["Read more about this and sign up", "  ALL rights reserved, by the owner\t", "é" * 12, "é" * 9, "short", "", "   "]
    docs = []
    for i in range(120):
        own = [f"line {i} {j} " + "z" * rng.randrange(30) for j in range(rng.randrange(4))]
        text = own + [rng.choice([x, x.lower(), " " + x + "\r"]) for x in rng.choices(common, k=rng.randrange(8))]
        rng.shuffle(text)
        docs.append((i if i % 2 else BIG + i, "\n".join(text)))
    docs += [(500, None), (501, ""), (502, "\n"), (503, "\n".join(["All rights reserved, by the owner"] * 9000))]
    want = brute_lines(docs, 10, 5)
    table = spark.createDataFrame([(i, t, "x", 3) for i, t in docs], "doc_id long, text string, row string, line int")
    for load in (1_000_000, 50):  # shards with busy lines are copied if the load is small
        gone = {r.row.id: len(r.dropped) for r in lines.lines_to_drop(table.repartition(4), 10, 5, load).collect()}
        assert gone == {i: n for i, (_, _, n) in want.items() if n}
    got = lines.drop_repeated_lines(table.repartition(4), 10, 5).collect()
    assert {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in got} == want
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_lines_of_repeated_rows_and_missing_ids(spark):
    line = "the same long line stands in all of these rows"
    table = spark.createDataFrame([(None, line)] * 3 + [(4, line)] * 2, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.kept) for r in lines.drop_repeated_lines(table).collect())
    assert got == [(0, "")] * 3 + [(4, line)] * 2
    alone = lines.drop_repeated_lines(table.filter("doc_id is null").union(table.filter("doc_id is null")))
    assert [r.kept for r in alone.collect()] == [line] * 6


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).integers(0, 2 ** 64, (5000, 2), dtype=np.uint64)
    keys[1:50, 0] = keys[0, 0]
    found = lines.PerfectHash.unpack(*lines.PerfectHash.build(keys).pack())
    assert sorted(found.number(keys).tolist()) == list(range(5000))
