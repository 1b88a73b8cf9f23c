"""Operators that compare documents or vectors, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from schemescope.llm import decontaminate, embeddings, repeats, shingles

DOCS = "doc_id long, text string, row string, node long"


def table(spark, texts):
    """Documents with columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def copies(rng, n=80, words=120):
    """Texts in families: copies with a few changed words, and passages that several share."""
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randrange(1, 6))) for _ in range(400)]
    bases = [rng.choices(vocabulary, k=words) for _ in range(6)]
    out = []
    for i in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5, 20])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out.append((i, " ".join(words)))
    return out + [(n, None), (n + 1, ""), (n + 2, "a b"), (n + 3, "A  b"), (n + 4, "for " * 400), (n + 5, "for " * 390)]


def groups_of(ids, linked):
    """Smallest id that links reach, for each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def test_similar_texts(spark, monkeypatch):
    rows = copies(random.Random(1), n=300)
    for words, percent in ((3, 90), (5, 80)):
        if percent == 80:  # frequent shingles and large groups are split
            monkeypatch.setattr(shingles, "_PART_NODES", 20)
            monkeypatch.setattr(shingles, "_PART_SHINGLES", 2000)
        sets = {}
        for i, t in rows:
            w = (t or "").lower().split()
            sets[i] = {tuple(w[a:a + words]) for a in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
        linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                  and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = groups_of(sets, linked)
        got = shingles.similarity_groups(table(spark, rows), words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    left = shingles.drop_similar(table(spark, rows + rows[:3]))
    assert left.columns == ["doc_id", "text", "row", "node"]
    assert sorted(r.doc_id for r in left.collect()) == sorted({i for i in want if want[i] == i})
    assert shingles.similarity_groups(table(spark, [])).count() == 0


def test_long_texts_that_share_a_passage_are_no_family(spark, monkeypatch):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(100)]
    texts = [" ".join(passage + [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]) for n in (6000, 6010, 6020)]
    texts.append(texts[0] + " end")
    families, links = [], shingles._links
    monkeypatch.setattr(shingles, "_links", lambda found, *rest: families.append(found.count()) or links(found, *rest))
    got = {r.doc_id: r.component_id for r in shingles.similarity_groups(table(spark, enumerate(texts))).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 0}
    assert families == [2]


def test_few_texts_are_split_into_words_at_a_time(monkeypatch):
    texts = pd.DataFrame({"text": [f"text {i} " * 2000 for i in range(100)] + [None, ""]})
    whole, held, split = shingles.shingle_sets(texts["text"].tolist(), 3), [], shingles.shingle_sets
    monkeypatch.setattr(shingles, "shingle_sets", lambda part, words: held.append(sum(len(t or "") for t in part)) or split(part, words))
    assert all((a == b).all() for a, b in zip(shingles._sets_of(texts, 3), whole, strict=True))
    assert max(held) <= 520_000


def test_similar_sizes_share_a_band(spark):
    for percent in (50, 80, 90, 100):
        sizes = spark.range(1, 3000).select("id", F.ceil(percent * F.col("id") / 100).alias("least"))
        bands = [shingles._size_bands(F.col(c), percent) for c in ("id", "least")]
        assert sizes.filter(~F.arrays_overlap(*bands)).count() == 0


def test_a_missing_id_leaves_its_group_together(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = table(spark, [(None, text), (7, text), (5, text + " end"), (9, text + " end"), (None, "alone here")])
    got = {(r.doc_id, r.component_id) for r in shingles.similarity_groups(rows).collect()}
    assert got == {(None, 5), (7, 5), (5, 5), (9, 5), (None, None)}
    assert {(r.doc_id, r.text) for r in shingles.drop_similar(rows).collect()} == {(5, text + " end"), (None, "alone here")}


def test_repeated_passages(spark, monkeypatch):
    rows = copies(random.Random(2)) + [(200, "\x00" * 120), (201, "\x00" * 80 + "é" * 60), (202, "é" * 60)]
    want, seen = {}, set()
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        windows = [data[a:a + 50] for a in range(len(data) - 49)]
        for a, w in enumerate(windows):
            gone[a:a + 50] |= w in seen
        seen.update(windows)
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    # one shard, many with anchors that count as very frequent, and packs of many whose texts are sent bit by bit
    for options in ({}, {"shard_bytes": 3000, "hot": 3}, {"shard_bytes": 300, "hot": 3, "packs": 2}):
        monkeypatch.setattr(repeats, "_HELD", 2000 if "packs" in options else 64_000_000)
        got = repeats.remove_repeats(table(spark, rows), **options).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert repeats.remove_repeats(table(spark, [])).count() == 0


def test_very_similar_sets_share_a_key_that_a_common_shingle_is_not():
    rng = np.random.default_rng(6)
    for n in [*range(2, 40), 100, 333]:
        for _ in range(40):
            x = rng.integers(0, 1 << 63, n).astype(np.uint64)
            less = int(rng.integers(0, n // 10 + 1))
            more = max(0, int((n - less) / 0.9) - n) if rng.random() < 0.7 else 0
            y = np.concatenate([x[less:], rng.integers(0, 1 << 63, more).astype(np.uint64)])
            if 100 * (n - less) >= 90 * (n + more):
                assert np.isin(shingles.joining_keys(np.sort(x), 90), shingles.joining_keys(np.sort(y), 90)).any()
    x, y = (np.append(rng.integers(1, 1 << 63, 50), 0).astype(np.uint64) for _ in range(2))
    assert not np.isin(shingles.joining_keys(np.sort(x), 90), shingles.joining_keys(np.sort(y), 90)).any()


def test_a_common_passage_is_sent_as_runs(spark, monkeypatch):
    passage = "".join(random.Random(5).choices("abcdefgh", k=300))
    rows = table(spark, [(i, f"{i:04} {passage}") for i in range(600)])
    often = spark.sparkContext.accumulator(0)

    class Counted(repeats.Shard):
        def candidates(self, shared, hot):
            often.add(len(hot))
            return super().candidates(shared, hot)

    monkeypatch.setattr(repeats, "Shard", Counted)
    assert repeats.remove_repeats(rows).filter("n_removed >= 300").count() == 599
    assert often.value == 0
    assert repeats.remove_repeats(rows, hot=500).filter("n_removed >= 300").count() == 599
    assert often.value > 0


def test_a_large_corpus_travels_in_few_packs(spark):
    rows = table(spark, [(i, f"text {i} " * 20) for i in range(100)]).coalesce(1)
    packs = repeats._pack_shards(rows, shard_bytes=100, together=30).collect()
    assert [len(p.text) for p in packs] == [30, 30, 30, 10]


def test_parts_of_a_bucket_are_merged(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=60)) for _ in range(40)]
    texts += [t[5:] + "abcde" for t in texts]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    counts, ids = np.full(80, 11), np.arange(80)
    whole = repeats._smallest_holders(data, counts, ids, 50)
    monkeypatch.setattr(repeats, "_PART", 700)
    assert (repeats._smallest_holders(data, counts, ids, 50) == whole).all()
    assert (whole[40 * 11:40 * 11 + 6] == 0).all()


def test_benchmark_windows(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdé", k=3)) for _ in range(60)]
    items = [(1, " ".join(rng.choices(words, k=30))), (2, "Short ITEM"), (3, None), (4, " - "), (None, " ".join(rng.choices(words, k=12)))]
    first = items[0][1].split()
    texts = ["x " + " ".join(first[3:20]) + " y", " ".join(first[:9]), "A short, item; Short item", " ".join(first[:10] * 2),
             items[4][1].upper().replace("É", "é"), None, "", "item short"]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in decontaminate.contamination_report(
        table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [got[i].n_hit for i in range(8)] == [17, 0, 4, 20, 12, 0, 0, 0]
    assert [got[i].n_items for i in range(8)] == [1, 0, 1, 1, 0, 0, 0, 0]
    assert got[0].n_words == 19 and got[0].items_sha256 == hashlib.sha256(b"1").hexdigest()
    left = decontaminate.drop_contaminated(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [1, 5, 6, 7]


def test_similar_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 16)) * rng.choice([0.05, 0.25, 0.6], size=(300, 1))
    vectors = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, x[0].tolist()), (301, (x[1] * 1e-200).tolist())]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [1.0, None]), (404, []), (405, [1.0, 0.0]), (406, [2.0, 0.0])]
    unit = {i: np.array(v) / np.abs(v).max() for i, v in vectors}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    linked = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9] + [(405, 406)]
    want = groups_of([i for i, _ in vectors + odd], linked)
    links = {i: sum(i in pair for pair in linked) for i in want}
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    for size in (4096, 64):
        got = embeddings.near_duplicate_vectors(df, block_size=size, pivots=4).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], want[i], want[i] == i) for i in want}
