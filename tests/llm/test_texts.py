"""Operators on single texts. All texts, credentials and labels are made up for the tests."""

from __future__ import annotations

import os
import random
import string
from pathlib import Path

import numpy as np
import pytest

from schemescope.llm import credentials, languages, licenses, packing, queries, toxicity, urls

DOCS = "doc_id long, text string, lang string, spans string, _row string"


def docs(spark, texts, lang=None):
    """Documents with columns whose names an operator might use itself."""
    rows = [(i, t, lang, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_secrets_by_pattern(spark):
    texts = ['api_key = "abc123XYZ"', "PASSWORD: short tOKEN=abcde", "AKIA" + "A1" * 8 + " AKIA12", "x" + "0f" * 12 + "z",
             None, "", "é" * 5 + "secret:=abcdefg", "token=ab:secret='longer-value'"]
    got = {r.doc_id: r for r in credentials.secret_report(docs(spark, texts + [texts[0]])).collect()}
    assert [got[i].n_assign for i in range(9)] == [1, 0, 0, 0, 0, 0, 1, 1, 1]
    assert [got[i].n_access for i in range(4)] == [0, 0, 1, 0] and got[3].n_hex == 1
    assert got[0].spans == "assign:0:20" and got[3].spans == "hex:1:25" and got[6].spans == "assign:5:20"
    assert got[4].spans == "" and got[4].base_sha256 == got[5].base_sha256


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(30)]
    words = ["internationalisationandlocalisation", "the_quick_brown_fox_jumps_over_it", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    table = docs(spark, [f"see {k} there" for k in keys] + [f"see {w} there" for w in words * 10])
    found = {r.doc_id: r.n_random for r in credentials.secret_report(table).collect()}
    assert sum(found[i] for i in range(30)) >= 27
    assert sum(found[i] for i in range(30, 60)) == 0
    masked = {r.doc_id: r.text for r in credentials.redact_secrets(table).collect()}
    assert sum(masked[i] == "see [secret] there" for i in range(30)) >= 27 and masked[30] == f"see {words[0]} there"


def test_licenses(spark):
    quoted = licenses.TEMPLATES["mit-text"][0]
    texts = ["Released under the MIT License; MIT license!", "GNU General\nPublic License, Apache License", "mit licenses",
             f"intro words {quoted} and more", quoted.replace("free of charge", "at no charge"), None, "", "CC BY 4.0"]
    got = {r.doc_id: r for r in licenses.license_report(docs(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 3, 5, "mit")
    assert got[1].base_labels == "apache,gpl" and got[1].first_word == 0 and got[1].last_word == 4
    assert got[2].n_base == 0 and got[2].labels == "" and got[2].n_words == 2
    assert got[3].labels == "mit-text" and got[4].labels == "mit-text" and 0.6 <= got[4].score < 1
    assert got[5].n_words == 0 and got[5].score == 0 and got[5].first_word is None and got[7].labels == "cc-by"


def test_phrases_are_counted_as_by_brute_force():
    rng = random.Random(1)
    phrases = [p.split() for p in licenses.PHRASES]
    for _ in range(50):
        words = [rng.choice("gnu general public license apache mit cc by of".split()) for _ in range(200)]
        want = sum(words[i:i + len(p)] == p for p in phrases for i in range(len(words)))
        assert len(licenses.license_spans(" ".join(words))[1]) == want


def test_languages(spark):
    rng = random.Random(5)
    vocabulary = {"xx": ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)],
                  "yy": ["".join(rng.choices("efghijkl", k=5)) for _ in range(60)]}
    def text(k, n=60):
        return " ".join(rng.choices(vocabulary[k], k=n))
    labelled = docs(spark, [text("xx") for _ in range(20)], "xx").union(docs(spark, [text("yy") for _ in range(20)], "yy"))
    asked = docs(spark, [text("xx"), text("yy"), None, "", "12 34 !", text("yy", 5000), text("yy") + "\x00\x01"])
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(asked, labelled).collect()}
    assert [got[i][0] for i in range(7)] == ["xx", "yy", "und", "und", "und", "yy", "yy"]
    assert all(0 <= s <= 1 for _, s in got.values())
    nothing = languages.identify_languages(asked, labelled.limit(0)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_copies_leave_a_language_its_sample(spark):
    few = [f"{w} ist ein Wort unter vielen anderen" for w in ("Haus", "Baum", "Berg", "Fluss", "Wald", "Stein")] * 2
    copies = docs(spark, ["immer wieder derselbe lange Satz " * 60], "de").crossJoin(spark.range(500).select("id")).drop("id")
    labelled = copies.union(docs(spark, few, "de")).union(docs(spark, [f"house number {i}" for i in range(200)], "en"))
    samples = languages.labelled_samples(labelled, chars=200)
    assert {k: len(v) for k, v in samples.items()} == {"de": 200, "en": 200}


def test_every_language_and_letter_counts():
    rng = random.Random(11)
    # three made-up languages of 400 letters each, in one script, beside sixty of a few letters
    wide = {f"w{k}": [chr(0x4E00 + 400 * k + i) for i in range(400)] for k in range(3)}
    narrow = {f"n{k:02}": rng.sample(string.ascii_lowercase, 6) for k in range(60)}
    def text(letters, n):
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))
    model = languages.build_model({k: text(v, 600) for k, v in (wide | narrow).items()})
    asked = {k: text(v, 100) for k, v in (wide | narrow).items()}
    assert model.predict(list(asked.values()))[0] == list(asked)


def test_samples_of_many_languages(spark):
    rows = [(i, f"text number {i}", f"l{i % 70}", "x", "y") for i in range(140)]
    assert len(languages.labelled_samples(spark.createDataFrame(rows, DOCS))) == 70


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(2)
    sequence = [rng.randrange(3) for _ in range(60)]
    table = languages.suffix_automaton(sequence, 3)
    known = {tuple(sequence[i:j]) for i in range(60) for j in range(i + 1, min(i + 7, 61))}
    for _ in range(500):
        word, state = [rng.randrange(3) for _ in range(rng.randrange(1, 7))], 0
        for c in word:
            state = table[state, c] if state >= 0 else -1
        assert (state >= 0) == (tuple(word) in known)


def test_toxicity(spark):
    rng = random.Random(7)
    plain = ["river", "stone", "cloud", "garden", "window", "paper", "glumberry"]
    texts = [" ".join(rng.choices(plain, k=30)) for _ in range(200)]
    rude = [t + " you glumbo" for t in texts[:60]]
    table = docs(spark, texts + rude)
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(260)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(table, labels)
    # a plain case, an inflected one, digits and look-alike letters for others, a harmless word, nothing at all
    asked = docs(spark, ["GLUMBO!", "glumbos", "glumb0", "glumbо", "glumberry river", None, ""])
    got = {r.doc_id: r for r in toxicity.toxicity_report(asked, lexicon).collect()}
    assert [got[i].predicted for i in range(7)] == [1, 1, 1, 1, 0, 0, 0]
    assert toxicity.drop_toxic(asked, lexicon).columns == asked.columns
    assert toxicity.learn_lexicon(table, labels.filter("toxic = 0")).score("glumbo") == 0


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_packing_is_a_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer
    import zlib
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefé", k=4)) for _ in range(rng.randrange(1, 900))) for _ in range(60)]
    texts += [None, "", "a <|endoftext|> b", "  x\n\n", texts[0]]
    rows = packing.pack_documents(docs(spark, texts).coalesce(2), vocabulary).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces]).tolist()[:-1]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert sum(n & (n - 1) != 0 for n in sequences.values()) <= 2  # one padded window for each task
    assert packing.pack_documents(docs(spark, []), vocabulary).count() == 0


def test_url_rules(spark):
    pages = [("http://WWW.Example.net/en/1?x=/de/", "example.net/en/", "allow"), ("https://a.net/", "net/", "block"),
             ("https://anet/en/", None, None), ("http://x.net", None, None), ("ftp://b.example.com/de/#t", "example.com/de/", "block"),
             ("http://example.org/fr/a", "org/fr/", "allow"), (None, None, "allow"), ("no-scheme.net/", None, "allow"), ("", None, "allow")]
    table = spark.createDataFrame([(i, u, "html") for i, (u, _, _) in enumerate(pages)], "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge_urls(table).collect()}
    for i, (_, rule, verdict) in enumerate(pages):
        assert got[i].rule == rule and got[i].verdict in ([verdict] if verdict else ["allow", "block"])
    assert (got[0].host, got[0].path) == ("www.example.net", "/en/1") and (got[6].host, got[6].path) == ("", "")
    assert urls.judge_urls(table.limit(0)).count() == 0


def test_later_pages_of_a_licence_give_its_label():
    for label, passages in licenses.TEMPLATES.items():
        for text in passages:
            _, _, found = licenses.license_spans(f"some code {text.lower()} more code")
            assert {s.label for s in found} == {label}, text
            half = " ".join(text.split()[:len(text.split()) // 2])
            assert not licenses.license_spans(half)[2], text


def test_no_label_means_no_language(spark, tmp_path):
    rows = [(1, "some words", None), (2, None, None), (3, "", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.document_languages(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.lang_pred, r.score) for r in got} == {(i, "und", 0.0) for i in (1, 2, 3)}
