"""Ids stay exact beside a null one. All texts are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from schemescope.llm import packing, repeats, shingles

BIG = 2 ** 60 + 1
TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen"


@pytest.fixture
def docs(spark):
    rows = [(BIG, TEXT), (BIG + 2, TEXT), (None, "another text"), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def test_similar_texts(docs):
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in shingles.similarity_groups(docs).collect())
    assert got == [(0, 0), (0, 0), (BIG, BIG), (BIG + 2, BIG)]
    assert sorted(r.doc_id or 0 for r in shingles.drop_similar(docs).collect()) == [0, 0, BIG]


def test_repeated_passages(docs):
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0), (0, 0), (BIG, 0), (BIG + 2, len(TEXT))]


def test_packing(docs):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    got = packing.pack_documents(docs, vocabulary).collect()
    assert {r.doc_id for r in got} == {None, BIG, BIG + 2}
