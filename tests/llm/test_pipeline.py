"""All stages in a row on a few documents. All texts, labels and credentials are made up for the test."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    item = " ".join(words[:15])

    def prose(n=60):
        return " ".join(rng.choices(words[20:], k=n))

    docs = {i: prose() for i in range(200)}
    toxic = set(range(0, 80))
    for i in toxic:
        docs[i] += " vilescum " * 6
    docs[200], docs[201] = docs[150], docs[150] + " end"  # copies of a document
    docs[202] = f"{prose()} {item} {prose()}"
    docs[203] = prose() + " password: hunter2secret9"
    docs |= {204: None, 205: ""}
    spark.createDataFrame([(i, t, "en") for i, t in docs.items()], "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(190)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert ids[0] == docs.keys() - toxic
    assert ids[1] == ids[0] - {200, 201}
    assert ids[2] == ids[1] - {202}
    assert ids[3] == ids[4] == ids[2]
    masked = spark.read.parquet(f"{tmp_path}/secrets").filter(F.col("doc_id") == 203).first().text
    assert masked.startswith(docs[203][:300]) and "hunter2secret9" not in masked


def test_workers_get_texts_in_batches_of_bounded_size(spark):
    corpus_pipeline.mask_secrets(spark, spark.createDataFrame([(1, "a")], "doc_id long, text string"), "")

    def sizes(batches):
        for b in batches:
            yield pd.DataFrame({"size": [int(b["text"].str.len().sum())]})

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("text "), 1000).alias("text"))
    assert max(r.size for r in texts.mapInPandas(sizes, "size long").collect()) < 6_000_000
