"""From raw documents to training sequences, in stages that are written one by one.

Each stage takes (spark, docs, folder) and returns a table; ``folder`` holds the
labels and benchmark items that some stages need. All stages but the last return
the columns of their input. A document with a null or empty text passes every stage
and ends as a piece that holds only the mark of a text's end.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemescope.llm import credentials, decontaminate, packing, shingles, toxicity
from schemescope.llm.workers import bound_batches, use_package
from schemescope.session import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go, by a lexicon learned from the labelled ones."""
    labels = bound_batches(use_package(spark)).read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, labels))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    bound_batches(use_package(spark))
    return shingles.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote a benchmark item go."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets are masked in the texts; every document stays. ``n_chars``, if there is one, counts the new text."""
    bound_batches(use_package(spark))
    masked = credentials.redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents become pieces of training sequences."""
    bound_batches(use_package(spark))
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return packing.pack_documents(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Each result is kept as Parquet in the session's shared folder."""
    out = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
