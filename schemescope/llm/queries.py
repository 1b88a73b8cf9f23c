"""The operators applied to the tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemescope.llm import (clusters, credentials, decontaminate, embeddings, languages, licenses, lines, packing, phrases,
                             repeats, shingles, toxicity, urls)
from schemescope.llm.workers import use_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return use_package(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.secret_report(_table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.license_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold_of("doc_id", 4) == 2)
    samples = languages.labelled_samples(docs.filter(~F.col("held_out")))
    guess = languages.language_of(F.col("text"), samples)
    return docs.select("doc_id", "held_out", guess.alias("g")).select("doc_id", "held_out", "g.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels.filter(_fold_of("doc_id", 5) != 0))
    return docs.select("doc_id", (_fold_of("doc_id", 5) == 0).alias("held_out"),
                       toxicity.toxicity_score(F.col("text"), lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences; the vocabulary lies in the folder TOKENIZER_DIR."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of similar embeddings."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def text_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingles.similarity_groups(_table(spark, folder, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses if passages of 50 bytes that earlier documents hold are removed."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 components."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language, counted over all documents."""
    return phrases.collocations(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses if long lines that five documents hold stay in the last one only."""
    left = lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
