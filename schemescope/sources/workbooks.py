"""Workbook submissions as received in the inbox.

``uploads`` has one row per received file; ``sheet_rows`` has every row of every
sheet of every workbook that could be opened (row 0 is the header row, cells in
sheet order). Sheets named ``Dataset_NNNN`` carry dataset NNNN; other sheets
(instructions, notes) are not data.

CSV files (one dataset per file) are read into the same row shape, and
:func:`csv_inbox` makes an inbox of them, so they flow through the same
validation and staging.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, new_work_folder
from .tables import Tables

DATA_SHEET_PREFIX = "Dataset_"
WORKBOOK_NAME = r"(?i)\.(xlsx|xls)$"
ANY_NAME = ""
# A returned reject sent back in: its name before the extension ends with one of these.
RETURNED_NAME = r"(_ERROR|_CORRUPT)$"


def base_name(file_name: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1)


def extension(file_name: Column) -> Column:
    """Last extension with its dot, e.g. ``.xlsx``."""
    return F.regexp_extract(file_name, r"(\.[^.]*)$", 1)


def workbook_uploads(uploads: DataFrame, names: str = WORKBOOK_NAME) -> DataFrame:
    """Uploads that are workbooks (``.xlsx``/``.xls`` in any case, or another pattern of names), flagged.

    Adds ``returned`` (a reject sent back in, recognised by name) and
    ``readable`` (the workbook opened).
    """
    return (uploads.filter(F.col("file_name").rlike(names))
                   .withColumn("returned", base_name(F.col("file_name")).rlike(RETURNED_NAME))
                   .withColumn("readable", F.col("read_error").isNull()))


def lay_out_by_upload(sheet_rows: DataFrame, path: str, buckets: int = 256) -> DataFrame:
    """Stores sheet rows in ``buckets`` partitions by upload, so that :func:`rows_of_uploads` opens few of them."""
    bucket = F.pmod(F.xxhash64("upload_id"), F.lit(buckets)).cast("int").alias("bucket")
    rows = sheet_rows.select("*", bucket)
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    return sheet_rows.sparkSession.read.schema(rows.schema).parquet(path)


def rows_of_uploads(sheet_rows: DataFrame, uploads: DataFrame, buckets: int = 256) -> DataFrame:
    """Sheet rows of a few uploads. If the rows are laid out by upload, only the partitions of these are read."""
    if "bucket" in sheet_rows.columns:
        wanted = uploads.select(F.pmod(F.xxhash64("upload_id"), F.lit(buckets)).cast("int").alias("b")).distinct().collect()
        sheet_rows = sheet_rows.filter(F.col("bucket").isin([r.b for r in wanted])).drop("bucket")  # at most ``buckets``
    return sheet_rows.join(uploads.select("upload_id"), "upload_id", "left_semi")


def is_data_sheet(sheet_name: Column) -> Column:
    return sheet_name.startswith(DATA_SHEET_PREFIX)


def dataset_code(sheet_name: Column) -> Column:
    return F.substring(sheet_name, len(DATA_SHEET_PREFIX) + 1, 1 << 20)


def flag_returned(uploads: DataFrame) -> DataFrame:
    """Workbook uploads with a flag for returned rejects sent back in."""
    return workbook_uploads(uploads).select("upload_id", "file_name", "returned")


def flag_corrupt(uploads: DataFrame) -> DataFrame:
    """Workbooks that could not be opened (returned files excluded: their verdict comes first)."""
    return (workbook_uploads(uploads)
            .filter(~F.col("readable") & ~F.col("returned"))
            .select("upload_id", "file_name", "read_error"))


def scan_submissions(spark: SparkSession, root: str) -> DataFrame:
    """List the workbook and CSV files under ``root`` (recursively) as upload rows.

    Uses the ``binaryFile`` source for its file listing only: the content
    column is never selected, so no file body is read. Paths are relative to
    ``root``; ``upload_id`` is a stable hash of the relative path.
    """
    prefix = re.escape(root.rstrip("/").lstrip("/")) + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    rel = F.regexp_replace(F.col("path"), "^.*?" + prefix, "")
    name = F.regexp_extract(rel, r"([^/]+)$", 1)
    listed = files.select(F.xxhash64(rel).alias("upload_id"), rel.alias("file_path"), name.alias("file_name"),
                          F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    return listed.filter(F.col("file_name").rlike(WORKBOOK_NAME) | F.lower(F.col("file_name")).endswith(".csv"))


# A quoted cell that begins and ends where cells do. Any other quote is misplaced.
_QUOTED = re.compile(r'(?<![^,\r\n])"(?:[^"]|"")*+"(?![^,\r\n])')


def csv_records(content: str) -> list[list[str | None]]:
    """Records of a CSV file as cells; empty and missing cells are None.

    A blank header is named ``unnamed: n`` by its position from 0. Raises ``csv.Error`` if a
    quote is misplaced or left open, or if a record is longer than the header.
    """
    content = content.removeprefix("\ufeff")
    if '"' in content and '"' in _QUOTED.sub("", content):
        raise csv.Error("misplaced quote")
    csv.field_size_limit(sys.maxsize)
    records = list(csv.reader(io.StringIO(content, newline=""), strict=True))
    if not records:
        return []
    width = len(records[0])
    if any(len(r) > width for r in records):
        raise csv.Error("record longer than the header")
    head = [c if c.strip() else f"unnamed: {n}" for n, c in enumerate(records[0])]
    return [head] + [[c or None for c in r] + [None] * (width - len(r)) for r in records[1:]]


def parse_csv(files: DataFrame) -> DataFrame:
    """Every record of CSV files given as text (upload_id, file_name, content): upload_id, sheet_name, row_no,
    cells and ``read_error``.

    Each file holds one dataset, named by the text before the first hyphen of its
    name (``Dataset_0404-SCH123456-SEP_2024.csv``). Record 0 is the header. A file that
    can't be read has one row, which says why. Null and empty content has no rows.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for upload_id, sheet_name, content in batch.itertuples(index=False):
                try:
                    cells, error = csv_records(content or ""), None
                except csv.Error as e:
                    cells, error = [None], str(e)
                yield pd.DataFrame({"upload_id": upload_id, "sheet_name": sheet_name, "row_no": range(len(cells)),
                                    "cells": pd.Series(cells, dtype=object), "read_error": error},
                                   columns=["upload_id", "sheet_name", "row_no", "cells", "read_error"])

    return files.select("upload_id", F.regexp_extract("file_name", r"^([^-]*)-", 1), "content").mapInPandas(
        parse, "upload_id long, sheet_name string, row_no int, cells array<string>, read_error string")


def csv_sheet_rows(files: DataFrame) -> DataFrame:
    """The records of :func:`parse_csv` as rows of workbook sheets; unreadable files have none."""
    return parse_csv(files).filter(F.col("read_error").isNull()).drop("read_error")


def csv_inbox(t: Tables) -> Tables:
    """An inbox whose submissions are the CSV files (csv_id, file_name, received_at, content) of ``t``.

    ``uploads`` lists them with csv_id as upload_id, and ``sheet_rows`` has each file as a
    workbook with one sheet. The files are parsed once, into the session's shared folder.
    """
    files = t["csv_files"].withColumnRenamed("csv_id", "upload_id")
    path = new_work_folder(t.spark, "csv")
    parse_csv(files).write.parquet(path)
    parsed = t.spark.read.parquet(path)
    errors = parsed.filter(F.col("read_error").isNotNull()).select("upload_id", "read_error")
    uploads = files.join(errors, "upload_id", "left").select(
        "upload_id", F.col("file_name").alias("file_path"), "file_name",
        F.octet_length("content").cast("long").alias("size_bytes"), F.lit(None).cast("timestamp").alias("created_at"),
        F.col("received_at").alias("modified_at"), "received_at", "read_error")
    return t.with_frames(uploads=cut_lineage(uploads),
                         sheet_rows=parsed.filter(F.col("read_error").isNull()).drop("read_error"))


def read_csv_submissions(spark: SparkSession, uploads: DataFrame, root: str) -> DataFrame:
    """Sheet rows of the CSV uploads stored under ``root``; ``uploads.file_path`` is relative to it."""
    csv_uploads = (uploads.filter(F.lower(F.col("file_name")).endswith(".csv"))
                          .select("upload_id", "file_path", "file_name"))
    prefix = re.escape(root.rstrip("/").lstrip("/")) + "/"
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
             .text(root, wholetext=True)
             .select(F.regexp_replace(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))),
                                      "^.*?" + prefix, "").alias("file_path"), F.col("value").alias("content")))
    return csv_sheet_rows(files.join(csv_uploads, "file_path"))


# Reference SQL (DuckDB) of the name-based flags, used to test the Spark plans.
FLAG_RETURNED_SQL = r"""
SELECT upload_id, file_name,
       regexp_matches(regexp_extract(file_name, '^(.*)\.[^.]*$', 1), '(_ERROR|_CORRUPT)$') AS returned
FROM uploads WHERE regexp_matches(file_name, '(?i)\.(xlsx|xls)$')
"""

FLAG_CORRUPT_SQL = r"""
SELECT upload_id, file_name, read_error FROM uploads
WHERE regexp_matches(file_name, '(?i)\.(xlsx|xls)$') AND read_error IS NOT NULL
  AND NOT regexp_matches(regexp_extract(file_name, '^(.*)\.[^.]*$', 1), '(_ERROR|_CORRUPT)$')
"""
