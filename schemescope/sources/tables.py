"""Access to the input tables by name.

A ``Tables`` object reads ``<root>/<name>.parquet`` on first use; tests can build
one from DataFrames instead. Nothing is read until a plan is executed, so only
the columns and rows a query needs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Register tables: small, grow with the number of schemes only.
REGISTER = ("scheme_types", "schemes", "providers", "appointments", "field_rules")
# Inbox tables: one row per received file, and every row of every sheet.
INBOX = ("uploads", "sheet_rows")
# Returns that arrive as CSV extracts and are staged with batch stamps.
STAGED_RETURNS = ("contributions", "complaints", "holdings", "accrued_benefits")
# Dataset code of each staged return.
STAGED_CODES = {"contributions": "0404", "complaints": "0601", "holdings": "0302",
                "accrued_benefits": "0405"}


class Tables:
    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as e:
            raise AttributeError(name) from e

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced (e.g. a slice of uploads)."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
