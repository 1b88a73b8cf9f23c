"""The stage: every accepted data row, in one table for each dataset.

A table is a folder of Parquet files, ``dataset=NNNN``, so a reader of one dataset
opens no other. A row keeps its cells as submitted, in a map from column name to
text; typed values of declared columns stand beside them. Whatever headers a file
brings, they are keys of these maps: they can't clash with the columns of the
stage, and a later batch may bring new ones. ``columns`` registers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date, parse_long
from ..functions.text import strip
from ..session import bounded_broadcast

ROWS = "batch_id long, row_no long, loaded_at timestamp, values map<string,string>, ncols int"
TYPED = "numbers map<string,decimal(38,6)>, days map<string,date>"
COLUMNS = "dataset string, column_name string"


def number_of(text: Column) -> Column:
    """A sign, digits and a fraction as a decimal with six places; null if the text is anything else or too large."""
    s = strip(text)
    return F.when(s.rlike(r"^[+-]?\d+(\.\d+)?$"), s.try_cast("decimal(38,6)"))


def write_rows(rows: DataFrame, path: str) -> DataFrame:
    """Stores staged rows (with their ``dataset``) in a new folder and reads them back."""
    rows.hint("rebalance", "dataset").write.partitionBy("dataset").parquet(path)
    return rows.sparkSession.read.schema(f"{ROWS}, dataset string").parquet(path)


def with_types(rows: DataFrame, declared: DataFrame) -> DataFrame:
    """Adds ``numbers`` and ``days``: cells of columns declared as number or date whose text fits.

    ``declared`` has dataset, column_name and data_type. A header's wording never decides a type.
    """
    def names(kind: str) -> Column:
        return F.collect_set(F.when(F.col("data_type") == kind, F.col("column_name"))).alias(f"_{kind}")

    kinds = declared.groupBy("dataset").agg(names("number"), names("date"))

    def typed(kind: str, parse) -> Column:
        known = F.filter(F.map_entries("values"), lambda e: F.array_contains(F.col(f"_{kind}"), e["key"]))
        values = F.transform(known, lambda e: F.struct(e["key"].alias("key"), parse(e["value"]).alias("value")))
        return F.map_from_entries(F.filter(values, lambda e: e["value"].isNotNull()))

    return (rows.join(bounded_broadcast(kinds), "dataset", "left")
            .withColumns({"numbers": typed("number", number_of), "days": typed("date", parse_date)})
            .drop("_number", "_date"))


def year_of(values: Column) -> Column:
    """Reference year of a row; null if its text is no whole number. The text itself stays among the cells."""
    return parse_long(F.try_element_at(values, F.lit("referenceperiodyear")))


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{ROWS}, {TYPED}, dataset string, year long, run_id long, attempt string").parquet(path)


def column_types(seen: DataFrame, declared: DataFrame) -> DataFrame:
    """Every column of each dataset with its type: the declared ones, and those that a batch brought as text."""
    known = declared.select("dataset", "column_name", "data_type").dropDuplicates(["dataset", "column_name"])
    return (known.join(seen.select("dataset", "column_name").distinct(), ["dataset", "column_name"], "full_outer")
            .select("dataset", "column_name", F.coalesce("data_type", F.lit("text")).alias("data_type")))


def all_cells(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """One row for each staged row and column of its dataset, also where its own batch lacked the column."""
    per = columns.groupBy("dataset").agg(F.collect_list(F.struct("column_name", "data_type")).alias("columns"))
    cells = rows.join(per, "dataset").select("dataset", "batch_id", "row_no", "values", "numbers", "days",
                                             F.explode("columns").alias("c"))
    name = F.col("c.column_name")
    return cells.select("dataset", "batch_id", "row_no", name.alias("column"), "c.data_type",
                        F.try_element_at("values", name).alias("value"), F.try_element_at("numbers", name).alias("number"),
                        F.try_element_at("days", name).alias("day"))
