"""Streaming totals of contributions per scheme and reported month.

Staged contribution batches are read as a file stream. A stateful streaming
aggregation keeps, per (scheme, year, month) and batch, the running amount and
row count (a handful of batches per month); its state lives in the checkpoint, so a restart continues where it stopped and a late batch for an
old month updates that month. Each trigger writes the complete result table
under its epoch, so the newest epoch holds the final answer however the input
was split, and a replayed epoch only rewrites itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_entity, norm_label
from ..plans import storage


_MONTH = ("entity_id", "referenceperiodyear", "referenceperiod")


def batch_totals(rows: DataFrame) -> DataFrame:
    """Amount and rows of each batch per scheme and month; works on a batch or a streaming DataFrame.

    Sums alone are kept while rows are read, as gathering sets of batches there would sort all rows.
    """
    keyed = rows.select(norm_entity(F.col("entity_id")).alias("entity_id"), "referenceperiodyear",
                        norm_label(F.col("referenceperiod")).alias("referenceperiod"),
                        "contribution_amount", "batch_id")
    return keyed.groupBy(*_MONTH, "batch_id").agg(F.sum("contribution_amount").alias("amount"), F.count(F.lit(1)).alias("rows"))


def month_totals(batches: DataFrame) -> DataFrame:
    """The totals of all batches of a month together, with the set of their ids."""
    return batches.groupBy(*_MONTH).agg(F.sum("amount").cast("decimal(38,2)").alias("amount"), F.sum("rows").alias("rows"),
                                        F.collect_set("batch_id").alias("batch_ids"))


def contribution_totals(rows: DataFrame) -> DataFrame:
    """Totals per scheme and month of the rows of a batch DataFrame."""
    return month_totals(batch_totals(rows))


def final_totals(df: DataFrame) -> DataFrame:
    """The published columns of the aggregation: the batch set becomes its size."""
    return df.select("entity_id", "referenceperiodyear", "referenceperiod", "amount", "rows",
                     F.size("batch_ids").cast("long").alias("batches"))


def stream_contribution_totals(spark: SparkSession, input_dir: str, schema, out: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file present in ``input_dir``; return the final totals."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    agg = batch_totals(reader.parquet(input_dir))

    def write(df: DataFrame, epoch: int) -> None:
        storage.overwrite_partitions(final_totals(month_totals(df)).withColumn("epoch", F.lit(epoch).cast("long")),
                                     f"{out}/totals", ["epoch"])

    q = (agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if not storage.exists(spark, f"{out}/totals"):
        return final_totals(contribution_totals(spark.createDataFrame([], schema)))
    totals = spark.read.parquet(f"{out}/totals")
    newest = totals.agg(F.max("epoch").alias("epoch"))
    return totals.join(newest, "epoch", "left_semi").drop("epoch")
