"""Incremental validation and staging of arriving uploads.

Uploads are read as a file stream (one or more Parquet files of upload rows,
in order of receipt). Each micro-batch is judged with the batch operators of
:class:`~schemescope.operators.submissions.Submissions` against its own rows,
plus the **ledger** of uploads handled in earlier micro-batches and their content,
so a re-sent file is recognised whatever batch its original came in. It is the only
state besides the stream's checkpoint. If the sheet rows are laid out by upload
(:func:`~schemescope.sources.workbooks.lay_out_by_upload`), a micro-batch reads only
the partitions of its own files.

Exactly once: every output of micro-batch ``e`` (verdicts, staged cells, ledger
entries) is written to partition ``epoch=e`` with dynamic overwrite, and batch
``e`` reads only ledger partitions below ``e``. A batch replayed after a stop
overwrites its own output; the stream's checkpoint (kept beside the output)
makes the restart resume at the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.submissions import Submissions
from ..plans import storage
from ..sources.tables import Tables
from ..sources.workbooks import rows_of_uploads


def _handle_batch(t: Tables, out: str, batch: DataFrame, epoch: int) -> None:
    spark = batch.sparkSession
    ledger_path = f"{out}/ledger"
    prior = (spark.read.parquet(ledger_path).filter(F.col("epoch") < epoch)
             if storage.exists(spark, ledger_path) else None)
    uploads = batch.dropDuplicates(["upload_id"])
    if prior is not None:  # an upload that is delivered again was handled before
        uploads = uploads.join(prior.select("upload_id"), "upload_id", "left_anti").select(batch.columns)
    sub = Submissions(t.with_frames(uploads=uploads, sheet_rows=rows_of_uploads(t.sheet_rows, uploads)))
    v = sub.verdicts
    if prior is not None:
        seen = prior.select("fingerprint").filter("fingerprint is not null").distinct().withColumn("seen", F.lit(True))
        fp = sub.fingerprints.join(seen, "fingerprint").select("upload_id", "seen")
        v = v.join(fp, "upload_id", "left").withColumn(
            "status", F.when(F.col("seen") & F.col("status").isin("VALID", "INVALID"), F.lit("RESUBMISSION"))
            .otherwise(F.col("status")))
        v = v.withColumn("error_code", F.when(F.col("status") == "RESUBMISSION", F.lit("RESUB"))
                         .otherwise(F.col("error_code")))
    v = v.select("upload_id", "status", "error_code").withColumn("epoch", F.lit(epoch).cast("long"))
    storage.overwrite_partitions(v, f"{out}/verdicts", ["epoch"])
    verdicts = spark.read.parquet(f"{out}/verdicts").filter(F.col("epoch") == epoch)
    content = sub.readable.filter(~F.col("returned")).select("upload_id").join(sub.fingerprints, "upload_id")
    entries = (sub.workbooks.select("upload_id").join(content, "upload_id", "left")
               .withColumn("epoch", F.lit(epoch).cast("long")))
    valid = verdicts.filter(F.col("status") == "VALID").select(F.col("upload_id").alias("batch_id"))
    staged = (sub.staged_maps.join(valid, "batch_id", "left_semi")
              .select("batch_id", "dataset", "row_no", F.explode("values").alias("column", "value"), "loaded_at")
              .withColumn("epoch", F.lit(epoch).cast("long")))
    storage.overwrite_partitions(staged, f"{out}/staged", ["epoch"])
    storage.overwrite_partitions(entries, ledger_path, ["epoch"])


def ingest_new_submissions(spark: SparkSession, t: Tables, uploads_dir: str, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the incremental job until all present uploads are handled; return all verdicts.

    ``uploads_dir`` holds Parquet files of upload rows; ``out`` holds the
    checkpoint, the ledger, the verdicts and the staged cells. Calling again
    after new files land handles only those files.
    """
    reader = spark.readStream.schema(t.uploads.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(uploads_dir)
    q = (stream.writeStream
         .foreachBatch(lambda df, epoch: _handle_batch(t, out, df, epoch))
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if not storage.exists(spark, f"{out}/verdicts"):
        return spark.createDataFrame([], "upload_id long, status string, error_code string")
    return spark.read.parquet(f"{out}/verdicts").select("upload_id", "status", "error_code")
