"""Streaming jobs give the batch answer over any split and across restarts. Inputs are made up for the tests."""

from __future__ import annotations

import re
import tempfile

from schemescope.operators.submissions import Submissions
from schemescope.sources.workbooks import lay_out_by_upload, rows_of_uploads
from schemescope.streaming.contributions import batch_totals, contribution_totals, stream_contribution_totals
from schemescope.streaming.ingest import ingest_new_submissions
from tests.builders import CONTRIB_SCHEMA, aum_sheet, contrib, tables, ts, upload


def test_contribution_totals_over_split_and_restart(spark):
    rows = [contrib("SCH1", 2024, "October", b, i, ts(b), amount=str(b * 10 + i)) for b in range(1, 5)
            for i in range(1, 4)]
    rows.append(contrib(" sch1", 2024, "october ", 9, 1, ts(20), amount=None))   # late batch, odd id and label
    df = spark.createDataFrame(rows, CONTRIB_SCHEMA)
    folder = tempfile.mkdtemp(prefix="contrib-in-")
    out = tempfile.mkdtemp(prefix="contrib-out-")
    for b in [1, 2]:
        df.filter(f"batch_id = {b}").write.parquet(f"{folder}/b{b}")
    stream_contribution_totals(spark, f"{folder}/*", df.schema, out, max_files_per_trigger=1)
    for b in [3, 4, 9]:
        df.filter(f"batch_id = {b}").write.parquet(f"{folder}/b{b}")
    got = stream_contribution_totals(spark, f"{folder}/*", df.schema, out, max_files_per_trigger=1).collect()
    want = contribution_totals(df).collect()
    assert [(r.entity_id, r.referenceperiod, r.amount, r.rows, r.batches) for r in got] == [
        (w.entity_id, w.referenceperiod, w.amount, w.rows, len(w.batch_ids)) for w in want]
    assert got[0].rows == 13 and got[0].batches == 5


def test_reading_contributions_needs_no_sort(spark):
    rows = spark.createDataFrame([contrib("SCH1", 2024, "October", 1, 1, ts(1), amount="5")], CONTRIB_SCHEMA)
    plan = batch_totals(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "Sort" not in plan


def test_ingest_matches_batch_verdicts_after_restart(spark):
    uploads = [upload(1, "a.xlsx", 1), upload(2, "a_resend.xlsx", 2), upload(3, "b.xlsx", 3),
               upload(4, "c_ENTITY_ERROR.xlsx", 4), upload(5, "b_copy.xlsx", 5)]
    rows = (aum_sheet(1, "SCH000001", "1") + aum_sheet(2, "SCH000001", "1") + aum_sheet(3, "SCH000002", "2")
            + aum_sheet(4, "SCH000002", "3") + aum_sheet(5, "SCH000002", "2"))
    t = tables(spark, uploads, rows)
    stored = lay_out_by_upload(t.sheet_rows, tempfile.mkdtemp(prefix="ingest-rows-") + "/rows")
    plan = rows_of_uploads(stored, t.uploads.limit(1))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", plan)
    t = t.with_frames(sheet_rows=stored)
    folder = tempfile.mkdtemp(prefix="ingest-in-")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    up = t.uploads
    up.filter("upload_id <= 2").coalesce(1).write.parquet(f"{folder}/p0")
    ingest_new_submissions(spark, t, f"{folder}/*", out, max_files_per_trigger=1)
    up.filter("upload_id > 2").coalesce(1).write.parquet(f"{folder}/p1")
    got = {r.upload_id: r.status for r in ingest_new_submissions(spark, t, f"{folder}/*", out).collect()}
    t = t.with_frames(sheet_rows=stored.drop("bucket"))
    want = {r.upload_id: r.status for r in Submissions(t).verdicts.collect()}
    assert got == want
    assert got[2] == "RESUBMISSION" and got[5] == "RESUBMISSION"
    staged = spark.read.parquet(f"{out}/staged").select("batch_id").distinct().collect()
    assert sorted(r.batch_id for r in staged) == [1, 3]
    up.coalesce(1).write.parquet(f"{folder}/p2")  # every upload is delivered once more
    again = ingest_new_submissions(spark, t, f"{folder}/*", out).collect()
    assert sorted((r.upload_id, r.status) for r in again) == sorted(want.items())
