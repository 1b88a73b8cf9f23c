"""Ledger, logs and manifests on a hand-built inbox. All files, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from schemescope.operators.submissions import Submissions
from schemescope.plans import jobs
from tests.builders import ENVELOPE, aum_sheet, sheet, tables, ts, upload


def _inbox(spark):
    uploads = [upload(1, "a.xlsx", 1), upload(2, "b.xlsx", 2), upload(3, "a_again.xlsx", 20),
               upload(4, "c.xlsx", 21), upload(5, "c_again.xlsx", 22), upload(6, "broken.xlsx", 23, "bad zip")]
    rows = (aum_sheet(1, "SCH000001", "1") + aum_sheet(2, "SCH000002", None)
            + aum_sheet(3, "SCH000001", "1") + aum_sheet(4, "SCH000003", "4") + aum_sheet(5, "SCH000003", "4")
            + sheet(4, "Dataset_0603", ENVELOPE + ["GFIM"], []) + sheet(4, "Instructions", ["Read me"], [["x"]])
            + sheet(5, "Dataset_0603", ENVELOPE + ["GFIM"], []))
    return tables(spark, uploads, rows)


def test_drop_resubmissions_against_ledger(spark):
    sub = Submissions(_inbox(spark))
    got = {r.upload_id: r.resubmission for r in sub.drop_resubmissions(ts(15)).collect()}
    # 3 repeats a VALID upload of the earlier run; 5 repeats 4 within the run; 6 is unreadable.
    assert got == {3: True, 4: False, 5: True}


def test_master_log_fills_gaps(spark):
    sub = Submissions(_inbox(spark))
    log = {r.file_name: r for r in jobs.master_log(sub, dt.datetime(2025, 1, 1, 8, 30), "out").collect()}
    assert log["a.xlsx"].stage_status == "VALID" and log["a.xlsx"].logged_at == "2025-01-01 08:30:00"
    assert log["b.xlsx"].validation_status == "INVALID" and log["b.xlsx"].stage_status == "N.A"
    assert log["broken.xlsx"].validation_code == "CRPT"


def test_manifest_and_extracted_rows(spark):
    sub = Submissions(_inbox(spark))
    man = {r.upload_id: r for r in sub.manifest.collect()}
    assert man[4].sheet_names == ["Dataset_0301", "Dataset_0603"]
    five = "ReportCode, Entity_ID ,EntityName,ReferencePeriodYear,ReferencePeriod"
    assert man[4].first_five_columns == [five, five]
    assert 6 not in man
    rows = {(r.upload_id, r.dataset, r.row_no): r for r in sub.extract_rows.collect()}
    marker = rows[(4, "0603", 0)]
    assert marker.cells is None and marker.headers[1] == "entity_id"
    assert rows[(1, "0301", 1)].headers[5] == "total assets under management"
