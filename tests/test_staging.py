"""What reaches the stage, from workbooks and CSV files. All files, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from schemescope.operators.returns import Returns
from schemescope.operators.submissions import Submissions
from schemescope.plans import jobs
from schemescope.sources import stage
from tests.builders import ENVELOPE, aum_sheet, sheet, tables, ts, upload

HEADER = ENVELOPE + ["Total Assets Under Management", "Bank Balances"]
ROW = ["0301", "SCH000001", "Name", "2024", "September", "12.5", "5"]


def test_no_workbook_stops_the_others(spark):
    odd = sheet(2, "Dataset_0301", HEADER + ["Row_No", "Attempt", "dataset"], [ROW + ["7", "x", "y"]])
    repeated = sheet(3, "Dataset_0301", HEADER + ["Note", "Note", "Note.1"], [ROW + ["a", "b", "c"]])
    collides = sheet(4, "Dataset_0301", HEADER + ["Status", "status "], [ROW + ["a", "b"]])
    year = sheet(5, "Dataset_0301", HEADER, [[*ROW[:3], "2024/25", *ROW[4:]]])
    t = tables(spark, [upload(i, f"{i}.xlsx", i) for i in range(1, 6)],
               aum_sheet(1, "SCH000001", "1") + odd + repeated + collides + year)
    root = tempfile.mkdtemp(prefix="odd-test-")
    cells = {}
    for r in jobs.run_staging(t, root, run_id=1).collect():
        cells.setdefault(r.batch_id, {})[r.column] = r.value
    assert sorted(cells) == [1, 2, 3, 5]
    assert (cells[2]["row_no"], cells[2]["attempt"], cells[2]["dataset"]) == ("7", "x", "y")
    assert (cells[3]["note"], cells[3]["note.1"], cells[3]["note.1.1"]) == ("a", "b", "c")
    assert cells[5]["referenceperiodyear"] == "2024/25"
    log = {r.upload_id: r.status for r in spark.read.parquet(f"{root}/load_control/stage_log").collect()}
    assert log[4] == "DUPLICATE_COLUMN"
    read = {(r.batch_id, r.column): r for r in
            stage.all_cells(jobs.committed_stage(spark, root), jobs.stage_columns(t, root)).collect()}
    assert len(read) == 4 * (7 + 1 + 3 + 3)  # rows by columns: the form's, a declared one that is on no form, others
    aum = read[2, "total assets under management"]
    assert (aum.data_type, aum.value, float(aum.number), aum.day) == ("number", "12.5", 12.5, None)
    assert read[1, "row_no"].value is None and read[1, "corporate trustee"].value is None


def test_equal_files_of_one_moment_stage_once(spark):
    a, b = upload(1, "z.xlsx", 1), upload(2, "a.xlsx", 1)  # the paths are in another order than the ids
    again = upload(3, "later.xlsx", 20)
    rows = [r for i in (1, 2, 3) for r in aum_sheet(i, "SCH000001", "1")]
    t = tables(spark, [a, b, again], rows)
    sub = Submissions(t)
    assert {r.upload_id: r.status for r in sub.verdicts.collect()} == {1: "VALID", 2: "RESUBMISSION", 3: "RESUBMISSION"}
    assert {r.batch_id for r in jobs.run_staging(t, tempfile.mkdtemp(prefix="tie-test-"), 1, sub).collect()} == {1}
    assert {r.upload_id: r.resubmission for r in sub.drop_resubmissions(ts(15)).collect()} == {3: True}


def test_csv_files_are_validated_and_staged(spark):
    def text(*records, end="\n"):
        return "".join(",".join(f'"{c}"' if "," in c else c for c in r) + end for r in records)

    files = [(1, "Dataset_0301-A.csv", text(HEADER, ROW, [""] * 7, ROW[:5] + ["7"])),
             (2, "Dataset_0301-B.csv", "﻿" + text(HEADER, ROW, [""] * 7, ROW[:5] + ["7"], end="\r\n")),
             (3, "Dataset_0301-C.csv", text(HEADER, ROW[:5] + ["", "5"])),  # a mandatory value is missing
             (4, "Dataset_0301-D.csv", text(HEADER, ROW) + '"cut off'),
             (5, "Dataset_0301-E.csv", text(HEADER + [""], ROW + ["x,y"])),
             (6, "notes.csv", "no data\n1\n")]
    csv_files = spark.createDataFrame([(i, name, ts(i), content) for i, name, content in files],
                                      "csv_id long, file_name string, received_at timestamp, content string")
    t = tables(spark, [], [], csv_files=csv_files)
    root = tempfile.mkdtemp(prefix="csv-test-")
    staged = {(r.batch_id, r.row_no, r.column): r.value
              for r in jobs.run_csv_staging(t, root, dt.datetime(2025, 1, 1), run_id=1).collect()}
    verdicts = {r.upload_id: r.status for r in spark.read.parquet(f"{root}/load_control/verdicts").collect()}
    assert verdicts == {1: "VALID", 2: "RESUBMISSION", 3: "INVALID", 4: "CORRUPT", 5: "VALID", 6: "VALID"}
    assert {k[:2] for k in staged} == {(1, 1), (1, 3), (5, 1)}
    assert staged[1, 1, "total assets under management"] == "12.5" and (1, 3, "bank balances") not in staged
    assert staged[5, 1, "unnamed: 7"] == "x,y"
    assert jobs.run_csv_staging(t, root, dt.datetime(2025, 1, 1), run_id=2).count() == 0


def test_an_indicator_opens_its_own_dataset_only(spark):
    from schemescope.operators import indicators as K
    t = tables(spark, [upload(1, "a.xlsx", 1)], aum_sheet(1, "SCH000001", "1"))
    rows = Returns(t).filing("0301").filed
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dataset" in plan and "= 0301" in plan
    assert {r.entity_id for r in K.kri10_investment_limits(Returns(t)).collect()} == {"SCH000001"}
