from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schemescope.functions.parse import parse_date, parse_long, parse_number
from schemescope.functions.periods import label_order, month_number, period_index, previous_month, quarter_number
from schemescope.functions.scoring import band, indicator_id
from schemescope.functions.text import norm_entity, norm_label, norm_name


def test_band_boundaries(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 4, 5, 10, 11, 20, 21]] + [(None,)], "m double")
    b = band(F.col("m"), [("<=", 4, 1), ("<=", 10, 2), ("<=", 20, 3)], 4)
    got = [r[0] for r in df.select(b).collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, None]


def test_periods(spark):
    df = spark.createDataFrame([(" september ",), ("Q3",), ("q4 ",), ("Annual",), ("Sept",), (None,)], "l string")
    rows = df.select(month_number(F.col("l")), quarter_number(F.col("l")), label_order(F.col("l"))).collect()
    assert [tuple(r) for r in rows] == [(9, 3, 9), (None, 3, 9), (None, 4, 12), (None, None, 12),
                                        (None, None, None), (None, None, None)]


def test_previous_month_rolls_over(spark):
    df = spark.createDataFrame([(2025, 1), (2024, 12)], "y long, m int")
    y, m = previous_month(F.col("y"), F.col("m"))
    assert [tuple(r) for r in df.select(y, m).collect()] == [(2024, 12), (2024, 11)]
    assert df.select(period_index(F.col("y"), F.col("m"))).first()[0] == 2025 * 12


def test_parse(spark):
    df = spark.createDataFrame([("05/03/2024",), ("5/3/2024",), ("2024-03-05",), ("N/A",), ("",), (None,),
                                ("31/02/2024",)], "d string")
    got = [r[0] for r in df.select(parse_date(F.col("d"))).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None]
    nums = spark.createDataFrame([(" 12.50 ",), ("abc",), ("0.0033",), ("2024.0",)], "x string")
    vals = [r[0] for r in nums.select(parse_number(F.col("x"))).collect()]
    assert [None if v is None else float(v) for v in vals] == [12.5, None, 0.0033, 2024.0]
    assert nums.select(parse_long(F.col("x"))).collect()[3][0] == 2024


def test_names(spark):
    df = spark.createDataFrame([("  Entity_ID  ", " sch001 ", " NOVEMBER ")], "a string, b string, c string")
    r = df.select(norm_name(F.col("a")), norm_entity(F.col("b")), norm_label(F.col("c"))).first()
    assert tuple(r) == ("entity_id", "SCH001", "November")
    assert indicator_id("KRI", 7) == "KRI_ID_0007" and indicator_id("STAT", 14) == "STAT_ID_0014"


def test_scan_and_read_csv_submissions(spark, tmp_path):
    from schemescope.sources.workbooks import read_csv_submissions, scan_submissions
    inbox = tmp_path / "inbox" / "p1"
    inbox.mkdir(parents=True)
    # Made-up submission files for the test.
    (inbox / "Dataset_0404-SCH000001-SEP_2024.csv").write_text(
        "ReportCode,Entity_ID,Amount\n0404,SCH000001,10\n0404,SCH000001,\"1,5\"\n")
    (inbox / "Return_SCH000001.xlsx").write_bytes(b"not really a workbook")
    (inbox / "notes.txt").write_text("ignored")
    listed = scan_submissions(spark, str(tmp_path))
    names = sorted(r.file_name for r in listed.collect())
    assert names == ["Dataset_0404-SCH000001-SEP_2024.csv", "Return_SCH000001.xlsx"]
    rows = read_csv_submissions(spark, listed, str(tmp_path)).orderBy("row_no").collect()
    assert [(r.sheet_name, r.row_no, list(r.cells)) for r in rows] == [
        ("Dataset_0404", 0, ["ReportCode", "Entity_ID", "Amount"]),
        ("Dataset_0404", 1, ["0404", "SCH000001", "10"]),
        ("Dataset_0404", 2, ["0404", "SCH000001", "1,5"])]


def test_csv_files_of_any_width_come_back_whole(spark):
    from schemescope.sources.workbooks import csv_sheet_rows
    # Made-up files: different widths, a blank header, a short record, odd quoting, and one that is cut off.
    files = [(1, "Dataset_0404-A.csv", "a,b,c\n1,2,3\n"), (2, "Dataset_0601-A.csv", "\ufeffa,b,c,d,e\r\n1,2,3,4,5\r\n"),
             (3, "Dataset_0404-B.csv", "a,,c\n1,2,3\n4\n"), (4, "Dataset_0404-C.csv", '"a","b"\n"x ""y""","two\nlines"\n'),
             (5, "Dataset_0404-D.csv", 'a,b\n1,"cut'), (6, "Dataset_0404-E.csv", ""), (7, "Dataset_0404-F.csv", None)]
    rows = csv_sheet_rows(spark.createDataFrame(files, "upload_id long, file_name string, content string")).collect()
    got = {i: [list(r.cells) for r in sorted(rows, key=lambda r: r.row_no) if r.upload_id == i] for i in range(1, 8)}
    assert got == {1: [["a", "b", "c"], ["1", "2", "3"]], 2: [list("abcde"), list("12345")],
                   3: [["a", "unnamed: 1", "c"], ["1", "2", "3"], ["4", None, None]],
                   4: [["a", "b"], ['x "y"', "two\nlines"]], 5: [], 6: [], 7: []}
    assert {r.sheet_name for r in rows if r.upload_id == 2} == {"Dataset_0601"}


def test_csv_quotes_and_long_cells():
    import csv

    from schemescope.sources.workbooks import csv_records
    # Made-up contents: good ones, then a stray quote, an open one and a record that is too long.
    assert csv_records('a,b\r\n"1,""2""\r\n",\n\n"",3') == [["a", "b"], ['1,"2"\r\n', None], [None, None], [None, "3"]]
    assert csv_records('a,b\n"' + "x," * 100_000 + '",1')[1][0] == "x," * 100_000
    for broken in ('a,b\n"x"y,2', 'a,b\nx"y",2', 'a,b\n"x,2', 'a,b\n1,2,3', 'a"b,c\n1,"2"'):
        with pytest.raises(csv.Error):
            csv_records(broken)


def test_whole_numbers_from_text(spark):
    from schemescope.functions.parse import parse_long
    df = spark.createDataFrame([("2024",), (" 2024.0",), ("2.7",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_long(df.v)).collect()] == [2024, 2024, None, None, None]
