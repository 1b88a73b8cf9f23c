"""Validation on a hand-built inbox. All files, ids and values are made up for the tests."""

from __future__ import annotations

from schemescope.operators.submissions import Submissions
from tests.builders import ENVELOPE, aum_sheet, sheet, tables, upload


def _sub(spark, uploads, rows, rules=None):
    return Submissions(tables(spark, uploads, rows, rules))


def test_verdict_precedence_and_routing(spark):
    uploads = [
        upload(1, "good.xlsx", 1),
        upload(2, "good_resend.XLSX", 2),                  # same content, later
        upload(3, "back_INVALID_ERROR.xlsx", 3),            # returned reject
        upload(4, "broken.xls", 4, "File is not a zip file"),
        upload(5, "missing.xlsx", 5),                       # empty mandatory cell
        upload(6, "stranger.xlsx", 6),                      # unknown entity
        upload(7, "nodata.xlsx", 7),                        # no data sheets at all
        upload(8, "Dataset_0404-SCH000001.csv", 8),         # not a workbook
    ]
    rows = (aum_sheet(1, "SCH000001", "100") + aum_sheet(2, "SCH000001", "100")
            + aum_sheet(3, "SCH000001", "100") + aum_sheet(5, "SCH000001", None)
            + aum_sheet(6, "SCH999999", "100") + sheet(7, "Notes", ["Read me", None], []))
    v = {r.upload_id: (r.status, r.error_code, r.routed_name) for r in _sub(spark, uploads, rows).verdicts.collect()}
    assert v == {
        1: ("VALID", "VLD", "good.xlsx"),
        2: ("RESUBMISSION", "RESUB", "good_resend_RESUBMISSION_ERROR.XLSX"),
        3: ("INVALID_RESUBMISSION", "INVRES", "back_INVALID_ERROR.xlsx"),
        4: ("CORRUPT", "CRPT", "broken_CORRUPT.xls"),
        5: ("INVALID", "INV", "missing_INVALID_ERROR.xlsx"),
        6: ("INVALID", "INV", "stranger_ENTITY_ERROR.xlsx"),
        7: ("VALID", "VLD", "nodata.xlsx"),
    }


def test_fingerprint_laws(spark):
    header = ENVELOPE + ["Total Assets Under Management", "Bank Balances"]
    a = ["0301", "SCH000001", "N", "2024", "September", "1", "2"]
    b = ["0301", "SCH000001", "N", "2024", "September", "3", "4"]
    blank = [None] * 7
    uploads = [upload(i, f"f{i}.xlsx", i) for i in range(1, 7)]
    rows = (sheet(1, "Dataset_0301", header, [a, b])
            + sheet(2, "Dataset_0301", header, [a, blank, b])         # blank row ignored
            + sheet(3, "Dataset_0301", header, [b, a])                # reordered
            + sheet(4, "Dataset_0301", header, [a, b[:-1] + [""]])    # empty text is not null
            + sheet(5, "Dataset_0301", header, [a, b[:-1] + [None]])
            + sheet(6, "Dataset_0301", header, [a, b]) + sheet(6, "Notes", ["x"], [["y"]]))
    fp = {r.upload_id: r.fingerprint for r in _sub(spark, uploads, rows).fingerprints.collect()}
    assert fp[1] == fp[2] == fp[6]
    assert len({fp[1], fp[3], fp[4], fp[5]}) == 4
    assert all(len(x) >= 64 for x in fp.values())


def test_headers_blank_rows_and_annotations(spark):
    header = ENVELOPE + ["Total Assets Under Management", "Status", "status ", "Status"]
    good = ["0301", "SCH000001", "N", "2024", "September", "1", "a", "b", "c"]
    nulls = ["0301", None, "N", "2024", "September", None, "a", "b", "c"]
    rows = sheet(1, "Dataset_0301", header, [good, [None] * 9, nulls])
    sub = _sub(spark, [upload(1, "f.xlsx", 1)], rows)
    heads = {r.position: (r.name, r.collides) for r in sub.normalize_headers.collect()}
    assert heads[6] == ("total assets under management", False)
    assert heads[7] == heads[8] == heads[9] == ("status", True)
    blank = sub.blank_counts.first()
    assert (blank.rows_in, blank.blank_rows, blank.rows_kept) == (3, 1, 2)
    codes = {r.datafield_name: r.code for r in sub.codes.collect()}
    assert codes == {"entity_id": 0, "reportcode": 1, "total assets under management": 2}
    ann = {r.row_no: (r.error_code, r.error_description) for r in sub.annotate_missing.collect()}
    assert ann == {1: ("NO_ERROR::0", "MISSING_COLUMNS:NO_ERROR::NULL_VALUES:0"),
                   3: ("0-2::2", "MISSING_COLUMNS:entity_id-total assets under management::NULL_VALUES:2")}
    assert sub.stage_verdicts.count() == 0


def test_duplicate_column_and_exact_repeat(spark):
    base = ENVELOPE + ["Total Assets Under Management"]
    row = ["0301", "SCH000001", "N", "2024", "September", "7"]
    rows = (sheet(1, "Dataset_0301", base + ["Note", "Note"], [row + ["x", "y"]])
            + sheet(2, "Dataset_0301", base + ["Note", "note "], [row + ["x", "z"]]))
    sub = _sub(spark, [upload(1, "a.xlsx", 1), upload(2, "b.xlsx", 2)], rows)
    sv = {r.upload_id: r.status for r in sub.stage_verdicts.collect()}
    assert sv == {1: "VALID", 2: "DUPLICATE_COLUMN"}
    cells = {(r.column, r.value) for r in sub.staged_cells.collect()}
    assert ("note", "x") in cells and ("note.1", "y") in cells


def test_entity_checks(spark):
    uploads = [upload(i, f"f{i}.xlsx", i) for i in range(1, 5)]
    rows = (aum_sheet(1, "CT0001", "5")          # trustee with an active appointment
            + aum_sheet(2, "PC0001", "5")        # custodian whose only appointment is inactive
            + aum_sheet(3, "sch000001", "5")     # id case matters
            + sheet(4, "Dataset_0301", ENVELOPE + ["Total Assets Under Management"], []))   # no data
    sub = _sub(spark, uploads, rows)
    roles = {r.upload_id: r.role for r in sub.resolve_entity.collect()}
    assert roles == {1: "trustee", 2: "custodian", 3: None}
    act = {r.upload_id: r.passed for r in sub.check_active.collect()}
    assert act == {1: True, 2: False, 3: False, 4: False}
    labels = {r.upload_id: r.label for r in sub.annotate_entity.collect()}
    assert labels == {1: "COMMON:NE", 2: "COMMON:NE", 3: "UNCOMMON:E"}


def test_required_fields_fall_back_to_envelope(spark):
    rows = aum_sheet(1, "SCH000001", "1") + sheet(1, "Dataset_0603", ENVELOPE + ["GFIM"], [
        ["0603", "SCH000001", "N", "2024", "September", "3"]])
    req = _sub(spark, [upload(1, "f.xlsx", 1)], rows).required_fields.collect()
    got = {(r.dataset, r.ordinal): (r.field, r.source) for r in req}
    assert got[("0301", 1)] == ("entity_id", "rule") and got[("0301", 3)][0] == "total assets under management"
    assert [got[("0603", i)][0] for i in range(1, 6)] == ["reportcode", "entity_id", "entityname",
                                                         "referenceperiodyear", "referenceperiod"]


def test_sheet_without_header_row_fails_mandatory(spark):
    rows = [(1, "Dataset_0301", 1, ["0301", "SCH000001", "N", "2024", "September", "5"])]
    sub = _sub(spark, [upload(1, "f.xlsx", 1)], rows)
    cm = sub.check_mandatory.first()
    assert not cm.passed and cm.missing_columns == ["entity_id", "reportcode", "total assets under management"]
    assert sub.verdicts.first().status == "INVALID"


def test_repartitioning_changes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    from schemescope.sources.tables import load_tables
    t = load_tables(spark, sf001)
    shuffled = t.with_frames(sheet_rows=t.sheet_rows.repartition(7, F.rand(seed=3)),
                             uploads=t.uploads.repartition(5, F.rand(seed=4)))
    a, b = Submissions(t, materialize=False), Submissions(shuffled, materialize=False)
    assert sorted(a.fingerprints.collect()) == sorted(b.fingerprints.collect())
    cols = ["upload_id", "status", "error_code", "routed_name"]
    assert sorted(a.verdicts.select(*cols).collect()) == sorted(b.verdicts.select(*cols).collect())


def test_every_workbook_gets_one_verdict(spark, sf001):
    from pyspark.sql import functions as F

    from schemescope.sources.tables import load_tables
    t = load_tables(spark, sf001)
    v = Submissions(t).verdicts
    workbooks = t.uploads.filter(F.col("file_name").rlike(r"(?i)\.(xlsx|xls)$")).count()
    assert v.count() == workbooks == v.select("upload_id").distinct().count()
    assert v.filter(F.col("status").isNull() | F.col("error_code").isNull()).count() == 0
