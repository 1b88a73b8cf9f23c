"""Indicator boundaries on hand-built returns. All ids and values are made up for the tests."""

from __future__ import annotations

from schemescope.operators import indicators as K
from schemescope.operators.returns import Returns
from tests.builders import CONTRIB_SCHEMA, contrib, register, rules, ts
from schemescope.sources.tables import Tables

COMPLAINT_SCHEMA = ("reportcode string, entity_id string, entityname string, referenceperiodyear long, "
                    "referenceperiod string, batch_id long, row_no long, loaded_at timestamp, "
                    "compliant_id_number string, type_of_complaints string, employment_status string")
EMPTY_UPLOADS = ("upload_id long, file_path string, file_name string, size_bytes long, created_at timestamp, "
                 "modified_at timestamp, received_at timestamp, read_error string")


def _returns(spark, **frames) -> Returns:
    f = register(spark)
    f["uploads"] = spark.createDataFrame([], EMPTY_UPLOADS)
    f["sheet_rows"] = spark.createDataFrame([], "upload_id long, sheet_name string, row_no int, cells array<string>")
    f["field_rules"] = rules(spark)
    f.update(frames)
    return Returns(Tables(spark, None, f), materialize=False)


def _complaints(spark, counts: dict[str, int]):
    rows = []
    batch = 0
    for scheme, n in counts.items():
        batch += 1
        for i in range(max(n, 1)):
            kind = "Lack of communication " if i < n else "Other"
            rows.append(("0601", scheme, "N", 2024, "November", batch, i + 1, ts(1, 12), f"C{i}", kind, "x"))
    return spark.createDataFrame(rows, COMPLAINT_SCHEMA)


def test_kri04_bands(spark):
    counts = {"SCH000001": 0, "SCH000002": 4, "SCH000003": 5, "SCH000004": 21}
    r = _returns(spark, complaints=_complaints(spark, counts))
    got = {x.entity_id: (x.referenceperiod, x.metric, x.score) for x in K.kri04_lack_of_communication(r).collect()}
    assert got == {"SCH000001": ("Q4", 0.0, 1), "SCH000002": ("Q4", 4.0, 1), "SCH000003": ("Q4", 5.0, 2),
                   "SCH000004": ("Q4", 21.0, 4)}


def test_kri04_unregistered_scheme_is_not_scored(spark):
    r = _returns(spark, complaints=_complaints(spark, {"SCH777777": 3}))
    assert K.kri04_lack_of_communication(r).count() == 0


def test_kri07_carried_complaints(spark):
    rows = [("0601", "SCH000001", "N", 2024, m, b, i, ts(1, 12), cid, "Other", "x")
            for b, m, ids in [(1, "October", ["A", "B", None]), (2, "November", ["A", None, "D"]),
                              (3, "December", ["D"])]
            for i, cid in enumerate(ids, 1)]
    r = _returns(spark, complaints=spark.createDataFrame(rows, COMPLAINT_SCHEMA))
    x = K.kri07_unresolved_complaints(r).first()
    assert (x.metric, x.score) == (3.0, 4)


def test_kri01_receipt_day(spark):
    rows = [contrib("SCH000001", 2024, "October", 1, 1, ts(1), receipt="14/10/2024"),
            contrib("SCH000001", 2024, "October", 1, 2, ts(1), receipt="N/A"),
            contrib("SCH000002", 2024, "October", 2, 1, ts(1), receipt="15/10/2024"),
            contrib("SCH000003", 2024, "October", 3, 1, ts(1), receipt="2024-10-20")]
    r = _returns(spark, contributions=spark.createDataFrame(rows, CONTRIB_SCHEMA))
    got = {x.entity_id: (x.metric, x.score) for x in K.kri01_late_contributions(r).collect()}
    assert got == {"SCH000001": (14.0, 1), "SCH000002": (15.0, 4)}


def test_kri28_every_scheme_scored(spark):
    r = _returns(spark)
    got = K.kri28_sanctions(r, 2024, 11).collect()
    assert {(x.entity_id, x.metric, x.score, x.referenceperiod) for x in got} == {
        (s, 0.0, 1, "November") for s in ["SCH000001", "SCH000002", "SCH000003", "SCH000004"]}


def test_kri10_cap_is_strict(spark):
    from tests.builders import ENVELOPE, sheet, tables, upload
    header = ENVELOPE + ["Total Assets Under Management", "Government Securities", "Bank Balances"]
    rows = (sheet(1, "Dataset_0301", header, [["0301", "SCH000001", "N", "2024", "September", "10000", "7500", "1"]])
            + sheet(2, "Dataset_0301", header, [["0301", "SCH000002", "N", "2024", "September", "10000", "7501",
                                                 "1"]])
            + sheet(3, "Dataset_0301", header, [["0301", "SCH000003", "N", "2024", "September", "-10000", "7501",
                                                 "1"]]))
    t = tables(spark, [upload(i, f"{i}.xlsx", i) for i in (1, 2, 3)], rows)
    got = {x.entity_id: (x.metric, x.score) for x in K.kri10_investment_limits(Returns(t, materialize=False)).collect()}
    assert got == {"SCH000001": (0.0, 1), "SCH000002": (1.0, 4), "SCH000003": (0.0, 1)}


def test_kri17_december_to_january_unchanged_scores_3(spark):
    from tests.builders import ENVELOPE, sheet, tables, upload
    header = ENVELOPE + ["Total Balance as at Reporting Date"]
    rows = (sheet(1, "Dataset_0406", header, [["0406", "SCH000001", "N", "2024", "December", "60"],
                                              ["0406", "SCH000001", "N", "2024", "December", "40"]])
            + sheet(2, "Dataset_0406", header, [["0406", "SCH000001", "N", "2025", "January", "100"]])
            + sheet(3, "Dataset_0406", header, [["0406", "SCH000002", "N", "2025", "January", "0"]]))
    t = tables(spark, [upload(1, "a.xlsx", 1), upload(2, "b.xlsx", 2), upload(3, "c.xlsx", 3)], rows)
    got = {x.entity_id: (x.referenceperiodyear, x.referenceperiod, x.metric, x.score)
           for x in K.kri17_suspense_account(Returns(t, materialize=False)).collect()}
    assert got == {"SCH000001": (2025, "January", 0.0, 3)}


def test_kri25_continuity_points(spark):
    from tests.builders import ENVELOPE, sheet, tables, upload
    header = ENVELOPE + ["Availability of a BCP", "Testing of BCP", "Remediation/Mitigation"]
    rows = (sheet(1, "Dataset_0504", header, [["0504", "CT0001", "N", "2024", "Annual", "Yes", " no", "yes"],
                                              ["0504", "CT0001", "N", "2024", "Annual", "NO", "NO", "NO"]])
            + sheet(2, "Dataset_0504", header, [["0504", "CT0002", "N", "2024", "Annual", "NO", "YES", "YES"]]))
    t = tables(spark, [upload(1, "a.xlsx", 1), upload(2, "b.xlsx", 2)], rows)
    got = {x.entity_id: (x.referenceperiod, x.metric, x.score)
           for x in K.kri25_business_continuity(Returns(t, materialize=False)).collect()}
    assert got == {"CT0001": ("Annual", 4.0, 3), "CT0002": ("Annual", 6.0, 4)}


ACCRUED_SCHEMA = ("reportcode string, entity_id string, entityname string, referenceperiodyear long, "
                  "referenceperiod string, batch_id long, row_no long, loaded_at timestamp, "
                  "ssnit_employer_enrolment_number string, ghana_card_id string, value_d decimal(20,2)")


def test_kri19_unchanged_members(spark):
    from decimal import Decimal
    rows = [
        ("0405", "SCH000001", "N", 2024, "December", 1, 1, ts(5, 12), "E1", "G1", Decimal("10.00")),
        ("0405", "SCH000001", "N", 2024, "December", 1, 2, ts(5, 12), "E1", "G2", Decimal("20.00")),
        ("0405", "SCH000001", "N", 2024, "December", 1, 3, ts(5, 12), None, "G3", Decimal("30.00")),
        ("0405", "SCH000001", "N", 2025, "January", 2, 1, ts(5, 1, 2025), "E1", " G1 ", Decimal("10.00")),
        ("0405", "SCH000001", "N", 2025, "January", 2, 2, ts(5, 1, 2025), "E1", " G1 ", Decimal("10.00")),
        ("0405", "SCH000001", "N", 2025, "January", 2, 3, ts(5, 1, 2025), "E1", "G2", Decimal("21.00")),
        ("0405", "SCH000001", "N", 2025, "January", 2, 4, ts(5, 1, 2025), None, "G3", Decimal("30.00")),
        ("0405", "SCH000002", "N", 2025, "January", 3, 1, ts(5, 1, 2025), "E1", "G1", Decimal("10.00")),
    ]
    r = _returns(spark, accrued_benefits=spark.createDataFrame(rows, ACCRUED_SCHEMA))
    got = {x.entity_id: (x.referenceperiod, x.metric, x.score) for x in K.kri19_crediting_returns(r).collect()}
    assert got == {"SCH000001": ("January", 1.0, 4)}


HOLDINGS_SCHEMA = ("reportcode string, entity_id string, entityname string, referenceperiodyear long, "
                   "referenceperiod string, batch_id long, row_no long, loaded_at timestamp, "
                   "date_of_investment string, maturity_date string, reporting_date string, "
                   "coupon_rate_percent double, face_value_ghs decimal(20,2), market_value_ghs decimal(20,2), "
                   "accrued_interest_for_the_month decimal(20,2), amount_impaired_ghs decimal(20,2)")


def test_kri15_accrued_interest(spark):
    from decimal import Decimal
    # 364 face at rate 1 over 100 days: expected 100; the error is |expected - reported| / 364.
    rows = [
        ("0302", "SCH000001", "N", 2024, "October", 1, 1, ts(5), "23/07/2024", None, "31/10/2024", 1.0,
         Decimal("364.00"), None, Decimal("100.00"), None),
        ("0302", "SCH000002", "N", 2024, "October", 2, 1, ts(5), "23/07/2024", None, "31/10/2024", 1.0,
         Decimal("364.00"), None, Decimal("99.00"), None),
        ("0302", "SCH000003", "N", 2024, "October", 3, 1, ts(5), "N/A", None, "31/10/2024", 1.0,
         Decimal("364.00"), None, Decimal("99.00"), None),
    ]
    r = _returns(spark, holdings=spark.createDataFrame(rows, HOLDINGS_SCHEMA))
    got = {x.entity_id: (round(x.metric, 6), x.score) for x in K.kri15_accrued_interest(r).collect()}
    assert got == {"SCH000001": (0.0, 1), "SCH000002": (round(1 / 364, 6), 4)}


def test_mitigation_quarter_label_matches_months(spark):
    from schemescope.operators.scoring import attach_mitigation, mitigation_lookup
    from tests.builders import ENVELOPE, sheet, tables, upload
    header = ENVELOPE + ["KRI_ID_0004-Regulatory", "KRI_ID_0005-Regulatory"]
    rows = (sheet(1, "Dataset_0606", header, [["0606", "SCH000001", "N", "2024", "Q4", "2", "x"]])
            + sheet(2, "Dataset_0606", header, [["0606", "SCH000001", "N", "2024", "Q4", "3", "1"]]))
    t = tables(spark, [upload(1, "a.xlsx", 1), upload(2, "b.xlsx", 2)], rows)
    r = Returns(t, materialize=False)
    keys = spark.createDataFrame([("SCH000001", 2024, "November"), ("SCH000001", 2024, "March")],
                                 "entity_id string, referenceperiodyear long, referenceperiod string")
    got = {(x.referenceperiod, x.kri_id): (x.regulatory_mitigation, x.onsite_mitigation)
           for x in mitigation_lookup(r, keys).collect()}
    assert got[("November", "KRI_ID_0004")] == (2, None)
    assert got[("November", "KRI_ID_0005")] == (None, None)
    assert ("March", "KRI_ID_0004") not in got
    filed = attach_mitigation(r).collect()
    assert {x.referenceperiod for x in filed} == {"Q4"} and len(filed) == 29
