"""Small hand-built inputs for tests. All names, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from schemescope.sources.tables import Tables

UTC = dt.timezone.utc

UPLOADS_SCHEMA = ("upload_id long, file_path string, file_name string, size_bytes long, created_at timestamp, "
                  "modified_at timestamp, received_at timestamp, read_error string")
SHEET_SCHEMA = "upload_id long, sheet_name string, row_no int, cells array<string>"
RULES_SCHEMA = "dataset_code_id string, datafield_name string, validation_rule string"

ENVELOPE = ["ReportCode", " Entity_ID ", "EntityName", "ReferencePeriodYear", "ReferencePeriod"]


def ts(day: int, month: int = 10, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, 12, 0, 0)


def register(spark: SparkSession) -> dict[str, DataFrame]:
    schemes = spark.createDataFrame(
        [(1, "SCH000001", "Alpha Scheme", 1, dt.date(2020, 1, 1)),
         (2, "SCH000002", "Beta Scheme", 2, dt.date(2020, 1, 1)),
         (3, "SCH000003", "Gamma Scheme", None, dt.date(2020, 1, 1)),
         (4, "SCH000004", "Delta Scheme", 99, dt.date(2020, 1, 1))],
        "id long, scheme_id string, scheme_name string, scheme_type_id long, registered_on date")
    types = spark.createDataFrame(
        [(1, "EMP-T2", 2, "tier two"), (2, "PER-T3", 3, "tier three"), (3, "OTHER", None, "untiered")],
        "id long, scheme_type_id_code string, tier_type int, description string")
    providers = spark.createDataFrame(
        [(10, "CT0001", "trustee", "Trust One", dt.date(2019, 1, 1)),
         (11, "CT0002", "trustee", "Trust Two", dt.date(2019, 1, 1)),
         (12, "PC0001", "custodian", "Custody One", dt.date(2019, 1, 1)),
         (13, "FM0001", "fund_manager", "Fund One", dt.date(2019, 1, 1))],
        "id long, provider_id string, role string, company_name string, licensed_on date")
    appointments = spark.createDataFrame(
        [(100, 1, 10, "trustee", True, dt.date(2020, 1, 1)),
         (101, 1, 12, "custodian", False, dt.date(2020, 1, 1)),
         (102, 1, 13, "fund_manager", True, dt.date(2020, 1, 1)),
         (103, 2, 11, "trustee", False, dt.date(2020, 1, 1)),
         (104, 2, 10, "trustee", True, dt.date(2021, 1, 1)),
         (105, 2, 11, "trustee", True, dt.date(2022, 1, 1))],
        "id long, scheme_ref long, provider_ref long, role string, is_active boolean, appointed_on date")
    return {"schemes": schemes, "scheme_types": types, "providers": providers, "appointments": appointments}


def rules(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows if rows is not None else [
        ("0301", "ReportCode", "Mandatory Field"),
        (" 0301", "Entity_ID ", "mandatory field "),
        ("0301", "Total Assets Under Management", "  Mandatory Field"),
        ("0301", "Bank Balances", "Optional"),
        ("0301", None, None),
        ("0301", "ReportCode", "Mandatory Field"),
    ]
    return spark.createDataFrame(rows, RULES_SCHEMA)


def sheet(upload_id: int, name: str, header: list, rows: list[list]) -> list[tuple]:
    out = [(upload_id, name, 0, header)]
    out += [(upload_id, name, i + 1, r) for i, r in enumerate(rows)]
    return out


def upload(upload_id: int, name: str, day: int, error: str | None = None) -> tuple:
    return (upload_id, f"inbox/{name}", name, 100, ts(1), ts(2), ts(day), error)


def aum_sheet(upload_id: int, entity: str, aum: str, header_extra=None, rows_extra=None) -> list[tuple]:
    header = ENVELOPE + ["Total Assets Under Management", "Bank Balances"] + (header_extra or [])
    row = ["0301", entity, "Name", "2024", "September", aum, "5"] + (rows_extra or [])
    return sheet(upload_id, "Dataset_0301", header, [row])


ENVELOPE_SCHEMA = ("reportcode string, entity_id string, entityname string, referenceperiodyear long, "
                   "referenceperiod string, batch_id long, row_no long, loaded_at timestamp")
STAGED_SCHEMAS = {
    "contributions": ENVELOPE_SCHEMA + ", surname string, first_name string, other_names string, "
    "social_security_number string, ghana_card_number string, employee_number string, date_of_birth string, "
    "employer_name string, hired_date string, pay_period string, contributions_allocation_date string, "
    "contributions_receipt_date string, original_date_earned string, contribution_amount decimal(20,2), "
    "contribution_receivables decimal(20,2), basic_salary decimal(20,2)",
    "complaints": ENVELOPE_SCHEMA + ", compliant_id_number string, type_of_complaints string, "
    "employment_status string",
    "holdings": ENVELOPE_SCHEMA + ", date_of_investment string, maturity_date string, reporting_date string, "
    "coupon_rate_percent double, face_value_ghs decimal(20,2), market_value_ghs decimal(20,2), "
    "accrued_interest_for_the_month decimal(20,2), amount_impaired_ghs decimal(20,2)",
    "accrued_benefits": ENVELOPE_SCHEMA + ", ssnit_employer_enrolment_number string, ghana_card_id string, "
    "value_d decimal(20,2)",
}


def tables(spark: SparkSession, uploads: list[tuple], sheet_rows: list[tuple], rule_rows=None,
           **given: DataFrame) -> Tables:
    """An inbox with its register; ``given`` replaces tables by name, which are empty otherwise."""
    frames = register(spark)
    for name, schema in STAGED_SCHEMAS.items():
        frames[name] = spark.createDataFrame([], schema)
    frames["uploads"] = spark.createDataFrame(uploads, UPLOADS_SCHEMA)
    frames["sheet_rows"] = spark.createDataFrame(sheet_rows, SHEET_SCHEMA)
    frames["field_rules"] = rules(spark, rule_rows)
    frames["dataset_columns"] = spark.createDataFrame(
        [("0301", "total assets under management", "number"), ("0301", "bank balances", "number"),
         ("0301", "corporate trustee", "text")], "dataset string, column_name string, data_type string")
    return Tables(spark, None, frames | given)


CONTRIB_SCHEMA = ("reportcode string, entity_id string, entityname string, referenceperiodyear long, "
                  "referenceperiod string, batch_id long, row_no long, loaded_at timestamp, "
                  "contributions_receipt_date string, contribution_amount decimal(20,2), employee_number string, "
                  "ghana_card_number string, employer_name string")


def contrib(entity, year, label, batch, row, loaded, receipt="05/10/2024", amount="10.00", emp="E1",
            card="C1", employer="Acme"):
    return ("0404", entity, "Name", year, label, batch, row, loaded, receipt,
            Decimal(amount) if amount is not None else None, emp, card, employer)
