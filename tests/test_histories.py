"""Histories over small returns. All schemes, members and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from schemescope.operators import histories
from schemescope.sources.tables import Tables
from tests.builders import register

ENVELOPE = "entity_id string, referenceperiodyear long, referenceperiod string, batch_id long, row_no long, loaded_at timestamp, "


@pytest.fixture
def tables(spark):
    """Builds tables from rows of (entity, year, label, batch, row, other columns...); later batches load later."""
    def build(**returns):
        made = {name: spark.createDataFrame(
            [(*r[:5], dt.datetime(2024, 1, 1) + dt.timedelta(hours=r[3]), *r[5:]) for r in rows], ENVELOPE + columns)
            for name, (columns, rows) in returns.items()}
        return Tables(spark, frames=register(spark) | made)
    return build


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_gaps_count_only_months_that_the_scheme_filed(tables):
    def row(month, batch, row, member, amount, entity="SCH000001"):
        return entity, 2023, month, batch, row, member, None if amount is None else Decimal(amount)
    t = tables(contributions=("employee_number string, contribution_amount decimal(20,2)", [
        row("October", 1, 1, "m1", 5), row("October", 1, 1, "m1", 5), row("October", 1, 2, " m1 ", 2),
        row("november ", 2, 1, "m2", 9),  # December was never filed
        ("sch000001 ", 2024, "January", 3, 1, "m1", Decimal(0)), ("SCH000001", 2024, "January", 3, 2, "m2", Decimal(9)),
        ("SCH000001", 2024, "February", 4, 1, "m1", Decimal(5)), ("SCH000001", 2024, "Q1", 5, 1, "m1", Decimal(5)),
        ("SCH000001", 2024, "February", 4, 2, None, Decimal(5)), ("SCH000001", 2024, "February", 4, 3, " ", None),
        row("October", 6, 1, "m1", 5, "SCH999999")]))
    october = 2023 * 12 + 9
    assert rows_of(histories.contribution_gaps(t)) == [("SCH000001", "m1", october + 1, october + 3, 2, Decimal(7))]


def test_cases_that_a_scheme_stopped_listing_are_dropped(tables):
    def row(month, row, case, status, received=None):
        return "SCH000001", 2024, month, {"January": 1, "February": 2}[month], row, case, received, " Delay ", status
    t = tables(complaints=("compliant_id_number string, date_of_receipt_of_complaint string, type_of_complaints string, "
                           "status_of_complaint string", [
                               row("January", 1, "a", "Open", "3/1/2024"), row("February", 1, "a", "Open", "N/A"),
                               row("January", 2, "b", "Open"), row("January", 3, "c", "open"), row("January", 4, "c", "RESOLVED "),
                               row("January", 5, None, "Open"), row("February", 2, "d", None)]))
    got = {r.case_id: (r.listings, r.received, r.complaint_type, r.outcome) for r in histories.complaint_cases(t).collect()}
    assert got == {"a": (2, dt.date(2024, 1, 3), "Delay", "OPEN"), "b": (1, None, "Delay", "DROPPED"),
                   "c": (1, None, "Delay", "RESOLVED"), "d": (1, None, "Delay", "OPEN")}


HOLDINGS = ("investment_id string, maturity_date string, market_value_ghs decimal(20,2), issuer_name string, "
            "amount_impaired_ghs decimal(20,2)")


def test_movements_explain_the_change_of_value(tables):
    def row(month, batch, row, investment, matures, value):
        return "SCH000002", 2024, month, batch, row, investment, matures, None if value is None else Decimal(value), "x", None
    t = tables(holdings=(HOLDINGS, [
        row("January", 1, 1, "kept", None, 100), row("January", 1, 2, "due", "31/03/2024", 40),
        row("January", 1, 3, "sold", "01/04/2024", 30), row("January", 1, 4, None, "N/A", 7), row("January", 1, 5, " ", None, 1),
        row("March", 2, 1, "kept", None, 90), row("March", 2, 2, "new", None, 25), row("March", 2, 3, "empty", None, None)]))
    assert [tuple(map(int, r[1:])) for r in rows_of(histories.portfolio_movements(t))] == [
        (2024, 3, 178, 25, 40, 38, -10, 115)]


def test_accounts_carry_the_last_value_over_quarters(tables):
    def benefit(month, batch, value, row=1):
        return "SCH000001", 2024, month, batch, row, "m1", Decimal(3), Decimal(1), Decimal(0), value and Decimal(value)
    t = tables(
        contributions=("employee_number string, contribution_amount decimal(20,2)", [
            ("SCH000001", 2024, "May", 1, 1, "m1", Decimal(3)), ("SCH000001", 2024, "May", 1, 2, "m2", None)]),
        accrued_benefits=("scheme_enrolment_id string, contribution_a decimal(20,2), gain_b decimal(20,2), "
                          "withdrawal_c decimal(20,2), value_d decimal(20,2)",
                          [benefit("January", 11, 9), benefit("March", 12, 4), benefit("July", 13, None), benefit("December", 14, 6)]))
    got = {(r.member, r.referenceperiod): (r.paid, r.valued_month, r.value, r.opening, r.difference)
           for r in histories.member_accounts(t).collect()}
    assert got == {("m1", "Q1"): (None, 3, 4, None, 0), ("m1", "Q2"): (3, None, None, 4, None),
                   ("m1", "Q3"): (None, 7, None, 4, None), ("m1", "Q4"): (None, 12, 6, None, 2),
                   ("m2", "Q2"): (None, None, None, None, None)}


def test_exposure_keeps_missing_issuers_and_periods(tables):
    def row(entity, batch, row, issuer, value, label="January"):
        return entity, 2024, label, batch, row, "i", None, None if value is None else Decimal(value), issuer, Decimal(1)
    t = tables(holdings=(HOLDINGS, [
        row("SCH000001", 1, 1, "Bank ", 30), row("SCH000001", 1, 2, None, 10), row("SCH000002", 2, 1, "BANK", 60),
        row("SCH000003", 3, 1, "Bank", None), row("SCH000001", 4, 1, "Bank", 0, None)]))
    got = {(r.referenceperiod, r.issuer): (r.market_value, r.impaired, r.schemes, r.share, r.top_share)
           for r in histories.issuer_exposure(t).collect()}
    assert got == {("January", "BANK"): (90, 3, 3, 0.9, 1.0), ("January", None): (10, 1, 1, 0.1, 0.25),
                   (None, "BANK"): (0, 1, 1, None, None)}
