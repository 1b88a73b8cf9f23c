"""Indicators of two schemes (or trustees) on either side of a limit. All ids and values are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from schemescope.operators import indicators as K
from schemescope.operators.returns import Returns
from tests.builders import ENVELOPE, STAGED_SCHEMAS, sheet, tables, ts, upload

A, B = "SCH000001", "SCH000002"


def _sheets() -> list[tuple[str, str, str, list[str], list[list]]]:
    """(dataset, entity, period, columns, rows) of each filed workbook."""
    aum = ["Total Assets Under Management", "Investment receivables", "Total portfolio return (net return)"]
    prices = ["Date of valuation", "Unit price", "NPRA fees"]
    claims = ["Beneficiary Ghana Card ID No.", "Date of request", "Date of payment"]
    transfers = ["Date of receipt of accrued benefits", "Date of allocation of accrued benefits received"]
    unclaimed = ["Current value of accrued benefits", "Yearly projected withdrawals"]
    employees = ["ID number", "Name", "Grade", "Town", "Phone", "Mail"]
    yes = ["YES"] * len(K.SUBMISSION_COLUMNS)
    scans = [None] * len(K.SCAN_COLUMNS)
    return [
        ("0301", A, "December", aum, [["1000", "9.9", "12.9"]]),
        ("0301", B, "December", aum, [["1000", "10", "13"]]),
        ("0301", "PC0001", "December", aum, [["1000", "1", "1"]]),
        ("0301", "FM0001", "December", aum, [["999", "1", "1"]]),
        ("0603", A, "December", ["GFIM"], [["10"]]),
        ("0603", B, "December", ["GFIM"], [["10"]]),
        ("0303", A, "December", prices, [["01/12/2024", "1.0", "0.0033"], ["02/12/2024", "1.0", "0.001"]]),
        ("0303", B, "December", prices, [["02/12/2024", "1.1", "0.0034"], ["01/12/2024", "1.0", "0.001"],
                                         ["03/12/2024", "1.1", "0.001"]]),
        ("0403", A, "October", ["Number of contributors"], [["60"], ["40"]]),
        ("0403", B, "October", ["Number of contributors"], [["10"]]),
        ("0602", A, "October", ["Status"], [["Clear"]]),
        ("0602", B, "October", ["Status"], [["Clear"], ["Misleading"]]),
        ("0201", A, "October", transfers, [["01/10/2024", "06/10/2024"]]),
        ("0201", B, "October", transfers, [["01/10/2024", "07/10/2024"], ["01/10/2024", "02/10/2024"]]),
        ("0204", A, "October", claims, [["GHA-1", "01/08/2024", "30/09/2024"]]),
        ("0204", B, "October", claims, [["GHA-1", "01/08/2024", "01/10/2024"]]),
        ("0401", A, "October", ["Ghana card number"], [["GHA-1"]]),
        ("0402", A, "Annual", employees, [["GHA-7", "a", "b", "c", "d", "e"]]),
        ("0402", B, "Annual", employees, [["GHA-8", None, None, None, None, None]]),
        ("0205", A, "Q3", unclaimed, [["100", "1"]]),
        ("0205", A, "Q4", unclaimed, [["110", "1000"]]),
        ("0205", B, "Q3", unclaimed, [["100", "1"]]),
        ("0205", B, "Q4", unclaimed, [["111", "1000"]]),
        ("0605", A, "October", K.SUBMISSION_COLUMNS, [yes]),
        ("0605", B, "October", K.SUBMISSION_COLUMNS, [["NO", None, *yes[2:]]]),
        ("0503", "CT0001", "October", K.SCAN_COLUMNS, [["x"] * 3 + scans[3:]]),
        ("0503", "CT0002", "October", K.SCAN_COLUMNS, [["x"] * 4 + scans[4:]]),
    ]


def _complaints() -> list[tuple]:
    retiree = (K.LACK_OF_COMMUNICATION, K.UPCOMING_RETIREE)
    filed = {A: [retiree] * 4,
             B: [retiree] * 5 + [(K.UNPAID_TIER2, "active")] * 3 + [(K.INACCURATE_INFORMATION, "active")]}
    return [("0601", scheme, "N", 2024, "October", batch, i, ts(1, 11), f"C{i}", kind, status)
            for batch, (scheme, rows) in enumerate(filed.items(), 1) for i, (kind, status) in enumerate(rows, 1)]


def _holdings() -> list[tuple]:
    def holding(scheme, batch, row, maturity, value, impaired):
        return ("0302", scheme, "N", 2024, "December", batch, row, ts(5, 12), "01/12/2024", maturity, "31/12/2024", 1.0,
                Decimal(1), Decimal(value), Decimal(0), Decimal(impaired))

    return [holding(A, 1, 1, "31/12/2025", 200, 99), holding(A, 1, 2, "01/01/2026", 900, 0),
            holding(B, 2, 1, "31/12/2025", 499, 100)]


@pytest.fixture(scope="module")
def returns(spark) -> Returns:
    uploads, rows = [], []
    for i, (code, entity, period, columns, cells) in enumerate(_sheets(), 1):
        uploads.append(upload(i, f"{i}.xlsx", 1))
        rows += sheet(i, f"Dataset_{code}", ENVELOPE + columns, [[code, entity, "N", "2024", period, *c] for c in cells])
    return Returns(tables(spark, uploads, rows,
                          complaints=spark.createDataFrame(_complaints(), STAGED_SCHEMAS["complaints"]),
                          holdings=spark.createDataFrame(_holdings(), STAGED_SCHEMAS["holdings"])))


@pytest.mark.parametrize("indicator, first, second", [
    (K.kri02_unpaid_contributions, (0, 1), (0.3, 4)),
    (K.kri03_mis_selling, (0, 1), (1, 4)),
    (K.kri05_inaccurate_information, (0, 1), (1, 4)),
    (K.kri06_retiree_communication, (4, 1), (5, 2)),
    (K.kri08_portfolio_performance, (29, 1), (30, 2)),
    (K.kri09_valuation_changes, (0, 1), (1, 4)),
    (K.kri11_impairment, (0.099, 1), (0.1, 2)),
    (K.kri12_receivables, (0.99, 1), (1, 2)),
    (K.kri13_liquidity, (0.2, 4), (0.499, 1)),  # tier 2 against 0.2, tier 3 against 0.5
    (K.kri14_aum_reconciliation, (1, 4), (0, 1)),
    (K.kri16_fee_caps, (0, 1), (1, 4)),
    (K.kri18_transfer_delays, (5, 1), (6, 4)),
    (K.kri20_benefit_payment_delays, (60, 1), (61, 4)),
    (K.kri21_ghost_members, (0, 1), (1, 4)),
    (K.kri22_unclaimed_benefits, (0.01, 1), (0.011, 4)),
    (K.kri23_data_integrity, (0, 1), (5, 3)),
    (K.kri24_cyber_security, (3, 1), (4, 2)),
    (K.kri27_report_submission, (0, 1), (2, 4)),
    (K.kri29_complaint_rate, (4, 3), (90, 4)),
])
def test_scores_on_both_sides_of_a_limit(returns, indicator, first, second):
    got = {x.entity_id: (round(x.metric, 9), x.score) for x in indicator(returns).collect()}
    names = ("CT0001", "CT0002") if indicator is K.kri24_cyber_security else (A, B)
    assert got == dict(zip(names, (first, second)))
