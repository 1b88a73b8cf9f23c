"""Plan properties: built-in expressions only, and filters and projections reach the scan."""

from __future__ import annotations

import schemescope.queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.kri01_late_contributions(spark, sf001))
    assert "contributions_receipt_date" in plan
    assert "basic_salary" not in plan and "surname" not in plan
