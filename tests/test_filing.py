from __future__ import annotations

from schemescope.operators.filing import current_period, filed_rows, latest_batch, normalize_envelope
from schemescope.operators.returns import Returns
from tests.builders import CONTRIB_SCHEMA, contrib, tables, ts


def _rows(spark, rows):
    return normalize_envelope(spark.createDataFrame(rows, CONTRIB_SCHEMA))


def test_newest_batch_wins_and_case_does_not_matter(spark):
    rows = [
        contrib("SCH1", 2024, "September", 10, 1, ts(1)),
        contrib("SCH1", 2024, "September", 10, 2, ts(1)),
        contrib(" sch1", 2024, "september ", 20, 1, ts(5)),   # correction, odd case and spaces
        contrib(" sch1", 2024, "september ", 20, 1, ts(5)),   # the same row stored twice
        contrib("SCH1", 2024, "October", 30, 1, ts(9)),
    ]
    lb = {(r.entity_id, r.referenceperiod): (r.batch_id, r.rows) for r in latest_batch(_rows(spark, rows)).collect()}
    assert lb == {("SCH1", "September"): (20, 2), ("SCH1", "October"): (30, 1)}
    assert sorted(r.batch_id for r in filed_rows(_rows(spark, rows)).collect()) == [20, 20, 30]


def test_older_batch_changes_nothing(spark):
    base = [contrib("SCH1", 2024, "September", 20, 1, ts(5))]
    older = base + [contrib("SCH1", 2024, "September", 5, 1, ts(1))]
    assert latest_batch(_rows(spark, base)).collect() == latest_batch(_rows(spark, older)).collect()


def test_late_correction_becomes_current(spark):
    rows = [
        contrib("SCH1", 2024, "March", 1, 1, ts(1, 4)),
        contrib("SCH1", 2024, "June", 2, 1, ts(1, 7)),
        contrib("SCH1", 2024, "March", 3, 1, ts(20, 9)),
    ]
    cur = current_period(_rows(spark, rows)).collect()
    assert [(r.referenceperiod, r.month, r.quarter, r.batch_id) for r in cur] == [("March", 3, "Q1", 3)]


def test_ties_on_time_go_to_greater_batch(spark):
    rows = [contrib("SCH1", 2024, "May", 7, 1, ts(3)), contrib("SCH1", 2024, "May", 8, 1, ts(3))]
    assert latest_batch(_rows(spark, rows)).first().batch_id == 8


def test_large_returns_are_not_shuffled_to_find_the_current_rows(spark):
    rows = spark.createDataFrame([contrib("SCH000001", 2024, "October", 1, 1, ts(1))], CONTRIB_SCHEMA)
    _, current = Returns(tables(spark, [], [], contributions=rows)).month("0404")
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3  # newest batches, current periods and registered schemes
    assert "SortMergeJoin" not in plan
    assert current.count() == 1
