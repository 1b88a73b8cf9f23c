"""Jobs that write: reruns add nothing, publishing twice changes nothing. Inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from schemescope.operators.returns import Returns
from schemescope.plans import jobs, warehouse
from tests.builders import ENVELOPE, aum_sheet, sheet, tables, upload


def _inbox(spark):
    header = ENVELOPE + ["Total Assets Under Management", "Bank Balances"]
    rows = (aum_sheet(1, "SCH000001", "100") + aum_sheet(2, "SCH000002", "200")
            + sheet(3, "Dataset_0301", header, [["0301", "SCH000001", "N", "2024", "October", "300", "1"]]))
    return tables(spark, [upload(1, "a.xlsx", 1), upload(2, "b.xlsx", 2), upload(3, "c.xlsx", 3)], rows)


def test_staging_rerun_adds_nothing(spark):
    t = _inbox(spark)
    root = tempfile.mkdtemp(prefix="stage-test-")
    first = jobs.run_staging(t, root, run_id=1).count()
    assert first > 0
    assert jobs.run_staging(t, root, run_id=2).count() == 0
    staged = jobs.read_dataset(t, root, "0301")
    assert staged.select("batch_id").distinct().count() == 3
    types = dict(staged.select("cells.*").dtypes)
    assert types["total assets under management"].startswith("decimal") and types["entity_id"] == "string"
    assert staged.filter("size(unparsed) > 0").count() == 0
    assert spark.read.parquet(f"{root}/load_control/ledger").count() == 3
    committed = jobs.committed_stage(spark, root)
    assert committed.count() == 3
    r = Returns(t, staged=committed)
    from schemescope.operators import indicators as K
    assert {x.entity_id for x in K.kri10_investment_limits(r).collect()} == {"SCH000001", "SCH000002"}


def test_retry_of_a_run_keeps_what_it_staged_before(spark):
    rows = {i: aum_sheet(i, "SCH000001", str(100 * i)) for i in (1, 2)}
    rows[3] = aum_sheet(3, "SCH000002", "n/a", ["Corporate Trustee"], ["Trust One"])  # text in a number column
    files = [upload(i, f"{i}.xlsx", i) for i in (1, 2, 3)]
    root = tempfile.mkdtemp(prefix="retry-test-")
    jobs.run_staging(tables(spark, files[:2], rows[1] + rows[2]), root, run_id=1)
    t = tables(spark, files, rows[1] + rows[2] + rows[3])
    jobs.run_staging(t, root, run_id=1)
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/load_control/ledger").select("upload_id").collect()) == [1, 2, 3]
    staged = {r.batch_id: r for r in jobs.read_dataset(t, root, "0301").collect()}
    assert sorted(staged) == [1, 2, 3]
    assert staged[3].cells["corporate trustee"] == "Trust One" and staged[1].cells["corporate trustee"] is None
    assert staged[3].cells["total assets under management"] is None
    assert staged[3].unparsed == {"total assets under management": "n/a"}
    assert jobs.committed_stage(spark, root).count() == 3


def test_snapshot_twice_keeps_two_copies(spark):
    t = _inbox(spark)
    root = tempfile.mkdtemp(prefix="snap-test-")
    jobs.snapshot_register(t, root, 1)
    counts = {r.table_name: r.rows for r in jobs.snapshot_register(t, root, 2).collect()}
    assert counts == {"schemes": 4, "scheme_types": 3, "providers": 4, "appointments": 6}
    assert spark.read.parquet(f"{root}/stage/register/schemes").count() == 8


def test_publish_twice_changes_nothing(spark):
    t = _inbox(spark)
    r = Returns(t)
    root = tempfile.mkdtemp(prefix="publish-test-")
    jobs.run_scoring(r, root, 7, dt.datetime(2025, 1, 1))
    jobs.publish(r, root, 7, dt.date(2025, 1, 1), "Valid")

    def snapshot():
        out = {}
        for name in warehouse.TABLES:
            if name.startswith("datamart/"):
                df = spark.read.parquet(f"{root}/{name}")
                out[name] = sorted(str(tuple(x)) for x in df.collect())
        return out

    before = snapshot()
    jobs.publish(r, root, 7, dt.date(2025, 1, 1), "Valid")
    assert snapshot() == before
    snap = spark.read.parquet(f"{root}/datamart/calculation_parameter_value")
    assert snap.filter(F.col("calc_id") == 7).count() == 3 * 29
    facts = spark.read.parquet(f"{root}/datamart/fact_scheme_ri")
    assert facts.filter(F.col("kri_id") == "KRI_ID_0010").count() == 2


def test_rule_refresh_replaces_by_version(spark):
    t = _inbox(spark)
    root = tempfile.mkdtemp(prefix="rules-test-")
    first = jobs.refresh_rules(t, root, 1).count()
    fewer = t.with_frames(field_rules=t.field_rules.filter(F.col("datafield_name") != "Entity_ID "))
    assert jobs.refresh_rules(fewer, root, 2).count() == first - 1
    versions = spark.read.parquet(f"{root}/load_control/mandatory_fields").select("rules_version").distinct()
    assert sorted(r[0] for r in versions.collect()) == [1, 2]


def test_latest_periods_never_go_back(spark):
    from schemescope.sources.tables import Tables
    from tests.builders import register
    t = Tables(spark, None, register(spark))
    root = tempfile.mkdtemp(prefix="latest-test-")

    def run(day, *periods):
        scores = spark.createDataFrame([("scheme", e, y, p) for e, y, p in periods],
                                       "entity_kind string, entity_id string, referenceperiodyear long, referenceperiod string")
        rows = warehouse.refresh_latest_kri(t, root, scores, day).collect()
        return {r.entity_id[-1]: (r.referenceperiodyear, r.referenceperiod, r.set_on.month, r.writes) for r in rows}

    first, second, third = dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1)
    assert run(first, ("SCH000001", 2024, "March"), ("SCH000002", 2024, "Q1")) == {
        "1": (2024, "March", 4, 1), "2": (2024, "Q1", 4, 1)}
    after = {"1": (2024, "March", 4, 1), "2": (2024, "March", 7, 2), "3": (2023, "Annual", 7, 1)}
    again = [("SCH000001", 2024, "January"), ("SCH000002", 2024, "March"), ("SCH000003", 2023, "Annual")]
    assert run(second, *again) == after
    assert run(second, *again) == after  # a repeated run changes nothing
    assert run(third, ("SCH000003", 2024, "May")) == after | {"3": (2024, "May", 10, 2)}
    assert run(first, ("SCH000001", 2024, "March"), ("SCH000002", 2024, "Q1"))["1"] == (2024, "March", 4, 1)
    assert {r.entity_id[-1]: r.writes for r in warehouse.stored_latest_kri(spark, root).collect()} == {"1": 1, "2": 2, "3": 2}
