"""Approximate reports against exact brute-force answers on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import schemescope.queries as q
from schemescope.operators.filing import filed_rows, normalize_envelope
from schemescope.sources.tables import load_tables


def test_approx_distinct_members_within_bounds(spark, sf01):
    got = {(r.entity_id, r.referenceperiodyear, r.referenceperiod): r.members
           for r in q.approx_distinct_members(spark, sf01).collect()}
    rows = normalize_envelope(load_tables(spark, sf01).contributions)
    exact = {(r.entity_id, r.referenceperiodyear, r.referenceperiod): r.n for r in
             rows.groupBy("entity_id", "referenceperiodyear", "referenceperiod")
             .agg(F.count_distinct("ghana_card_number").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.1 * n


def test_contribution_quantiles_rank_error(spark, sf01):
    got = {(r.entity_id, r.referenceperiodyear, r.referenceperiod): r for r in
           q.contribution_quantiles(spark, sf01).collect()}
    rows = filed_rows(normalize_envelope(load_tables(spark, sf01).contributions)).filter(
        F.col("contribution_amount").isNotNull())
    groups = (rows.groupBy("entity_id", "referenceperiodyear", "referenceperiod")
              .agg(F.sort_array(F.collect_list("contribution_amount")).alias("v")).collect())
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.entity_id, g.referenceperiodyear, g.referenceperiod)]
        n = len(g.v)
        assert r.n == n
        for p, val in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in g.v if x < val)
            hi = sum(1 for x in g.v if x <= val)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_correction_filings_are_late(spark, sf01):
    rows = q.correction_filings(spark, sf01).collect()
    assert all(r.latest_before > r.period_index for r in rows)
    assert all(r.lag_days > 0 for r in rows)
