"""Spark queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

import schemescope.queries as q
from schemescope.sources.tables import load_tables
from schemescope.sql import ORACLE_SQL
from schemescope.streaming.contributions import contribution_totals, final_totals


def _batch_contribution_totals(spark, root):
    """The streaming totals' aggregation run as a batch over the whole table."""
    return final_totals(contribution_totals(load_tables(spark, root).contributions))


# Queries whose registered form streams; their batch form is compared here.
BATCH_FORMS = {"stream_contribution_totals": _batch_contribution_totals}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf01, name):
    df = (BATCH_FORMS.get(name) or getattr(q, name))(spark, sf01)
    cols, expected = duck(sf01, ORACLE_SQL[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(want)
    assert got == want
