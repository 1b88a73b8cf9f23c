"""Data-quality and monitoring reports over the staged returns.

These read the four large staged returns directly. Each is a partial
aggregation to a small per-batch or per-period table followed by work on that
table, so a scheme holding a large share of the rows never lands whole in one
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import day_of_month
from ..functions.periods import month_number, period_index
from ..functions.text import strip
from ..session import bounded_broadcast
from ..sources.tables import STAGED_RETURNS, Tables
from .filing import filed_rows, normalize_envelope


def repeated_staged_rows(t: Tables) -> DataFrame:
    """Per return and batch: (batch_id, row_no) keys stored more than once and the extra rows."""
    parts = []
    for name in STAGED_RETURNS:
        k = (t[name].groupBy("reportcode", "batch_id", "row_no").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > 1))
        parts.append(k.groupBy(F.col("reportcode").alias("dataset"), "batch_id")
                     .agg(F.count(F.lit(1)).alias("keys"), F.sum(F.col("n") - 1).alias("extra_rows")))
    return reduce(DataFrame.unionByName, parts)


def _batches(t: Tables) -> DataFrame:
    """Per return and batch: entity of its first row, greatest period, earliest load time."""
    parts = []
    for name in STAGED_RETURNS:
        rows = t[name].select(
            "reportcode", "batch_id", "row_no", "loaded_at", "entity_id",
            period_index(F.col("referenceperiodyear"), month_number(F.col("referenceperiod"))).alias("pidx"))
        parts.append(rows.groupBy(F.col("reportcode").alias("dataset"), "batch_id").agg(
            F.min_by("entity_id", "row_no").alias("entity_id"),
            F.max("pidx").alias("period_index"),
            F.min("loaded_at").alias("batch_time")))
    b = reduce(DataFrame.unionByName, parts)
    return b.withColumn("entity_id", F.upper(strip(F.col("entity_id"))))


def correction_filings(t: Tables) -> DataFrame:
    """Batches that re-file a period older than one the scheme had already filed.

    ``latest_before`` is the greatest period filed by an earlier batch of the
    same return and entity; ``lag_days`` runs from the end of the corrected
    month to the batch's load time. The running maximum is a window over one
    entity's batches (a few per month), not over rows.
    """
    b = _batches(t).filter(F.col("period_index").isNotNull())
    w = (Window.partitionBy("dataset", "entity_id").orderBy("batch_time", "batch_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("latest_before", F.max("period_index").over(w))
    late = b.filter(F.col("latest_before") > F.col("period_index"))
    month_end = F.last_day(F.make_date((F.col("period_index") / 12).cast("int"),
                                       (F.col("period_index") % 12 + 1).cast("int"), F.lit(1)))
    return late.select("dataset", "batch_id", "entity_id", F.col("period_index").cast("long"),
                       F.col("latest_before").cast("long"),
                       F.datediff(F.to_date("batch_time"), month_end).cast("long").alias("lag_days"))


def missing_returns(t: Tables) -> DataFrame:
    """Months between a scheme's first and last report of a return with no row of it."""
    schemes = t.schemes.select(F.col("scheme_id").alias("entity_id"))
    parts = []
    for name in STAGED_RETURNS:
        p = (t[name].select(F.col("reportcode").alias("dataset"), F.upper(strip(F.col("entity_id"))).alias("entity_id"),
                            period_index(F.col("referenceperiodyear"), month_number(F.col("referenceperiod")))
                            .alias("pidx"))
             .filter(F.col("pidx").isNotNull()).distinct())
        parts.append(p)
    have = reduce(DataFrame.unionByName, parts).join(bounded_broadcast(schemes), "entity_id", "left_semi")
    span = have.groupBy("dataset", "entity_id").agg(F.min("pidx").alias("lo"), F.max("pidx").alias("hi"))
    months = span.select("dataset", "entity_id", F.explode(F.sequence("lo", "hi")).alias("pidx"))
    gaps = months.join(have, ["dataset", "entity_id", "pidx"], "left_anti")
    return gaps.select("dataset", "entity_id", F.floor(F.col("pidx") / 12).cast("long").alias("year"),
                       (F.col("pidx") % 12 + 1).cast("int").alias("month"))


def _period_groups(df: DataFrame) -> DataFrame:
    return normalize_envelope(df)


def approx_distinct_members(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct contributing members per scheme and month (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the sketch. The sketch is
    mergeable, so partial aggregates of a very large scheme combine without
    moving its rows. Groups with an estimate below 120, so all with fewer than
    100 members, are counted exactly.
    """
    rows = _period_groups(t.contributions)
    keys = ["entity_id", "referenceperiodyear", "referenceperiod"]
    found = rows.groupBy(*keys).agg(F.approx_count_distinct("ghana_card_number", rsd).alias("members"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    few = rows.alias("r").join(found.filter("members < 120").alias("f"), same, "left_semi")
    exact = few.groupBy(*keys).agg(F.count_distinct("ghana_card_number").alias("members"))
    return found.filter("members >= 120").unionByName(exact)


def contribution_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of contribution amounts per scheme and month.

    Uses the newest batch of each month. ``percentile_approx`` with accuracy
    10000 keeps the rank error within n/10000, well inside one percent.
    """
    rows = filed_rows(_period_groups(t.contributions)).filter(F.col("contribution_amount").isNotNull())
    q = F.percentile_approx("contribution_amount", [0.5, 0.9], accuracy)
    return (rows.groupBy("entity_id", "referenceperiodyear", "referenceperiod")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("entity_id", "referenceperiodyear", "referenceperiod", "n",
                    F.col("q")[0].cast("decimal(20,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(20,2)").alias("p90")))


def employer_remittances(t: Tables) -> DataFrame:
    """Per scheme, employer and month: amount remitted, members covered, latest receipt day."""
    schemes = t.schemes.select(F.col("scheme_id").alias("entity_id"))
    rows = filed_rows(_period_groups(t.contributions)).join(bounded_broadcast(schemes), "entity_id", "left_semi")
    out = (rows.groupBy("entity_id", "referenceperiodyear", "referenceperiod",
                        strip(F.col("employer_name")).alias("employer_name"))
           .agg(F.sum("contribution_amount").cast("decimal(38,2)").alias("amount"),
                F.count_distinct("employee_number").alias("members"),
                F.max(day_of_month(F.col("contributions_receipt_date"))).cast("int").alias("latest_day")))
    return out.withColumn("late", F.col("latest_day") > 14)


# Reference SQL (DuckDB) of the reports above, used to test the Spark plans.
REPEATED_STAGED_ROWS_SQL = " UNION ALL ".join(f"""
SELECT reportcode AS dataset, batch_id, count(*) AS keys, sum(n - 1) AS extra_rows
FROM (SELECT reportcode, batch_id, row_no, count(*) AS n FROM {t} GROUP BY reportcode, batch_id, row_no HAVING n > 1)
GROUP BY reportcode, batch_id""" for t in STAGED_RETURNS)

MISSING_RETURNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(f"""
SELECT * FROM (
WITH p AS (
  SELECT DISTINCT reportcode AS dataset, upper(trim(entity_id)) AS entity_id,
         referenceperiodyear * 12 + m.m - 1 AS pidx
  FROM {t} JOIN (VALUES ('january',1),('february',2),('march',3),('april',4),('may',5),('june',6),('july',7),
                        ('august',8),('september',9),('october',10),('november',11),('december',12)) AS m(name, m)
    ON lower(trim(referenceperiod)) = m.name
  WHERE upper(trim(entity_id)) IN (SELECT scheme_id FROM schemes)),
span AS (SELECT dataset, entity_id, min(pidx) AS lo, max(pidx) AS hi FROM p GROUP BY dataset, entity_id),
allm AS (SELECT dataset, entity_id, unnest(range(lo, hi + 1)) AS pidx FROM span)
SELECT allm.dataset, allm.entity_id, CAST(floor(allm.pidx / 12) AS BIGINT) AS year,
       CAST(allm.pidx % 12 + 1 AS INTEGER) AS month
FROM allm LEFT JOIN p ON allm.dataset = p.dataset AND allm.entity_id = p.entity_id AND allm.pidx = p.pidx
WHERE p.pidx IS NULL)""" for t in STAGED_RETURNS) + ")"
