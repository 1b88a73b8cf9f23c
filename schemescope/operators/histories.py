"""Histories of members, complaints and investments over successive returns.

All read rows that stand after the filing rule, of registered schemes only, and
count a row once however often it is stored. Rows are first summed to one per
member, case or investment and month. What a scheme filed in which month is a
small table of its own, so the months between two others are found by plain
joins on it, without comparing ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import parse_date
from ..functions.periods import month_number, period_index, quarter_label
from ..functions.text import strip
from ..session import bounded_broadcast
from ..sources.tables import Tables
from .filing import filed_rows, normalize_envelope

MONEY = "decimal(38,2)"


def _standing_rows(t: Tables, name: str, *columns: str) -> DataFrame:
    """Filed rows of registered schemes with ``columns`` and the index of their month (null for other labels)."""
    rows = t[name].select("entity_id", "referenceperiodyear", "referenceperiod", "batch_id", "row_no", "loaded_at", *columns)
    schemes = t.schemes.select(F.col("scheme_id").alias("entity_id"))
    return (filed_rows(normalize_envelope(rows)).join(bounded_broadcast(schemes), "entity_id", "left_semi")
            .dropDuplicates(["batch_id", "row_no"])
            .withColumn("at", period_index(F.col("referenceperiodyear"), month_number(F.col("referenceperiod")))))


def _filed_months(rows: DataFrame) -> DataFrame:
    """Per scheme and month with rows: its position among them, and the months before and after it."""
    w = Window.partitionBy("entity_id").orderBy("at")
    return (rows.select("entity_id", "at").distinct()
            .select("entity_id", "at", F.row_number().over(w).alias("position"), F.lag("at").over(w).alias("before"),
                    F.lead("at").over(w).alias("after")))


def _money(c: Column, name: str) -> Column:
    return F.sum(c).cast(MONEY).alias(name)


def contribution_gaps(t: Tables) -> DataFrame:
    """Months without a contribution between two paid months of a member.

    A member is paid in a month whose amounts sum to more than 0. Only months in
    which the scheme filed contributions count. ``first_missed`` and
    ``last_missed`` are year * 12 + month - 1, ``last_amount`` is what was paid
    last before the gap.
    """
    rows = _standing_rows(t, "contributions", "employee_number", "contribution_amount").filter("at is not null")
    paid = (rows.withColumn("employee_number", strip("employee_number")).filter("employee_number <> ''")
            .groupBy("entity_id", "employee_number", "at").agg(_money(F.col("contribution_amount"), "amount"))
            .filter("amount > 0").join(_filed_months(rows), ["entity_id", "at"]))
    last = F.lag(F.struct("position", "after", "amount")).over(
        Window.partitionBy("entity_id", "employee_number").orderBy("at"))
    return (paid.withColumn("last", last).withColumn("missed", (F.col("position") - F.col("last.position") - 1).cast("long"))
            .filter("missed > 0")
            .select("entity_id", "employee_number", F.col("last.after").alias("first_missed"),
                    F.col("before").alias("last_missed"), "missed", F.col("last.amount").alias("last_amount")))


def complaint_cases(t: Tables) -> DataFrame:
    """Every complaint followed through the monthly returns.

    A case is RESOLVED if its last row says so, OPEN if the scheme's latest return
    still lists it, and DROPPED if the scheme stopped listing it unresolved.
    """
    rows = _standing_rows(t, "complaints", "compliant_id_number", "date_of_receipt_of_complaint", "type_of_complaints",
                          "status_of_complaint").filter("at is not null")
    latest = rows.groupBy("entity_id").agg(F.max("at").alias("latest"))
    last = F.struct(strip("type_of_complaints").alias("complaint_type"), strip("status_of_complaint").alias("status"))
    cases = (rows.withColumn("case_id", strip("compliant_id_number")).filter("case_id <> ''")
             .groupBy("entity_id", "case_id")
             .agg(F.min("at").alias("first_listed"), F.max("at").alias("last_listed"),
                  F.count_distinct("at").alias("listings"),
                  F.min(parse_date(F.col("date_of_receipt_of_complaint"))).alias("received"),
                  F.max_by(last, F.struct("at", "row_no")).alias("last")))
    outcome = (F.when(F.lower("last.status") == "resolved", "RESOLVED")
               .when(F.col("last_listed") == F.col("latest"), "OPEN").otherwise("DROPPED"))
    return cases.join(latest, "entity_id").select("entity_id", "case_id", "first_listed", "last_listed", "listings",
                                                  "received", "last.*", outcome.alias("outcome"))


def portfolio_movements(t: Tables) -> DataFrame:
    """Why the value of a scheme's investments changed since the month it filed before.

    opening + added - matured - exited + revalued = closing. An investment that is
    gone matured if its maturity date was not after the end of the month; all others
    that are gone, also those without a date, exited.
    """
    rows = _standing_rows(t, "holdings", "investment_id", "maturity_date", "market_value_ghs").filter("at is not null")
    held = (rows.groupBy("entity_id", "at", F.coalesce(strip("investment_id"), F.lit("")).alias("investment"))
            .agg(_money(F.coalesce("market_value_ghs", F.lit(0)), "value"),
                 F.max(parse_date(F.col("maturity_date"))).alias("matures"))
            .join(_filed_months(rows), ["entity_id", "at"]))
    # a month's investments close that month and open the next one
    none = F.lit(None)
    closing = F.struct("at", F.col("value").alias("now"), none.cast(MONEY).alias("then"), none.cast("date").alias("matures"))
    opening = F.struct(F.col("after").alias("at"), none.cast(MONEY).alias("now"), F.col("value").alias("then"), "matures")
    both = (held.select("entity_id", "investment", F.explode(F.array(
                F.when(F.col("before").isNotNull(), closing), F.when(F.col("after").isNotNull(), opening))).alias("side"))
            .filter("side is not null").select("entity_id", "investment", "side.*")
            .groupBy("entity_id", "at", "investment")
            .agg(F.max("now").alias("now"), F.max("then").alias("then"), F.max("matures").alias("matures")))
    year, month = F.floor(F.col("at") / 12).cast("long"), (F.col("at") % 12 + 1).cast("int")
    due = F.coalesce(F.col("matures") <= F.last_day(F.make_date(year.cast("int"), month, F.lit(1))), F.lit(False))
    new, gone = F.col("then").isNull(), F.col("now").isNull()

    def part(which: Column, value: Column, name: str) -> Column:
        return _money(F.when(which, value).otherwise(0), name)

    return (both.groupBy("entity_id", "at")
            .agg(part(~new, F.col("then"), "opening"), part(new, F.col("now"), "added"),
                 part(gone & due, F.col("then"), "matured"), part(gone & ~due, F.col("then"), "exited"),
                 part(~new & ~gone, F.col("now") - F.col("then"), "revalued"), part(~gone, F.col("now"), "closing"))
            .select("entity_id", year.alias("referenceperiodyear"), month.alias("month"), "opening", "added", "matured",
                    "exited", "revalued", "closing"))


def member_accounts(t: Tables) -> DataFrame:
    """Quarterly account of every member: contributions paid beside the accrued benefits reported.

    Benefits are those of the last month of the quarter that reports any for the
    member. ``opening`` is the value of the latest earlier quarter that has them.
    ``difference`` is what the reported value exceeds its own parts by.
    """
    keys = ["entity_id", "member", "referenceperiodyear", "referenceperiod"]
    month = (F.col("at") % 12 + 1).cast("int")
    quarter = quarter_label(F.ceil(month / 3).cast("int")).alias("referenceperiod")

    def of_members(name: str, member: str, *columns: str) -> DataFrame:
        rows = _standing_rows(t, name, member, *columns).filter("at is not null")
        return rows.withColumn("member", strip(member)).filter("member <> ''")

    paid = (of_members("contributions", "employee_number", "contribution_amount")
            .groupBy("entity_id", "member", "referenceperiodyear", quarter)
            .agg(_money(F.col("contribution_amount"), "paid")))
    parts = {"contributed": "contribution_a", "gained": "gain_b", "withdrawn": "withdrawal_c", "value": "value_d"}
    valued = (of_members("accrued_benefits", "scheme_enrolment_id", *parts.values())
              .groupBy("entity_id", "member", "referenceperiodyear", "at")
              .agg(*[_money(F.col(c), name) for name, c in parts.items()])
              .groupBy("entity_id", "member", "referenceperiodyear", quarter)
              .agg(F.max_by(F.struct(month.alias("valued_month"), *parts), "at").alias("last")).select(*keys, "last.*"))
    earlier = (Window.partitionBy("entity_id", "member").orderBy("referenceperiodyear", "referenceperiod")
               .rowsBetween(Window.unboundedPreceding, -1))
    opening = F.last(F.when(F.col("valued_month").isNotNull(), F.struct("value")), ignorenulls=True).over(earlier)
    difference = F.col("value") - (F.col("contributed") + F.col("gained") - F.col("withdrawn"))
    return paid.join(valued, keys, "full").select(
        *keys, "paid", "valued_month", *parts, opening["value"].alias("opening"), difference.cast(MONEY).alias("difference"))


def issuer_exposure(t: Tables) -> DataFrame:
    """What all schemes together, and the most exposed one, hold with each issuer in each period.

    Investments without an issuer form a group of their own. ``top_share`` leaves out
    schemes whose investments aren't worth more than 0.
    """
    rows = _standing_rows(t, "holdings", "issuer_name", "market_value_ghs", "amount_impaired_ghs")
    # structs compare equal where their nulls do, so periods and issuers may be null
    held = (rows.groupBy(F.struct("referenceperiodyear", "referenceperiod").alias("period"),
                         F.upper(strip("issuer_name")).alias("issuer"), "entity_id")
            .agg(_money(F.coalesce("market_value_ghs", F.lit(0)), "value"),
                 _money(F.coalesce("amount_impaired_ghs", F.lit(0)), "impaired")))
    schemes = held.groupBy("period", "entity_id").agg(F.sum("value").cast("double").alias("scheme_total"))
    totals = held.groupBy("period").agg(F.sum("value").cast("double").alias("total"))
    part = F.when(F.col("scheme_total") > 0, F.col("value").cast("double") / F.col("scheme_total"))
    return (held.join(schemes, ["period", "entity_id"]).groupBy("period", "issuer")
            .agg(_money(F.col("value"), "market_value"), _money(F.col("impaired"), "impaired"),
                 F.count("*").alias("schemes"), F.max(part).alias("top_share"))
            .join(totals, "period")
            .select("period.*", "issuer", "market_value", "impaired", "schemes",
                    F.when(F.col("total") != 0, F.col("market_value").cast("double") / F.col("total")).alias("share"),
                    "top_share"))
