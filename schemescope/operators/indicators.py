"""Key risk indicators (KRIs), scored 1 (good) to 4 (bad).

Each indicator is one plan over all entities: take the entity's current period
in the indicator's dataset, keep the newest batch of each period (the filing
rule), aggregate per entity, band the metric. Outputs share one schema:
``entity_id, referenceperiodyear, referenceperiod, kri_id, metric, score``.

Entities without usable data get no row; the scoring run lists them with a
reason (:func:`~schemescope.operators.inputs.unscored`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import day_of_month, days_between, parse_date, parse_number
from ..functions.periods import MONTHS, month_name, month_number, period_index, quarter_number
from ..functions.scoring import accrued_interest, band, indicator_id
from ..functions.text import norm_entity, same_text, strip
from .filing import PERIOD_KEYS, first_row, previous_month_keys, semi_join, with_quarter
from .returns import Returns, cell

OUTPUT = ["entity_id", "referenceperiodyear", "referenceperiod", "kri_id", "metric", "score"]

# Money and rates parsed from sheet text for exact comparisons.
MONEY = "decimal(30,6)"

# Caps on the share of assets under management per asset class (dataset 0301).
INVESTMENT_CAPS = {
    "government securities": "0.75",
    "local government / statutory agency securities": "0.25",
    "corporate debt securities": "0.35",
    "bank securities": "0.35",
    "ordinary shares / preference shares": "0.20",
    "collective investment scheme": "0.15",
    "alternative investments": "0.25",
}

# Caps on daily fee rates (dataset 0303).
FEE_CAPS = {
    "npra fees": "0.0033",
    "trustee fees": "0.013",
    "fund manager fees": "0.005",
    "fund custodian fees": "0.0028",
}

# The sixteen cyber-security scan columns of dataset 0503: four scans by four findings.
SCANS = ["network scanning", "client service scanning", "system scanning", "server scanning"]
FINDINGS = ["service disruption", "fraud", "cyber bullying", "malicious code"]
SCAN_COLUMNS = [f"{s}_{f}" for s in SCANS for f in FINDINGS]

# The ten submission columns of dataset 0605.
SUBMISSION_COLUMNS = [
    "submission of pfm renewal documents",
    "submission of ct  management accounts",
    "submission of scheme annual audited report",
    "submission of pfc renewal documents",
    "submission of ct renewal documents",
    "submission of renewal of indtrustees",
    "submission of reg58",
    "submission of inv_monthly",
    "submission of sqr",
    "submission of ct  annual audited report",
]

AUM = "total assets under management"

# Label of the measured quantity of each indicator, for the audit rows.
EVIDENCE_LABELS = {
    1: "greatest receipt day", 2: "unpaid complaints per contributor", 3: "misleading reviews",
    4: "lack of communication complaints", 5: "inaccurate information complaints",
    6: "retiree communication complaints", 7: "complaints carried over", 8: "return deviation from GFIM (%)",
    9: "unit price changes", 10: "classes above cap", 11: "impaired share of AUM",
    12: "receivables (% of AUM)", 13: "maturing within a year / projected withdrawals",
    14: "providers with a different AUM", 15: "greatest accrued interest error",
    16: "fees above cap", 17: "suspense balance change", 18: "longest transfer delay (days)",
    19: "members with unchanged value", 20: "longest payment delay (days)", 21: "unknown claimants",
    22: "unclaimed growth / AUM", 23: "null cells", 24: "scan findings", 25: "continuity points",
    27: "reports not submitted", 28: "sanctions", 29: "complaints per 100 contributors",
}


def _out(df: DataFrame, n: int, metric: Column, score: Column) -> DataFrame:
    return df.select("entity_id", "referenceperiodyear", "referenceperiod",
                     F.lit(indicator_id("KRI", n)).alias("kri_id"),
                     metric.cast("double").alias("metric"), score.cast("int").alias("score"))


def _quarter_period(cur: DataFrame) -> DataFrame:
    """Current period expressed as its quarter (``Qn``)."""
    return cur.filter(F.col("quarter").isNotNull()).select(
        "entity_id", "referenceperiodyear", F.col("quarter").alias("referenceperiod"))


def _counted(cur: DataFrame, counts: DataFrame, col: str = "metric") -> DataFrame:
    """Current periods with a per-entity count, zero where the entity has none."""
    return cur.join(counts, "entity_id", "left").withColumn(col, F.coalesce(F.col(col), F.lit(0)))


# ------------------------------------------------------------------ KRI 1
def kri01_late_contributions(r: Returns) -> DataFrame:
    """Greatest day of month on which the current month's contributions were received; after the 14th is late."""
    cur, rows = r.month("0404")
    m = rows.groupBy("entity_id").agg(F.max(day_of_month(F.col("contributions_receipt_date"))).alias("metric"))
    j = cur.join(m, "entity_id").filter(F.col("metric").isNotNull())
    return _out(j, 1, F.col("metric"), band(F.col("metric"), [("<=", 14, 1)], 4))


# ------------------------------------------------------------------ complaints, quarterly
def _complaint_quarter_counts(r: Returns) -> DataFrame:
    """Per scheme: the complaint counts of its current quarter that several indicators use.

    One aggregation over the quarter's rows, materialised once and shared.
    """
    def build() -> DataFrame:
        cur, rows = r.quarter("0601")
        lack = same_text(F.col("type_of_complaints"), LACK_OF_COMMUNICATION)
        counts = rows.groupBy("entity_id").agg(
            F.count_if(lack).alias("lack"),
            F.count_if(same_text(F.col("type_of_complaints"), INACCURATE_INFORMATION)).alias("inaccurate"),
            F.count_if(lack & same_text(F.col("employment_status"), UPCOMING_RETIREE)).alias("retiree"),
            F.count_if(same_text(F.col("type_of_complaints"), UNPAID_TIER2)).alias("unpaid"))
        return _quarter_period(cur).join(cur.select("entity_id", "quarter"), "entity_id").join(
            counts, "entity_id", "left")
    return r.memo("complaint_quarter_counts", build)


def _complaint_quarter_count(r: Returns, n: int, column: str, bands, otherwise: int) -> DataFrame:
    j = _complaint_quarter_counts(r).withColumn("metric", F.coalesce(F.col(column), F.lit(0)))
    return _out(j, n, F.col("metric"), band(F.col("metric"), bands, otherwise))


LACK_OF_COMMUNICATION = "Lack of communication"
UNPAID_TIER2 = "Non Payment of contributions Tier #2"
INACCURATE_INFORMATION = "Inaccurate information to scheme members"
UPCOMING_RETIREE = "59 years and above(upcoming retiree)"


def kri02_unpaid_contributions(r: Returns) -> DataFrame:
    """Unpaid-contribution complaints of the quarter per contributor of the quarter's first month."""
    q = _complaint_quarter_counts(r).withColumn("num", F.col("unpaid"))
    first_month = month_name(quarter_number(F.col("quarter")) * 3 - 2)
    target = q.select("entity_id", "referenceperiodyear", first_month.alias("referenceperiod"))
    emp = semi_join(r.filing("0403").filed, target, PERIOD_KEYS)
    den = emp.groupBy("entity_id").agg(F.sum(parse_number(cell("number of contributors"))).alias("den"))
    j = q.join(den, "entity_id", "left")
    metric = F.when(F.coalesce(F.col("den"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.col("num"), F.lit(0)).cast("double") / F.col("den").cast("double"))
    j = j.withColumn("metric", metric)
    return _out(j, 2, F.col("metric"), band(F.col("metric"), [("=", 0, 1), ("<", 0.3, 2)], 4))


def kri03_mis_selling(r: Returns) -> DataFrame:
    """Communication reviews of the quarter whose status is Misleading."""
    cur, rows = r.quarter("0602")
    counts = rows.groupBy("entity_id").agg(F.count_if(same_text(cell("status"), "Misleading")).alias("metric"))
    j = _counted(_quarter_period(cur), counts)
    return _out(j, 3, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


def kri04_lack_of_communication(r: Returns) -> DataFrame:
    """Lack-of-communication complaints of the quarter."""
    return _complaint_quarter_count(r, 4, "lack", [("<=", 4, 1), ("<=", 10, 2), ("<=", 20, 3)], 4)


def kri05_inaccurate_information(r: Returns) -> DataFrame:
    """Complaints of inaccurate information to members in the quarter."""
    return _complaint_quarter_count(r, 5, "inaccurate", [("=", 0, 1)], 4)


def kri06_retiree_communication(r: Returns) -> DataFrame:
    """Lack-of-communication complaints of the quarter from upcoming retirees."""
    return _complaint_quarter_count(r, 6, "retiree", [("<=", 4, 1), ("<=", 10, 2), ("<=", 20, 3)], 4)


def kri07_unresolved_complaints(r: Returns) -> DataFrame:
    """Complaints listed again the next month within the quarter (month 1 to 2, and 2 to 3)."""
    cur, rows = r.quarter("0601")
    m = rows.withColumn("k", ((month_number(F.col("referenceperiod")) - 1) % 3 + 1)).filter(
        F.col("k").isNotNull())
    ids = m.select("entity_id", "k", F.col("compliant_id_number").alias("cid"))
    later = ids.select("entity_id", (F.col("k") - 1).alias("k"), "cid").distinct()
    carried = semi_join(ids.filter(F.col("k") < 3), later, ["entity_id", "k", "cid"])
    counts = carried.groupBy("entity_id").agg(F.count(F.lit(1)).alias("metric"))
    j = _counted(_quarter_period(cur), counts)
    return _out(j, 7, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


# ------------------------------------------------------------------ investments
# The 0301 columns the investment indicators read from a period's first row.
FIRST_0301_COLUMNS = {"aum": AUM, "rec": "investment receivables", "net": "total portfolio return (net return)",
                      **{f"c{i}": h for i, h in enumerate(INVESTMENT_CAPS)}}


def _first_0301_rows(r: Returns) -> DataFrame:
    """First row (lowest row_no) of the newest 0301 batch of every entity and period.

    One row per entity and period, materialised once: the scheme's own
    figures and the providers' figures are all read from it.
    """
    def build() -> DataFrame:
        rows = r.filing("0301").filed.select(
            *PERIOD_KEYS, "row_no", *[parse_number(cell(h), MONEY).alias(a) for a, h in FIRST_0301_COLUMNS.items()])
        return first_row(rows, PERIOD_KEYS).drop("row_no")
    return r.memo("first_0301", build)


def _first_0301(r: Returns, target: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Columns of the first 0301 row of each target period, under the caller's names."""
    alias = {a: next(k for k, h in FIRST_0301_COLUMNS.items() if h == header) for a, header in cols.items()}
    first = _first_0301_rows(r).select(*PERIOD_KEYS, *[F.col(k).alias(a) for a, k in alias.items()])
    return semi_join(first, target.select(*PERIOD_KEYS), PERIOD_KEYS)


def kri08_portfolio_performance(r: Returns) -> DataFrame:
    """Deviation of the net portfolio return from the GFIM benchmark, in percent of GFIM."""
    cur = r.current("0301")
    net = _first_0301(r, cur, {"net": "total portfolio return (net return)"})
    bench_rows = semi_join(r.filing("0603").filed, cur.select(*PERIOD_KEYS), PERIOD_KEYS)
    g = first_row(bench_rows.select(*PERIOD_KEYS, "row_no", parse_number(cell("gfim")).alias("g")), PERIOD_KEYS)
    j = cur.join(net, PERIOD_KEYS).join(g.drop("row_no"), PERIOD_KEYS)
    j = j.filter(F.col("g").isNotNull() & (F.col("g") != 0))
    metric = F.abs((F.col("net").cast("double") - F.col("g").cast("double")) / F.col("g").cast("double") * 100)
    j = j.withColumn("metric", metric).filter(F.col("metric").isNotNull())
    return _out(j, 8, F.col("metric"), band(F.col("metric"), [("<", 30, 1), ("<", 60, 2), ("<", 80, 3)], 4))


def kri09_valuation_changes(r: Returns) -> DataFrame:
    """Changes of unit price between successive valuation dates in the quarter.

    The window runs over one scheme's valuations of one quarter (at most a
    few hundred daily rows), ordered by date, then batch and row.
    """
    cur, rows = r.quarter("0303")
    v = rows.select("entity_id", "batch_id", "row_no", parse_date(cell("date of valuation")).alias("d"),
                    parse_number(cell("unit price")).alias("p"))
    w = Window.partitionBy("entity_id").orderBy(F.col("d").asc_nulls_last(), "row_no", "batch_id")
    v = v.withColumn("prev", F.lag("p").over(w)).withColumn("first", F.row_number().over(w) == 1)
    counts = v.groupBy("entity_id").agg(
        F.count_if(~F.col("first") & ~F.col("p").eqNullSafe(F.col("prev"))).alias("metric"))
    j = _counted(_quarter_period(cur), counts)
    return _out(j, 9, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


def kri10_investment_limits(r: Returns) -> DataFrame:
    """Asset classes above their allowed share of assets under management (first row of the month)."""
    cur = r.current("0301")
    cols = {f"c{i}": h for i, h in enumerate(INVESTMENT_CAPS)}
    cols["aum"] = AUM
    first = _first_0301(r, cur, cols)
    # share > cap, multiplied out to stay exact; the comparison turns round for negative assets
    sign = F.when(F.col("aum") < 0, -1).otherwise(1)
    above = [F.coalesce((F.col(f"c{i}") * sign > F.abs("aum") * F.lit(cap).cast("decimal(6,4)")).cast("int"), F.lit(0))
             for i, cap in enumerate(INVESTMENT_CAPS.values())]
    j = cur.join(first, PERIOD_KEYS).filter(F.col("aum").isNotNull() & (F.col("aum") != 0))
    j = j.withColumn("metric", sum(above[1:], above[0]))
    return _out(j, 10, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


def kri11_impairment(r: Returns) -> DataFrame:
    """Impaired amount of the month's holdings as a share of assets under management."""
    cur, rows = r.month("0302")
    imp = rows.groupBy("entity_id").agg(F.coalesce(F.sum("amount_impaired_ghs"), F.lit(0)).alias("imp"))
    first = _first_0301(r, cur, {"aum": AUM})
    j = cur.join(imp, "entity_id").join(first, PERIOD_KEYS)
    j = j.filter(F.col("aum").isNotNull() & (F.col("aum") != 0))
    j = j.withColumn("metric", F.col("imp").cast("double") / F.col("aum").cast("double"))
    return _out(j, 11, F.col("metric"), band(F.col("metric"), [("<", 0.1, 1), ("<", 0.2, 2), ("<", 0.3, 3)], 4))


def kri12_receivables(r: Returns) -> DataFrame:
    """Investment receivables as a percentage of assets under management."""
    cur = r.current("0301")
    first = _first_0301(r, cur, {"rec": "investment receivables", "aum": AUM})
    j = cur.join(first, PERIOD_KEYS).filter(
        F.col("aum").isNotNull() & (F.col("aum") != 0) & F.col("rec").isNotNull())
    j = j.withColumn("metric", F.col("rec").cast("double") / F.col("aum").cast("double") * 100)
    return _out(j, 12, F.col("metric"), band(F.col("metric"), [("<", 1, 1), ("<", 2, 2), ("<", 3, 3)], 4))


def kri13_liquidity(r: Returns) -> DataFrame:
    """Market value maturing within a year against the quarter's projected withdrawals, by tier."""
    cur, rows = r.month("0302")
    days = days_between(parse_date(F.col("maturity_date")), parse_date(F.col("reporting_date")))
    num = rows.groupBy("entity_id").agg(
        F.coalesce(F.sum(F.when(days.between(0, 365), F.col("market_value_ghs"))), F.lit(0)).alias("num"))
    target = cur.filter(F.col("quarter").isNotNull()).select("entity_id", "referenceperiodyear", "quarter")
    wd_rows = semi_join(with_quarter(r.filing("0205").filed), target, ["entity_id", "referenceperiodyear", "quarter"])
    den = wd_rows.groupBy("entity_id").agg(F.sum(parse_number(cell("yearly projected withdrawals"))).alias("den"))
    tiers = (r.t.schemes.join(r.t.scheme_types.select(F.col("id").alias("scheme_type_id"), "tier_type"),
                              "scheme_type_id", "left")
             .select(F.col("scheme_id").alias("entity_id"), "tier_type"))
    j = (cur.join(num, "entity_id").join(den, "entity_id").join(tiers, "entity_id")
         .filter(F.col("den").isNotNull() & (F.col("den") != 0) & F.col("tier_type").isin(2, 3)))
    j = j.withColumn("metric", F.col("num").cast("double") / F.col("den").cast("double"))
    score = F.when(((F.col("tier_type") == 2) & (F.col("metric") >= 0.2))
                   | ((F.col("tier_type") == 3) & (F.col("metric") >= 0.5)), F.lit(4)).otherwise(F.lit(1))
    return _out(j, 13, F.col("metric"), score)


def kri14_aum_reconciliation(r: Returns) -> DataFrame:
    """Custodians and fund managers whose AUM figure for the month differs from the scheme's."""
    from .register import scheme_providers
    cur = r.current("0301")
    own = _first_0301(r, cur, {"aum": AUM})
    links = (scheme_providers(r.t).filter(F.col("role").isin("custodian", "fund_manager"))
             .select(F.col("scheme_id").alias("entity_id"), "provider_id").distinct())
    wanted = (cur.join(links, "entity_id")
              .select(F.col("entity_id").alias("scheme"), F.col("provider_id").alias("entity_id"),
                      "referenceperiodyear", "referenceperiod"))
    theirs = _first_0301(r, wanted, {"p_aum": AUM})
    cmp = (wanted.join(theirs, PERIOD_KEYS)
           .select(F.col("scheme").alias("entity_id"), "referenceperiodyear", "referenceperiod", "p_aum")
           .join(own, PERIOD_KEYS, "left"))
    counts = cmp.groupBy("entity_id").agg(F.count_if(~F.col("p_aum").eqNullSafe(F.col("aum"))).alias("metric"))
    j = _counted(cur, counts)
    return _out(j, 14, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


def kri15_accrued_interest(r: Returns) -> DataFrame:
    """Largest error of the month's reported accrued interest against face * rate / 364 * days."""
    cur, rows = r.month("0302")
    days = days_between(parse_date(F.col("reporting_date")), parse_date(F.col("date_of_investment")))
    face = F.col("face_value_ghs").cast("double")
    rate = F.col("coupon_rate_percent").cast("double")
    acc = F.col("accrued_interest_for_the_month").cast("double")
    err = F.abs(accrued_interest(face, rate, days) - acc) / 364.0
    ok = face.isNotNull() & rate.isNotNull() & acc.isNotNull() & days.isNotNull()
    m = rows.filter(ok).groupBy("entity_id").agg(F.max(err).alias("metric"))
    j = cur.join(m, "entity_id").filter(F.col("metric").isNotNull())
    return _out(j, 15, F.col("metric"), band(F.col("metric"), [("=", 0, 1), ("<=", 0.0027, 2)], 4))


def kri16_fee_caps(r: Returns) -> DataFrame:
    """Fee columns whose greatest daily rate in the month exceeds its cap."""
    cur, rows = r.month("0303")
    aggs = [F.max(parse_number(cell(h))).alias(f"f{i}") for i, h in enumerate(FEE_CAPS)]
    m = rows.groupBy("entity_id").agg(*aggs)
    over = [F.coalesce((F.col(f"f{i}") > F.lit(cap).cast("decimal(10,6)")).cast("int"), F.lit(0))
            for i, cap in enumerate(FEE_CAPS.values())]
    j = cur.join(m, "entity_id").withColumn("metric", sum(over[1:], over[0]))
    return _out(j, 16, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


def kri17_suspense_account(r: Returns) -> DataFrame:
    """Suspense balance of the month against the previous calendar month."""
    cur, rows = r.month("0406")
    bal = parse_number(cell("total balance as at reporting date"))
    now = rows.groupBy("entity_id").agg(F.coalesce(F.sum(bal), F.lit(0)).alias("cur"))
    prev_rows = semi_join(r.filing("0406").filed, previous_month_keys(cur), PERIOD_KEYS)
    prev = prev_rows.groupBy("entity_id").agg(F.coalesce(F.sum(bal), F.lit(0)).alias("prev"))
    j = cur.join(now, "entity_id").join(prev, "entity_id")
    j = j.withColumn("metric", F.col("cur") - F.col("prev"))
    score = (F.when((F.col("cur") == 0) & (F.col("prev") == 0), F.lit(1))
             .when(F.col("cur") == F.col("prev"), F.lit(3)).otherwise(F.lit(4)))
    return _out(j, 17, F.col("metric"), score)


def _quarter_max_delay(r: Returns, code: str, n: int, later: str, earlier: str, limit: int) -> DataFrame:
    cur, rows = r.quarter(code)
    d = days_between(parse_date(cell(later)), parse_date(cell(earlier)))
    m = rows.groupBy("entity_id").agg(F.max(d).alias("metric"))
    j = _quarter_period(cur).join(m, "entity_id").filter(F.col("metric").isNotNull())
    return _out(j, n, F.col("metric"), band(F.col("metric"), [("<=", limit, 1)], 4))


def kri18_transfer_delays(r: Returns) -> DataFrame:
    """Longest delay in days from receiving transferred benefits to allocating them."""
    return _quarter_max_delay(r, "0201", 18, "date of allocation of accrued benefits received",
                              "date of receipt of accrued benefits", 5)


def kri19_crediting_returns(r: Returns) -> DataFrame:
    """Members whose accrued benefit value did not change from the previous month."""
    cur, rows = r.month("0405")
    key = [strip(F.col("ghana_card_id")).alias("card"),
           strip(F.col("ssnit_employer_enrolment_number")).alias("ssnit")]
    now = (rows.select("entity_id", *key, "value_d")
           .filter(F.col("card").isNotNull() & F.col("ssnit").isNotNull() & F.col("value_d").isNotNull()))
    prev_rows = semi_join(r.filing("0405").filed, previous_month_keys(cur), PERIOD_KEYS)
    prev = (prev_rows.select("entity_id", *key, "value_d")
            .filter(F.col("card").isNotNull() & F.col("ssnit").isNotNull() & F.col("value_d").isNotNull()))
    same = now.join(prev, ["entity_id", "card", "ssnit", "value_d"], "left_semi")
    counts = same.groupBy("entity_id").agg(F.count_distinct("card", "ssnit").alias("metric"))
    has_prev = prev_rows.select("entity_id").distinct()
    j = _counted(cur.join(has_prev, "entity_id", "left_semi"), counts)
    return _out(j, 19, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


def kri20_benefit_payment_delays(r: Returns) -> DataFrame:
    """Longest delay in days from a benefit request to its payment."""
    return _quarter_max_delay(r, "0204", 20, "date of payment", "date of request", 60)


def kri21_ghost_members(r: Returns) -> DataFrame:
    """Benefit claimants whose card id is in neither the beneficiary nor the employee list."""
    cur, rows = r.quarter("0204")
    claims = (rows.select("entity_id", norm_entity(cell("beneficiary ghana card id no.")).alias("cid"))
              .filter(F.col("cid").isNotNull()).distinct())
    known = (r.filing("0401").rows.select("entity_id", norm_entity(cell("ghana card number")).alias("cid"))
             .unionByName(r.filing("0402").rows.select("entity_id", norm_entity(cell("id number")).alias("cid")))
             .filter(F.col("cid").isNotNull()))
    ghosts = claims.join(known, ["entity_id", "cid"], "left_anti")
    counts = ghosts.groupBy("entity_id").agg(F.count(F.lit(1)).alias("metric"))
    j = _counted(_quarter_period(cur), counts)
    return _out(j, 21, F.col("metric"), band(F.col("metric"), [("=", 0, 1)], 4))


def kri22_unclaimed_benefits(r: Returns) -> DataFrame:
    """Growth of unclaimed benefits since the previous reported quarter, relative to AUM."""
    cur = r.current("0205").filter(F.col("quarter").isNotNull())
    value = parse_number(cell("current value of accrued benefits"))
    qrows = with_quarter(r.filing("0205").filed).filter(F.col("quarter").isNotNull())
    qidx = F.col("referenceperiodyear") * 4 + quarter_number(F.col("quarter")) - 1
    sums = qrows.groupBy("entity_id", "referenceperiodyear", "quarter").agg(F.sum(value).alias("total")) \
        .withColumn("qidx", qidx)
    c = cur.select("entity_id", "referenceperiodyear", "quarter",
                   (F.col("referenceperiodyear") * 4 + quarter_number(F.col("quarter")) - 1).alias("cur_qidx"))
    now = c.join(sums.select("entity_id", "referenceperiodyear", "quarter", F.col("total").alias("cur")),
                 ["entity_id", "referenceperiodyear", "quarter"])
    before = (sums.join(c.select("entity_id", "cur_qidx"), "entity_id")
              .filter(F.col("qidx") < F.col("cur_qidx"))
              .groupBy("entity_id").agg(F.max_by("total", "qidx").alias("prev")))
    last_month = month_name(quarter_number(F.col("quarter")) * 3)
    target = c.select("entity_id", "referenceperiodyear", last_month.alias("referenceperiod"))
    aum = _first_0301(r, target, {"aum": AUM}).select("entity_id", "aum")
    j = (now.join(before, "entity_id").join(aum, "entity_id")
         .filter(F.col("aum").isNotNull() & (F.col("aum") != 0)))
    j = j.withColumn("metric", (F.coalesce(F.col("cur"), F.lit(0)) - F.coalesce(F.col("prev"), F.lit(0)))
                     .cast("double") / F.col("aum").cast("double"))
    j = j.withColumn("referenceperiod", F.col("quarter"))
    return _out(j, 22, F.col("metric"), band(F.col("metric"), [("<=", 0.01, 1)], 4))


def kri23_data_integrity(r: Returns) -> DataFrame:
    """Empty cells in the year's employee return and the employer returns of that year."""
    emp = r.filing("0402")
    cur = r.current("0402").select("entity_id", "referenceperiodyear")
    yearly = emp.summary.join(cur, ["entity_id", "referenceperiodyear"], "left_semi")
    newest = (yearly.groupBy("entity_id", "referenceperiodyear")
              .agg(F.max_by("batch_id", F.struct("batch_time", "batch_id")).alias("batch_id")))
    nulls = F.col("ncols") - F.size("values")
    a = (emp.rows.join(newest, ["entity_id", "referenceperiodyear", "batch_id"], "left_semi")
         .select("entity_id", nulls.alias("n")))
    b = (r.filing("0403").filed.join(cur, ["entity_id", "referenceperiodyear"], "left_semi")
         .filter(month_number(F.col("referenceperiod")).isNotNull())
         .select("entity_id", nulls.alias("n")))
    counts = a.unionByName(b).groupBy("entity_id").agg(F.sum("n").alias("metric"))
    j = _counted(cur.withColumn("referenceperiod", F.lit("Annual")), counts)
    return _out(j, 23, F.col("metric"), band(F.col("metric"), [("=", 0, 1), ("<=", 4, 2), ("<=", 9, 3)], 4))


def kri24_cyber_security(r: Returns) -> DataFrame:
    """Findings (filled cells) in the sixteen cyber-security scan columns of the trustee's month."""
    cur, rows = r.month("0503", kind="trustee")
    filled = [F.when(strip(cell(c)) != "", 1).otherwise(0) for c in SCAN_COLUMNS]
    m = rows.groupBy("entity_id").agg(F.sum(sum(filled[1:], filled[0])).alias("metric"))
    j = cur.join(m, "entity_id")
    return _out(j, 24, F.col("metric"), band(F.col("metric"), [("<=", 3, 1), ("<=", 8, 2), ("<=", 12, 3)], 4))


def kri25_business_continuity(r: Returns) -> DataFrame:
    """Points for having, testing and remediating a business continuity plan (first row of the year)."""
    cur, rows = r.month("0504", kind="trustee")
    f = first_row(rows.select("entity_id", "row_no",
                              F.upper(strip(cell("availability of a bcp"))).alias("has"),
                              F.upper(strip(cell("testing of bcp"))).alias("tested"),
                              F.upper(strip(cell("remediation/mitigation"))).alias("fix")), ["entity_id"])
    pts = (F.when(F.col("has").eqNullSafe(F.lit("NO")), F.lit(6)).otherwise(
        1 + F.when(F.col("tested").eqNullSafe(F.lit("NO")), 2).otherwise(1)
        + F.when(F.col("fix").eqNullSafe(F.lit("NO MITIGATION NEEDED")), 0)
        .when(F.col("fix").eqNullSafe(F.lit("YES")), 1).otherwise(2)))
    j = cur.join(f, "entity_id").withColumn("metric", pts).withColumn("referenceperiod", F.lit("Annual"))
    score = (F.when(F.col("metric") == 2, 1).when(F.col("metric") == 3, 2)
             .when(F.col("metric").isin(4, 5), 3).otherwise(4))
    return _out(j, 25, F.col("metric"), score)


def kri27_report_submission(r: Returns) -> DataFrame:
    """Required reports not marked as submitted in the month (first row of the newest batch)."""
    cur, rows = r.month("0605")
    notyes = [F.when(F.upper(strip(cell(c))).eqNullSafe(F.lit("YES")), 0).otherwise(1) for c in SUBMISSION_COLUMNS]
    f = first_row(rows.select("entity_id", "row_no", sum(notyes[1:], notyes[0]).alias("metric")), ["entity_id"])
    j = cur.join(f, "entity_id")
    return _out(j, 27, F.col("metric"), band(F.col("metric"), [("=", 0, 1), ("=", 1, 2)], 4))


def latest_sanction_month(r: Returns) -> tuple[int, int] | None:
    """(year, month) of the latest month with any staged sanctions row."""
    rows = r.filing("0604").rows
    row = (rows.select(period_index(F.col("referenceperiodyear"), month_number(F.col("referenceperiod"))).alias("i"))
           .agg(F.max("i")).first())
    if row is None or row[0] is None:
        return None
    return int(row[0]) // 12, int(row[0]) % 12 + 1


def kri28_sanctions(r: Returns, year: int | None = None, month: int | None = None) -> DataFrame:
    """Sanctions recorded against every registered scheme in one month (default: the latest month)."""
    if year is None or month is None:
        latest = latest_sanction_month(r)
        if latest is None:
            return _out(r.scheme_ids.select("entity_id", F.lit(None).cast("long").alias("referenceperiodyear"),
                                            F.lit(None).cast("string").alias("referenceperiod")).limit(0),
                        28, F.lit(0), F.lit(1))
        year, month = latest
    label = MONTHS[month - 1]
    rows = r.filing("0604").filed.filter((F.col("referenceperiodyear") == year) & (F.col("referenceperiod") == label))
    counts = rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias("metric"))
    base = r.scheme_ids.select("entity_id", F.lit(year).cast("long").alias("referenceperiodyear"),
                               F.lit(label).alias("referenceperiod"))
    j = _counted(base, counts)
    return _out(j, 28, F.col("metric"), band(F.col("metric"), [("=", 0, 1), ("<=", 4, 3)], 4))


def kri29_complaint_rate(r: Returns) -> DataFrame:
    """Complaints of the month per hundred contributors of the same month."""
    cur, rows = r.month("0601")
    num = rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias("num"))
    emp = semi_join(r.filing("0403").filed, cur.select(*PERIOD_KEYS), PERIOD_KEYS)
    den = emp.groupBy("entity_id").agg(F.sum(parse_number(cell("number of contributors"))).alias("den"))
    j = cur.join(num, "entity_id").join(den, "entity_id").filter(F.col("den").isNotNull() & (F.col("den") != 0))
    j = j.withColumn("metric", F.col("num").cast("double") / F.col("den").cast("double") * 100)
    return _out(j, 29, F.col("metric"), band(F.col("metric"), [("=", 0, 1), ("<", 10, 3)], 4))


# Every implemented indicator by number. KRI 26 (trustee financial health) has no formula.
SCHEME_INDICATORS: dict[int, Callable[[Returns], DataFrame]] = {
    1: kri01_late_contributions, 2: kri02_unpaid_contributions, 3: kri03_mis_selling,
    4: kri04_lack_of_communication, 5: kri05_inaccurate_information, 6: kri06_retiree_communication,
    7: kri07_unresolved_complaints, 8: kri08_portfolio_performance, 9: kri09_valuation_changes,
    10: kri10_investment_limits, 11: kri11_impairment, 12: kri12_receivables, 13: kri13_liquidity,
    14: kri14_aum_reconciliation, 15: kri15_accrued_interest, 16: kri16_fee_caps,
    17: kri17_suspense_account, 18: kri18_transfer_delays, 19: kri19_crediting_returns,
    20: kri20_benefit_payment_delays, 21: kri21_ghost_members, 22: kri22_unclaimed_benefits,
    23: kri23_data_integrity, 27: kri27_report_submission, 28: kri28_sanctions, 29: kri29_complaint_rate,
}
TRUSTEE_INDICATORS: dict[int, Callable[[Returns], DataFrame]] = {
    24: kri24_cyber_security, 25: kri25_business_continuity,
}


def kri26_trustee_financial_health(r: Returns) -> DataFrame:
    """Trustee financial health has no defined formula: every registered trustee, unscored."""
    return _out(r.trustee_ids.select("entity_id", F.lit(None).cast("long").alias("referenceperiodyear"),
                                     F.lit(None).cast("string").alias("referenceperiod")),
                26, F.lit(None), F.lit(None))
