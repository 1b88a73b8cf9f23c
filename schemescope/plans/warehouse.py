"""Business and datamart tables: catalog seeds, dimensions, facts, parameter snapshot.

The warehouse is a set of Parquet tables under one root. Seeds and dimensions
are insert-only (a key already present is never updated); facts are written
per ``calc_id`` partition, so publishing a run twice leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import label_order, month_number
from ..operators.register import SCHEME_TYPE_WEIGHT, dim_scheme, dim_scheme_type, dim_trustee
from ..sources.tables import Tables
from . import storage

# Risk categories: id, name, weight.
RISK_CATEGORIES = [
    ("RCATID_001", "Employer risk category", "0.12"),
    ("RCATID_002", "Market conduct risk category", "0.13"),
    ("RCATID_003", "Prudential risk category", "0.21"),
    ("RCATID_004", "Operational A risk category", "0.17"),
    ("RCATID_005", "Governace risk category", "0.22"),
    ("RCATID_006", "Operational B risk category", "0.15"),
]

# Indicators: id, name, category, weight within the category, kind of measure.
RISK_INDICATORS = [
    ("KRI_ID_0001", "Contributions remitted late", "RCATID_001", "50.00", "Quantitative Measure"),
    ("KRI_ID_0002", "Contributions remitted not at all", "RCATID_001", "50.00", "Quantitative Measure"),
    ("KRI_ID_0003", "Mis-selling", "RCATID_002", "26.00", "Quantitative Measure"),
    ("KRI_ID_0004", "Lack of communication with scheme members", "RCATID_002", "14.00", "Quantitative Measure"),
    ("KRI_ID_0005", "Dessemination of Inaccurate Information to scheme members", "RCATID_002", "20.00",
     "Quantitative Measure"),
    ("KRI_ID_0006", "Lack of communication and inaccurate communication to upcoming retirees", "RCATID_002",
     "20.00", "Quantitative Measure"),
    ("KRI_ID_0007", "Unresolved complaints and disputes", "RCATID_002", "20.00", "Quantitative Measure"),
    ("KRI_ID_0008", "portfolio performance", "RCATID_003", "12.00", "Quantitative Measure"),
    ("KRI_ID_0009", "Porfolio Valuation", "RCATID_003", "12.00", "Quantitative Measure"),
    ("KRI_ID_0010", "Investment strategy implementation", "RCATID_003", "12.00", "Quantitative Measure"),
    ("KRI_ID_0011", "Credit risk", "RCATID_003", "10.00", "Quantitative Measure"),
    ("KRI_ID_0012", "Credit risk", "RCATID_003", "10.00", "Quantitative Measure"),
    ("KRI_ID_0013", "Liquidity risk", "RCATID_003", "12.00", "Quantitative Measure"),
    ("KRI_ID_0014", "Asset valuation risk", "RCATID_003", "10.00", "Quantitative Measure"),
    ("KRI_ID_0015", "Asset valuation risk", "RCATID_003", "12.00", "Quantitative Measure"),
    ("KRI_ID_0016", "Disparity in fee payment", "RCATID_003", "10.00", "Quantitative Measure"),
    ("KRI_ID_0017", "Timely & accurate recording of contributions", "RCATID_004", "18.33", "Quantitative Measure"),
    ("KRI_ID_0018", "Timely & accurate recording of transfers in", "RCATID_004", "16.67", "Quantitative Measure"),
    ("KRI_ID_0019", "Crediting returns to member accounts", "RCATID_004", "16.67", "Quantitative Measure"),
    ("KRI_ID_0020", "Benefit payments or transfers out", "RCATID_004", "16.67", "Quantitative Measure"),
    ("KRI_ID_0021", "Benefit accrual for or payments to non-existent members (ghosts or phantom members)",
     "RCATID_004", "18.33", "Qualitative Measure"),
    ("KRI_ID_0022", "Unclaimed Benefits", "RCATID_004", "13.33", "Quantitative Measure"),
    ("KRI_ID_0023", "Data Integrity", "RCATID_006", "30.00", "Qualitative Measure"),
    ("KRI_ID_0024", "Cyber-Security", "RCATID_006", "23.33", "Qualitative Measure"),
    ("KRI_ID_0025", "Business Continuity and Disaster Planning", "RCATID_006", "30.00", "Qualitative Measure"),
    ("KRI_ID_0026", "Corporate Trustee Governance & Financial Health", "RCATID_006", "16.67", "Qualitative Measure"),
    ("KRI_ID_0027", "Expertise/competence of Board of Trustees", "RCATID_005", "36.67", "Qualitative Measure"),
    ("KRI_ID_0028", "Expertise/competence of Board of Trustees", "RCATID_005", "31.67", "Qualitative Measure"),
    ("KRI_ID_0029", "Expertise/competence of Board of Trustees", "RCATID_005", "31.67", "Qualitative Measure"),
]

# Impact-factor bands: code, AUM share from/to and factor, member share from/to and factor,
# calibration from/to and value.
IMPACT_BANDS = [
    ("DEFAULT", "0", "0.01", 1, "0", "0.01", 1, 1, 4, 1),
    ("DEFAULT", "0.01", "0.05", 2, "0.01", "0.05", 2, 4, 8, 2),
    ("DEFAULT", "0.05", "0.1", 3, "0.05", "0.1", 3, 8, 12, 3),
    ("DEFAULT", "0.1", "0.84", 4, "0.1", "0.84", 4, 12, 16, 4),
]

DEC = T.DecimalType(10, 4)
CATEGORY_SCHEMA = T.StructType([T.StructField("risk_category_id", T.StringType()),
                                T.StructField("risk_category_name", T.StringType()),
                                T.StructField("risk_category_weight", DEC)])
INDICATOR_SCHEMA = T.StructType([T.StructField("kri_id", T.StringType()),
                                 T.StructField("kri_name", T.StringType()),
                                 T.StructField("risk_category_id", T.StringType()),
                                 T.StructField("kri_weight", DEC),
                                 T.StructField("measure", T.StringType())])
IMPACT_SCHEMA = T.StructType([
    T.StructField("impact_code", T.StringType()),
    T.StructField("aum_limit_from", DEC), T.StructField("aum_limit_to", DEC),
    T.StructField("aum_impact_factor", T.IntegerType()),
    T.StructField("mm_limit_from", DEC), T.StructField("mm_limit_to", DEC),
    T.StructField("mm_impact_factor", T.IntegerType()),
    T.StructField("arrv_calib_from", T.IntegerType()), T.StructField("arrv_calib_to", T.IntegerType()),
    T.StructField("arrv_calib_value", T.IntegerType())])

# Fixed schemas of the warehouse tables (business and datamart namespaces).
TABLES: dict[str, T.StructType] = {
    "business/calculation": T.StructType([T.StructField("calc_id", T.LongType()),
                                          T.StructField("calc_time", T.TimestampType())]),
    "business/risk_category": CATEGORY_SCHEMA,
    "business/risk": INDICATOR_SCHEMA,
    "business/scheme_kri": T.StructType([
        T.StructField("calc_id", T.LongType()), T.StructField("entity_id", T.StringType()),
        T.StructField("kri_id", T.StringType()), T.StructField("referenceperiodyear", T.LongType()),
        T.StructField("referenceperiod", T.StringType()), T.StructField("score", T.IntegerType()),
        T.StructField("regulatory_mitigation", T.LongType()), T.StructField("onsite_mitigation", T.LongType())]),
    "business/trustee_kri": T.StructType([
        T.StructField("calc_id", T.LongType()), T.StructField("entity_id", T.StringType()),
        T.StructField("kri_id", T.StringType()), T.StructField("referenceperiodyear", T.LongType()),
        T.StructField("referenceperiod", T.StringType()), T.StructField("score", T.IntegerType()),
        T.StructField("regulatory_mitigation", T.LongType()), T.StructField("onsite_mitigation", T.LongType())]),
    "business/statistics": T.StructType([
        T.StructField("calc_id", T.LongType()), T.StructField("entity_id", T.StringType()),
        T.StructField("statki_id", T.StringType()), T.StructField("referenceperiodyear", T.LongType()),
        T.StructField("referenceperiod", T.StringType()), T.StructField("value", T.DecimalType(38, 6))]),
    "datamart/dim_scheme": T.StructType([T.StructField(c, T.StringType()) for c in (
        "scheme_id", "scheme_name", "scheme_type_code", "trustee_id", "custodian_id", "fund_manager_id")]),
    "datamart/dim_trustee": T.StructType([T.StructField("trustee_id", T.StringType()),
                                          T.StructField("trustee_name", T.StringType())]),
    "datamart/dim_scheme_type": T.StructType([T.StructField("id", T.StringType()),
                                              T.StructField("scheme_type_id_code", T.StringType()),
                                              T.StructField("scheme_type_weight", DEC)]),
    "datamart/risk_category": CATEGORY_SCHEMA,
    "datamart/risk": INDICATOR_SCHEMA,
    "datamart/impact_factor_values": IMPACT_SCHEMA,
    "datamart/fact_scheme_ri": T.StructType([
        T.StructField("scheme_id", T.StringType()), T.StructField("calc_id", T.LongType()),
        T.StructField("valid_invalid", T.StringType()), T.StructField("referenceperiodyear", T.LongType()),
        T.StructField("referenceperiod", T.StringType()), T.StructField("kri_calc_date", T.DateType()),
        T.StructField("kri_id", T.StringType()), T.StructField("kri_value", T.IntegerType()),
        T.StructField("regulatory_mitigation_value", T.LongType()),
        T.StructField("onsite_mitigation_value", T.LongType())]),
    "datamart/fact_trustee_ri": T.StructType([
        T.StructField("trustee_id", T.StringType()), T.StructField("calc_id", T.LongType()),
        T.StructField("valid_invalid", T.StringType()), T.StructField("referenceperiodyear", T.LongType()),
        T.StructField("referenceperiod", T.StringType()), T.StructField("kri_calc_date", T.DateType()),
        T.StructField("kri_id", T.StringType()), T.StructField("kri_value", T.IntegerType()),
        T.StructField("regulatory_mitigation_value", T.LongType()),
        T.StructField("onsite_mitigation_value", T.LongType())]),
    "datamart/fact_stat_ki": T.StructType([
        T.StructField("scheme_id", T.StringType()), T.StructField("calc_id", T.LongType()),
        T.StructField("valid_invalid", T.StringType()), T.StructField("referenceperiodyear", T.LongType()),
        T.StructField("referenceperiod", T.StringType()), T.StructField("statki_calc_date", T.DateType()),
        T.StructField("statki_id", T.StringType()), T.StructField("statki_value", T.DecimalType(20, 2))]),
    "datamart/stat_ki_sum": T.StructType([
        T.StructField("calc_id", T.LongType()), T.StructField("statki_id", T.StringType()),
        T.StructField("referenceperiodyear", T.LongType()), T.StructField("referenceperiod", T.StringType()),
        T.StructField("total", T.DecimalType(30, 2)), T.StructField("schemes", T.LongType())]),
    "datamart/calculation_parameter_value": T.StructType([
        T.StructField("calc_id", T.LongType()), T.StructField("scheme_type_code", T.StringType()),
        T.StructField("kri_id", T.StringType()), T.StructField("risk_category_id", T.StringType()),
        T.StructField("impact_code", T.StringType())]),
}


def create_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create every business and datamart table that is absent, with its fixed schema.

    Returns one row per table: name, whether it was created now, column count.
    """
    out = []
    for name, schema in TABLES.items():
        path = f"{root}/{name}"
        created = not storage.exists(spark, path)
        if created:
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        out.append((name, created, len(schema.fields)))
    return spark.createDataFrame(out, "table_name string, created boolean, columns int")


def risk_categories(spark: SparkSession) -> DataFrame:
    from decimal import Decimal
    return spark.createDataFrame([(a, b, Decimal(c)) for a, b, c in RISK_CATEGORIES], CATEGORY_SCHEMA)


def risk_indicators(spark: SparkSession) -> DataFrame:
    from decimal import Decimal
    return spark.createDataFrame([(a, b, c, Decimal(d), e) for a, b, c, d, e in RISK_INDICATORS], INDICATOR_SCHEMA)


def impact_bands(spark: SparkSession) -> DataFrame:
    from decimal import Decimal
    rows = [(r[0], Decimal(r[1]), Decimal(r[2]), r[3], Decimal(r[4]), Decimal(r[5]), r[6], r[7], r[8], r[9])
            for r in IMPACT_BANDS]
    return spark.createDataFrame(rows, IMPACT_SCHEMA)


def seed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Insert the risk categories, indicators and impact bands once (insert-only)."""
    added = [
        ("risk_category", storage.insert_new(risk_categories(spark), f"{root}/business/risk_category",
                                             ["risk_category_id"], count=True)),
        ("risk", storage.insert_new(risk_indicators(spark), f"{root}/business/risk", ["kri_id"], count=True)),
    ]
    storage.insert_new(risk_categories(spark), f"{root}/datamart/risk_category", ["risk_category_id"])
    storage.insert_new(risk_indicators(spark), f"{root}/datamart/risk", ["kri_id"])
    added.append(("impact_factor_values", storage.insert_new(
        impact_bands(spark), f"{root}/datamart/impact_factor_values", ["impact_code", "aum_limit_from"],
        count=True)))
    return spark.createDataFrame(added, "table_name string, rows_added long")


def load_dimensions(t: Tables, root: str) -> DataFrame:
    """Publish scheme, trustee and scheme-type dimensions, inserting only new keys.

    Returns the scheme dimension as stored.
    """
    storage.insert_new(dim_scheme(t), f"{root}/datamart/dim_scheme", ["scheme_id"])
    storage.insert_new(dim_trustee(t), f"{root}/datamart/dim_trustee", ["trustee_id"])
    storage.insert_new(dim_scheme_type(t), f"{root}/datamart/dim_scheme_type", ["id"])
    return t.spark.read.parquet(f"{root}/datamart/dim_scheme")


def parameter_snapshot(t: Tables, calc_id: int) -> DataFrame:
    """Every scheme type with every indicator of the catalog, for run ``calc_id``.

    The 29 indicators are a literal array exploded per type row, not a join.
    """
    kris = F.array(*[F.struct(F.lit(k).alias("kri_id"), F.lit(c).alias("risk_category_id"))
                     for k, _, c, _, _ in RISK_INDICATORS])
    return (t.scheme_types.select(F.col("scheme_type_id_code").alias("scheme_type_code"),
                                  F.explode(kris).alias("k"))
            .select(F.lit(calc_id).cast("long").alias("calc_id"), "scheme_type_code", "k.kri_id",
                    "k.risk_category_id", F.lit(IMPACT_BANDS[0][0]).alias("impact_code")))


def write_parameter_snapshot(t: Tables, root: str, calc_id: int) -> DataFrame:
    """Write the snapshot of run ``calc_id`` once; writing again for it adds nothing."""
    path = f"{root}/datamart/calculation_parameter_value"
    storage.insert_new(parameter_snapshot(t, calc_id), path, ["calc_id", "scheme_type_code", "kri_id"])
    return t.spark.read.parquet(path).filter(F.col("calc_id") == calc_id)


def fact_scheme_ri(scores: DataFrame, calc_id: int, run_date: dt.date, flag: str) -> DataFrame:
    s = scores.filter(F.col("entity_kind") == "scheme")
    return s.select(F.col("entity_id").alias("scheme_id"), F.lit(calc_id).cast("long").alias("calc_id"),
                    F.lit(flag).alias("valid_invalid"), "referenceperiodyear", "referenceperiod",
                    F.lit(run_date).cast("date").alias("kri_calc_date"), "kri_id",
                    F.col("score").cast("int").alias("kri_value"),
                    F.col("regulatory_mitigation").alias("regulatory_mitigation_value"),
                    F.col("onsite_mitigation").alias("onsite_mitigation_value"))


def fact_trustee_ri(scores: DataFrame, calc_id: int, run_date: dt.date, flag: str) -> DataFrame:
    s = scores.filter(F.col("entity_kind") == "trustee")
    return s.select(F.col("entity_id").alias("trustee_id"), F.lit(calc_id).cast("long").alias("calc_id"),
                    F.lit(flag).alias("valid_invalid"), "referenceperiodyear", "referenceperiod",
                    F.lit(run_date).cast("date").alias("kri_calc_date"), "kri_id",
                    F.col("score").cast("int").alias("kri_value"),
                    F.lit(None).cast("long").alias("regulatory_mitigation_value"),
                    F.lit(None).cast("long").alias("onsite_mitigation_value"))


def fact_stat_ki(stats: DataFrame, calc_id: int, run_date: dt.date, flag: str) -> DataFrame:
    return stats.select(F.col("entity_id").alias("scheme_id"), F.lit(calc_id).cast("long").alias("calc_id"),
                        F.lit(flag).alias("valid_invalid"), "referenceperiodyear", "referenceperiod",
                        F.lit(run_date).cast("date").alias("statki_calc_date"), "statki_id",
                        F.round("value", 2).cast("decimal(20,2)").alias("statki_value"))


def _period_order(period: str | None = None) -> Column:
    """Order of periods: by year, then month index (month n, ``Qn`` 3n, ``Annual`` 12); a month name wins a tie."""
    at = f"{period}." if period else ""
    label = F.col(f"{at}referenceperiod")
    return F.struct(F.col(f"{at}referenceperiodyear"), label_order(label), month_number(label).isNotNull())


def latest_kri(t: Tables, scores: DataFrame) -> DataFrame:
    """Latest scored period of each entity, with its registered name."""
    best = (scores.groupBy("entity_kind", "entity_id")
            .agg(F.max_by(F.struct("referenceperiodyear", "referenceperiod"), _period_order()).alias("p")))
    names = (dim_scheme(t).select(F.lit("scheme").alias("entity_kind"), F.col("scheme_id").alias("entity_id"),
                                  F.col("scheme_name").alias("entityname"))
             .unionByName(dim_trustee(t).select(F.lit("trustee").alias("entity_kind"),
                                                F.col("trustee_id").alias("entity_id"),
                                                F.col("trustee_name").alias("entityname"))))
    names = names.groupBy("entity_kind", "entity_id").agg(F.min("entityname").alias("entityname"))
    return (best.join(names, ["entity_kind", "entity_id"], "left")
            .select("entity_kind", "entity_id", "entityname", "p.referenceperiodyear", "p.referenceperiod"))


def stored_latest_kri(spark: SparkSession, root: str, before: dt.date | None = None) -> DataFrame | None:
    """The stored table of latest periods as its last run left it, or the last run ``before`` a date; None if empty."""
    path = f"{root}/business/latest_kri"
    if not storage.exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.filter(F.col("run_date") < F.lit(before))
    newest = rows.agg(F.max("run_date")).first()[0]
    return None if newest is None else rows.filter(F.col("run_date") == F.lit(newest)).drop("run_date")


def refresh_latest_kri(t: Tables, root: str, scores: DataFrame, run_date: dt.date) -> DataFrame:
    """Bring the stored table of each entity's latest scored period up to date with one run's scores.

    A row is replaced by a later period only, so a late correction of an old
    period never sets it back, and an entity that the run doesn't score keeps its
    row. ``set_on`` is the date of the run that last wrote a row and ``writes`` counts
    such runs. Each run stores a version of the table and starts from the last one
    before its date: a repeated run changes nothing, and readers always find a
    whole table. Returns the table after the run.
    """
    key = ["entity_kind", "entity_id"]
    value = ["entityname", "referenceperiodyear", "referenceperiod"]
    new = latest_kri(t, scores).select(*key, F.struct(*value).alias("new"))
    old = stored_latest_kri(t.spark, root, run_date)
    if old is None:
        old = new.limit(0).select(*key, "new.*", F.lit(None).cast("date").alias("set_on"), F.lit(0).cast("long").alias("writes"))
    j = old.select(*key, F.struct(*value, "set_on", "writes").alias("old")).join(new, key, "full_outer")
    later = F.col("new").isNotNull() & (F.col("old").isNull() | (_period_order("new") > _period_order("old")))
    rows = j.select(*key, *[F.when(later, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in value],
                    F.when(later, F.lit(run_date)).otherwise(F.col("old.set_on")).alias("set_on"),
                    (F.coalesce("old.writes", F.lit(0)) + later.cast("long")).alias("writes"),
                    F.lit(run_date).alias("run_date"))
    storage.overwrite_partitions(rows, f"{root}/business/latest_kri", ["run_date"])
    return t.spark.read.parquet(f"{root}/business/latest_kri").filter(F.col("run_date") == F.lit(run_date)).drop("run_date")


def weighted_risk_score(t: Tables, scores: DataFrame, stats: DataFrame, industry: DataFrame) -> DataFrame:
    """One overall risk score per scheme: probability x impact x scheme-type weight.

    probability (1-4): within each risk category the indicator weights average
    the scheme's scores; the categories it has scores in are then averaged with
    the category weights. impact (1-4): the factor of the impact band holding
    the scheme's share of industry assets under management (statistic 1) for
    the same period; 1 when the share is unknown. The scheme-type weight comes
    from the scheme-type dimension.
    """
    spark = t.spark
    cats = risk_categories(spark)
    inds = risk_indicators(spark)
    # The catalogs are fixed literal tables (29 indicators, 6 categories), so broadcasting them is bounded.
    s = (scores.filter((F.col("entity_kind") == "scheme") & F.col("score").isNotNull())
         .join(F.broadcast(inds.select("kri_id", "risk_category_id", "kri_weight")), "kri_id"))
    per_cat = (s.groupBy("entity_id", "risk_category_id")
               .agg((F.sum(F.col("score") * F.col("kri_weight")) / F.sum("kri_weight")).alias("cat_score"),
                    F.count(F.lit(1)).alias("n")))
    prob = (per_cat.join(F.broadcast(cats.select("risk_category_id", "risk_category_weight")), "risk_category_id")
            .groupBy("entity_id")
            .agg((F.sum(F.col("cat_score") * F.col("risk_category_weight"))
                  / F.sum("risk_category_weight")).cast("double").alias("probability"),
                 F.sum("n").alias("scored_kris")))
    aum = stats.filter(F.col("statki_id") == "STAT_ID_0001")
    tot = industry.filter(F.col("statki_id") == "STAT_ID_0001").select(
        "referenceperiodyear", "referenceperiod", F.col("total").alias("industry_aum"))
    share = (aum.join(tot, ["referenceperiodyear", "referenceperiod"])
             .select("entity_id", F.try_divide(F.col("value"), F.col("industry_aum")).cast("double").alias("share")))
    b = IMPACT_BANDS
    impact = (F.when(F.col("share") < float(b[0][2]), b[0][3]).when(F.col("share") < float(b[1][2]), b[1][3])
              .when(F.col("share") < float(b[2][2]), b[2][3]).otherwise(b[3][3]))
    share = share.withColumn("impact", F.when(F.col("share").isNotNull(), impact))
    weights = (dim_scheme(t).select(F.col("scheme_id").alias("entity_id"), "scheme_type_code")
               .join(dim_scheme_type(t).select(F.col("scheme_type_id_code").alias("scheme_type_code"),
                                               "scheme_type_weight"), "scheme_type_code", "left"))
    j = prob.join(share, "entity_id", "left").join(weights, "entity_id", "left")
    weight = F.coalesce(F.col("scheme_type_weight"), F.lit(SCHEME_TYPE_WEIGHT).cast("decimal(10,4)")).cast("double")
    impact_f = F.coalesce(F.col("impact"), F.lit(1))
    return j.select("entity_id", "probability", F.col("share").alias("aum_share"),
                    impact_f.cast("int").alias("impact"), weight.alias("scheme_type_weight"),
                    (F.col("probability") * impact_f * weight).alias("risk_score"),
                    F.col("scored_kris").cast("long"))


def calculation_inputs(indicators: DataFrame, statistics: DataFrame, calc_id: int) -> DataFrame:
    """Distinct (dataset, entity, batch) whose rows the indicators and statistics of a run read.

    The arguments are :func:`~schemescope.operators.inputs.indicator_inputs` and
    :func:`~schemescope.operators.inputs.statistic_inputs`.
    """
    batch = ["dataset", "entity_id", "batch_id"]
    return (indicators.select(*batch).union(statistics.select(*batch)).distinct()
            .select(F.lit(calc_id).cast("long").alias("calc_id"), *batch))
