"""Scoring run: every indicator for every registered entity, with mitigation and evidence.

All indicator plans are unioned into one long fact DataFrame, so one run is a
fixed number of Spark jobs however many schemes and trustees are scored.
Mitigation values (regulatory, dataset 0606; onsite, dataset 0607) are stored
beside the score and never applied to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_long
from ..functions.periods import month_number, quarter_number
from ..functions.scoring import indicator_id
from .filing import PERIOD_KEYS
from .indicators import EVIDENCE_LABELS, SCHEME_INDICATORS, TRUSTEE_INDICATORS
from .register import propagate_to_schemes
from .returns import Returns

KRI_NUMBERS = list(range(1, 30))
# Datasets the indicators read, prepared together before a scoring run.
INDICATOR_DATASETS = ["0404", "0601", "0302", "0405", "0201", "0204", "0205", "0301", "0303", "0401", "0402",
                      "0403", "0406", "0503", "0504", "0602", "0603", "0604", "0605", "0606", "0607"]
SCORE_COLUMNS = ["calc_id", "entity_kind", "entity_id", "kri_id", "referenceperiodyear", "referenceperiod",
                 "score", "regulatory_mitigation", "onsite_mitigation"]


def _labels_match(row_label: Column, key_label: Column) -> Column:
    """Equal labels, or a ``Qn`` label against one of its three month names (either way)."""
    rq = F.when(month_number(row_label).isNull(), quarter_number(row_label))
    kq = F.when(month_number(key_label).isNull(), quarter_number(key_label))
    return ((row_label == key_label)
            | (rq.isNotNull() & (rq == quarter_number(key_label)) & month_number(key_label).isNotNull())
            | (kq.isNotNull() & (kq == quarter_number(row_label)) & month_number(row_label).isNotNull()))


def mitigation_lookup(r: Returns, keys: DataFrame) -> DataFrame:
    """Regulatory and onsite mitigation for each (entity_id, year, period) key and KRI 1-29.

    Candidate rows are those of the same entity and year whose label matches
    (a quarter label matches its months); the first by (load time, batch,
    row) wins. The join is on entity and year, small per entity (one return
    per month), then filtered on the label rule.
    """
    k = keys.select(*PERIOD_KEYS).distinct()

    def first_values(code: str, name: str) -> DataFrame:
        rows = r.filing(code).rows.select(
            "entity_id", "referenceperiodyear", F.col("referenceperiod").alias("row_label"),
            "loaded_at", "batch_id", "row_no", "values")
        j = k.join(rows, ["entity_id", "referenceperiodyear"]).filter(
            _labels_match(F.col("row_label"), F.col("referenceperiod")))
        return j.groupBy(*PERIOD_KEYS).agg(
            F.min_by("values", F.struct("loaded_at", "batch_id", "row_no")).alias(name))

    reg = first_values("0606", "reg")
    ons = first_values("0607", "ons")
    j = k.join(reg, PERIOD_KEYS, "left").join(ons, PERIOD_KEYS, "left")
    j = j.filter(F.col("reg").isNotNull() | F.col("ons").isNotNull())
    kris = F.explode(F.array(*[F.lit(n) for n in KRI_NUMBERS])).alias("n")
    e = j.select(*PERIOD_KEYS, "reg", "ons", kris)
    rid = F.format_string("kri_id_%04d", F.col("n"))
    return e.select(
        *PERIOD_KEYS,
        F.format_string("KRI_ID_%04d", F.col("n")).alias("kri_id"),
        parse_long(F.try_element_at("reg", F.concat(rid, F.lit("-regulatory")))).alias("regulatory_mitigation"),
        parse_long(F.try_element_at("ons", F.concat(rid, F.lit("-onsite")))).alias("onsite_mitigation"))


def attach_mitigation(r: Returns) -> DataFrame:
    """Mitigation values for every period filed in datasets 0606 and 0607, by KRI."""
    filed = (r.filing("0606").rows.select(*PERIOD_KEYS)
             .unionByName(r.filing("0607").rows.select(*PERIOD_KEYS)).distinct())
    return mitigation_lookup(r, filed)


def indicator_rows(r: Returns, numbers: list[int] | None = None) -> DataFrame:
    """The union of the scheme and trustee indicators, tagged with ``entity_kind``."""
    r.prepare(INDICATOR_DATASETS)
    parts = []
    for n, f in {**SCHEME_INDICATORS, **TRUSTEE_INDICATORS}.items():
        if numbers is not None and n not in numbers:
            continue
        kind = "trustee" if n in TRUSTEE_INDICATORS else "scheme"
        parts.append(f(r).withColumn("entity_kind", F.lit(kind)))
    return reduce(DataFrame.unionByName, parts)


def score_entities(r: Returns, calc_id: int, indicators: DataFrame | None = None) -> DataFrame:
    """One row per score of run ``calc_id``: schemes, trustees, and trustee scores copied to schemes."""
    rows = indicators if indicators is not None else indicator_rows(r)
    own = rows.filter(F.col("score").isNotNull())
    trustee = own.filter(F.col("entity_kind") == "trustee")
    copied = (propagate_to_schemes(r.t, trustee)
              .select(F.lit("scheme").alias("entity_kind"), F.col("scheme_id").alias("entity_id"), "kri_id",
                      "referenceperiodyear", "referenceperiod", "score"))
    scores = own.select("entity_kind", "entity_id", "kri_id", "referenceperiodyear", "referenceperiod",
                        "score").unionByName(copied)
    mit = mitigation_lookup(r, scores.filter(F.col("entity_kind") == "scheme"))
    j = scores.join(mit.withColumn("entity_kind", F.lit("scheme")),
                    ["entity_kind", "entity_id", "referenceperiodyear", "referenceperiod", "kri_id"], "left")
    return j.select(F.lit(calc_id).cast("long").alias("calc_id"), "entity_kind", "entity_id", "kri_id",
                    "referenceperiodyear", "referenceperiod", F.col("score").cast("int"),
                    "regulatory_mitigation", "onsite_mitigation")


def kri_evidence(indicators: DataFrame) -> DataFrame:
    """Audit rows behind each score: the metric as text with a label naming it."""
    labels = F.create_map(*[x for n, lab in EVIDENCE_LABELS.items()
                            for x in (F.lit(indicator_id("KRI", n)), F.lit(lab))])
    return indicators.select("entity_id", "kri_id", "referenceperiod", "referenceperiodyear",
                             F.coalesce(F.try_element_at(labels, F.col("kri_id")), F.lit("metric")).alias("label"),
                             F.col("metric").cast("string").alias("value"))


def scheme_scorecard(scores: DataFrame) -> DataFrame:
    """One row per scheme with its indicator scores side by side."""
    cols = [n for n in KRI_NUMBERS if n != 26]
    s = scores.filter(F.col("entity_kind") == "scheme")
    wide = (s.groupBy("entity_id").pivot("kri_id", [indicator_id("KRI", n) for n in cols])
            .agg(F.max("score")))
    out = wide.select("entity_id", *[F.col(indicator_id("KRI", n)).cast("int").alias(f"kri{n:02d}") for n in cols])
    arr = F.array(*[F.col(f"kri{n:02d}") for n in cols])
    return out.select("*", F.size(F.filter(arr, lambda x: x.isNotNull())).cast("int").alias("scored"),
                      F.array_max(arr).cast("int").alias("worst"))
