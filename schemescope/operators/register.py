"""The register of schemes and service providers, and what depends only on it.

Register tables grow with the number of schemes, not with the volume of
returns; they are broadcast behind a row-count check
(:func:`~schemescope.session.bounded_broadcast`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables

# Constant weight of every scheme type in the published dimension.
SCHEME_TYPE_WEIGHT = "0.125"
PROVIDER_ROLES = ("trustee", "custodian", "fund_manager")


def scheme_providers(t: Tables) -> DataFrame:
    """(scheme_id, role, provider_id, active) for every registered scheme-provider link.

    ``role`` is the provider's registered role; ``active`` is true if any of
    the pair's appointments is active. Links to unregistered schemes or
    providers are ignored.
    """
    s = t.schemes.select(F.col("id").alias("scheme_ref"), "scheme_id")
    p = t.providers.select(F.col("id").alias("provider_ref"), "provider_id", "role")
    a = t.appointments.select("scheme_ref", "provider_ref", "is_active")
    return (a.join(s, "scheme_ref").join(p, "provider_ref")
            .groupBy("scheme_id", "role", "provider_id")
            .agg(F.coalesce(F.bool_or("is_active"), F.lit(False)).alias("active")))


def dim_scheme(t: Tables) -> DataFrame:
    """Scheme dimension: type code and the first appointed trustee, custodian and fund manager.

    The first appointment is the one with the smallest appointment id among the
    scheme's appointments whose provider has that role, active or not. A type id
    that matches no type is kept as text.
    """
    types = t.scheme_types.select(F.col("id").alias("scheme_type_id"), "scheme_type_id_code")
    p = t.providers.select(F.col("id").alias("provider_ref"), "provider_id", "role")
    firsts = (t.appointments.select(F.col("id").alias("appointment_id"), "scheme_ref", "provider_ref")
              .join(p, "provider_ref")
              .groupBy("scheme_ref")
              .agg(*[F.min_by(F.when(F.col("role") == r, F.col("provider_id")),
                              F.when(F.col("role") == r, F.col("appointment_id"))).alias(f"{r}_id")
                     for r in PROVIDER_ROLES]))
    s = t.schemes.join(types, "scheme_type_id", "left").join(
        firsts, t.schemes["id"] == firsts["scheme_ref"], "left")
    code = F.coalesce(F.col("scheme_type_id_code"), F.col("scheme_type_id").cast("string"))
    return s.select("scheme_id", "scheme_name", code.alias("scheme_type_code"), "trustee_id",
                    F.col("custodian_id"), F.col("fund_manager_id"))


def dim_trustee(t: Tables) -> DataFrame:
    return (t.providers.filter(F.col("role") == "trustee")
            .select(F.col("provider_id").alias("trustee_id"), F.col("company_name").alias("trustee_name")))


def dim_scheme_type(t: Tables) -> DataFrame:
    return t.scheme_types.select(F.col("id").cast("string").alias("id"), "scheme_type_id_code",
                                 F.lit(SCHEME_TYPE_WEIGHT).cast("decimal(10,4)").alias("scheme_type_weight"))


def propagate_to_schemes(t: Tables, trustee_scores: DataFrame) -> DataFrame:
    """Copy each trustee score to the schemes it serves; the worst score wins.

    ``trustee_scores`` has entity_id (trustee), kri_id, score and the period.
    Output: scheme_id, kri_id, score, trustee_count, referenceperiodyear,
    referenceperiod (period of the worst score's trustee).
    """
    links = (scheme_providers(t).filter(F.col("role") == "trustee")
             .select("scheme_id", F.col("provider_id").alias("entity_id")).distinct())
    scored = trustee_scores.filter(F.col("score").isNotNull())
    j = scored.join(links, "entity_id")
    return (j.groupBy("scheme_id", "kri_id")
            .agg(F.max("score").alias("score"),
                 F.count_distinct("entity_id").alias("trustee_count"),
                 F.max_by(F.struct("referenceperiodyear", "referenceperiod"),
                          F.struct("score", "referenceperiodyear")).alias("p"))
            .select("scheme_id", "kri_id", F.col("score").cast("int"), "trustee_count",
                    "p.referenceperiodyear", "p.referenceperiod"))


# Reference SQL (DuckDB) of the register queries, used to test the Spark plans.
SCHEME_PROVIDERS_SQL = """
SELECT s.scheme_id, p.role, p.provider_id, coalesce(bool_or(a.is_active), false) AS active
FROM appointments a JOIN schemes s ON a.scheme_ref = s.id JOIN providers p ON a.provider_ref = p.id
GROUP BY s.scheme_id, p.role, p.provider_id
"""

DIM_SCHEME_SQL = """
WITH ap AS (SELECT a.id AS appointment_id, a.scheme_ref, p.provider_id, p.role
            FROM appointments a JOIN providers p ON a.provider_ref = p.id),
firsts AS (
  SELECT scheme_ref,
         arg_min(provider_id, appointment_id) FILTER (WHERE role = 'trustee') AS trustee_id,
         arg_min(provider_id, appointment_id) FILTER (WHERE role = 'custodian') AS custodian_id,
         arg_min(provider_id, appointment_id) FILTER (WHERE role = 'fund_manager') AS fund_manager_id
  FROM ap GROUP BY scheme_ref)
SELECT s.scheme_id, s.scheme_name, coalesce(t.scheme_type_id_code, CAST(s.scheme_type_id AS VARCHAR))
         AS scheme_type_code, f.trustee_id, f.custodian_id, f.fund_manager_id
FROM schemes s LEFT JOIN scheme_types t ON s.scheme_type_id = t.id LEFT JOIN firsts f ON f.scheme_ref = s.id
"""

DIM_TRUSTEE_SQL = """
SELECT provider_id AS trustee_id, company_name AS trustee_name FROM providers WHERE role = 'trustee'
"""

DIM_SCHEME_TYPE_SQL = """
SELECT CAST(id AS VARCHAR) AS id, scheme_type_id_code, CAST(0.125 AS DECIMAL(10,4)) AS scheme_type_weight
FROM scheme_types
"""
