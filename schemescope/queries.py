"""Named queries over an input folder, each a function of (spark, folder) returning a DataFrame.

The folder holds the register, inbox and staged returns as ``<name>.parquet``.
Queries over the same folder in one session share one validated and staged
view (:func:`~schemescope.plans.context.returns_for`). Jobs that write
(validation, staging, scoring, publishing, copies) write to a fresh folder
under the session's shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import indicators as K
from .operators import histories, quality, register, scoring
from .operators.filing import current_period as _current_period
from .operators.filing import latest_batch as _latest_batch
from .operators.filing import normalize_envelope
from .operators.returns import Returns
from .plans import jobs, warehouse
from .plans.context import returns_for, submissions_for, tables_for
from .session import new_work_folder
from .sources import stage
from .sources.tables import STAGED_CODES, STAGED_RETURNS
from .sources.workbooks import csv_sheet_rows
from .sources.workbooks import flag_corrupt as _flag_corrupt
from .sources.workbooks import flag_returned as _flag_returned

# Defaults of a scoring and publishing run.
CALC_ID = 1
RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
RUN_DATE = RUN_TIME.date()
VALID_FLAG = "Valid"
OUT_ROOT = "validated"


# ----------------------------------------------------------------- inbox
def extract_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).extract_rows


def submission_manifest(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).manifest


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).blank_counts


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).normalize_headers


def required_fields(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).required_fields


def check_mandatory(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).check_mandatory


def annotate_missing(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).annotate_missing


def error_codes(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).codes


def count_row_nulls(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).count_row_nulls


def flag_returned(spark: SparkSession, root: str) -> DataFrame:
    return _flag_returned(tables_for(spark, root).uploads)


def flag_corrupt(spark: SparkSession, root: str) -> DataFrame:
    return _flag_corrupt(tables_for(spark, root).uploads)


def check_single_entity(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).check_single_entity


def annotate_entity(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).annotate_entity


def resolve_entity(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).resolve_entity


def check_active(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).check_active


def fingerprint_submissions(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).fingerprints


def dedupe_run(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).dedupe_run


def drop_resubmissions(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Default cutoff: the start of the month of the latest receipt."""
    sub = submissions_for(spark, root)
    if cutoff is None:
        cutoff = sub.t.uploads.agg(F.date_trunc("month", F.max("received_at"))).first()[0]
    return sub.drop_resubmissions(cutoff)


def stage_verdict(spark: SparkSession, root: str) -> DataFrame:
    return submissions_for(spark, root).stage_verdicts.select("upload_id", "status", "code")


def validation_log(spark: SparkSession, root: str) -> DataFrame:
    return jobs.validation_log(submissions_for(spark, root), RUN_TIME, OUT_ROOT)


def master_log(spark: SparkSession, root: str) -> DataFrame:
    return jobs.master_log(submissions_for(spark, root), RUN_TIME, OUT_ROOT)


def record_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Stages the inbox and reads the ledger back, without files that the stage's own check finds repeated."""
    out = new_work_folder(spark, "stage")
    r = returns_for(spark, root)
    jobs.run_staging(r.t, out, run_id=1, sub=r.sub, staged_maps=r.staged)
    first = r.sub.stage_verdicts.filter(F.col("status") == "VALID").select("upload_id")
    return (spark.read.parquet(f"{out}/load_control/ledger").drop("run_id", "attempt")
            .join(first, "upload_id", "left_semi"))


def read_csv_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Returns sent as CSV text, in the shape of workbook sheets."""
    return csv_sheet_rows(tables_for(spark, root)["csv_files"].withColumnRenamed("csv_id", "upload_id"))


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_folder(spark, "validate")
    r = returns_for(spark, root)
    return jobs.run_validation(r.t, out, RUN_TIME, run_id=1, sub=r.sub)


def stage_submissions(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_folder(spark, "stage")
    r = returns_for(spark, root)
    return jobs.run_staging(r.t, out, run_id=1, sub=r.sub, staged_maps=r.staged)


def stage_csv_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Validates and stages the returns that were sent as CSV files."""
    cells = jobs.run_csv_staging(tables_for(spark, root), new_work_folder(spark, "csv-stage"), RUN_TIME, run_id=1)
    return cells.select(F.col("batch_id").alias("csv_id"), "dataset", "row_no", "column", "value")


def typed_stage_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stages the inbox and reads every table back with all its columns and their declared types."""
    out = new_work_folder(spark, "stage")
    r = returns_for(spark, root)
    jobs.run_staging(r.t, out, run_id=1, sub=r.sub, staged_maps=r.staged)
    return stage.all_cells(jobs.committed_stage(spark, out), jobs.stage_columns(r.t, out))


def snapshot_register(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_folder(spark, "register")
    return jobs.snapshot_register(tables_for(spark, root), out, snapshot_id=1)


def refresh_field_rules(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the rule table and reads it back."""
    return jobs.refresh_rules(tables_for(spark, root), new_work_folder(spark, "rules"), version=1)


def create_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    return jobs.create_tables(spark, new_work_folder(spark, "warehouse"))


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.load_dimensions(tables_for(spark, root), new_work_folder(spark, "warehouse"))


# -------------------------------------------------------------- scoring
def _indicators(spark: SparkSession, root: str) -> DataFrame:
    return returns_for(spark, root).indicators


def score_entities(spark: SparkSession, root: str) -> DataFrame:
    r = returns_for(spark, root)
    return jobs.run_scoring(r, new_work_folder(spark, "scoring"), CALC_ID, RUN_TIME)


def publish_datamart(spark: SparkSession, root: str) -> DataFrame:
    r = returns_for(spark, root)
    out = new_work_folder(spark, "warehouse")
    jobs.run_scoring(r, out, CALC_ID, RUN_TIME)
    return jobs.publish(r, out, CALC_ID, RUN_DATE, VALID_FLAG).select(
        *[f.name for f in warehouse.TABLES["datamart/fact_scheme_ri"].fields])


def _kri(f):
    def q(spark: SparkSession, root: str) -> DataFrame:
        return f(returns_for(spark, root))
    q.__name__ = f.__name__
    q.__doc__ = f.__doc__
    return q


kri01_late_contributions = _kri(K.kri01_late_contributions)
kri02_unpaid_contributions = _kri(K.kri02_unpaid_contributions)
kri03_mis_selling = _kri(K.kri03_mis_selling)
kri04_lack_of_communication = _kri(K.kri04_lack_of_communication)
kri05_inaccurate_information = _kri(K.kri05_inaccurate_information)
kri06_retiree_communication = _kri(K.kri06_retiree_communication)
kri07_unresolved_complaints = _kri(K.kri07_unresolved_complaints)
kri08_portfolio_performance = _kri(K.kri08_portfolio_performance)
kri09_valuation_changes = _kri(K.kri09_valuation_changes)
kri10_investment_limits = _kri(K.kri10_investment_limits)
kri11_impairment = _kri(K.kri11_impairment)
kri12_receivables = _kri(K.kri12_receivables)
kri13_liquidity = _kri(K.kri13_liquidity)
kri14_aum_reconciliation = _kri(K.kri14_aum_reconciliation)
kri15_accrued_interest = _kri(K.kri15_accrued_interest)
kri16_fee_caps = _kri(K.kri16_fee_caps)
kri17_suspense_account = _kri(K.kri17_suspense_account)
kri18_transfer_delays = _kri(K.kri18_transfer_delays)
kri19_crediting_returns = _kri(K.kri19_crediting_returns)
kri20_benefit_payment_delays = _kri(K.kri20_benefit_payment_delays)
kri21_ghost_members = _kri(K.kri21_ghost_members)
kri22_unclaimed_benefits = _kri(K.kri22_unclaimed_benefits)
kri23_data_integrity = _kri(K.kri23_data_integrity)
kri24_cyber_security = _kri(K.kri24_cyber_security)
kri25_business_continuity = _kri(K.kri25_business_continuity)
kri26_trustee_financial_health = _kri(K.kri26_trustee_financial_health)
kri27_report_submission = _kri(K.kri27_report_submission)
kri28_sanctions = _kri(K.kri28_sanctions)
kri29_complaint_rate = _kri(K.kri29_complaint_rate)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    return _latest_batch(normalize_envelope(tables_for(spark, root).contributions))


def current_period(spark: SparkSession, root: str) -> DataFrame:
    t = tables_for(spark, root)
    parts = [_current_period(normalize_envelope(t[name])).select(F.lit(STAGED_CODES[name]).alias("dataset"), "*")
             for name in STAGED_RETURNS]
    return reduce(DataFrame.unionByName, parts)


def scheme_providers(spark: SparkSession, root: str) -> DataFrame:
    return register.scheme_providers(tables_for(spark, root))


def propagate_to_schemes(spark: SparkSession, root: str) -> DataFrame:
    r = returns_for(spark, root)
    trustee = K.kri24_cyber_security(r).unionByName(K.kri25_business_continuity(r))
    return register.propagate_to_schemes(r.t, trustee).select("scheme_id", "kri_id", "score", "trustee_count")


def attach_mitigation(spark: SparkSession, root: str) -> DataFrame:
    return scoring.attach_mitigation(returns_for(spark, root))


def kri_evidence(spark: SparkSession, root: str) -> DataFrame:
    return scoring.kri_evidence(_indicators(spark, root))


def risk_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The risk catalog as seeded: indicators with their category, both weights and names."""
    cats = warehouse.risk_categories(spark)
    return warehouse.risk_indicators(spark).join(cats, "risk_category_id").select(
        "kri_id", "kri_name", "risk_category_id", "risk_category_name", "risk_category_weight", "kri_weight",
        "measure")


def impact_bands(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.impact_bands(spark)


def dim_scheme(spark: SparkSession, root: str) -> DataFrame:
    return register.dim_scheme(tables_for(spark, root))


def dim_trustee(spark: SparkSession, root: str) -> DataFrame:
    return register.dim_trustee(tables_for(spark, root))


def dim_scheme_type(spark: SparkSession, root: str) -> DataFrame:
    return register.dim_scheme_type(tables_for(spark, root))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return returns_for(spark, root).scores(CALC_ID)


def fact_scheme_ri(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_scheme_ri(_scores(spark, root), CALC_ID, RUN_DATE, VALID_FLAG)


def fact_trustee_ri(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_trustee_ri(_scores(spark, root), CALC_ID, RUN_DATE, VALID_FLAG)


def latest_kri(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.latest_kri(tables_for(spark, root), _scores(spark, root))


def parameter_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.parameter_snapshot(tables_for(spark, root), CALC_ID)


def scheme_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scheme_scorecard(_scores(spark, root))


# ------------------------------------------------------------- reports
def correction_filings(spark: SparkSession, root: str) -> DataFrame:
    return quality.correction_filings(tables_for(spark, root))


def missing_returns(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_returns(tables_for(spark, root))


def approx_distinct_members(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_members(tables_for(spark, root))


def contribution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.contribution_quantiles(tables_for(spark, root))


def employer_remittances(spark: SparkSession, root: str) -> DataFrame:
    return quality.employer_remittances(tables_for(spark, root))


def repeated_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_staged_rows(tables_for(spark, root))


# ----------------------------------------------------------- histories
def contribution_gaps(spark: SparkSession, root: str) -> DataFrame:
    return histories.contribution_gaps(tables_for(spark, root))


def complaint_cases(spark: SparkSession, root: str) -> DataFrame:
    return histories.complaint_cases(tables_for(spark, root))


def portfolio_movements(spark: SparkSession, root: str) -> DataFrame:
    return histories.portfolio_movements(tables_for(spark, root))


def member_accounts(spark: SparkSession, root: str) -> DataFrame:
    return histories.member_accounts(tables_for(spark, root))


def issuer_exposure(spark: SparkSession, root: str) -> DataFrame:
    return histories.issuer_exposure(tables_for(spark, root))
