"""The batch jobs of a reporting cycle, in the order they run.

1. :func:`refresh_rules` - clean the field inventory into the mandatory-rule table.
2. :func:`run_validation` - one verdict per received workbook, reject rows, validation log.
3. :func:`run_staging` - load VALID workbooks into one table per dataset, then the ledger;
   :func:`committed_stage` reads back what the ledger committed.
4. :func:`snapshot_register` - stamped full copy of the register.
5. :func:`create_tables` / :func:`load_dimensions` - warehouse set-up and dimensions.
6. :func:`run_scoring` - a calculation run: indicators, mitigation, statistics, evidence.
7. :func:`publish` - facts, totals, dimensions and parameters of one run to the datamart.

Every job takes the input :class:`~schemescope.sources.tables.Tables` and an
output root on shared storage, and is safe to rerun: appends are keyed by run
or batch so a rerun overwrites its own partitions, and insert-only tables skip
keys already present.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.inputs import indicator_inputs, statistic_inputs, unscored
from ..operators.returns import Returns
from ..operators.scoring import kri_evidence
from ..operators.statistics import industry_totals, scheme_statistics
from ..operators.submissions import Submissions, refresh_field_rules
from ..session import cut_lineage
from ..sources import stage
from ..sources.tables import Tables
from ..sources.workbooks import ANY_NAME, csv_inbox
from . import storage, warehouse

REGISTER_TABLES = ("schemes", "scheme_types", "providers", "appointments")


# ------------------------------------------------------------------ rules
def refresh_rules(t: Tables, root: str, version: int) -> DataFrame:
    """Replace the mandatory-rule table with the cleaned inventory, as rule version ``version``.

    Each refresh is a new version partition; readers take the newest
    (:func:`current_rules`), so replacing never deletes an earlier version.
    """
    rules = refresh_field_rules(t.field_rules).withColumn("rules_version", F.lit(version).cast("long"))
    storage.overwrite_partitions(rules, f"{root}/load_control/mandatory_fields", ["rules_version"])
    return current_rules(t.spark, root)


def current_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule table in force: the newest version."""
    rules = spark.read.parquet(f"{root}/load_control/mandatory_fields")
    newest = rules.agg(F.max("rules_version").alias("rules_version"))
    return rules.join(newest, "rules_version", "left_semi").drop("rules_version")


# ------------------------------------------------------------- validation
def validation_log(sub: Submissions, run_time: dt.datetime, out_root: str) -> DataFrame:
    """One row per workbook: name, original path, status, code, routed path, run time."""
    v = sub.verdicts
    return v.select("file_name", F.col("file_path").alias("original_path"), "status", "error_code",
                    F.concat_ws("/", F.lit(out_root), F.col("status"), F.col("routed_name")).alias("current_path"),
                    F.lit(run_time).cast("timestamp").alias("logged_at"))


def reject_rows(sub: Submissions) -> DataFrame:
    """Annotated rows of every failing sheet: mandatory annotations and entity labels."""
    m = sub.annotate_missing.select("upload_id", "sheet_name", "row_no", "error_code", "error_description")
    failing_entity = sub.check_active.filter(~F.col("passed")).select("upload_id", "sheet_name")
    e = (sub.annotate_entity.join(failing_entity, ["upload_id", "sheet_name"], "left_semi")
         .select("upload_id", "sheet_name", "row_no", F.col("label").alias("entity_label")))
    return m.join(e, ["upload_id", "sheet_name", "row_no"], "full_outer")


def run_validation(t: Tables, root: str, run_time: dt.datetime, run_id: int,
                   sub: Submissions | None = None) -> DataFrame:
    """Judge every received workbook once; write rejects and append the validation log.

    Input files are left where they are; the routed path is recorded in the log.
    Returns the verdicts as written. ``sub`` reuses plans already built for
    the same tables.
    """
    sub = sub or Submissions(t)
    verdicts = cut_lineage(sub.verdicts.withColumn("run_id", F.lit(run_id).cast("long")))
    rejects = reject_rows(sub).withColumn("run_id", F.lit(run_id).cast("long"))
    storage.overwrite_partitions(rejects, f"{root}/load_control/rejects", ["run_id"])
    log = validation_log(sub, run_time, f"{root}/routed").withColumn("run_id", F.lit(run_id).cast("long"))
    storage.overwrite_partitions(log, f"{root}/load_control/validation_log", ["run_id"])
    storage.overwrite_partitions(verdicts, f"{root}/load_control/verdicts", ["run_id"])
    return verdicts.select("upload_id", "file_name", "status", "error_code", "routed_name")


# ---------------------------------------------------------------- staging
def record_submissions(sub: Submissions) -> DataFrame:
    """Ledger rows of files that stage: manifest columns plus the content fingerprint."""
    return (sub.manifest.join(sub.staged_uploads, "upload_id", "left_semi")
            .join(sub.fingerprints, "upload_id"))


def master_log(sub: Submissions, run_time: dt.datetime, out_root: str) -> DataFrame:
    """Validation and staging logs merged on file name; gaps read ``N.A``."""
    v = validation_log(sub, run_time, out_root).select(
        "file_name", F.col("status").alias("validation_status"), F.col("error_code").alias("validation_code"),
        "original_path", F.date_format("logged_at", "yyyy-MM-dd HH:mm:ss").alias("logged_at"))
    s = sub.stage_verdicts.select("file_name", F.col("status").alias("stage_status"),
                                  F.col("code").alias("stage_code"))
    j = v.join(s, "file_name", "full_outer")
    cols = ["file_name", "validation_status", "validation_code", "original_path", "stage_status", "stage_code",
            "logged_at"]
    return j.select(*[F.coalesce(F.col(c).cast("string"), F.lit("N.A")).alias(c) for c in cols])


def run_staging(t: Tables, root: str, run_id: int, sub: Submissions | None = None,
                staged_maps: DataFrame | None = None) -> DataFrame:
    """Stage every VALID submission not yet in the ledger, then record it in the ledger.

    One write appends all rows to ``stage/rows``, which has a table for each dataset,
    split by reference year (:mod:`~schemescope.sources.stage`); ``stage/columns`` registers
    columns that no batch brought before. :func:`read_dataset` reads a table back.
    Every call is an attempt of its own and only adds partitions, so a retry
    never touches what an earlier attempt of the run staged. The ledger is
    written last, and a batch is visible only once its ledger row is.
    Returns the staged cells (one row per non-empty cell). ``sub`` and
    ``staged_maps`` reuse plans or tables already built for the same inbox.
    """
    spark = t.spark
    sub = sub or Submissions(t)
    maps = staged_maps if staged_maps is not None else sub.staged_maps
    ledger_path = f"{root}/load_control/ledger"
    todo = sub.staged_uploads.join(sub.fingerprints, "upload_id")
    if storage.exists(spark, ledger_path):
        done = spark.read.parquet(ledger_path).select("fingerprint")
        todo = todo.join(done, "fingerprint", "left_anti")
    todo = cut_lineage(todo.select("upload_id"))
    attempt = f"a{uuid.uuid4().hex[:12]}"
    stamp = {"run_id": F.lit(run_id).cast("long"), "attempt": F.lit(attempt)}
    rows = maps.join(todo.withColumnRenamed("upload_id", "batch_id"), "batch_id", "left_semi")
    rows = stage.with_types(rows, t.dataset_columns).withColumns({"year": stage.year_of(F.col("values")), **stamp})
    storage.overwrite_partitions(rows.hint("rebalance", "dataset", "year"), f"{root}/stage/rows",
                                 ["dataset", "year", "run_id", "attempt"])
    brought = (sub.profile.join(todo, "upload_id", "left_semi")
               .select("dataset", F.explode("final_names").alias("column_name")).filter("column_name is not null"))
    storage.insert_new(brought, f"{root}/stage/columns", ["dataset", "column_name"])
    log = sub.stage_verdicts.drop("collision").withColumn("run_id", F.lit(run_id).cast("long"))
    storage.overwrite_partitions(log, f"{root}/load_control/stage_log", ["run_id"])
    ledger = record_submissions(sub).join(todo, "upload_id", "left_semi").withColumns(stamp)
    storage.overwrite_partitions(ledger, ledger_path, ["run_id", "attempt"])
    return (stage.read_rows(spark, f"{root}/stage/rows").filter(F.col("attempt") == attempt)
            .select("batch_id", "dataset", "row_no", F.explode("values").alias("column", "value"), "loaded_at"))


def run_csv_staging(t: Tables, root: str, run_time: dt.datetime, run_id: int) -> DataFrame:
    """Validate the CSV submissions of ``t`` and stage those that pass, like workbooks. Returns the staged cells."""
    inbox = csv_inbox(t)
    sub = Submissions(inbox, names=ANY_NAME)
    run_validation(inbox, root, run_time, run_id, sub)
    return run_staging(inbox, root, run_id, sub)


def committed_stage(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows (cell maps) of every batch the ledger has committed, across runs.

    This is what a scoring run reads after staging: rows of a run whose ledger
    entry is missing (an interrupted run) are not visible.
    """
    ledger = spark.read.parquet(f"{root}/load_control/ledger").select(F.col("upload_id").alias("batch_id"), "attempt")
    return (stage.read_rows(spark, f"{root}/stage/rows").join(ledger, ["batch_id", "attempt"], "left_semi")
            .drop("run_id", "attempt", "year"))


def stage_columns(t: Tables, root: str) -> DataFrame:
    """Columns of every staged table with their types: declared ones, and others that a batch brought."""
    return stage.column_types(t.spark.read.schema(stage.COLUMNS).parquet(f"{root}/stage/columns"), t.dataset_columns)


def read_dataset(t: Tables, root: str, code: str) -> DataFrame:
    """Committed rows of one staged dataset: batch_id, row_no, loaded_at and ``cells``.

    ``cells`` is a struct with a typed field for each column that any batch brought, null
    where a batch lacks it; ``unparsed`` maps columns to text that doesn't fit their type.
    """
    rows = committed_stage(t.spark, root).filter(F.col("dataset") == code)
    # the fields of one table's schema
    columns = stage_columns(t, root).filter(F.col("dataset") == code).orderBy("column_name").collect()
    source = {"number": "numbers", "date": "days"}
    fields = [F.try_element_at(source.get(c.data_type, "values"), F.lit(c.column_name)).alias(c.column_name)
              for c in columns]
    typed = F.array(*[F.lit(c.column_name) for c in columns if c.data_type in source]).cast("array<string>")
    unparsed = F.map_filter("values", lambda k, v: F.array_contains(typed, k) & ~F.map_contains_key("numbers", k)
                            & ~F.map_contains_key("days", k))
    return rows.select("batch_id", "row_no", "loaded_at", F.struct(*fields).alias("cells"), unparsed.alias("unparsed"))


# --------------------------------------------------------------- register
def snapshot_register(t: Tables, root: str, snapshot_id: int) -> DataFrame:
    """Append a full copy of each register table under ``snapshot_id``; earlier copies stay."""
    spark = t.spark
    out = []
    for name in REGISTER_TABLES:
        path = f"{root}/stage/register/{name}"
        storage.overwrite_partitions(t[name].withColumn("snapshot_id", F.lit(snapshot_id).cast("long")), path,
                                     ["snapshot_id"])
        out.append(spark.read.parquet(path).filter(F.col("snapshot_id") == snapshot_id)
                   .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


# -------------------------------------------------------------- warehouse
def create_tables(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.create_warehouse_tables(spark, root)


def load_dimensions(t: Tables, root: str) -> DataFrame:
    warehouse.create_warehouse_tables(t.spark, root)
    return warehouse.load_dimensions(t, root)


# ---------------------------------------------------------------- scoring
def run_scoring(r: Returns, root: str, calc_id: int, run_time: dt.datetime) -> DataFrame:
    """Open calculation ``calc_id`` and write its scores, statistics, evidence, inputs and gaps.

    ``business/indicator_inputs`` names the batches that each indicator read,
    ``business/unscored`` the entities without a score, with the reason, and
    ``business/latest_kri`` is brought up to date.

    Results are written per ``calc_id`` partition, so a rerun of the same run
    replaces it. Returns the score rows as written.
    """
    spark = r.t.spark
    warehouse.create_warehouse_tables(spark, root)
    storage.insert_new(spark.createDataFrame([(calc_id, run_time)], "calc_id long, calc_time timestamp"),
                       f"{root}/business/calculation", ["calc_id"])
    ind = r.indicators
    scores = r.scores(calc_id)
    run = F.lit(calc_id).cast("long")
    inputs = r.memo("indicator_inputs", lambda: indicator_inputs(r))
    writes = [(scores.filter(F.col("entity_kind") == kind).drop("entity_kind"), f"{root}/business/{kind}_kri",
               ["calc_id"]) for kind in ("scheme", "trustee")]
    writes += [(scheme_statistics(r).withColumn("calc_id", run), f"{root}/business/statistics", ["calc_id"]),
               (kri_evidence(ind).withColumn("calc_id", run), f"{root}/business/kri_evidence", ["calc_id"]),
               (inputs.withColumn("calc_id", run), f"{root}/business/indicator_inputs", ["calc_id"]),
               (warehouse.calculation_inputs(inputs, statistic_inputs(r), calc_id),
                f"{root}/business/calculation_inputs", ["calc_id"]),
               (unscored(r, ind, inputs).withColumn("calc_id", run), f"{root}/business/unscored", ["calc_id"])]
    storage.overwrite_partitions_all(writes)
    warehouse.refresh_latest_kri(r.t, root, scores, run_time.date())
    return scores


def read_scores(spark: SparkSession, root: str, calc_id: int) -> DataFrame:
    parts = []
    for kind in ("scheme", "trustee"):
        parts.append(spark.read.parquet(f"{root}/business/{kind}_kri").filter(F.col("calc_id") == calc_id)
                     .withColumn("entity_kind", F.lit(kind)))
    return parts[0].unionByName(parts[1])


def publish(r: Returns, root: str, calc_id: int, run_date: dt.date, flag: str) -> DataFrame:
    """Publish run ``calc_id`` to the datamart; publishing it again changes nothing.

    Facts overwrite the run's partition; the industry totals feed
    ``stat_ki_sum``; dimensions, catalog seeds and the parameter snapshot are
    insert-only. Returns the scheme facts as written.
    """
    spark = r.t.spark
    warehouse.create_warehouse_tables(spark, root)
    scores = read_scores(spark, root, calc_id)
    stats = spark.read.parquet(f"{root}/business/statistics").filter(F.col("calc_id") == calc_id)
    totals = industry_totals(stats).withColumn("calc_id", F.lit(calc_id).cast("long"))
    storage.overwrite_partitions_all([
        (warehouse.fact_scheme_ri(scores, calc_id, run_date, flag), f"{root}/datamart/fact_scheme_ri", ["calc_id"]),
        (warehouse.fact_trustee_ri(scores, calc_id, run_date, flag), f"{root}/datamart/fact_trustee_ri",
         ["calc_id"]),
        (warehouse.fact_stat_ki(stats, calc_id, run_date, flag), f"{root}/datamart/fact_stat_ki", ["calc_id"]),
        (totals, f"{root}/datamart/stat_ki_sum", ["calc_id"])])
    warehouse.load_dimensions(r.t, root)
    warehouse.seed_catalog(spark, root)
    warehouse.write_parameter_snapshot(r.t, root, calc_id)
    facts = spark.read.parquet(f"{root}/datamart/fact_scheme_ri").filter(F.col("calc_id") == calc_id)
    return facts.withColumn("calc_id", F.col("calc_id").cast("long"))  # a folder's name gives an int
