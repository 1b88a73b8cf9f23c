"""Filing rules over batched returns.

Every staged row carries its envelope (``entity_id``, ``referenceperiodyear``,
``referenceperiod``), the ``batch_id`` of the file it came from, its ``row_no`` in
that file and a ``loaded_at`` stamp. A scheme may file the same period more than
once; the newest batch replaces earlier ones. These operators reduce the large
row tables to a small per-batch summary first (a partial aggregation, so a hot
scheme never lands in one task), decide on the summary, and go back to the rows
with a semi join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import month_name, month_number, previous_month, quarter_label, quarter_number
from ..functions.text import norm_entity, norm_label

ENVELOPE = ["reportcode", "entity_id", "entityname", "referenceperiodyear", "referenceperiod"]
PERIOD_KEYS = ["entity_id", "referenceperiodyear", "referenceperiod"]
BATCH_KEYS = PERIOD_KEYS + ["batch_id"]


def normalize_envelope(df: DataFrame) -> DataFrame:
    """Entity ids trimmed and upper-cased, labels trimmed with initial capitals."""
    return (df.withColumn("entity_id", norm_entity(F.col("entity_id")))
              .withColumn("referenceperiod", norm_label(F.col("referenceperiod"))))


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys (nulls equal to nulls) appear in ``keys_df``.

    The key side is renamed first so the condition never refers to a column
    two inputs share through a common lineage.
    """
    k = keys_df.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys])
    return rows.join(k, cond, "left_semi")


def batch_summary(rows: DataFrame) -> DataFrame:
    """One row per (entity, year, label, batch): rows, first load, last row_no, batch time.

    A batch's time is the earliest ``loaded_at`` of the whole batch.
    """
    s = (rows.groupBy(*BATCH_KEYS)
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.min("loaded_at").alias("first_loaded"),
                  F.max("row_no").alias("last_row")))
    return s.withColumn("batch_time", F.min("first_loaded").over(Window.partitionBy("batch_id")))


def newest_batches(summary: DataFrame) -> DataFrame:
    """Per (entity, year, label): the newest batch (later time, then greater id) and its row count."""
    w = Window.partitionBy(*PERIOD_KEYS).orderBy(F.col("batch_time").desc(), F.col("batch_id").desc())
    return (summary.withColumn("_rank", F.row_number().over(w))
                   .filter("_rank = 1")
                   .select(*PERIOD_KEYS, "batch_id", "rows", "batch_time"))


def latest_batch(rows: DataFrame) -> DataFrame:
    """Newest batch per entity and reported period (rows already normalised)."""
    return newest_batches(batch_summary(rows)).select(*PERIOD_KEYS, "batch_id", "rows")


def filed_rows(rows: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Rows that survive the filing rule: only the newest batch of each period."""
    newest = newest_batches(summary if summary is not None else batch_summary(rows))
    return semi_join(rows, newest.select(*BATCH_KEYS), BATCH_KEYS)


def current_period(rows: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per entity: the period of its last loaded row (newest batch, greatest row_no).

    Columns: entity_id, referenceperiodyear, referenceperiod, month, quarter, batch_id.
    A late correction for an old month loaded after newer months makes that old
    month current, as the returns are read in load order.
    """
    s = summary if summary is not None else batch_summary(rows)
    last = (s.groupBy("entity_id")
             .agg(F.max_by(F.struct("referenceperiodyear", "referenceperiod", "batch_id"),
                           F.struct("batch_time", "batch_id", "last_row")).alias("p"))
             .select("entity_id", "p.*"))
    q = quarter_number(F.col("referenceperiod"))
    return (last.withColumn("month", month_number(F.col("referenceperiod")))
                .withColumn("quarter", quarter_label(q))
                .select("entity_id", "referenceperiodyear", "referenceperiod", "month", "quarter",
                        "batch_id"))


def previous_month_keys(current: DataFrame) -> DataFrame:
    """(entity, year, month name) of the calendar month before each entity's current month."""
    y, m = previous_month(F.col("referenceperiodyear"), F.col("month"))
    return current.filter(F.col("month").isNotNull()).select(
        "entity_id", y.alias("referenceperiodyear"), month_name(m).alias("referenceperiod"))


def month_slice(filed: DataFrame, current: DataFrame) -> DataFrame:
    """Filed rows of each entity's current period (same year and label)."""
    return semi_join(filed, current.select(*PERIOD_KEYS), PERIOD_KEYS)


def with_quarter(df: DataFrame) -> DataFrame:
    return df.withColumn("quarter", quarter_label(quarter_number(F.col("referenceperiod"))))


def quarter_slice(filed: DataFrame, current: DataFrame) -> DataFrame:
    """Filed rows of the quarter holding each entity's current period.

    A month name counts for its quarter and a ``Qn`` label for quarter n; each
    label keeps its own newest batch.
    """
    keys = ["entity_id", "referenceperiodyear", "quarter"]
    cur = current.filter(F.col("quarter").isNotNull()).select(*keys)
    return semi_join(with_quarter(filed), cur, keys)


def first_row(rows: DataFrame, keys: list[str], order: str = "row_no") -> DataFrame:
    """One row per group: the one with the smallest ``order`` value."""
    others = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys)
                .agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
                .select(*keys, "_first.*"))
