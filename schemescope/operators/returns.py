"""Access to every return by dataset code, with its filing rule applied.

Four returns arrive as CSV extracts and are already staged as typed tables
(``contributions`` 0404, ``complaints`` 0601, ``holdings`` 0302,
``accrued_benefits`` 0405). All other datasets come from workbook sheets that
passed validation and staging (:class:`~schemescope.operators.submissions.Submissions`);
their rows keep the cells in a ``values`` map keyed by normalised header, read
with :func:`cell`.

For each source a :class:`Filing` bundles the normalised rows, the per-batch
summary, the newest-batch rows and the current period of every entity, so the
indicators that share a dataset share one plan for it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_long
from ..functions.text import norm_entity, norm_label
from ..session import REGISTER_BROADCAST_ROWS, bounded_broadcast, cut_lineage, new_work_folder
from ..sources.stage import write_rows
from ..sources.tables import STAGED_CODES, Tables
from .filing import (BATCH_KEYS, batch_summary, current_period, month_slice, newest_batches,
                     normalize_envelope, quarter_slice, semi_join)
from .submissions import Submissions

CODE_TO_TABLE = {v: k for k, v in STAGED_CODES.items()}


def cell(name: str) -> Column:
    """Text of a sheet cell by its normalised header (null if absent)."""
    return F.try_element_at(F.col("values"), F.lit(name))


class Filing:
    """Rows of one dataset with the filing rule (newest batch per period) applied.

    The per-batch summary and the current periods are small (one row per
    entity, period and batch); with ``materialize`` they are written once to
    the shared checkpoint folder and every indicator over the dataset semi-joins
    the large row table with them.
    """

    def __init__(self, rows: DataFrame, materialize: bool = True):
        self.rows = rows
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.materialize else df

    @cached_property
    def summary(self) -> DataFrame:
        return self._keep(batch_summary(self.rows))

    @cached_property
    def newest(self) -> DataFrame:
        """Keys (entity, year, label, batch) of the newest batch of every period."""
        return self._keep(newest_batches(self.summary).select(*BATCH_KEYS))

    @cached_property
    def filed(self) -> DataFrame:
        # the planner can't tell the size of a materialised table, so it is counted
        return semi_join(self.rows, bounded_broadcast(self.newest) if self.materialize else self.newest, BATCH_KEYS)

    @cached_property
    def current(self) -> DataFrame:
        return self._keep(current_period(self.rows, self.summary))

    @cached_property
    def _few_entities(self) -> bool:
        return self.materialize and self.current.limit(REGISTER_BROADCAST_ROWS + 1).count() <= REGISTER_BROADCAST_ROWS

    def period_keys(self, current: DataFrame) -> DataFrame:
        """``current`` (at most one row per entity) as the side of a join with the rows, broadcast if entities are few."""
        return F.broadcast(current) if self._few_entities else current


class Returns:
    """All returns of one inbox and register, by dataset code."""

    def __init__(self, tables: Tables, submissions: Submissions | None = None, materialize: bool = True,
                 staged: DataFrame | None = None):
        self.t = tables
        self.sub = submissions or Submissions(tables)
        self.materialize = materialize
        self._staged = staged
        self._filings: dict[str, Filing] = {}
        self._scores: dict[int, DataFrame] = {}
        self._memo: dict[str, DataFrame] = {}

    def memo(self, key: str, build) -> DataFrame:
        """A small derived table shared by several indicators, built and materialised once."""
        if key not in self._memo:
            df = build()
            self._memo[key] = cut_lineage(df) if self.materialize else df
        return self._memo[key]

    @cached_property
    def staged(self) -> DataFrame:
        """Staged sheet rows of the inbox (validated, re-checked, as cell maps).

        Written once to the shared folder, in one partition for each dataset, so
        an indicator opens the files of its own datasets only. A scoring run after
        a staging job passes the committed stage instead
        (:func:`~schemescope.plans.jobs.committed_stage`), so the inbox is not
        validated again.
        """
        if self._staged is not None:
            return self._staged
        rows = self.sub.staged_maps
        return write_rows(rows, new_work_folder(self.t.spark, "stage")) if self.materialize else rows

    @cached_property
    def indicators(self) -> DataFrame:
        """Every indicator's rows (with ``entity_kind``), computed once and materialised."""
        from .scoring import indicator_rows
        rows = indicator_rows(self)
        return cut_lineage(rows) if self.materialize else rows

    def scores(self, calc_id: int) -> DataFrame:
        """Score rows of run ``calc_id`` (indicators, propagated trustee scores, mitigation)."""
        if calc_id not in self._scores:
            from .scoring import score_entities
            s = score_entities(self, calc_id, self.indicators)
            self._scores[calc_id] = cut_lineage(s) if self.materialize else s
        return self._scores[calc_id]

    # ----------------------------------------------------------- register
    @cached_property
    def scheme_ids(self) -> DataFrame:
        """Registered scheme ids (business keys), size-checked for broadcast."""
        ids = self.t.schemes.select(F.col("scheme_id").alias("entity_id")).filter(
            F.col("entity_id").isNotNull()).distinct()
        return bounded_broadcast(ids)

    @cached_property
    def trustee_ids(self) -> DataFrame:
        ids = (self.t.providers.filter(F.col("role") == "trustee")
               .select(F.col("provider_id").alias("entity_id")).filter(F.col("entity_id").isNotNull()).distinct())
        return bounded_broadcast(ids)

    # --------------------------------------------------------------- rows
    def rows(self, code: str) -> DataFrame:
        """Normalised rows of a dataset: envelope, batch_id, row_no, loaded_at and its data."""
        if code in CODE_TO_TABLE:
            return normalize_envelope(self.t[CODE_TO_TABLE[code]])
        m = self.staged.filter(F.col("dataset") == code)
        return m.select(
            cell("reportcode").alias("reportcode"),
            norm_entity(cell("entity_id")).alias("entity_id"),
            cell("entityname").alias("entityname"),
            parse_long(cell("referenceperiodyear")).alias("referenceperiodyear"),
            norm_label(cell("referenceperiod")).alias("referenceperiod"),
            "batch_id", "row_no", "loaded_at", "values", "ncols")

    def prepare(self, codes: list[str], threads: int = 8) -> None:
        """Materialise the filing tables of several datasets concurrently.

        Each dataset's summary, newest batches and current periods are small
        independent jobs; submitting them from a few threads lets the
        scheduler run them side by side instead of one after another.
        """
        self.staged  # written before the jobs below start
        filings = [self.filing(c) for c in codes]

        def build(f: Filing) -> int:
            return f.summary.count() + f.newest.count() + f.current.count()

        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(build, filings))

    def filing(self, code: str) -> Filing:
        if code not in self._filings:
            self._filings[code] = Filing(self.rows(code), self.materialize)
        return self._filings[code]

    def current(self, code: str, kind: str = "scheme") -> DataFrame:
        """Current period per registered entity of ``kind`` ('scheme' or 'trustee')."""
        ids = self.scheme_ids if kind == "scheme" else self.trustee_ids
        return self.filing(code).current.join(ids, "entity_id", "left_semi")

    def month(self, code: str, kind: str = "scheme") -> tuple[DataFrame, DataFrame]:
        """(current period per entity, newest-batch rows of that period)."""
        cur = self.current(code, kind)
        return cur, month_slice(self.filing(code).filed, self.filing(code).period_keys(cur))

    def quarter(self, code: str) -> tuple[DataFrame, DataFrame]:
        """(current period per scheme, newest-batch rows of the quarter holding it)."""
        cur = self.current(code)
        return cur, quarter_slice(self.filing(code).filed, self.filing(code).period_keys(cur))
