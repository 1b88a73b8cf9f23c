"""Per-session context: one validated, staged view of an inbox folder.

Queries over the same input folder in one Spark session share a single
:class:`~schemescope.operators.returns.Returns`, so the validation and staging
lineage is materialised once (in the shared checkpoint folder) and every
indicator, statistic and report plans on top of it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.returns import Returns
from ..operators.submissions import Submissions
from ..sources.tables import Tables, load_tables

_CONTEXTS: dict[tuple[str, str], Returns] = {}


def tables_for(spark: SparkSession, root: str) -> Tables:
    return returns_for(spark, root).t


def submissions_for(spark: SparkSession, root: str) -> Submissions:
    return returns_for(spark, root).sub


def returns_for(spark: SparkSession, root: str) -> Returns:
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    if key not in _CONTEXTS:
        _CONTEXTS[key] = Returns(load_tables(spark, root))
    return _CONTEXTS[key]
