"""Scores and indicator arithmetic.

Scores run from 1 (good) to 4 (bad). A band is an ordered list of
``(comparison, threshold, score)``; the first match wins and a null metric
stays unscored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    "<": lambda m, t: m < t,
    "<=": lambda m, t: m <= t,
    "=": lambda m, t: m == t,
    ">=": lambda m, t: m >= t,
    ">": lambda m, t: m > t,
}


def band(metric: Column, bands: Sequence[tuple[str, float, int]], otherwise: int) -> Column:
    """Map a metric to a score through ordered thresholds."""
    expr = None
    for op, threshold, score in bands:
        cond = _OPS[op](metric, F.lit(threshold))
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    expr = F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))
    return F.when(metric.isNotNull(), expr).cast("int")


def indicator_id(kind: str, n: int) -> str:
    """``KRI_ID_0007`` or ``STAT_ID_0014``."""
    return f"{kind}_ID_{n:04d}"


def ratio(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or null."""
    return F.try_divide(a, b)


def pct_deviation(value: Column, reference: Column) -> Column:
    """Absolute deviation of value from reference, in percent of reference."""
    return F.abs(F.try_divide(value - reference, reference) * 100)


def accrued_interest(face: Column, rate: Column, days: Column) -> Column:
    """Expected monthly interest: face * (rate / 364) * max(30.33, days)."""
    return face * (rate / 364.0) * F.greatest(F.lit(30.33), days.cast("double"))
