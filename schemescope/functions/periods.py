"""Reporting periods: month names, quarters and a linear month index.

Returns label their period with an English month name (monthly), ``Q1``..``Q4``
(quarterly) or ``Annual`` (yearly), next to a separate year column. A period index
``year * 12 + month - 1`` makes "previous month" a subtraction.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# English month names in calendar order; their position is the month number.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _month_map() -> Column:
    pairs = chain.from_iterable((F.lit(m.lower()), F.lit(i + 1)) for i, m in enumerate(MONTHS))
    return F.create_map(*pairs)


def _name_map() -> Column:
    pairs = chain.from_iterable((F.lit(i + 1), F.lit(m)) for i, m in enumerate(MONTHS))
    return F.create_map(*pairs)


def month_number(label: Column) -> Column:
    """1-12 for an English month name (trimmed, any case); null otherwise."""
    return F.try_element_at(_month_map(), F.lower(strip(label)))


def month_name(month: Column) -> Column:
    """English month name for 1-12."""
    return F.try_element_at(_name_map(), month)


def quarter_number(label: Column) -> Column:
    """Quarter 1-4 of a month name or of a ``Qn`` label; null for anything else."""
    m = month_number(label)
    q = F.regexp_extract(F.lower(strip(label)), r"^q([1-4])$", 1)
    return F.when(m.isNotNull(), ((m + 2) / 3).cast("int")).when(q != "", q.cast("int"))


def quarter_label(q: Column) -> Column:
    return F.when(q.isNotNull(), F.concat(F.lit("Q"), q.cast("string")))


def period_index(year: Column, month: Column) -> Column:
    """Linear month index; consecutive months differ by one across years."""
    return year.cast("long") * 12 + month.cast("long") - 1


def label_order(label: Column) -> Column:
    """Month index of a label within its year: month n, ``Qn`` 3n, ``Annual`` 12."""
    m = month_number(label)
    q = F.regexp_extract(F.lower(strip(label)), r"^q([1-4])$", 1)
    return (F.when(m.isNotNull(), m)
            .when(q != "", q.cast("int") * 3)
            .when(F.lower(strip(label)) == "annual", F.lit(12)))


def previous_month(year: Column, month: Column) -> tuple[Column, Column]:
    """(year, month) of the calendar month before, rolling over January."""
    idx = period_index(year, month) - 1
    return F.floor(idx / 12).cast("long"), (idx % 12 + 1).cast("int")
