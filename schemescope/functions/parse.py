"""Parsing of values that arrive as typed text: dates, numbers, days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Day-first dates as typed in returns; one or two digit day and month.
DATE_PATTERN = "d/M/yyyy"
NUMBER_TYPE = "decimal(38,10)"


def parse_date(c: Column) -> Column:
    """``dd/mm/yyyy`` or ``d/m/yyyy`` to a date; any other text is null."""
    s = strip(c)
    return F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(s, DATE_PATTERN))


def parse_number(c: Column, dtype: str = NUMBER_TYPE) -> Column:
    """Decimal from text; unparsable text is null."""
    return strip(c).try_cast(dtype)


def parse_long(c: Column) -> Column:
    """Whole number from text (``2024`` or ``2024.0``); other text, such as ``2.7``, is null."""
    number = strip(c).try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number.try_cast("long"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(later, earlier)


def day_of_month(c: Column) -> Column:
    return F.dayofmonth(parse_date(c))
