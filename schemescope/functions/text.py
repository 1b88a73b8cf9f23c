"""Text normalisation used for headers, ids and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"


def strip(c: Column | str) -> Column:
    """Remove surrounding white space, keeping inner spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_name(c: Column | str) -> Column:
    """Header or rule name: surrounding white space removed, lower-cased."""
    return F.lower(strip(c))


def norm_entity(c: Column | str) -> Column:
    """Entity id as compared across returns: trimmed and upper-cased."""
    return F.upper(strip(c))


def norm_label(c: Column | str) -> Column:
    """Period label: trimmed, initial capital (``september`` -> ``September``, ``q3`` -> ``Q3``)."""
    return F.initcap(strip(c))


def same_text(c: Column | str, literal: str) -> Column:
    """Case-blind comparison of a trimmed value with a literal."""
    return F.lower(strip(c)) == F.lit(literal.strip().lower())


def loose_equal(a: Column | str, b: Column | str) -> Column:
    """Equality that ignores case, spaces, hyphens and underscores."""
    def key(c: Column | str) -> Column:
        return F.translate(F.lower(_col(c)), " -_", "")
    return key(a) == key(b)


def dataset_from_name(c: Column | str) -> Column:
    """Dataset part of a returned file name: the text before the first hyphen."""
    return F.regexp_extract(_col(c), r"^([^-]*)", 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
