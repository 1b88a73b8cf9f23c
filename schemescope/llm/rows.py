"""Identity of rows whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Key of a document for aggregations and joins back to it: never null, and equal for exact copies of a row only.

    Rows that share an id but not a text stay apart; a null id equals a null id.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("h"))


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z; other letters stay as they are, unlike with ``lower``."""
    letters = "".join(map(chr, range(65, 91)))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower()))
