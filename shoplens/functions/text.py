"""Column expressions for the free text found in the shop's raw tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing spaces, tabs and newlines."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased text; the usual way a code column is read."""
    return F.lower(trim_ws(c))


def collapse_lower(c: str | Column) -> Column:
    """Trimmed, inner white space collapsed to one space, lower-cased; empty gives null."""
    v = F.lower(F.regexp_replace(trim_ws(c), r"\s+", " "))
    return F.when(v != "", v)


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string made null."""
    v = trim_ws(c)
    return F.when(v != "", v)


def is_blank(c: str | Column) -> Column:
    """True for non-null text that is empty after trimming."""
    return _col(c).isNotNull() & (trim_ws(c) == "")
