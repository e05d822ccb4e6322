"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: str | Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def label_key(col: str | Column) -> Column:
    """Stripped, lower-cased label used to recognise a category such as ``credit``."""
    return F.lower(strip_ws(col))


def equals_ignore_case(col: str | Column, value: str) -> Column:
    """Whole-value comparison ignoring letter case; padding still matters."""
    return F.lower(_c(col)) == F.lower(F.lit(value))


def like_ignore_case(col: str | Column, pattern: str) -> Column:
    """SQL ``LIKE`` (``%`` any text, ``_`` one character), ignoring letter case."""
    return _c(col).ilike(pattern)


def regex_ignore_case(col: str | Column, pattern: str) -> Column:
    """Unanchored regular-expression match ignoring letter case."""
    return _c(col).rlike("(?i)" + pattern)
