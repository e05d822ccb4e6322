"""Date parsing and calendar labels, all as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day-first order dates as exported by the retail store, with or without leading zeros.
DAY_FIRST = ("d/M/yyyy",)
# Text shapes each format accepts; anything else is rejected before parsing.
SHAPES = {"d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$"}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: str | Column, formats: Sequence[str] = DAY_FIRST) -> Column:
    """Text to date, trying each format in turn; unparseable or impossible text gives null.

    No format is guessed: ``4/15/2016`` under ``d/M/yyyy`` is null, as is ``31/02/2019``.
    """
    text = F.trim(_c(col))
    parsed = []
    for fmt in formats:
        value = F.try_to_timestamp(text, F.lit(fmt)).cast("date")
        if fmt in SHAPES:
            value = F.when(text.rlike(SHAPES[fmt]), value)
        parsed.append(value)
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def unparseable_dates(df: DataFrame, col: str, formats: Sequence[str] = DAY_FIRST) -> DataFrame:
    """Rows whose date text is present but does not parse under ``formats``."""
    return df.filter(F.col(col).isNotNull() & parse_date(col, formats).isNull())


def require_parseable(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = DAY_FIRST,
                      sample: int = 5) -> None:
    """Raise ``ValueError`` citing up to ``sample`` rows if any present date fails to parse."""
    cond = None
    for c in cols:
        bad = F.col(c).isNotNull() & parse_date(c, formats).isNull()
        cond = bad if cond is None else (cond | bad)
    rows = df.filter(cond).select(*cols).limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise ValueError(f"unparseable dates in {list(cols)} (formats {list(formats)}): {shown}")


def year_month(col: str | Column) -> Column:
    """``2024-05``."""
    return F.date_format(_c(col), "yyyy-MM")


def year_quarter(col: str | Column) -> Column:
    """``2024Q2``."""
    d = _c(col)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def year_dash_quarter(col: str | Column) -> Column:
    """``2024-Q2``."""
    d = _c(col)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def month_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "month")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days from ``earlier`` to ``later``; negative when reversed, null with either."""
    return F.datediff(_c(later), _c(earlier))
