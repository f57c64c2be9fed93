"""Calendar helpers: ages, date parts and the yyyymmdd date key."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_column(as_of: _dt.date | str | Column | None) -> Column:
    """The reference date as a column: a given column, a literal date, or the run date."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def age_years(birth: str | Column, as_of: _dt.date | str | None = None) -> Column:
    """Difference of calendar years: year(as_of) - year(birth), ignoring month and day.

    A NULL birth date gives NULL, so it fails every age filter; a future
    birth date gives a negative age.
    """
    return (F.year(as_of_column(as_of)) - F.year(_col(birth))).cast("int")


def date_key(d: str | Column) -> Column:
    """Integer key year*10000 + month*100 + day."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")
