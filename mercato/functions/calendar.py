"""Calendar columns: date keys, names and ISO week parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions._col import ColumnOrName, col

# Bounds used when there is no date at all to cover.
DEFAULT_START = "2016-01-01"
DEFAULT_END = "2019-12-31"


def date_key(c: ColumnOrName) -> Column:
    """Integer key yyyymmdd."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(c: ColumnOrName) -> Column:
    """Full English month name (January)."""
    return F.date_format(col(c), "MMMM")


def day_name(c: ColumnOrName) -> Column:
    """Full English weekday name (Monday)."""
    return F.date_format(col(c), "EEEE")


def iso_day_of_week(c: ColumnOrName) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(col(c)) + 1).cast("int")


def is_weekend(c: ColumnOrName) -> Column:
    return iso_day_of_week(c).isin(6, 7)


def calendar_columns(c: ColumnOrName) -> dict[str, Column]:
    """All calendar attributes of a date column, keyed by output name."""
    d = col(c)
    return {
        "date_sk": date_key(d),
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": month_name(d),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": iso_day_of_week(d),
        "day_name": day_name(d),
        "week_of_year": F.weekofyear(d).cast("int"),
        "is_weekend": is_weekend(d),
    }


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "month")
