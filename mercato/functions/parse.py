"""Tolerant typing of cleaned text.

Each parser cleans its input first (quotes removed, spaces trimmed) and gives
NULL for empty or unparseable text instead of failing the job.  A regular
expression decides what counts as a number or a timestamp, so the result does
not depend on the session's ANSI setting or on the lenient forms Spark's casts
also accept (``'1.5'`` as an integer, ``'2018'`` as a timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions._col import ColumnOrName
from mercato.functions.text import clean_text

# Accepted text forms.
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# yyyy-MM-dd, optionally followed by a space or T and HH:mm[:ss].
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def _guarded_cast(c: ColumnOrName, pattern: str, target: str) -> Column:
    text = clean_text(c)
    return F.when(text.rlike(pattern), text.try_cast(target))


def parse_int(c: ColumnOrName) -> Column:
    """Integer from clean text; NULL when empty, fractional, junk or out of range."""
    return _guarded_cast(c, INT_PATTERN, "int")


def parse_money(c: ColumnOrName) -> Column:
    """Two-place decimal from clean text (``12,50``, ``n/a``, ``--`` give NULL)."""
    return _guarded_cast(c, DECIMAL_PATTERN, "decimal(18,2)")


def parse_timestamp(c: ColumnOrName) -> Column:
    """Zone-less timestamp from clean text; impossible dates give NULL."""
    return _guarded_cast(c, TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_date(c: ColumnOrName) -> Column:
    """Calendar date of a parsed timestamp."""
    return F.to_date(parse_timestamp(c))


def parse_status(c: ColumnOrName, kind: str) -> Column:
    """Classify clean text as 'missing', 'parsed' or 'failed' for one target type."""
    text = clean_text(c)
    parser = {"int": parse_int, "decimal(18,2)": parse_money, "timestamp": parse_timestamp}[kind]
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(parser(c).isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("failed"))
    )
