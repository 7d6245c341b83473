"""Business measures and bands shared by reports.

Conventions used throughout the reports:

* Integer means are ``sum div count``: truncated toward zero, NULLs skipped,
  NULL when there is nothing to average.
* Percentages are ``100 * part / whole`` in exact decimal arithmetic, rounded
  half up to two places, NULL when the whole is 0 or NULL and NULL when the
  value does not fit ``decimal(5,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions._col import ColumnOrName, col

DELIVERED = "delivered"

# Delivery-delay bands in days, first match wins: <= 0, 1-5, 6-15, >= 15.
ON_TIME_BAND = "ON TIME/ EARLY"
DELAY_1_5_BAND = "1-5 Days late"
DELAY_6_15_BAND = "6-15 Days late"
DELAY_15_PLUS_BAND = "15 + days late"

# Product weight bands in grams: < 500 light; > 500 and < 2000 medium; else heavy.
LIGHT, MEDIUM, HEAVY = "LIGHT", "MEDIUM", "HEAVY"


def int_mean(c: ColumnOrName) -> Column:
    """Aggregate: integer mean, ``sum div count`` truncated toward zero."""
    x = col(c)
    n = F.count(x)
    return F.when(n > 0, F.call_function("div", F.sum(x), n)).cast("int")


def weighted_int_mean(c: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: integer mean of ``c`` over rows repeated ``weight`` times (NULLs skipped)."""
    x, w = col(c), col(weight)
    n = F.sum(F.when(x.isNotNull(), w))
    return F.when(n > 0, F.call_function("div", F.sum(x.cast("long") * w), n)).cast("int")


def _cents(c: ColumnOrName) -> Column:
    """A decimal with two places as a whole number."""
    return (col(c).cast("decimal(28,2)") * F.lit(100).cast("decimal(3,0)")).cast("decimal(28,0)")


def _hundredths(part: Column, whole: Column) -> Column:
    """``part / whole / 100``, rounded half up (away from zero) once, by integer division."""
    size = F.abs(whole)
    units = F.call_function("div", F.abs(part) * 2 + size, F.nullif(size * 2, F.lit(0))).cast("decimal(20,0)")
    signed = F.when((part < 0) != (whole < 0), -units).otherwise(units)
    return (signed / F.lit(100)).cast("decimal(22,2)")


def percentage(part: ColumnOrName, whole: ColumnOrName, precision: str = "decimal(5,2)") -> Column:
    """``100 * part / whole`` rounded half up to two places (NULL on 0 or NULL)."""
    return _hundredths(_cents(part) * F.lit(10000).cast("decimal(5,0)"), _cents(whole)).try_cast(precision)


def round_money(c: ColumnOrName) -> Column:
    """Round half up to two places as decimal(38,2)."""
    return F.round(col(c), 2).cast("decimal(38,2)")


def money_mean(total: ColumnOrName, n: ColumnOrName) -> Column:
    """``total / n`` rounded half up to two places; NULL when n is 0."""
    return F.when(col(n) > 0, _hundredths(_cents(total), col(n).cast("decimal(20,0)"))).cast("decimal(38,2)")


def line_total(price: ColumnOrName = "price", freight: ColumnOrName = "freight_value") -> Column:
    """Price plus freight; NULL if either is NULL, so the line adds nothing to a sum."""
    return col(price) + col(freight)


def is_delivered(status: ColumnOrName = "order_status") -> Column:
    """Status equals delivered, ignoring case (never NULL for a non-NULL status)."""
    return F.lower(col(status)) == F.lit(DELIVERED)


def late_by_day(delivered_date: ColumnOrName = "delivered_date",
                estimated_ts: ColumnOrName = "estimated_delivery_ts") -> Column:
    """Delivered on a later calendar day than promised (the reports' meaning of late)."""
    return col(delivered_date).cast("timestamp_ntz") > col(estimated_ts)



def delay_bucket(c: ColumnOrName = "delivery_delay_days") -> Column:
    """Delay band; a NULL delay gives a NULL band (day 15 is ``6-15 Days late``)."""
    d = col(c)
    return (
        F.when(d <= 0, ON_TIME_BAND)
        .when(d.between(1, 5), DELAY_1_5_BAND)
        .when(d.between(6, 15), DELAY_6_15_BAND)
        .when(d >= 15, DELAY_15_PLUS_BAND)
    )


def weight_bucket(c: ColumnOrName = "product_weight_g") -> Column:
    """Weight band; exactly 500 g and unknown weights fall through to HEAVY."""
    w = col(c)
    return F.when(w < 500, LIGHT).when((w > 500) & (w < 2000), MEDIUM).otherwise(HEAVY)
