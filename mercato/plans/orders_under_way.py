"""Orders that wait at sellers and travel with carriers, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.loads import typed_orders

# Undelivered orders with these states have ended at an unknown time.
ENDED = ["delivered", "canceled", "unavailable"]


def hourly_changes(orders: DataFrame) -> DataFrame:
    """Per hour, orders purchased and delivered and the change of those with a carrier."""
    bought, sent, done = "purchase_ts", "delivered_carrier_ts", "delivered_customer_ts"
    ended = F.coalesce(F.lower("order_status").isin(ENDED), F.lit(False))
    hours = typed_orders(orders).where(
        F.col(bought).isNotNull() & F.when(F.col(done).isNotNull(), F.col(done) > F.col(bought)).otherwise(~ended)
    ).select(*[F.date_trunc("hour", c).cast("timestamp_ntz").alias(c) for c in (bought, sent, done)])
    # with a carrier from the later of purchase and hand-over, if that comes before delivery
    handed = F.when(F.col(sent).isNotNull(), F.greatest(sent, bought))
    carried = handed.isNotNull() & (F.col(done).isNull() | (handed < F.col(done)))

    def event(at, purchased: int, delivered: int, carrier: int):
        return F.struct(at.alias("hour_start"), *[
            F.lit(n).cast("long").alias(c) for n, c in ((purchased, "purchased"), (delivered, "delivered"), (carrier, "carrier"))])

    events = F.array(
        event(F.col(bought), 1, 0, 0), event(F.col(done), 0, 1, 0),
        event(F.when(carried, handed), 0, 0, 1), event(F.when(carried, F.col(done)), 0, 0, -1),
    )
    return hours.select(F.inline(events)).where("hour_start IS NOT NULL").groupBy("hour_start").agg(
        *[F.sum(c).alias(c) for c in ("purchased", "delivered", "carrier")])


def orders_under_way_by_hour(orders: DataFrame) -> DataFrame:
    """One row per hour with the orders under way when it began and its own events.

    Orders are never joined with the hours that they span: events are counted per
    hour and summed in time, within each month on top of the months before it.
    """
    changes = hourly_changes(orders)
    first, last = changes.agg(F.min("hour_start"), F.max("hour_start")).first()
    count = 0 if first is None else int((last - first).total_seconds()) // 3600 + 1
    hours = orders.sparkSession.range(count).select(
        F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(first).cast("timestamp_ntz")).alias("hour_start"))
    filled = hours.join(changes, "hour_start", "left").na.fill(0).withColumn("month", F.trunc("hour_start", "month"))
    net = F.col("purchased") - F.col("delivered")
    # one row per month
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = filled.groupBy("month").agg(F.sum(net).alias("net"), F.sum("carrier").alias("moved")).select(
        "month", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("open_before"),
        F.coalesce(F.sum("moved").over(before), F.lit(0)).alias("carried_before"))
    earlier = Window.partitionBy("month").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    return filled.join(months, "month").select(
        "hour_start", "purchased", "delivered",
        (F.col("open_before") + F.coalesce(F.sum(net).over(earlier), F.lit(0))).alias("open"),
        (F.col("carried_before") + F.coalesce(F.sum("carrier").over(earlier), F.lit(0))).alias("with_carrier"),
    ).select("hour_start", (F.col("open") - F.col("with_carrier")).alias("with_seller"), "with_carrier", "purchased", "delivered")
