"""One flat sales table for dashboards: order lines with their share of the order's payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.relational import lookup
from mercato.plans.loads import Warehouse

LINE_ORDER = ["order_item_id", "product_id", "seller_id", "price", "freight_value"]


def _cents(c: Column) -> Column:
    return (F.coalesce(c, F.lit(0)) * 100).cast("decimal(19,0)")


def _attribute(dim: DataFrame, key: str, source: str, name: str) -> DataFrame:
    """One row per ``key`` with its (largest) ``source``; rebalanced so that Spark can
    split a hot key on the other side of a join."""
    return dim.groupBy(key).agg(F.max(source).alias(name)).hint("rebalance")


def paid_shares(rows: DataFrame) -> DataFrame:
    """Replace ``total_paid`` by ``paid_share``, which adds up to it over an order's rows.

    Shares follow price plus freight (equal shares if the order's sum is 0) and
    are rounded down to cents; left-over cents go one each to the first lines.
    """
    order = Window.partitionBy("order_id")
    weighed = rows.withColumn("_w", _cents(F.col("price")) + _cents(F.col("freight_value")))
    even = F.sum("_w").over(order) == 0
    sized = weighed.select(
        "*", F.when(even, F.lit(1)).otherwise(F.col("_w")).cast("decimal(19,0)").alias("_part"),
        F.when(even, F.count(F.lit(1)).over(order)).otherwise(F.sum("_w").over(order)).cast("decimal(19,0)").alias("_all"),
        (F.col("total_paid") * 100).cast("decimal(19,0)").alias("_paid"),
    ).withColumn("_x", F.col("_paid") * F.col("_part") * F.signum("_all").cast("decimal(1,0)"))
    down = sized.withColumn("_cents", F.expr("(_x - pmod(_x, abs(_all))) div abs(_all)"))
    place = F.row_number().over(order.orderBy(*[F.col(c).asc_nulls_first() for c in LINE_ORDER]))
    left = F.col("_paid") - F.sum("_cents").over(order)
    cents = F.col("_cents") + F.when(place <= left, 1).otherwise(0)
    return down.select(
        *[c for c in rows.columns if c != "total_paid"],
        (cents.cast("decimal(36,0)") / 100).cast("decimal(38,2)").alias("paid_share"),
    )


def sales_lines(wh: Warehouse) -> DataFrame:
    """Every order line, and every order without lines, with names and its paid share.

    A line of an unknown order has no order columns and no share.  An order's
    shares add up to its payments, so revenue by month, seller and category agree.
    """
    orders = wh.fact_orders.select(
        "order_id", "purchase_date", F.lower("order_status").alias("order_status"), "customer_unique_id", "total_paid")
    lines = wh.fact_item_lines.select("order_id", *LINE_ORDER)
    shared = paid_shares(lines.join(orders, "order_id", "full_outer"))
    for dim, key, source, name in [
        (wh.dim_customers, "customer_unique_id", "state", "customer_state"),
        (wh.dim_products, "product_id", "product_category_name_en", "product_category"),
        (wh.dim_sellers, "seller_id", "state", "seller_state"),
    ]:
        shared = lookup(shared, _attribute(dim, key, source, name), key, name)
    return shared.select(
        "order_id", "order_item_id", "purchase_date", "order_status", "customer_unique_id", "customer_state",
        "product_id", "product_category", "seller_id", "seller_state", "price", "freight_value", "paid_share",
    )
