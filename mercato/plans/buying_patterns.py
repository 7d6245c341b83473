"""Buying patterns: what is bought together, who returns, and how complete recent revenue is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.measures import delay_bucket, percentage
from mercato.functions.parse import parse_money, parse_timestamp
from mercato.functions.text import clean_text
from mercato.plans.loads import Warehouse
from mercato.plans.reports import _lines_with_products
from mercato.sources.staging import Staging

RETURN_DAYS = 180


def category_pairs_bought_together(wh: Warehouse) -> DataFrame:
    """Pairs of English categories that share orders, with their lift over chance.

    Orders are first counted by their set of categories.  Few sets are in use,
    so pairs are formed once per set and not once per order.
    """
    lines = _lines_with_products(wh, "product_category_name_en").where(
        F.col("product_category_name_en").isNotNull() & F.col("order_id").isNotNull())
    sets = (
        lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_category_name_en")).alias("categories"))
        .groupBy("categories").agg(F.count(F.lit(1)).alias("n"))
    )
    total = sets.agg(F.sum("n")).first()[0] or 0
    single = sets.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(
        F.sum("n").alias("orders"))
    pairs = (
        sets.where(F.size("categories") > 1)
        .select("categories", "n", F.posexplode("categories").alias("place", "category_a"))
        .select("n", "category_a", F.explode(F.expr("slice(categories, place + 2, size(categories))")).alias("category_b"))
        .groupBy("category_a", "category_b").agg(F.sum("n").alias("orders"))
    )
    return (
        pairs.join(single.select(F.col("category").alias("category_a"), F.col("orders").alias("orders_a")), "category_a")
        .join(single.select(F.col("category").alias("category_b"), F.col("orders").alias("orders_b")), "category_b")
        .select("category_a", "category_b", "orders", "orders_a", "orders_b",
                (F.col("orders") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b")))
                .alias("lift"))
    )


def return_rate_by_first_delivery(wh: Warehouse, days: int = RETURN_DAYS) -> DataFrame:
    """Share of people who ordered again within ``days``, by how late their first order came.

    People whose first order is less than ``days`` before the latest purchase
    are left out, as they may still return.  Only the first two orders of a
    person matter, and Spark cuts the rest before the shuffle.
    """
    latest = wh.fact_orders.agg(F.max("purchase_date")).first()[0]
    in_order = Window.partitionBy("customer_unique_id").orderBy("purchase_ts", "order_id")
    first = F.col("place") == 1
    people = (
        wh.fact_orders.where(F.col("customer_unique_id").isNotNull() & F.col("purchase_ts").isNotNull())
        .select("customer_unique_id", "order_id", "purchase_ts", "purchase_date", "delivery_delay_days")
        .withColumn("place", F.dense_rank().over(in_order)).where(F.col("place") <= 2)
        .groupBy("customer_unique_id")
        .agg(F.max(F.when(first, F.col("purchase_date"))).alias("first_date"),
             F.max(F.when(first, F.col("delivery_delay_days"))).alias("delivery_delay_days"),
             F.max(F.when(~first, F.col("purchase_date"))).alias("second_date"))
        .where(F.datediff(F.lit(latest).cast("date"), "first_date") >= days)
    )
    returned = F.datediff("second_date", "first_date") <= days
    return (
        people.groupBy(delay_bucket().alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("people"), F.count_if(returned).alias("returned"))
        .withColumn("return_pct", percentage("returned", "people"))
    )


def revenue_landing_triangle(st: Staging) -> DataFrame:
    """Revenue of each purchase month that was known by the end of each later month.

    A payment is known once both it and its order have landed.  Payments are
    summed per order and landing month before they meet the orders; an order
    staged more than once counts by its earliest landing, and a payment without
    any landing time as known in the last month.
    """
    def month(c) -> Column:
        return F.trunc(c, "month")

    orders = (
        st.orders.select(clean_text("order_id").alias("order_id"), "loaded_at",
                         month(parse_timestamp("order_purchase_timestamp")).alias("purchase_month"))
        .where(F.col("purchase_month").isNotNull())
        .groupBy("order_id")
        .agg(F.min("purchase_month").alias("purchase_month"), F.min(month("loaded_at")).alias("order_month"))
    )
    payments = (
        st.payments.select(clean_text("order_id").alias("order_id"), month("loaded_at").alias("payment_month"),
                           parse_money("payment_value").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("order_id", "payment_month").agg(F.sum("value").alias("value"))
    )
    latest = st.orders.select("loaded_at").unionByName(st.payments.select("loaded_at")).agg(
        month(F.max("loaded_at"))).first()[0]
    last = F.greatest(F.lit(latest).cast("date"), "purchase_month")
    landed = (
        payments.join(orders, "order_id")
        .withColumn("known_month", F.coalesce(F.greatest("payment_month", "order_month"), last))
        .withColumn("as_of_month", F.greatest("known_month", "purchase_month"))
        .groupBy("purchase_month", "as_of_month").agg(F.sum("value").alias("value"))
    )
    months = landed.select("purchase_month").distinct().select(
        "purchase_month", F.explode(F.sequence("purchase_month", last, F.expr("INTERVAL 1 MONTH"))).alias("as_of_month"))
    so_far = Window.partitionBy("purchase_month").orderBy("as_of_month")
    known = months.join(landed, ["purchase_month", "as_of_month"], "left").select(
        "purchase_month", "as_of_month",
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("known_revenue"),
        F.sum("value").over(Window.partitionBy("purchase_month")).alias("_final"),
    )
    return known.withColumn("complete_pct", percentage("known_revenue", "_final", "decimal(38,2)")).drop("_final")
