"""The nine warehouse reports, the single-person gap lookup and an order-grain scorecard.

Every report takes a ``Warehouse`` and returns a lazy DataFrame.  Reports join
lines to dimensions on natural keys (unique per dimension row, so this equals
joining on surrogate keys) and aggregate before they join wherever the result
allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.measures import (
    delay_bucket, int_mean, is_delivered, late_by_day, line_total, percentage, weight_bucket,
    weighted_int_mean,
)
from mercato.operators.relational import moving_mean, running_total, top_k
from mercato.plans.loads import Warehouse

MIN_SELLER_ORDERS = 50
TOP_SELLERS = 20


def monthly_revenue_by_month(wh: Warehouse) -> DataFrame:
    """Paid revenue per (year, month) of purchase, via the calendar dimension.

    Orders are first reduced to one row per purchase date, so the calendar
    join and the monthly aggregation touch at most one row per day.
    """
    daily = (
        wh.fact_orders.where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(F.sum("total_paid").alias("revenue"))
    )
    return (
        wh.with_calendar(daily, "purchase_date", ["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue per purchase month with a year-to-date total and a 3-row moving mean.

    Both windows restart each year and count rows, not calendar months: an
    empty month is not filled.  The mean is rounded half up to six places.
    """
    by_month = monthly_revenue_by_month(wh)
    w = Window.partitionBy("year").orderBy("month")
    return (
        by_month.select(
            "year", "month", "month_name", "revenue",
            running_total("revenue", w).cast("decimal(38,2)").alias("running_total"),
            F.round(moving_mean("revenue", w, 3), 6).cast("decimal(38,6)").alias("rolling_3m_avg_revenue"),
        )
        .orderBy("year", "month")
        .select("year", "month_name", "revenue", "running_total", "rolling_3m_avg_revenue")
    )


def repeat_customers(wh: Warehouse) -> DataFrame:
    """Share of people with more than one order; people without orders count too."""
    return wh.dim_customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("total_orders") > 1).alias("repeat_customers"),
    ).select(
        "total_customers", "repeat_customers",
        percentage("repeat_customers", "total_customers").alias("repeat_customer_pct"),
    )


def _person_orders(wh: Warehouse) -> DataFrame:
    return wh.fact_orders.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", "order_id", "purchase_ts", "purchase_date"
    )


def days_to_second_order(wh: Warehouse) -> DataFrame:
    """Mean days from each returning person's first to second order (one row).

    Orders rank by purchase time (NULL first), then order id.  ``row_number
    <= 2`` is planned with a partial group limit before the shuffle, so even a
    person with a huge share of orders sends at most two rows per map task.
    """
    w = Window.partitionBy("customer_unique_id").orderBy(
        F.col("purchase_ts").asc_nulls_first(), F.col("order_id")
    )
    firsts = (
        _person_orders(wh)
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= 2)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("rn") == 1, F.col("purchase_date"))).alias("d1"),
            F.max(F.when(F.col("rn") == 2, F.col("purchase_date"))).alias("d2"),
            F.count_if((F.col("rn") == 1) & F.col("purchase_ts").isNull()).alias("first_null"),
        )
        .where(F.col("n") == 2)
        .select(F.when(F.col("first_null") == 0, F.datediff("d2", "d1")).alias("gap"))
    )
    return firsts.agg(int_mean("gap").alias("avg_days_to_second_order"))


def days_between_orders(wh: Warehouse, customer_unique_id: str | None = None) -> DataFrame:
    """Per returning person, the integer mean of days between consecutive orders.

    Orders sort by purchase time with NULLs first, so the dated orders form one
    run at the end and every NULL gap is dropped; the remaining gaps telescope
    to ``last date - first date`` over ``dated orders - 1`` gaps.  That makes
    this a plain combinable aggregate with no window and no skew.
    """
    orders = _person_orders(wh)
    if customer_unique_id is not None:
        orders = orders.where(F.col("customer_unique_id") == F.lit(customer_unique_id))
    per = orders.groupBy("customer_unique_id").agg(
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
        F.count("purchase_date").alias("dated"),
    )
    return per.where(F.col("dated") >= 2).select(
        "customer_unique_id",
        F.call_function("div", F.datediff("last", "first").cast("long"), F.col("dated") - 1)
        .cast("int").alias("avg_days_between_orders"),
    )


def most_active_person(wh: Warehouse) -> str | None:
    """The person with the most orders (ties: smallest id), for the lookup example."""
    row = (
        _person_orders(wh).groupBy("customer_unique_id").count()
        .orderBy(F.col("count").desc(), F.col("customer_unique_id")).limit(1).collect()
    )
    return row[0]["customer_unique_id"] if row else None


def customer_order_gaps_lookup(wh: Warehouse, customer_unique_id: str) -> DataFrame:
    """``days_between_orders`` for one person; no row if fewer than two dated orders."""
    return days_between_orders(wh, customer_unique_id)


def _lines(wh: Warehouse) -> DataFrame:
    """Order lines without their stored surrogate keys (reports join on natural keys)."""
    return wh.fact_item_lines.drop("product_sk", "seller_sk", "item_line_sk", "created_at")


def seller_lines(wh: Warehouse) -> DataFrame:
    """Order lines that name a seller; ``of_known_sellers`` drops the unknown ones later."""
    return _lines(wh).where(F.col("seller_id").isNotNull())


def of_known_sellers(wh: Warehouse, per_seller: DataFrame, *line_sums: str) -> DataFrame:
    """Rows whose seller is in the seller dimension.

    Meant for results that are already reduced per seller: the join then sees
    a few rows per seller, so a seller with a large share of all lines never
    turns into one hot join key.  Staged seller rows that disagree after
    cleaning (a load refuses them) each match all lines of the seller, so the
    columns in ``line_sums``, which add up lines, count once per such row.
    """
    rows = wh.dim_sellers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = per_seller.join(rows, "seller_id")
    return known.select(*[
        (F.col(c) * F.col("_rows")).cast(per_seller.schema[c].dataType).alias(c) if c in line_sums else F.col(c)
        for c in per_seller.columns
    ])


def top_sellers(wh: Warehouse, k: int = TOP_SELLERS) -> DataFrame:
    """The k sellers with the highest price plus freight, with distinct orders served."""
    per = seller_lines(wh).groupBy("seller_id").agg(
        F.sum(line_total()).cast("decimal(38,2)").alias("seller_revenue"),
        F.count_distinct("order_id").alias("orders_fulfilled"),
    )
    keys = wh.keyed("dim.sellers").select("seller_id", "seller_sk")
    agg = keys.join(per, "seller_id").select("seller_sk", "seller_id", "seller_revenue", "orders_fulfilled")
    return top_k(agg, k, F.col("seller_revenue").desc_nulls_last(), F.col("seller_id"), F.col("seller_sk"))


def _seller_order_grain(wh: Warehouse) -> DataFrame:
    """One row per (seller, order) with the order's status flags and its line count.

    Lines are counted per (seller, order) before they meet the order fact, so
    an order with a huge number of lines is one row per seller in the join;
    this also replaces two distinct counts per seller (which Spark plans with
    an ``Expand`` that multiplies rows) and spreads a dominant seller over many
    tasks by order id.
    """
    orders = wh.fact_orders.select(
        "order_id",
        is_delivered().alias("delivered"),
        F.coalesce(is_delivered() & late_by_day(), F.lit(False)).alias("late"),
        F.coalesce(~is_delivered() | F.col("delivered_date").isNull(), F.lit(False)).alias("undelivered"),
    )
    lines = seller_lines(wh).groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(orders, "order_id")


def seller_scorecard(wh: Warehouse, min_orders: int = MIN_SELLER_ORDERS,
                     grain: str = "line") -> DataFrame:
    """Per seller with at least ``min_orders`` orders: orders, late and undelivered counts.

    ``grain="line"`` counts late and undelivered lines but divides by distinct
    delivered orders, so the rate can pass 100 (NULL above 999.99);
    ``grain="order"`` counts each order once.
    """
    per = _seller_order_grain(wh)
    weight = F.col("lines") if grain == "line" else F.lit(1)
    zero = F.lit(0)
    agg = per.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.when(F.col("late"), weight).otherwise(zero)).cast("long").alias("late_orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.sum(F.when(F.col("undelivered"), weight).otherwise(zero)).cast("long").alias("undelivered_orders"),
    )
    return (
        of_known_sellers(wh, agg.where(F.col("total_orders") >= min_orders),
                         *(["late_orders", "undelivered_orders"] if grain == "line" else []))
        .select(
            "seller_id", "total_orders", "late_orders",
            percentage("late_orders", "delivered_orders").alias("late_delivery_pct"),
            "undelivered_orders",
        )
        .orderBy(F.col("late_delivery_pct").desc_nulls_last(), F.col("seller_id"))
    )


def seller_scorecard_order_grain(wh: Warehouse, min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    return seller_scorecard(wh, min_orders, grain="order")


def reviews_by_delay(wh: Warehouse) -> DataFrame:
    """Orders and integer mean score per delay band (delivered, reviewed orders)."""
    rows = wh.fact_orders.where(
        F.col("delivered_date").isNotNull() & F.col("review_score").isNotNull()
    )
    return (
        rows.groupBy(delay_bucket().alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("total_orders"), int_mean("review_score").alias("avg_review_score"))
        .orderBy(F.col("total_orders").desc(), F.col("delay_bucket").asc_nulls_first())
    )


def _lines_with_products(wh: Warehouse, *cols: str) -> DataFrame:
    side = wh.dim_products.select("product_id", *cols)
    return _lines(wh).where(F.col("product_id").isNotNull()).join(side, "product_id")


def category_revenue(wh: Warehouse, k: int | None = None) -> DataFrame:
    """Item revenue (price only) and distinct orders per English category, NULL one group."""
    agg = (
        _lines_with_products(wh, "product_category_name_en")
        .groupBy(F.col("product_category_name_en").alias("product_category"))
        .agg(F.sum("price").cast("decimal(38,2)").alias("category_revenue"),
             F.count_distinct("order_id").alias("orders"))
        .orderBy(F.col("category_revenue").desc_nulls_last(), F.col("product_category").asc_nulls_first())
    )
    return agg.limit(k) if k else agg


def outcomes_by_weight(wh: Warehouse) -> DataFrame:
    """Integer mean delivery delay (not duration) and score per weight band, over lines.

    Lines are counted per (order, band) before they meet the order fact; the
    means weight each order's values by its line count.
    """
    lines = (
        _lines_with_products(wh, "product_weight_g")
        .groupBy("order_id", weight_bucket().alias("weight_bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orders = wh.fact_orders.select("order_id", "delivery_delay_days", "review_score")
    return (
        lines.join(orders, "order_id")
        .groupBy("weight_bucket")
        .agg(weighted_int_mean("delivery_delay_days", "n").alias("avg_delivery_days"),
             weighted_int_mean("review_score", "n").alias("avg_review_score"))
        .orderBy(F.col("avg_delivery_days").desc_nulls_last(), F.col("weight_bucket"))
    )


REPORTS = {
    "monthly_revenue": monthly_revenue,
    "repeat_customers": repeat_customers,
    "days_to_second_order": days_to_second_order,
    "days_between_orders": days_between_orders,
    "top_sellers": top_sellers,
    "seller_scorecard": seller_scorecard,
    "reviews_by_delay": reviews_by_delay,
    "category_revenue": category_revenue,
    "outcomes_by_weight": outcomes_by_weight,
}
