"""Approximate distinct counts, quantiles and heavy hitters.

Sketches keep memory per group bounded and merge map-side, so they scale to
any number of rows per group:

* distinct people use theta sketches with 2^14 entries, in one pass over the
  input.  Groups with fewer distinct values than entries are counted exactly;
  beyond that the relative standard error is below 1%.
* quantiles of whole days are read from a histogram per group, which has one
  row per distinct number of days however many orders there are; they are exact.
* heavy hitters are counted exactly: a grouped count is a combinable
  aggregate, so even a product holding a third of all lines costs one partial
  count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.measures import is_delivered
from mercato.plans.loads import Warehouse
from mercato.plans.reports import of_known_sellers, seller_lines

# Base-2 logarithm of the entries of a distinct-count sketch.
DISTINCT_LOG_ENTRIES = 14
QUANTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per group of ``keys``, the estimated number of distinct ``value`` (NULLs ignored)."""
    sketch = F.theta_sketch_agg(value, DISTINCT_LOG_ENTRIES)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("long").alias(name))


def approx_distinct_buyers_by_month(wh: Warehouse) -> DataFrame:
    """Estimated distinct people buying in each purchase month."""
    orders = wh.fact_orders.where(
        F.col("customer_unique_id").isNotNull() & F.col("purchase_date").isNotNull()
    ).select(F.year("purchase_date").cast("int").alias("year"),
             F.month("purchase_date").cast("int").alias("month"), "customer_unique_id")
    return approx_distinct_by(orders, ["year", "month"], "customer_unique_id", "buyers")


def approx_seller_distinct_customers(wh: Warehouse) -> DataFrame:
    """Estimated distinct people each seller has sold to."""
    orders = wh.fact_orders.where(F.col("customer_unique_id").isNotNull()).select(
        "order_id", "customer_unique_id")
    pairs = seller_lines(wh).select("seller_id", "order_id").distinct().join(orders, "order_id")
    return of_known_sellers(wh, approx_distinct_by(pairs, ["seller_id"], "customer_unique_id", "customers"))


def approx_delivery_days_quantiles_by_state(wh: Warehouse) -> DataFrame:
    """Median, 90th and 99th percentile of delivery days per customer state.

    Orders are counted per (person, days) before they pick up the person's
    state, so a person with very many orders stays a few rows.  The value at
    rank ceil(q n) is the smallest whose cumulated count reaches it.
    """
    per_person = (
        wh.fact_orders.where(is_delivered() & F.col("delivery_days").isNotNull())
        .groupBy("customer_unique_id", "delivery_days").agg(F.count(F.lit(1)).alias("n"))
    )
    states = wh.dim_customers.select("customer_unique_id", "state")
    histogram = (
        per_person.join(states, "customer_unique_id", "left")
        .groupBy("state", "delivery_days").agg(F.sum("n").alias("n"))
    )
    state = Window.partitionBy("state")
    ranked = histogram.select(
        "state", "delivery_days", "n", F.sum("n").over(state).alias("total"),
        F.sum("n").over(state.orderBy("delivery_days")).alias("rank"),
    )
    return ranked.groupBy("state").agg(
        F.sum("n").alias("orders"),
        *[F.min(F.when(100 * F.col("rank") >= percent * F.col("total"), F.col("delivery_days")))
          .cast("int").alias(name) for name, percent in QUANTILES.items()],
    )


def approx_heavy_hitter_products(wh: Warehouse, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all loaded lines, with their line counts."""
    lines = wh.fact_item_lines.where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.count()
    return counts.where(F.col("lines") >= F.lit(share * total))
