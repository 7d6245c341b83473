"""Sales by state, category and month at every level of total, from stored cells.

A cell is one combination of the three.  It holds lines, revenue and a sketch of
its buyers, all of which merge, so every total follows from the cells and new
lines only add cells of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.estimates import DISTINCT_LOG_ENTRIES
from mercato.plans.loads import Warehouse
from mercato.streaming.sinks import BATCH_COL, BatchLog

LEVELS = ["state", "category", "month"]


def sales_cells(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Lines, revenue and buyers per state, English category and purchase month."""
    per_product = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    orders = wh.fact_orders.select("order_id", "customer_unique_id", F.trunc("purchase_date", "month").alias("month"))
    states = wh.dim_customers.select("customer_unique_id", F.upper("state").alias("state"))
    categories = wh.dim_products.select("product_id", F.col("product_category_name_en").alias("category"))
    sold = per_product.join(orders, "order_id").join(categories, "product_id", "left").join(states, "customer_unique_id", "left")
    return sold.groupBy(*LEVELS).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.theta_sketch_agg("customer_unique_id", DISTINCT_LOG_ENTRIES).alias("buyers"),
    )


def add_sales(log: BatchLog, wh: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Add the cells of new lines; a batch that was added before changes nothing."""
    log.commit(sales_cells(wh, lines), batch_id)


def cube(log: BatchLog) -> DataFrame:
    """Every total over the stored cells."""
    cells = log.read_all().drop(BATCH_COL)
    return cells.cube(*LEVELS).agg(
        *[(F.grouping(level) == 1).alias(f"all_{name}") for level, name in zip(LEVELS, ("states", "categories", "months"))],
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.theta_sketch_estimate(F.theta_union_agg("buyers", DISTINCT_LOG_ENTRIES)).cast("long").alias("buyers"),
    ).select("all_states", "all_categories", "all_months", *LEVELS, "lines", "revenue", "buyers")
