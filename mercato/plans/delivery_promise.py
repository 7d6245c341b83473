"""A delivery promise learned from past deliveries, tested on later orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.measures import is_delivered, money_mean
from mercato.plans.loads import Warehouse

KEPT_PERCENT = 95


def delivery_cells(wh: Warehouse) -> DataFrame:
    """Deliveries counted by state, purchase month, the month from which they are known, and days taken."""
    day = F.to_date("estimated_delivery_ts")
    orders = wh.fact_orders.where(
        is_delivered() & F.col("purchase_date").isNotNull() & F.col("delivered_date").isNotNull() & day.isNotNull()
    ).groupBy(
        "customer_unique_id", F.trunc("purchase_date", "month").alias("month"),
        F.add_months(F.trunc("delivered_date", "month"), 1).alias("known_from"), "delivery_days",
    ).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.datediff(day, "purchase_date")).alias("promised_days"),
        F.count_if(F.col("delivered_date") > day).alias("broken"),
    )
    states = wh.dim_customers.select("customer_unique_id", F.upper("state").alias("state"))
    return orders.join(states, "customer_unique_id", "left").groupBy("state", "month", "known_from", "delivery_days").agg(
        *[F.sum(c).alias(c) for c in ("orders", "promised_days", "broken")]
    )


def learned_promises(cells: DataFrame, months: DataFrame, percent: int = KEPT_PERCENT) -> DataFrame:
    """Per month and state, the days within which ``percent`` of all earlier deliveries came.

    Each state keeps one histogram over delivery days, which grows month by
    month.  Its size depends on the number of months and days, not of orders.
    """
    grown = cells.groupBy("state", "known_from", "delivery_days").agg(F.sum("orders").alias("added"))
    days = grown.select(F.col("state").alias("_state"), "delivery_days").distinct()
    times = months.union(grown.select("state", "known_from")).distinct()
    grid = times.join(days, F.equal_null("state", "_state")).drop("_state")
    added = grown.select(F.col("state").alias("_state"), F.col("known_from").alias("_from"), F.col("delivery_days").alias("_days"), "added")
    so_far = Window.partitionBy("state", "delivery_days").orderBy("month")
    up_to = Window.partitionBy("state", "month").orderBy("delivery_days")
    whole = Window.partitionBy("state", "month")
    filled = grid.join(
        added, F.equal_null("state", "_state") & (F.col("month") == F.col("_from")) & (F.col("delivery_days") == F.col("_days")), "left"
    ).select("state", "month", "delivery_days", F.coalesce(F.sum("added").over(so_far), F.lit(0)).alias("held"))
    ranked = filled.select(
        "state", "month", "delivery_days", F.sum("held").over(up_to).alias("within"), F.sum("held").over(whole).alias("history_orders"),
    )
    enough = (F.col("history_orders") > 0) & (F.col("within") * 100 >= F.col("history_orders") * percent)
    return ranked.groupBy("state", "month").agg(
        F.first("history_orders").alias("history_orders"), F.min(F.when(enough, F.col("delivery_days"))).alias("promise_days"),
    )


def promise_backtest(wh: Warehouse, percent: int = KEPT_PERCENT) -> DataFrame:
    """Per purchase month and state, how often the learned and the given promise would have been broken."""
    cells = delivery_cells(wh)
    promises = learned_promises(cells, cells.select("state", "month").distinct(), percent).select(
        F.col("state").alias("_state"), F.col("month").alias("_month"), "history_orders", "promise_days")
    tested = cells.join(promises, F.equal_null("state", "_state") & (F.col("month") == F.col("_month")), "left")
    late = F.when(F.col("promise_days").isNotNull(), F.when(F.col("delivery_days") > F.col("promise_days"), F.col("orders")).otherwise(0))
    return tested.groupBy("month", "state").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.first("history_orders"), F.lit(0)).cast("long").alias("history_orders"),
        F.first("promise_days").alias("promise_days"), F.sum(late).cast("long").alias("late_orders"),
        money_mean(F.sum("promised_days"), F.sum("orders")).alias("old_promise_days"),
        F.sum("broken").alias("old_late_orders"),
    )
