"""How many people order again within any number of days, counting those who still may."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def second_order_curve(fact_orders: DataFrame) -> DataFrame:
    """Share of people who have returned after each number of days, by year of their first order.

    People without a second order leave the count when the data ends instead of
    counting as lost (the Kaplan-Meier estimate).  Each task keeps the first two
    orders that it has of a person before they meet, so a person with very many
    orders is a few rows.
    """
    latest = fact_orders.agg(F.max("purchase_date")).first()[0]
    in_time = Window.partitionBy("customer_unique_id").orderBy("purchase_ts", "order_id")
    first_two = fact_orders.where("customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL").select(
        "customer_unique_id", "purchase_ts", "purchase_date", "order_id"
    ).withColumn("nth", F.row_number().over(in_time)).where("nth <= 2")
    people = first_two.groupBy("customer_unique_id").agg(
        F.min("purchase_date").alias("first"), F.max(F.when(F.col("nth") == 2, F.col("purchase_date"))).alias("second"))
    counts = people.groupBy(
        F.year("first").alias("first_year"), F.datediff(F.coalesce("second", F.lit(latest).cast("date")), "first").alias("days")
    ).agg(F.count(F.lit(1)).alias("people"), F.count("second").alias("returned"))
    # from here on one row per year and number of days
    later = Window.partitionBy("first_year").orderBy(F.desc("days"))
    so_far = Window.partitionBy("first_year").orderBy("days")
    steps = counts.withColumn("at_risk", F.sum("people").over(later)).where("returned > 0")
    stayed = 1 - F.col("returned") / F.col("at_risk")
    return steps.select(
        "first_year", "days", "at_risk", "returned", (1 - F.product(stayed).over(so_far)).alias("returned_share"))
