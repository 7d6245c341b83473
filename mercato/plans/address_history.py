"""The addresses of every person over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.parse import parse_int
from mercato.functions.text import clean_text, clean_upper, composed
from mercato.plans.loads import typed_orders

PARTS = ["city", "state", "zipcode"]


def order_addresses(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Person, purchase time and address of every order that has a person and a purchase time."""
    addresses = customers.groupBy(clean_text("customer_id").alias("customer_id")).agg(
        F.max(clean_text("customer_unique_id")).alias("customer_unique_id"),
        F.nullif(F.max(composed(clean_upper("customer_city"))), F.lit("")).alias("city"),
        F.nullif(F.max(clean_upper("customer_state")), F.lit("")).alias("state"),
        F.max(parse_int("customer_zip_code_prefix")).alias("zipcode"),
    ).where("customer_unique_id IS NOT NULL")
    placed = typed_orders(orders).where("purchase_ts IS NOT NULL").select("order_id", "customer_id", "purchase_ts")
    return placed.join(addresses, "customer_id").drop("customer_id")


def customer_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and version of the address, with the time from which and to which it was used.

    A missing part of an address takes the value before it, at the start the
    first known one.  A person who moves back gets a new version.  The orders of
    one person are read in sequence; they meet in one task, which only passes
    over them and spills what does not fit.
    """
    in_time = Window.partitionBy("customer_unique_id").orderBy("purchase_ts", "order_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = order_addresses(customers, orders).withColumns({
        part: F.coalesce(F.last(part, ignorenulls=True).over(so_far), F.first(part, ignorenulls=True).over(ever))
        for part in PARTS
    })
    before, address = F.lag(F.struct(*PARTS)).over(in_time), F.struct(*PARTS)
    versions = filled.withColumn("_moved", F.when(before.isNotNull() & ~F.equal_null(before, address), 1).otherwise(0)).withColumn(
        "version", (F.sum("_moved").over(so_far) + 1).cast("int"))
    periods = versions.groupBy("customer_unique_id", "version").agg(
        *[F.first(part).alias(part) for part in PARTS],
        F.min("purchase_ts").alias("valid_from"), F.count(F.lit(1)).alias("orders"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return periods.withColumn("valid_to", following).select(
        "customer_unique_id", "version", *PARTS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "orders",
    )
