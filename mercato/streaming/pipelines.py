"""Structured Streaming jobs over arriving staged extracts.

Each job has a ``*_stream`` function that builds the streaming DataFrame and a
``run_*`` function that starts it with a checkpoint, processes everything that
has arrived (``availableNow``) and returns the resulting table.  Restarting a
job with the same checkpoint continues where it stopped: file-stream offsets,
aggregation state and sink commits are all recovered from the checkpoint, so
no row is lost or counted twice.

State notes for large deployments: per-order aggregates keep one state row
per order (use the RocksDB state store provider); the hourly counts keep one
row per hour; de-duplication keeps one key per distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.measures import line_total
from mercato.functions.parse import parse_int, parse_money, parse_timestamp
from mercato.functions.text import blank_to_null, clean_text, fold_case, has_text
from mercato.plans.loads import PAYMENT_TYPES, person_of_customer, typed_orders
from mercato.runtime import join_path
from mercato.sources.staging import read_staged
from mercato.streaming.sinks import BATCH_COL, BatchLog, run_to_end, stream_staged

LATE_AFTER_HOURS = 48
# Micro-batches kept in a batch log before it is folded into a snapshot.
COMPACT_EVERY = 100
MONEY38 = "decimal(38,2)"


def _start_append(df: DataFrame, out: str, checkpoint: str):
    return (
        df.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def _start_upserts(df: DataFrame, log: BatchLog, checkpoint: str):
    return (
        df.writeStream.outputMode("update").foreachBatch(log.commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def _paths(root: str) -> tuple[str, str]:
    return join_path(root, "table"), join_path(root, "checkpoint")


# -- order ingest ------------------------------------------------------------
def order_ingest_stream(orders: DataFrame) -> DataFrame:
    """Arriving order rows, cleaned and typed, landing time kept."""
    return typed_orders(orders)


def run_order_ingest(spark: SparkSession, landing_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(root)
    stream = order_ingest_stream(stream_staged(spark, landing_dir, "stg_orders", max_files_per_trigger))
    run_to_end(_start_append(stream, out, ckpt))
    return spark.read.parquet(out)


# -- late delivery alerts -------------------------------------------------------
def late_delivery_alerts_stream(orders: DataFrame) -> DataFrame:
    """One alert per delivered order that arrived on a later day than promised."""
    typed = typed_orders(orders)
    delivered_day = F.to_date("delivered_customer_ts")
    promised_day = F.to_date("estimated_delivery_ts")
    return typed.where(
        (F.lower("order_status") == "delivered") & (delivered_day > promised_day)
    ).select(
        "order_id", "customer_id", "delivered_customer_ts", "estimated_delivery_ts",
        F.datediff(delivered_day, promised_day).alias("days_late"),
    )


def run_late_delivery_alerts(spark: SparkSession, landing_dir: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(root)
    stream = late_delivery_alerts_stream(stream_staged(spark, landing_dir, "stg_orders", max_files_per_trigger))
    run_to_end(_start_append(stream, out, ckpt))
    return spark.read.parquet(out)


# -- review de-duplication -----------------------------------------------------
def review_dedup_stream(reviews: DataFrame) -> DataFrame:
    """Reviews with exact repeats (every column, landing time included) removed."""
    return reviews.dropDuplicates()


def run_review_dedup(spark: SparkSession, landing_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(root)
    stream = review_dedup_stream(stream_staged(spark, landing_dir, "stg_reviews", max_files_per_trigger))
    run_to_end(_start_append(stream, out, ckpt))
    return spark.read.parquet(out)


def _current(log: BatchLog, key: list[str], stream: DataFrame) -> DataFrame:
    """The upserted table; an empty one with the stream's columns before the first batch."""
    table = log.latest_by_key(key)
    if table is None:
        return stream.sparkSession.createDataFrame([], stream.schema)
    return table.drop(BATCH_COL)


# -- per-order payment totals -----------------------------------------------------
def payment_totals_stream(payments: DataFrame) -> DataFrame:
    """Running payment totals per clean order id (NULL ids left out)."""
    ptype, value = fold_case("payment_type"), parse_money("payment_value")
    by_type = [
        F.coalesce(F.sum(F.when(ptype == t, value)), F.lit(0)).cast(MONEY38).alias(f"paid_{t}")
        for t in PAYMENT_TYPES
    ]
    return (
        payments.where(clean_text("order_id").isNotNull())
        .groupBy(clean_text("order_id").alias("order_id"))
        .agg(F.sum(value).cast(MONEY38).alias("total_paid"),
             F.count(F.lit(1)).alias("payment_count"),
             F.max(parse_int("payment_installments")).alias("max_installments"),
             *by_type)
    )


def run_payment_totals(spark: SparkSession, landing_dir: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(root)
    log = BatchLog(spark, out)
    stream = payment_totals_stream(stream_staged(spark, landing_dir, "stg_payments", max_files_per_trigger))
    run_to_end(_start_upserts(stream, log, ckpt))
    log.compact_if_needed(["order_id"], COMPACT_EVERY)
    return _current(log, ["order_id"], stream)


# -- latest review per order ---------------------------------------------------------
def _sortable_seconds(ts):
    """Seconds since 1970-01-01 of a zone-less timestamp, for ordering."""
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("decimal(20,6)") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts))


def latest_review_stream(reviews: DataFrame) -> DataFrame:
    """Each order's current review: newest creation time, then higher score,
    then a written comment, then the smaller review id.

    ``min`` over a struct whose fields sort that preference ascending is an
    order-independent, idempotent aggregate, so arrival order and repeated rows
    do not change the result.
    """
    ts = parse_timestamp("review_creation_date")
    score = parse_int("review_score")
    comment = has_text("review_comment_message")
    rid = clean_text("review_id")
    rank = F.struct(
        ts.isNull().alias("no_ts"), (-_sortable_seconds(ts)).alias("neg_ts"),
        score.isNull().alias("no_score"), (-score).alias("neg_score"),
        (~comment).alias("no_comment"), rid.alias("review_id"),
        score.alias("review_score"), comment.alias("has_review_comment"),
        ts.alias("review_creation_ts"),
    )
    return (
        reviews.where(clean_text("order_id").isNotNull())
        .groupBy(clean_text("order_id").alias("order_id"))
        .agg(F.min(rank).alias("r"))
        .select("order_id", "r.review_id", "r.review_score", "r.has_review_comment", "r.review_creation_ts")
    )


def run_latest_review(spark: SparkSession, landing_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(root)
    log = BatchLog(spark, out)
    stream = latest_review_stream(stream_staged(spark, landing_dir, "stg_reviews", max_files_per_trigger))
    run_to_end(_start_upserts(stream, log, ckpt))
    log.compact_if_needed(["order_id"], COMPACT_EVERY)
    return _current(log, ["order_id"], stream)


# -- hourly orders with a lateness bound ---------------------------------------------
def hourly_orders_stream(orders: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Orders per purchase hour; rows landing more than ``late_after_hours`` after
    their hour closes are counted as late instead.

    Lateness is judged per row from its own landing time, so the counts do not
    depend on arrival order or batch boundaries.  State holds one row per hour.
    """
    events = orders.select(parse_timestamp("order_purchase_timestamp").alias("event_ts"), "loaded_at")
    hours = events.where(F.col("event_ts").isNotNull()).select(
        F.window("event_ts", "1 hour").alias("w"), "loaded_at")
    late = F.col("loaded_at") > F.col("w.end") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    return hours.groupBy(F.col("w.start").alias("hour_start")).agg(
        F.count_if(~late).alias("orders"), F.count_if(late).alias("late_rows"))


def run_hourly_orders(spark: SparkSession, landing_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(root)
    log = BatchLog(spark, out)
    stream = hourly_orders_stream(stream_staged(spark, landing_dir, "stg_orders", max_files_per_trigger))
    run_to_end(_start_upserts(stream, log, ckpt))
    log.compact_if_needed(["hour_start"], COMPACT_EVERY)
    return _current(log, ["hour_start"], stream)


# -- seller sales per landing day ---------------------------------------------------
def seller_daily_sales_stream(items: DataFrame) -> DataFrame:
    """Lines and item revenue per seller and landing day (every row counts)."""
    lines = items.where(blank_to_null("seller_id").isNotNull()).select(
        clean_text("seller_id").alias("seller_id"), F.to_date("loaded_at").alias("landing_date"),
        parse_money("price").alias("price"), parse_money("freight_value").alias("freight_value"))
    return lines.groupBy("seller_id", "landing_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_total()).cast(MONEY38).alias("revenue"))


def run_seller_daily_sales(spark: SparkSession, landing_dir: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(root)
    log = BatchLog(spark, out)
    stream = seller_daily_sales_stream(stream_staged(spark, landing_dir, "stg_order_items", max_files_per_trigger))
    run_to_end(_start_upserts(stream, log, ckpt))
    log.compact_if_needed(["seller_id", "landing_date"], COMPACT_EVERY)
    return _current(log, ["seller_id", "landing_date"], stream)


# -- orders without a payment ----------------------------------------------------------
def order_payment_stream(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order with the landing time of its first payment, whichever of the two arrives first.

    Both streams feed one running minimum per order id, so the result depends
    neither on the order of arrival nor on repeated rows.  A blank id matches nothing.
    """
    placed = orders.select(
        clean_text("order_id").alias("order_id"),
        F.struct("loaded_at", clean_text("customer_id").alias("customer_id"),
                 clean_text("order_status").alias("order_status")).alias("placed"),
        F.lit(None).cast("timestamp_ntz").alias("paid_at"),
    )
    paid = payments.where(has_text("order_id")).select(
        clean_text("order_id").alias("order_id"),
        F.lit(None).cast(placed.schema["placed"].dataType).alias("placed"), F.col("loaded_at").alias("paid_at"),
    )
    return placed.unionByName(paid).groupBy("order_id").agg(
        F.min("placed").alias("placed"), F.min("paid_at").alias("first_paid_at"))


def unpaid_orders(matched: DataFrame, within_hours: int, complete_through=None) -> DataFrame:
    """Orders whose deadline passed without a payment, as far as landings are complete."""
    due = matched.where("placed IS NOT NULL").select(
        "order_id", "placed.customer_id", "placed.order_status", "placed.loaded_at",
        (F.col("placed.loaded_at") + F.expr(f"INTERVAL {int(within_hours)} HOURS")).alias("deadline"), "first_paid_at",
    ).where("first_paid_at IS NULL OR first_paid_at > deadline").drop("first_paid_at")
    return due if complete_through is None else due.where(F.col("deadline") <= F.lit(complete_through).cast("timestamp_ntz"))


def run_unpaid_order_alerts(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None,
                            within_hours: int = 24, complete_through=None) -> DataFrame:
    """Match arrived orders and payments, then alert once on every order left unpaid at its deadline.

    An alert is final, so it is given only for deadlines up to ``complete_through``,
    the time through which all rows have arrived (None: all deadlines have passed).
    New alerts are committed together; a run that stops before that leaves none,
    and the next run finds the same ones.
    """
    out, ckpt = _paths(root)
    matches, alerts = BatchLog(spark, join_path(root, "matches")), BatchLog(spark, out)
    stream = order_payment_stream(
        stream_staged(spark, landing_dir, "stg_orders", max_files_per_trigger),
        stream_staged(spark, landing_dir, "stg_payments", max_files_per_trigger),
    )
    run_to_end(_start_upserts(stream, matches, ckpt))
    matches.compact_if_needed(["order_id"], COMPACT_EVERY)
    due = unpaid_orders(_current(matches, ["order_id"], stream), within_hours, complete_through)
    given = alerts.read_all()
    if given is not None:
        known = given.select(F.col("order_id").alias("_known"))
        due = due.join(known, F.equal_null("order_id", "_known"), "left_anti")
    alerts.commit(due, max(alerts.committed_batches(), default=-1) + 1)
    alerts.compact_if_needed(["order_id"], COMPACT_EVERY)
    return _current(alerts, ["order_id"], due)


# -- sessions of activity per person ------------------------------------------------------
SESSION_GAP_HOURS = 720


def activity_stream(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Purchases, deliveries and reviews as they arrive; ``source_row`` tells rows of equal time apart."""
    def event(kind: str, at):
        return F.struct(F.lit(kind).alias("kind"), at.alias("at"))

    placed = typed_orders(orders).select(
        "order_id", "customer_id", F.lit(0).cast("long").alias("source_row"),
        F.inline(F.array(event("purchase", F.col("purchase_ts")), event("delivery", F.col("delivered_customer_ts")))),
    )
    reviewed = reviews.select(
        clean_text("order_id").alias("order_id"), F.lit(None).cast("string").alias("customer_id"),
        F.xxhash64(*reviews.columns).alias("source_row"), F.lit("review").alias("kind"),
        parse_timestamp("review_creation_date").alias("at"),
    )
    return placed.unionByName(reviewed)


def person_sessions(events: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Sessions of events (``customer_unique_id``, ``at``, ``kind``) that follow each other within the gap."""
    in_time = Window.partitionBy("customer_unique_id").orderBy("at")
    apart = F.col("at") > F.lag("at").over(in_time) + F.expr(f"INTERVAL {int(gap_hours)} HOURS")
    numbered = events.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_apart").over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("customer_unique_id", "_session").agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end"),
        *[F.count_if(F.col("kind") == kind).alias(name)
          for kind, name in (("purchase", "purchases"), ("delivery", "deliveries"), ("review", "reviews"))],
    ).drop("_session")


def run_person_sessions(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None,
                        gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Log arriving events once, then renew the stored sessions of the people whom they concern.

    A late event can join or lengthen sessions, so all sessions of its person are
    replaced together.  A review finds its person through its order, whichever of
    the two arrives first.  A run that stops between the two steps is made good by the next.
    """
    out, ckpt = _paths(root)
    log, sessions = BatchLog(spark, join_path(root, "events")), BatchLog(spark, out)
    stream = activity_stream(
        stream_staged(spark, landing_dir, "stg_orders", max_files_per_trigger),
        stream_staged(spark, landing_dir, "stg_reviews", max_files_per_trigger),
    )
    run_to_end(_start_upserts(stream, log, ckpt))
    newest, done = max(log.committed_batches(), default=-1), max(sessions.committed_batches(), default=-1)
    if newest > done:
        arrived = log.read_all()
        persons = person_of_customer(read_staged(spark, landing_dir, "stg_customers"))
        # the order's purchase and delivery rows both name its customer
        owners = arrived.where("customer_id IS NOT NULL").groupBy("order_id").agg(F.max("customer_id").alias("customer_id")).join(
            persons, "customer_id").where("customer_unique_id IS NOT NULL").select("order_id", "customer_unique_id")
        owned = arrived.drop("customer_id").join(owners, "order_id")
        touched = owned.where(F.col(BATCH_COL) > done).select("customer_unique_id").distinct()
        events = owned.where("at IS NOT NULL").join(touched, "customer_unique_id", "left_semi").select(
            "customer_unique_id", "order_id", "kind", "at", "source_row").distinct()
        sessions.commit(person_sessions(events, gap_hours), newest)
    found = sessions.read_all()
    if found is None:
        return person_sessions(spark.createDataFrame([], "customer_unique_id string, at timestamp_ntz, kind string"), gap_hours)
    latest = found.groupBy("customer_unique_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return found.join(latest, ["customer_unique_id", BATCH_COL]).drop(BATCH_COL)
