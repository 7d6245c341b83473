"""Data-quality jobs over the staged extracts and the warehouse candidate rows.

These answer "can the loads run, and what will they drop?" before anything is
written.  Per-column profiles stack the columns into (column, value) rows and
aggregate once, instead of one distinct count per column (which Spark plans as
an ``Expand`` per column).  Orphan checks are anti-joins that bypass NULL keys
(which never match and would all land in one task).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.measures import int_mean
from mercato.functions.parse import parse_int, parse_status, parse_timestamp
from mercato.functions.text import blank_to_null, clean_text
from mercato.operators.quality import key_text
from mercato.plans.loads import Warehouse, dim_sellers_candidate, fact_orders_candidate, person_conflicts
from mercato.schemas import LOADED_AT, SPECS, STAGING_COLUMNS, STAGING_TABLES
from mercato.sources.staging import Staging

# Staged columns the loads type, with their target type, per table.
TYPED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stg_customers": [("customer_zip_code_prefix", "int")],
    "stg_orders": [
        ("order_purchase_timestamp", "timestamp"), ("order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "timestamp"), ("order_delivered_customer_date", "timestamp"),
        ("order_estimated_delivery_date", "timestamp"),
    ],
    "stg_order_items": [
        ("order_item_id", "int"), ("shipping_limit_date", "timestamp"),
        ("price", "decimal(18,2)"), ("freight_value", "decimal(18,2)"),
    ],
    "stg_payments": [("payment_installments", "int"), ("payment_value", "decimal(18,2)")],
    "stg_reviews": [("review_score", "int"), ("review_creation_date", "timestamp")],
    "stg_products": [
        ("product_name_lenght", "int"), ("product_description_lenght", "int"),
        ("product_photos_qty", "int"), ("product_weight_g", "int"), ("product_length_cm", "int"),
        ("product_height_cm", "int"), ("product_width_cm", "int"),
    ],
    "stg_sellers": [("seller_zip_code_prefix", "int")],
}

# Hours after its event beyond which a landed row counts as late.
LATE_LANDING_HOURS = 48


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(pairs: list[tuple[str, Column]], name: str = "column_name", value: str = "value") -> Column:
    """Explode (label, value) pairs into one row each."""
    return F.explode(F.array(*[
        F.struct(F.lit(label).alias(name), c.alias(value)) for label, c in pairs
    ])).alias("_kv")


def exact_duplicate_rows(st: Staging) -> DataFrame:
    """Per staged table: rows, distinct rows and rows repeating another row exactly (raw)."""
    frames = []
    for table in STAGING_TABLES:
        df = st.table(table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    return _union(frames).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def cast_failure_profile(st: Staging) -> DataFrame:
    """Per typed staged column: values missing, parsing and failing to parse."""
    frames = []
    for table, cols in TYPED_COLUMNS.items():
        df = st.table(table)
        aggs = []
        for c, kind in cols:
            status = parse_status(c, kind)
            aggs += [F.count_if(status == "missing").alias(f"m_{c}"),
                     F.count_if(status == "parsed").alias(f"p_{c}"),
                     F.count_if(status == "failed").alias(f"f_{c}")]
        row = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("target_type"),
                     F.col(f"m_{c}").alias("missing_count"), F.col(f"p_{c}").alias("parsed_count"),
                     F.col(f"f_{c}").alias("failed_count"))
            for c, kind in cols
        ])).alias("r")
        frames.append(row.select(F.lit(table).alias("table_name"), stacked).select("table_name", "r.*"))
    return _union(frames)


def _anti_count(name: str, rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """Rows whose clean id (empty as NULL) matches no id of ``ids``.

    Rows are first counted per key (copies of one row collapse map-side), so
    the anti-join sees each key once however often it repeats.
    """
    keyed = rows.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    right = ids.select(F.col("_id")).where(F.col("_id").isNotNull()).distinct()
    missing = keyed.where(F.col("_k").isNotNull()).join(right, F.col("_k") == F.col("_id"), "left_anti")
    nulls = keyed.where(F.col("_k").isNull())
    return missing.unionByName(nulls).agg(
        F.lit(name).alias("check_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"))


def referential_orphans(st: Staging) -> DataFrame:
    """Rows whose ids point at nothing, for the seven links of the staged extracts."""
    def ids(df: DataFrame, col: str) -> DataFrame:
        return df.select(blank_to_null(col).alias("_id"))

    orders, customers = ids(st.orders, "order_id"), ids(st.customers, "customer_id")
    return _union([
        _anti_count("lines_without_order", st.items, blank_to_null("order_id"), orders),
        _anti_count("lines_without_product", st.items, blank_to_null("product_id"),
                    ids(st.products, "product_id")),
        _anti_count("lines_without_seller", st.items, blank_to_null("seller_id"),
                    ids(st.sellers, "seller_id")),
        _anti_count("payments_without_order", st.payments, blank_to_null("order_id"), orders),
        _anti_count("reviews_without_order", st.reviews, blank_to_null("order_id"), orders),
        _anti_count("orders_without_customer", st.orders, blank_to_null("customer_id"), customers),
        _anti_count("customers_without_order", st.customers, blank_to_null("customer_id"),
                    ids(st.orders, "customer_id")),
    ])


def seller_address_conflicts(st: Staging) -> DataFrame:
    """Sellers whose cleaned rows still disagree (they block the seller dimension)."""
    return (
        dim_sellers_candidate(st.sellers).groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def customer_person_conflicts(st: Staging) -> DataFrame:
    """Customer ids mapped to more than one person (they would duplicate order rows)."""
    return person_conflicts(st.customers)


def rejected_item_lines(st: Staging) -> DataFrame:
    """Staged lines the line fact drops, as staged, with the reason."""
    reason = (
        F.when(clean_text("order_id").isNull(), "missing_order_id")
        .when(parse_int("order_item_id").isNull(), "bad_line_number")
    )
    return (
        st.items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                        "freight_value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def staged_column_profile(st: Staging) -> DataFrame:
    """Rows, NULLs, blanks, distinct clean values and longest raw value per staged column."""
    frames = []
    for table in STAGING_TABLES:
        cols = [c for c in STAGING_COLUMNS[table] if c != LOADED_AT]
        long = st.table(table).select(_stack([(c, F.col(c)) for c in cols])).select(
            F.col("_kv.column_name").alias("column_name"), F.col("_kv.value").alias("v"))
        clean = clean_text("v")
        basic = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.count_if(F.col("v").isNotNull() & (clean == "")).alias("blank_count"),
            F.max(F.char_length("v")).cast("int").alias("max_length"),
        )
        distinct = (
            long.where(clean != "").select("column_name", clean.alias("c")).distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        )
        # an empty table has columns but no groups
        names = st.table(table).sparkSession.range(1).select(
            F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
        zero = F.lit(0).cast("long")
        frames.append(
            names.join(basic, "column_name", "left").join(distinct, "column_name", "left").select(
                F.lit(table).alias("table_name"), "column_name",
                *[F.coalesce(c, zero).alias(c) for c in ("row_count", "null_count", "blank_count", "distinct_count")],
                "max_length",
            )
        )
    return _union(frames)


def late_landing_report(st: Staging, hours: int = LATE_LANDING_HOURS) -> DataFrame:
    """Per landed table and landing day: rows, rows landing late, rows without an event time."""
    purchase = st.orders.groupBy(clean_text("order_id").alias("_oid")).agg(
        F.max(parse_timestamp("order_purchase_timestamp")).alias("event_ts"))

    def via_order(df: DataFrame) -> DataFrame:
        keyed = df.groupBy(clean_text("order_id").alias("_oid"), LOADED_AT).agg(
            F.count(F.lit(1)).alias("_n"))
        return keyed.join(purchase, "_oid", "left").select(LOADED_AT, "event_ts", "_n")

    one = F.lit(1).cast("long")
    sources = {
        "stg_orders": st.orders.select(LOADED_AT, parse_timestamp("order_purchase_timestamp").alias("event_ts"),
                                       one.alias("_n")),
        "stg_order_items": via_order(st.items),
        "stg_payments": via_order(st.payments),
        "stg_reviews": st.reviews.select(LOADED_AT, parse_timestamp("review_answer_timestamp").alias("event_ts"),
                                         one.alias("_n")),
    }
    late = F.col(LOADED_AT) > F.col("event_ts") + F.expr(f"INTERVAL {int(hours)} HOURS")
    zero = F.lit(0).cast("long")
    return _union([
        df.groupBy(F.to_date(LOADED_AT).alias("landing_date")).agg(
            F.sum("_n").alias("rows"),
            F.coalesce(F.sum(F.when(late, F.col("_n"))), zero).alias("late_rows"),
            F.coalesce(F.sum(F.when(F.col("event_ts").isNull(), F.col("_n"))), zero).alias("unknown_event_rows"),
        ).select(F.lit(name).alias("table_name"), "landing_date", "rows", "late_rows", "unknown_event_rows")
        for name, df in sources.items()
    ])


def review_answer_lag_by_score(st: Staging) -> DataFrame:
    """Reviews, answered reviews and mean answer hours per parsed score (repeats once)."""
    rows = st.reviews.distinct().select(
        parse_int("review_score").alias("review_score"),
        F.timestamp_diff("HOUR", parse_timestamp("review_creation_date"),
                         parse_timestamp("review_answer_timestamp")).alias("answer_hours"),
    )
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("answer_hours").alias("answered"),
        int_mean("answer_hours").alias("avg_answer_hours"),
    )


# -- checks of warehouse candidate rows ---------------------------------------------
def _candidates(wh: Warehouse) -> dict[str, DataFrame]:
    """Rows each load would write; order rows repeat when a customer id has two persons."""
    fo = fact_orders_candidate(wh.staging, person_pairs=True) if wh.staging is not None else wh.fact_orders
    return {
        "dim.customers": wh.dim_customers,
        "dim.sellers": wh.dim_sellers,
        "dim.products": wh.dim_products,
        "dim.dates": wh.dim_dates,
        "fact.orders": fo,
        "fact.item_lines": wh.fact_item_lines,
        "fact.order_customer": fo.select("order_id", "customer_id", "customer_unique_id"),
    }


def key_duplicate_report(wh: Warehouse) -> DataFrame:
    """Warehouse key values that more than one candidate row carries (NULL counts as a value)."""
    frames = []
    for name, df in _candidates(wh).items():
        key = SPECS[name].key
        frames.append(
            df.groupBy(key_text(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        )
    return _union(frames)


# Surrogate keys number every candidate row, so they are never NULL.
_ASSIGNED_KEYS = {"customer_sk", "seller_sk", "product_sk", "order_sk", "item_line_sk"}


def required_null_report(wh: Warehouse) -> DataFrame:
    """NULL count of every required column of the candidate rows (zeros included)."""
    frames = []
    for name, df in _candidates(wh).items():
        cols = SPECS[name].required
        counted = [c for c in cols if c not in _ASSIGNED_KEYS]
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in counted])
        pairs = [
            (c, F.lit(0).cast("long") if c in _ASSIGNED_KEYS else F.col(c)) for c in cols
        ]
        frames.append(
            row.select(F.lit(name).alias("table_name"),
                        _stack(pairs, "column_name", "null_count"))
            .select("table_name", "_kv.column_name", "_kv.null_count")
        )
    return _union(frames)


def width_violation_report(wh: Warehouse) -> DataFrame:
    """Per declared text width: longest value and count of longer values (code points)."""
    frames = []
    for name, df in _candidates(wh).items():
        widths = SPECS[name].widths
        row = df.agg(*[
            agg for c, w in widths.items()
            for agg in (F.max(F.char_length(c)).cast("int").alias(f"x_{c}"),
                        F.count_if(F.char_length(c) > w).alias(f"o_{c}"))
        ])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("width"),
                     F.col(f"x_{c}").alias("max_length"), F.col(f"o_{c}").alias("over_count"))
            for c, w in widths.items()
        ])).alias("r")
        frames.append(row.select(F.lit(name).alias("table_name"), stacked).select("table_name", "r.*"))
    return _union(frames)
