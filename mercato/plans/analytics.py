"""Business analytics over the warehouse: revenue, delivery, reviews, customers, sellers.

Plan notes shared by these reports:

* Aggregate first, join second.  Per-person measures are reduced to one row
  per person before they meet the customer dimension, so a person holding a
  large share of orders never turns into one hot join key.
* Calendar lookups run on per-day aggregates (at most one row per day).
* Percent-of-total columns use a window over the already aggregated rows
  (a handful per month or per report), never over a fact table.
* Global rankings use ``surrogate_key`` (range-partitioned numbering) and
  ``running_sum_by_rank`` (bucketed prefix sums) instead of a window without
  partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.calendar import month_start
from mercato.functions.parse import parse_int, parse_timestamp
from mercato.functions.text import clean_text
from mercato.functions.measures import (
    int_mean, is_delivered, line_total, money_mean, percentage,
)
from mercato.operators.keys import running_sum_by_rank, surrogate_key
from mercato.operators.relational import top_k
from mercato.plans.loads import PAYMENT_TYPES, Warehouse
from mercato.plans.reports import (
    _lines, _lines_with_products, monthly_revenue_by_month, of_known_sellers, seller_lines,
)

MONEY38 = "decimal(38,2)"
TOP_PRODUCTS = 20
LOW_SCORES = (1, 2)


def _dated_orders(wh: Warehouse) -> DataFrame:
    """Orders with a purchase date, with year and month of purchase."""
    return wh.fact_orders.where(F.col("purchase_date").isNotNull()).withColumns({
        "year": F.year("purchase_date").cast("int"),
        "month": F.month("purchase_date").cast("int"),
    })


def _share_of(part: str, *group: str) -> Column:
    """``part`` as a percentage of its total over ``group`` (all rows when empty)."""
    return percentage(F.col(part), F.sum(part).over(Window.partitionBy(*group)))


def _per_person(wh: Warehouse, where: Column | None = None, **aggs: Column) -> DataFrame:
    orders = wh.fact_orders if where is None else wh.fact_orders.where(where)
    return orders.groupBy("customer_unique_id").agg(*[c.alias(n) for n, c in aggs.items()])


def _with_state(per_person: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach the customer dimension's state; persons without one get NULL."""
    states = wh.dim_customers.select("customer_unique_id", "state")
    return per_person.join(states, "customer_unique_id", "left")


# -- revenue ----------------------------------------------------------------
def revenue_by_customer_state(wh: Warehouse) -> DataFrame:
    """Orders, people and paid revenue per customer state (NULL: no person or state)."""
    per = _per_person(wh, orders=F.count(F.lit(1)), revenue=F.sum("total_paid"))
    return (
        _with_state(per, wh).groupBy("state")
        .agg(F.sum("orders").alias("orders"),
             F.count("customer_unique_id").alias("customers"),
             F.sum("revenue").cast(MONEY38).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("state").asc_nulls_first())
    )


def seller_monthly_revenue(wh: Warehouse) -> DataFrame:
    """Monthly line revenue per seller with a running total over the seller's months.

    Lines are summed per (seller, order) before meeting the order fact, so the
    join sees one row per seller and order.
    """
    orders = _dated_orders(wh).select("order_id", "year", "month")
    per_order = seller_lines(wh).groupBy("seller_id", "order_id").agg(
        F.sum(line_total()).alias("_revenue"), F.count(F.lit(1)).alias("_lines"))
    monthly = (
        per_order.join(orders, "order_id")
        .groupBy("seller_id", "year", "month")
        .agg(F.sum("_revenue").cast(MONEY38).alias("revenue"),
             F.sum("_lines").alias("lines"),
             F.count(F.lit(1)).alias("orders"))
    )
    w = Window.partitionBy("seller_id").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return of_known_sellers(wh, monthly, "revenue", "lines").withColumn("running_total", F.sum("revenue").over(w).cast(MONEY38))


def category_monthly_revenue(wh: Warehouse) -> DataFrame:
    """Monthly item revenue per English category and its share of the month.

    Lines are summed per (category, order) before meeting the order fact.
    """
    orders = _dated_orders(wh).select("order_id", "year", "month")
    per_order = (
        _lines_with_products(wh, "product_category_name_en")
        .groupBy(F.col("product_category_name_en").alias("product_category"), "order_id")
        .agg(F.sum("price").alias("_revenue"))
    )
    monthly = (
        per_order.join(orders, "order_id")
        .groupBy("product_category", "year", "month")
        .agg(F.sum("_revenue").cast(MONEY38).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    return monthly.withColumn("month_share_pct", _share_of("revenue", "year", "month"))


def payment_type_mix_by_month(wh: Warehouse) -> DataFrame:
    """Amount, orders and share per payment type and month, all four types every month."""
    aggs = []
    for t in PAYMENT_TYPES:
        c = F.col(f"paid_{t}")
        aggs += [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY38).alias(f"a_{t}"),
                 F.count_if(c > 0).alias(f"n_{t}")]
    monthly = _dated_orders(wh).groupBy("year", "month").agg(*aggs)
    total = sum((F.col(f"a_{t}") for t in PAYMENT_TYPES[1:]), F.col(f"a_{PAYMENT_TYPES[0]}"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("payment_type"), F.col(f"a_{t}").alias("amount"),
                 F.col(f"n_{t}").alias("orders"))
        for t in PAYMENT_TYPES
    ])).alias("p")
    return (
        monthly.select("year", "month", total.alias("total"), stacked)
        .select("year", "month", "p.payment_type", "p.amount", "p.orders",
                percentage("p.amount", "total").alias("share_pct"))
    )


def installment_profile(wh: Warehouse) -> DataFrame:
    """Orders and order value per maximum installment count (NULL one group)."""
    return (
        wh.fact_orders.groupBy("max_installments")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.sum("total_paid").cast(MONEY38).alias("total_paid"),
             F.count("total_paid").alias("_paid_orders"))
        .select("max_installments", "orders", "total_paid",
                money_mean("total_paid", "_paid_orders").alias("avg_order_value"))
        .orderBy(F.col("max_installments").asc_nulls_first())
    )


def basket_size_distribution(wh: Warehouse) -> DataFrame:
    """Orders and share of paid revenue per number of staged lines (NULL: none)."""
    return (
        wh.fact_orders.groupBy("item_count")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_paid").cast(MONEY38).alias("revenue"))
        .withColumn("revenue_share_pct", _share_of("revenue"))
    )


def hourly_purchase_pattern(wh: Warehouse) -> DataFrame:
    """Orders and paid revenue per hour of purchase."""
    return (
        wh.fact_orders.where(F.col("purchase_ts").isNotNull())
        .groupBy(F.hour("purchase_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_paid").cast(MONEY38).alias("revenue"))
    )


def weekday_order_pattern(wh: Warehouse) -> DataFrame:
    """Orders and paid revenue per purchase weekday, via the calendar dimension."""
    daily = (
        wh.fact_orders.where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_paid").alias("paid"),
             F.count("total_paid").alias("n_paid"))
    )
    return (
        wh.with_calendar(daily, "purchase_date", ["day_of_week", "day_name", "is_weekend"])
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(F.sum("n").alias("orders"), F.sum("paid").cast(MONEY38).alias("revenue"),
             F.sum("n_paid").alias("_n_paid"))
        .select("day_of_week", "day_name", "is_weekend", "orders", "revenue",
                money_mean("revenue", "_n_paid").alias("avg_order_value"))
    )


def yoy_monthly_revenue_growth(wh: Warehouse) -> DataFrame:
    """Each month's paid revenue against the same month a year earlier."""
    cur = monthly_revenue_by_month(wh).select("year", "month", "revenue")
    prior = cur.select((F.col("year") + 1).alias("year"), "month",
                       F.col("revenue").alias("prior_year_revenue"))
    return cur.join(prior, ["year", "month"], "left").select(
        "year", "month", "revenue", "prior_year_revenue",
        percentage(F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue",
                   "decimal(38,2)").alias("growth_pct"),
    )


def new_vs_returning_revenue_by_month(wh: Warehouse) -> DataFrame:
    """Monthly orders and paid revenue of first orders, later orders and unknown buyers.

    A person's first order is the earliest by purchase time (orders without
    one cannot be earliest), ties by order id.  It is found with a combinable
    ``min`` per person and matched back by order id, so no join is keyed on a
    person.
    """
    firsts = (
        wh.fact_orders.where(F.col("customer_unique_id").isNotNull() & F.col("purchase_ts").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min(F.struct("purchase_ts", "order_id")).alias("f"))
        .select(F.col("f.order_id").alias("first_order_id"))
    )
    orders = _dated_orders(wh)
    tagged = orders.join(firsts, orders["order_id"] == firsts["first_order_id"], "left")
    buyer = (
        F.when(F.col("customer_unique_id").isNull(), "unknown")
        .when(F.col("first_order_id").isNotNull(), "new")
        .otherwise("returning")
    )
    return tagged.groupBy("year", "month", buyer.alias("buyer_type")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_paid").cast(MONEY38).alias("revenue"))


def payment_reconciliation(wh: Warehouse) -> DataFrame:
    """Orders whose payments differ from line value plus freight."""
    fo = wh.fact_orders
    expected = (F.col("items_value") + F.col("freight_value")).cast(MONEY38)
    paid = F.col("total_paid")
    issue = (
        F.when(paid.isNull(), "no_payment")
        .when(F.col("expected").isNull(), "no_lines")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        fo.select("order_id", expected.alias("expected"), paid.alias("total_paid"))
        .where(~(F.col("expected").isNull() & paid.isNull())
               & (F.col("expected").isNull() | paid.isNull() | (F.col("expected") != paid)))
        .withColumn("difference", (paid - F.col("expected")).cast(MONEY38))
        .withColumn("issue", issue)
    )


# -- delivery -------------------------------------------------------------------
def order_status_funnel(wh: Warehouse) -> DataFrame:
    """Orders per month and lower-cased status, with the status share of the month."""
    return (
        _dated_orders(wh).groupBy("year", "month", F.lower("order_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("share_pct", _share_of("orders", "year", "month"))
    )


def delivery_performance_by_month(wh: Warehouse) -> DataFrame:
    """Delivered orders, mean delivery days, late orders and late rate per purchase month."""
    rows = _dated_orders(wh).where(is_delivered() & F.col("delivered_date").isNotNull())
    late = F.col("delivered_date") > F.to_date("estimated_delivery_ts")
    return (
        rows.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("delivered_orders"),
             int_mean("delivery_days").alias("avg_delivery_days"),
             F.count_if(late).alias("late_orders"))
        .withColumn("late_pct", percentage("late_orders", "delivered_orders"))
    )


def late_rate_by_customer_state(wh: Warehouse) -> DataFrame:
    """Late rate (timestamp comparison) and integer mean delay per customer state."""
    per = _per_person(
        wh, F.col("is_late_delivery").isNotNull(),
        orders=F.count(F.lit(1)), late=F.count_if(F.col("is_late_delivery")),
        delay_sum=F.sum("delivery_delay_days"), delay_n=F.count("delivery_delay_days"),
    )
    agg = _with_state(per, wh).groupBy("state").agg(
        F.sum("orders").alias("orders"), F.sum("late").alias("late_orders"),
        F.sum("delay_sum").alias("ds"), F.sum("delay_n").alias("dn"),
    )
    return agg.select(
        "state", "orders", "late_orders",
        percentage("late_orders", "orders").alias("late_pct"),
        F.when(F.col("dn") > 0, F.call_function("div", F.col("ds"), F.col("dn"))).cast("int")
        .alias("avg_delay_days"),
    ).orderBy(F.col("late_pct").desc_nulls_last(), F.col("state").asc_nulls_first())


def fulfilment_lag_by_month(wh: Warehouse) -> DataFrame:
    """Mean hours to approval, days to carrier and days in transit per purchase month."""
    rows = _dated_orders(wh).select(
        "year", "month",
        F.timestamp_diff("HOUR", F.col("purchase_ts"), F.col("approved_ts")).alias("approval_hours"),
        F.datediff(F.to_date("delivered_carrier_ts"), F.to_date("approved_ts")).alias("carrier_days"),
        F.datediff(F.to_date("delivered_customer_ts"), F.to_date("delivered_carrier_ts")).alias("transit_days"),
    )
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        int_mean("approval_hours").alias("avg_approval_hours"),
        int_mean("carrier_days").alias("avg_carrier_days"),
        int_mean("transit_days").alias("avg_transit_days"),
    )


def seller_customer_state_flows(wh: Warehouse) -> DataFrame:
    """Lines, orders, mean freight and delivery days per seller-state to customer-state route.

    Lines are first reduced to one row per (seller state, order), then to one
    row per (seller state, person), which picks up the person's state.
    """
    sellers = wh.dim_sellers.select("seller_id", F.col("state").alias("seller_state"))
    lines = (
        wh.fact_item_lines.where(F.col("seller_id").isNotNull()).join(sellers, "seller_id")
        .groupBy("seller_state", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight_sum"),
             F.count("freight_value").alias("freight_n"))
    )
    orders = wh.fact_orders.select("order_id", "customer_unique_id", "delivery_days")
    per_person = (
        lines.join(orders, "order_id")
        .groupBy("seller_state", "customer_unique_id")
        .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
             F.sum("freight_sum").alias("fs"), F.sum("freight_n").alias("fn"),
             F.sum(F.col("delivery_days") * F.col("lines")).alias("dd_sum"),
             F.sum(F.when(F.col("delivery_days").isNotNull(), F.col("lines"))).alias("dd_n"))
    )
    agg = (
        _with_state(per_person, wh).groupBy("seller_state", F.col("state").alias("customer_state"))
        .agg(*[F.sum(c).alias(c) for c in ["lines", "orders", "fs", "fn", "dd_sum", "dd_n"]])
    )
    return agg.select(
        "seller_state", "customer_state", "lines", "orders",
        money_mean("fs", "fn").alias("avg_freight"),
        F.when(F.col("dd_n") > 0, F.call_function("div", F.col("dd_sum"), F.col("dd_n"))).cast("int")
        .alias("avg_delivery_days"),
    )


# -- reviews ----------------------------------------------------------------
def review_score_distribution(wh: Warehouse) -> DataFrame:
    """Orders per latest review score (NULL one group) and share among scored orders."""
    counts = wh.fact_orders.groupBy("review_score").agg(F.count(F.lit(1)).alias("orders"))
    scored = F.sum(F.when(F.col("review_score").isNotNull(), F.col("orders"))).over(Window.partitionBy())
    return counts.select(
        "review_score", "orders",
        F.when(F.col("review_score").isNotNull(), percentage("orders", scored)).alias("share_pct"),
    ).orderBy(F.col("review_score").asc_nulls_first())


def comment_rate_by_score(wh: Warehouse) -> DataFrame:
    """Share of reviewed orders whose latest review has a comment, per score."""
    return (
        wh.fact_orders.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("has_review_comment")).alias("with_comment"))
        .withColumn("comment_pct", percentage("with_comment", "orders"))
    )


def _review_summary(pairs: DataFrame, key: Column, min_orders: int | None) -> DataFrame:
    low = F.col("review_score").isin(*LOW_SCORES)
    agg = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("review_score").alias("reviewed_orders"),
        int_mean("review_score").alias("avg_review_score"),
        F.count_if(low).alias("_low"),
    )
    if min_orders is not None:
        agg = agg.where(F.col("orders") >= min_orders)
    return agg.withColumn("low_score_pct", percentage("_low", "reviewed_orders")).drop("_low")


def seller_review_summary(wh: Warehouse, min_orders: int = 50) -> DataFrame:
    """Per seller with ``min_orders`` orders: mean score and low-score share of reviewed orders."""
    pairs = seller_lines(wh).select("seller_id", "order_id").distinct()
    scores = wh.fact_orders.select("order_id", "review_score")
    return of_known_sellers(wh, _review_summary(pairs.join(scores, "order_id"), F.col("seller_id"), min_orders))


def category_review_scores(wh: Warehouse) -> DataFrame:
    """Mean score and low-score share per English category, each order once per category."""
    pairs = (
        _lines_with_products(wh, "product_category_name_en")
        .select(F.col("product_category_name_en").alias("product_category"), "order_id").distinct()
    )
    scores = wh.fact_orders.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    summary = _review_summary(pairs.join(scores, "order_id"), F.col("product_category"), None)
    return summary.select("product_category", "reviewed_orders", "avg_review_score", "low_score_pct")


# -- products and sellers ------------------------------------------------------
def multi_seller_orders(wh: Warehouse) -> DataFrame:
    """Orders whose lines come from two or more sellers."""
    return (
        wh.fact_item_lines.groupBy("order_id")
        .agg(F.count_distinct("seller_id").alias("sellers"), F.count(F.lit(1)).alias("lines"),
             F.sum("price").cast(MONEY38).alias("items_value"))
        .where(F.col("sellers") >= 2)
    )


def top_products_by_revenue(wh: Warehouse, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k products with the highest item revenue, with category, lines and orders.

    Lines are reduced to one row per product before they meet the product dimension.
    """
    per = _lines(wh).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("price").cast(MONEY38).alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"))
    names = wh.dim_products.select("product_id", "product_category_name_en")
    agg = names.join(per, "product_id")
    return top_k(agg, k, F.col("revenue").desc_nulls_last(), F.col("product_id"),
                 F.col("product_category_name_en").asc_nulls_first())


def freight_share_by_category(wh: Warehouse) -> DataFrame:
    """Freight as a percentage of item price per English category.

    Lines are summed per product before they meet the product dimension.
    """
    per = (
        _lines(wh).where(F.col("product_id").isNotNull() & F.col("price").isNotNull()
                         & F.col("freight_value").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    return (
        per.join(wh.dim_products.select("product_id", "product_category_name_en"), "product_id")
        .groupBy(F.col("product_category_name_en").alias("product_category"))
        .agg(F.sum("n").alias("lines"), F.sum("price").cast(MONEY38).alias("price_total"),
             F.sum("freight").cast(MONEY38).alias("freight_total"))
        .withColumn("freight_pct", percentage("freight_total", "price_total"))
        .orderBy(F.col("freight_pct").desc_nulls_last(), F.col("product_category").asc_nulls_first())
    )


def seller_revenue_concentration(wh: Warehouse) -> DataFrame:
    """Sellers ranked by line revenue with the cumulative share of all seller revenue."""
    revenue = of_known_sellers(wh, (
        seller_lines(wh).groupBy("seller_id")
        .agg(F.sum(line_total()).cast(MONEY38).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    ), "revenue")
    ranked = surrogate_key(revenue, [F.col("revenue").desc(), F.col("seller_id")], "seller_rank")
    cumulative = running_sum_by_rank(ranked, "seller_rank", "revenue", "_cum")
    total = ranked.agg(F.sum("revenue")).first()[0]
    return cumulative.select(
        "seller_id", "seller_rank", "revenue",
        percentage("_cum", F.lit(total).cast(MONEY38)).alias("cumulative_share_pct"),
    )


# -- customers -------------------------------------------------------------
def customer_lifetime_value(wh: Warehouse) -> DataFrame:
    """Per person: orders, total paid, mean order value and active span in days."""
    paid = _per_person(wh, F.col("customer_unique_id").isNotNull(),
                       total_paid=F.sum("total_paid"), paid_n=F.count("total_paid"))
    return wh.dim_customers.join(paid, "customer_unique_id", "left").select(
        "customer_unique_id", "total_orders",
        F.col("total_paid").cast(MONEY38).alias("total_paid"),
        money_mean("total_paid", "paid_n").alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("active_days"),
    )


def rfm_values(wh: Warehouse) -> DataFrame:
    """Recency (days before the latest purchase), frequency and spend per person."""
    latest = wh.fact_orders.agg(F.max("purchase_date")).first()[0]
    spend = _per_person(wh, F.col("customer_unique_id").isNotNull(), monetary=F.sum("total_paid"))
    people = wh.dim_customers.where(F.col("last_order_date").isNotNull())
    return (
        people.join(spend, "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            F.datediff(F.lit(latest).cast("date"), "last_order_date").alias("recency_days"),
            F.col("total_orders").alias("frequency"),
            F.coalesce(F.col("monetary"), F.lit(0)).cast(MONEY38).alias("monetary"),
        )
    )


def _quintile(values: DataFrame, measure: str, n: int, descending: bool) -> Column:
    """Score 5 (first fifth) to 1 of each row in the order of ``measure``, then person.

    Position p of n scores ``5 - floor(5 (p - 1) / n)``, so a score falls at
    four rows at most.  They are found by numbering (measure, person) alone;
    every row is then scored by comparing it with them.
    """
    person, value = F.col("customer_unique_id"), F.col(measure)
    order = [value.desc() if descending else value.asc(), person]
    starts = {-(-k * n // 5) + 1 for k in range(1, 5)}
    ranked = surrogate_key(values.select("customer_unique_id", measure), order, "_position")
    score = F.lit(5)
    rows = {r["_position"]: r for r in ranked.where(F.col("_position").isin(*starts)).collect()}
    for k in range(1, 5):
        first = rows.get(-(-k * n // 5) + 1)
        if first is not None:
            cut = F.lit(first[measure])
            behind = value < cut if descending else value > cut
            at_or_after = behind | ((value == cut) & (person >= F.lit(first["customer_unique_id"])))
            score = score - at_or_after.cast("int")
    return score


def customer_rfm_scores(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary values with quintile scores 1 to 5 (5 best).

    Ties in a measure are ranked by person.
    """
    values = rfm_values(wh).checkpoint(eager=True)
    n = values.count()
    return values.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        _quintile(values, "recency_days", n, False).alias("r_score"),
        _quintile(values, "frequency", n, True).alias("f_score"),
        _quintile(values, "monetary", n, True).alias("m_score"),
    )


def monthly_cohort_retention(wh: Warehouse) -> DataFrame:
    """People active in each month after their first purchase month, per cohort."""
    person_months = (
        wh.fact_orders.where(F.col("customer_unique_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("customer_unique_id", month_start("purchase_date").alias("order_month"))
        .distinct()
    )
    w = Window.partitionBy("customer_unique_id")
    active = person_months.withColumn("cohort_month", F.min("order_month").over(w)).select(
        "customer_unique_id", "cohort_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
    )
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        percentage("active_customers", "cohort_size").alias("retention_pct"),
    )


# -- fulfilment and catalogue ---------------------------------------------------
def seller_dispatch_sla(wh: Warehouse) -> DataFrame:
    """Per seller: lines handed to the carrier, and how many after the line's shipping limit.

    Lines need a shipping limit and an order with a carrier hand-off time; the
    rate is late hand-offs per 100 such lines.  Lines are counted per
    (seller, order, shipping limit) before meeting the order fact.
    """
    lines = (
        seller_lines(wh).where(F.col("shipping_limit_ts").isNotNull())
        .groupBy("seller_id", "order_id", "shipping_limit_ts").agg(F.count(F.lit(1)).alias("n"))
    )
    handoff = wh.fact_orders.where(F.col("delivered_carrier_ts").isNotNull()).select(
        "order_id", "delivered_carrier_ts")
    late = F.col("delivered_carrier_ts") > F.col("shipping_limit_ts")
    agg = lines.join(handoff, "order_id").groupBy("seller_id").agg(
        F.sum("n").alias("dispatched_lines"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_dispatch_lines"))
    return of_known_sellers(wh, agg, "dispatched_lines", "late_dispatch_lines").withColumn(
        "late_dispatch_pct", percentage("late_dispatch_lines", "dispatched_lines"))


def product_catalogue_completeness(wh: Warehouse) -> DataFrame:
    """Per English category (NULL one group): products, gaps in weight, size and photos,
    and the share of products with all of them."""
    size_missing = (F.col("product_length_cm").isNull() | F.col("product_height_cm").isNull()
                    | F.col("product_width_cm").isNull())
    weight_missing = F.col("product_weight_g").isNull()
    photos_missing = F.col("product_photos_qty").isNull()
    agg = wh.dim_products.groupBy(F.col("product_category_name_en").alias("product_category")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(weight_missing).alias("missing_weight"),
        F.count_if(size_missing).alias("missing_size"),
        F.count_if(photos_missing).alias("missing_photos"),
        F.count_if(~(weight_missing | size_missing | photos_missing)).alias("_complete"),
    )
    return agg.withColumn("complete_pct", percentage("_complete", "products")).drop("_complete")


def review_response_by_seller(wh: Warehouse, reviews: DataFrame, within_hours: int = 48) -> DataFrame:
    """Per seller: reviews of its orders, answered reviews, mean whole hours to answer,
    low-score (1 or 2) reviews and how many of those were answered within ``within_hours``.

    Staged review rows count once however often they repeat.  Reviews are
    reduced to one row per order before meeting the distinct (seller, order)
    pairs, so neither a busy order nor a dominant seller becomes one task.
    """
    rows = reviews.distinct().select(
        clean_text("order_id").alias("order_id"),
        parse_int("review_score").alias("score"),
        F.timestamp_diff("HOUR", parse_timestamp("review_creation_date"),
                         parse_timestamp("review_answer_timestamp")).alias("hours"),
    ).where(F.col("order_id").isNotNull())
    low = F.col("score").isin(*LOW_SCORES)
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("hours").alias("answered"),
        F.sum("hours").alias("hours_sum"), F.count_if(low).alias("low"),
        F.count_if(low & (F.col("hours") <= within_hours)).alias("low_fast"),
    )
    pairs = seller_lines(wh).select("seller_id", "order_id").distinct()
    agg = pairs.join(per_order, "order_id").groupBy("seller_id").agg(
        F.sum("n").alias("reviews"), F.sum("answered").alias("answered_reviews"),
        F.sum("hours_sum").alias("_hours"), F.sum("low").alias("low_score_reviews"),
        F.sum("low_fast").alias("low_answered_fast"),
    )
    return of_known_sellers(wh, agg).select(
        "seller_id", "reviews", "answered_reviews",
        F.when(F.col("answered_reviews") > 0, F.call_function("div", F.col("_hours"), F.col("answered_reviews")))
        .cast("int").alias("avg_answer_hours"),
        "low_score_reviews", "low_answered_fast",
        percentage("low_answered_fast", "low_score_reviews").alias("low_answered_fast_pct"),
    )
