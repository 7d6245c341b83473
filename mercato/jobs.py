"""Runnable jobs: each takes a Spark session and a staging folder.

The staging folder holds one Parquet dataset per staged extract
(``stg_orders.parquet`` and so on).  Report jobs derive the warehouse tables
from it lazily, so one Spark plan reads only the staged columns a report
needs; load jobs check and write warehouse tables into a table store (by
default under the session's shared checkpoint folder) and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import loads, reports
from mercato.plans.loads import Warehouse
from mercato.runtime import scratch_path
from mercato.sources.staging import Staging
from mercato.sources.store import TableStore


def warehouse(spark: SparkSession, staging_dir: str) -> Warehouse:
    return Warehouse.from_staging_dir(spark, staging_dir)


def _store(spark: SparkSession, warehouse_root: str | None) -> TableStore:
    return TableStore(spark, warehouse_root or scratch_path(spark, "warehouse"))


# -- reports ----------------------------------------------------------------
def monthly_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.monthly_revenue(warehouse(spark, staging_dir))


def repeat_customers(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.repeat_customers(warehouse(spark, staging_dir))


def days_to_second_order(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.days_to_second_order(warehouse(spark, staging_dir))


def days_between_orders(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.days_between_orders(warehouse(spark, staging_dir))


def customer_order_gaps_lookup(spark: SparkSession, staging_dir: str,
                               customer_unique_id: str | None = None) -> DataFrame:
    """Gap lookup for one person; by default the person with the most orders."""
    wh = warehouse(spark, staging_dir)
    person = customer_unique_id if customer_unique_id is not None else reports.most_active_person(wh)
    return reports.customer_order_gaps_lookup(wh, person if person is not None else "")


def top_sellers(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.top_sellers(warehouse(spark, staging_dir))


def seller_scorecard(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.seller_scorecard(warehouse(spark, staging_dir))


def seller_scorecard_order_grain(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.seller_scorecard_order_grain(warehouse(spark, staging_dir))


def reviews_by_delay(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.reviews_by_delay(warehouse(spark, staging_dir))


def category_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.category_revenue(warehouse(spark, staging_dir))


def outcomes_by_weight(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.outcomes_by_weight(warehouse(spark, staging_dir))


# -- loads ------------------------------------------------------------------
def load_dim_customers(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return loads.load_dim_customers(Staging.read(spark, staging_dir), _store(spark, warehouse_root))


def load_dim_sellers(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return loads.load_dim_sellers(Staging.read(spark, staging_dir), _store(spark, warehouse_root))


def load_dim_products(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return loads.load_dim_products(Staging.read(spark, staging_dir), _store(spark, warehouse_root))


def load_fact_orders(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return loads.load_fact_orders(Staging.read(spark, staging_dir), _store(spark, warehouse_root))


def load_fact_item_lines(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Loads the seller and product dimensions first when the store lacks them."""
    st, store = Staging.read(spark, staging_dir), _store(spark, warehouse_root)
    if not store.is_complete("dim.products"):
        loads.load_dim_products(st, store)
    if not store.is_complete("dim.sellers"):
        loads.load_dim_sellers(st, store)
    return loads.load_fact_item_lines(st, store)


def load_dim_dates(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Loads the order fact first when the store lacks it."""
    st, store = Staging.read(spark, staging_dir), _store(spark, warehouse_root)
    if not store.is_complete("fact.orders"):
        loads.load_fact_orders(st, store)
    return loads.load_dim_dates(store)


def load_order_customer(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Loads the customer dimension and order fact first when the store lacks them."""
    st, store = Staging.read(spark, staging_dir), _store(spark, warehouse_root)
    if not store.is_complete("dim.customers"):
        loads.load_dim_customers(st, store)
    if not store.is_complete("fact.orders"):
        loads.load_fact_orders(st, store)
    return loads.load_order_customer(store)


# -- analytics --------------------------------------------------------------
def _analytics(name: str):
    from mercato.plans import analytics

    def job(spark: SparkSession, staging_dir: str) -> DataFrame:
        return getattr(analytics, name)(warehouse(spark, staging_dir))

    job.__name__ = name
    job.__doc__ = getattr(analytics, name).__doc__
    return job


revenue_by_customer_state = _analytics("revenue_by_customer_state")
seller_monthly_revenue = _analytics("seller_monthly_revenue")
category_monthly_revenue = _analytics("category_monthly_revenue")
payment_type_mix_by_month = _analytics("payment_type_mix_by_month")
installment_profile = _analytics("installment_profile")
basket_size_distribution = _analytics("basket_size_distribution")
hourly_purchase_pattern = _analytics("hourly_purchase_pattern")
weekday_order_pattern = _analytics("weekday_order_pattern")
yoy_monthly_revenue_growth = _analytics("yoy_monthly_revenue_growth")
new_vs_returning_revenue_by_month = _analytics("new_vs_returning_revenue_by_month")
payment_reconciliation = _analytics("payment_reconciliation")
order_status_funnel = _analytics("order_status_funnel")
delivery_performance_by_month = _analytics("delivery_performance_by_month")
late_rate_by_customer_state = _analytics("late_rate_by_customer_state")
fulfilment_lag_by_month = _analytics("fulfilment_lag_by_month")
seller_customer_state_flows = _analytics("seller_customer_state_flows")
review_score_distribution = _analytics("review_score_distribution")
comment_rate_by_score = _analytics("comment_rate_by_score")
seller_review_summary = _analytics("seller_review_summary")
category_review_scores = _analytics("category_review_scores")
multi_seller_orders = _analytics("multi_seller_orders")
top_products_by_revenue = _analytics("top_products_by_revenue")
freight_share_by_category = _analytics("freight_share_by_category")
seller_revenue_concentration = _analytics("seller_revenue_concentration")
customer_lifetime_value = _analytics("customer_lifetime_value")
customer_rfm_scores = _analytics("customer_rfm_scores")
monthly_cohort_retention = _analytics("monthly_cohort_retention")


# -- data quality -------------------------------------------------------------
def _staged(name: str):
    from mercato.plans import quality_reports

    def job(spark: SparkSession, staging_dir: str) -> DataFrame:
        return getattr(quality_reports, name)(Staging.read(spark, staging_dir))

    job.__name__ = name
    job.__doc__ = getattr(quality_reports, name).__doc__
    return job


def _candidate_check(name: str):
    from mercato.plans import quality_reports

    def job(spark: SparkSession, staging_dir: str) -> DataFrame:
        return getattr(quality_reports, name)(warehouse(spark, staging_dir))

    job.__name__ = name
    job.__doc__ = getattr(quality_reports, name).__doc__
    return job


exact_duplicate_rows = _staged("exact_duplicate_rows")
cast_failure_profile = _staged("cast_failure_profile")
referential_orphans = _staged("referential_orphans")
seller_address_conflicts = _staged("seller_address_conflicts")
customer_person_conflicts = _staged("customer_person_conflicts")
rejected_item_lines = _staged("rejected_item_lines")
staged_column_profile = _staged("staged_column_profile")
late_landing_report = _staged("late_landing_report")
review_answer_lag_by_score = _staged("review_answer_lag_by_score")
key_duplicate_report = _candidate_check("key_duplicate_report")
required_null_report = _candidate_check("required_null_report")
width_violation_report = _candidate_check("width_violation_report")


# -- estimates and models -----------------------------------------------------
def _warehouse_job(module: str, name: str):
    import importlib

    def job(spark: SparkSession, staging_dir: str) -> DataFrame:
        fn = getattr(importlib.import_module(f"mercato.plans.{module}"), name)
        return fn(warehouse(spark, staging_dir))

    job.__name__ = name
    return job


approx_distinct_buyers_by_month = _warehouse_job("estimates", "approx_distinct_buyers_by_month")
approx_seller_distinct_customers = _warehouse_job("estimates", "approx_seller_distinct_customers")
approx_delivery_days_quantiles_by_state = _warehouse_job("estimates", "approx_delivery_days_quantiles_by_state")
approx_heavy_hitter_products = _warehouse_job("estimates", "approx_heavy_hitter_products")
category_pairs_bought_together = _warehouse_job("buying_patterns", "category_pairs_bought_together")
return_rate_by_first_delivery = _warehouse_job("buying_patterns", "return_rate_by_first_delivery")
review_score_regression = _warehouse_job("models", "review_score_regression")
late_delivery_classifier = _warehouse_job("models", "late_delivery_classifier")
customer_rfm_segments = _warehouse_job("models", "customer_rfm_segments")


# -- whole-warehouse runs ------------------------------------------------------
def warehouse_full_load(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild all seven warehouse tables; one row per table with its row count."""
    from mercato.plans import warehouse_run

    return warehouse_run.full_load(spark, staging_dir, _store(spark, warehouse_root))


def warehouse_resume(spark: SparkSession, staging_dir: str, warehouse_root: str) -> DataFrame:
    """Finish an interrupted build under ``warehouse_root``; one row per table."""
    from mercato.plans import warehouse_run

    return warehouse_run.resume(spark, staging_dir, TableStore(spark, warehouse_root))


def report_suite_run(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build the warehouse, then run and store the nine reports from it."""
    from mercato.plans import warehouse_run

    store = _store(spark, warehouse_root)
    warehouse_run.full_load(spark, staging_dir, store)
    return warehouse_run.report_suite(spark, store)


# -- streams ------------------------------------------------------------------
def _stream_job(name: str, runner: str):
    def job(spark: SparkSession, staging_dir: str, root: str | None = None) -> DataFrame:
        from mercato.streaming import pipelines

        return getattr(pipelines, runner)(spark, staging_dir, root or scratch_path(spark, name))

    job.__name__ = name
    return job


stream_order_ingest = _stream_job("stream_order_ingest", "run_order_ingest")
stream_payment_totals = _stream_job("stream_payment_totals", "run_payment_totals")
stream_latest_review_upsert = _stream_job("stream_latest_review_upsert", "run_latest_review")
stream_hourly_orders_watermark = _stream_job("stream_hourly_orders_watermark", "run_hourly_orders")
stream_late_delivery_alerts = _stream_job("stream_late_delivery_alerts", "run_late_delivery_alerts")
stream_seller_daily_sales = _stream_job("stream_seller_daily_sales", "run_seller_daily_sales")
stream_review_dedup = _stream_job("stream_review_dedup", "run_review_dedup")
stream_unpaid_order_alerts = _stream_job("stream_unpaid_order_alerts", "run_unpaid_order_alerts")
stream_person_sessions = _stream_job("stream_person_sessions", "run_person_sessions")


# -- incremental maintenance --------------------------------------------------------
def incremental_fact_orders_merge(spark: SparkSession, staging_dir: str, root: str | None = None) -> DataFrame:
    """Keep the order fact current by merging the rows landed since the last run."""
    from mercato.plans import incremental

    st = Staging.read(spark, staging_dir)
    log_root = root or scratch_path(spark, "incremental_fact_orders")
    return incremental.merge_fact_orders(spark, st, log_root)


def incremental_monthly_revenue_refresh(spark: SparkSession, staging_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the monthly revenue of the years that newly landed rows touch."""
    from mercato.plans import incremental

    st = Staging.read(spark, staging_dir)
    log_root = root or scratch_path(spark, "incremental_monthly_revenue")
    return incremental.refresh_monthly_revenue(spark, st, log_root)
seller_dispatch_sla = _analytics("seller_dispatch_sla")
product_catalogue_completeness = _analytics("product_catalogue_completeness")


def review_response_by_seller(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per seller, answered reviews, mean hours to answer and low scores answered within 48 hours."""
    from mercato.plans import analytics

    st = Staging.read(spark, staging_dir)
    return analytics.review_response_by_seller(Warehouse.from_staging(st), st.reviews)


def revenue_landing_triangle(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Revenue of each purchase month known by the end of each later month."""
    from mercato.plans import buying_patterns

    return buying_patterns.revenue_landing_triangle(Staging.read(spark, staging_dir))


def sales_line_mart(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the flat sales table ``mart.sales_lines`` and return it."""
    from mercato.plans import sales_mart

    store = _store(spark, warehouse_root)
    store.write(sales_mart.sales_lines(warehouse(spark, staging_dir)), "mart.sales_lines")
    return store.read("mart.sales_lines")


def load_dim_customer_history(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write ``dim.customer_history``, the addresses of every person over time, and return it."""
    from mercato.plans import address_history

    store, st = _store(spark, warehouse_root), Staging.read(spark, staging_dir)
    store.write(address_history.customer_history(st.customers, st.orders), "dim.customer_history")
    return store.read("dim.customer_history")


def customer_erasure_run(spark: SparkSession, staging_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Erase people past the retention period from copies of the staged tables and their warehouse."""
    from mercato.plans import erasure

    store = _store(spark, warehouse_root)
    erasure.copy_tables(Staging.read(spark, staging_dir), store)
    return erasure.erase_people(store, erasure.past_retention(store.read("dim.customers"), store.read("fact.orders")))


def delivery_promise_backtest(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Delivery promises learned from past deliveries against those made, per month and customer state."""
    from mercato.plans import delivery_promise

    return delivery_promise.promise_backtest(warehouse(spark, staging_dir))


def review_terms_by_score(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Words and word pairs of reviews with how much more likely bad reviews contain them."""
    from mercato.plans import review_terms

    return review_terms.terms_by_score(Staging.read(spark, staging_dir).reviews)


def orders_under_way_by_hour(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Orders waiting at sellers and travelling with carriers at every hour."""
    from mercato.plans import orders_under_way

    return orders_under_way.orders_under_way_by_hour(Staging.read(spark, staging_dir).orders)


def second_order_curve(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Share of people who ordered again within each number of days, by year of first order."""
    from mercato.plans import second_orders

    return second_orders.second_order_curve(warehouse(spark, staging_dir).fact_orders)


def sales_cube(spark: SparkSession, staging_dir: str, root: str | None = None) -> DataFrame:
    """Store sales cells by state, category and month and return every total over them."""
    from mercato.plans import sales_cube as cubes
    from mercato.streaming.sinks import BatchLog

    wh, log = warehouse(spark, staging_dir), BatchLog(spark, root or scratch_path(spark, "sales_cube"))
    cubes.add_sales(log, wh, wh.fact_item_lines, 0)
    return cubes.cube(log)


def city_spelling_pairs(spark: SparkSession, staging_dir: str) -> DataFrame:
    """City names of a state that differ by accents or one typing error."""
    from mercato.plans import city_spelling

    st = Staging.read(spark, staging_dir)
    return city_spelling.city_spelling_pairs(st.customers, st.sellers)
