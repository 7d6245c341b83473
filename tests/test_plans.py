"""Physical plans stay on the JVM, never pair rows blindly and read only needed columns."""

import contextlib
import io
import os

import pytest

from mercato import jobs
from mercato.operators.relational import lookup
from mercato.plans.loads import fact_item_lines_candidate
from mercato.sources.staging import Staging

JOBS = [
    "monthly_revenue", "repeat_customers", "days_to_second_order", "days_between_orders",
    "top_sellers", "seller_scorecard", "seller_scorecard_order_grain", "reviews_by_delay",
    "category_revenue", "outcomes_by_weight", "revenue_by_customer_state", "seller_monthly_revenue",
    "category_monthly_revenue", "payment_type_mix_by_month", "installment_profile",
    "basket_size_distribution", "hourly_purchase_pattern", "weekday_order_pattern",
    "yoy_monthly_revenue_growth", "new_vs_returning_revenue_by_month", "payment_reconciliation",
    "order_status_funnel", "delivery_performance_by_month", "late_rate_by_customer_state",
    "fulfilment_lag_by_month", "seller_customer_state_flows", "review_score_distribution",
    "comment_rate_by_score", "seller_review_summary", "category_review_scores",
    "multi_seller_orders", "top_products_by_revenue", "freight_share_by_category",
    "customer_lifetime_value", "monthly_cohort_retention", "seller_dispatch_sla",
    "product_catalogue_completeness", "review_response_by_seller", "exact_duplicate_rows", "cast_failure_profile",
    "referential_orphans", "seller_address_conflicts", "customer_person_conflicts",
    "rejected_item_lines", "staged_column_profile", "late_landing_report",
    "review_answer_lag_by_score", "key_duplicate_report", "required_null_report",
    "width_violation_report", "approx_distinct_buyers_by_month",
    "approx_seller_distinct_customers", "approx_delivery_days_quantiles_by_state",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_operators(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_report_scans_only_needed_columns(spark, data_dir):
    plan = plan_text(jobs.hourly_purchase_pattern(spark, os.path.join(data_dir, "sf0.001")))
    orders_scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln and "order_purchase_timestamp" in ln]
    assert orders_scan
    assert all("order_delivered_customer_date" not in ln for ln in orders_scan)


def test_rejected_lines_read_only_line_columns(spark, data_dir):
    plan = plan_text(jobs.rejected_item_lines(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<order_id:string,order_item_id:string,product_id:string,seller_id:string,price:string,freight_value:string>" in plan


SELLER_JOBS = [
    "top_sellers", "seller_scorecard", "seller_scorecard_order_grain", "seller_monthly_revenue",
    "seller_review_summary", "seller_dispatch_sla", "review_response_by_seller",
    "approx_seller_distinct_customers", "top_products_by_revenue", "freight_share_by_category",
]


def _nodes(node):
    yield node
    for i in range(node.children().size()):
        yield from _nodes(node.children().apply(i))


def _reads_raw_lines(node) -> bool:
    """Whether rows of the order lines reach ``node`` without being grouped on the way."""
    if node.nodeName() == "Aggregate":
        return False
    if node.children().size() == 0:
        return "order_item_id" in node.toString()
    return any(_reads_raw_lines(node.children().apply(i)) for i in range(node.children().size()))


@pytest.mark.parametrize("name", SELLER_JOBS)
def test_lines_are_grouped_before_they_meet_sellers_and_products(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    joins = [n for n in _nodes(df._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Join"]
    assert joins
    for join in joins:
        keys = join.condition().toString()
        if "seller_id" in keys or "product_id" in keys:
            assert not any(_reads_raw_lines(join.children().apply(i)) for i in range(2)), keys


def test_line_load_reads_the_lines_once(spark, data_dir):
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    dims = {
        "product": spark.createDataFrame([("p", 1)], "product_id string, product_sk long"),
        "seller": spark.createDataFrame([("s", 1)], "seller_id string, seller_sk long"),
    }
    lines = fact_item_lines_candidate(st.items, dims["product"], dims["seller"])
    leaves = [n for n in _nodes(lines._jdf.queryExecution().optimizedPlan()) if n.children().size() == 0]
    assert sum("order_item_id" in n.toString() for n in leaves) == 1


def test_lookup_misses_and_null_keys_give_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "x"), (4, None)], "id long, k string")
    dim = spark.createDataFrame([("a", 7), (None, 8)], "k string, sk long")
    assert {(r.id, r.sk) for r in lookup(df, dim, "k", "sk").collect()} == {(1, 7), (2, None), (3, None), (4, None)}
