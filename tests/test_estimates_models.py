"""Sketch-based estimates stay within their error bounds; models match direct solutions."""

import math
import os

import numpy as np
import pytest

from mercato.plans import estimates, models
from mercato.plans import sql as statements
from mercato.plans.loads import Warehouse
from mercato.sources.staging import Staging
from tests.oracle import duckdb_with_staging


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return Warehouse.from_staging(Staging.read(spark, folder)), duckdb_with_staging(folder)


def duck(con, body: str):
    prelude = statements.statement("repeat_customers").split("\nSELECT count(*) AS total_customers")[0]
    return con.execute(prelude + "\n" + body).fetchall()


def test_distinct_buyers_within_bound(setup):
    wh, con = setup
    exact = {(y, m): n for y, m, n in duck(con, """
        SELECT year(purchase_date), month(purchase_date), count(DISTINCT customer_unique_id)
        FROM fact_orders WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2""")}
    got = {(r.year, r.month): r.buyers for r in estimates.approx_distinct_buyers_by_month(wh).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_seller_customers_within_bound(setup):
    wh, con = setup
    exact = dict(duck(con, """
        SELECT s.seller_id, count(DISTINCT f.customer_unique_id)
        FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
        JOIN fact_orders f ON f.order_id = l.order_id
        WHERE f.customer_unique_id IS NOT NULL GROUP BY 1"""))
    got = {r.seller_id: r.customers for r in estimates.approx_seller_distinct_customers(wh).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_delivery_quantiles_rank_bound(setup):
    wh, con = setup
    days = {}
    for state, d in duck(con, """
        SELECT c.state, f.delivery_days FROM fact_orders f
        LEFT JOIN dim_customers c ON c.customer_unique_id = f.customer_unique_id
        WHERE lower(f.order_status) = 'delivered' AND f.delivery_days IS NOT NULL"""):
        days.setdefault(state, []).append(d)
    got = {r.state: r for r in estimates.approx_delivery_days_quantiles_by_state(wh).collect()}
    assert set(got) == set(days)
    for state, values in days.items():
        values.sort()
        n = len(values)
        assert got[state].orders == n
        for q, col in [(0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")]:
            target = math.ceil(q * n)
            value = got[state][col]
            if n < 100:
                assert value == values[target - 1]
            else:
                lo = values[max(0, math.floor(target - 0.01 * n) - 1)]
                hi = values[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
                assert lo <= value <= hi


def test_heavy_hitters_bounds(setup):
    wh, con = setup
    counts = dict(duck(con, "SELECT product_id, count(*) FROM fact_item_lines WHERE product_id IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    got = {r.product_id: r.lines for r in estimates.approx_heavy_hitter_products(wh).collect()}
    for pid, n in counts.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * total


def test_regression_matches_least_squares(setup):
    wh, _ = setup
    cols = ["review_score", *models.REGRESSION_TERMS]
    data = np.array([[float(r[c]) for c in cols] for r in wh.fact_orders.select(*cols).dropna().collect()])
    x = np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta, *_ = np.linalg.lstsq(x, data[:, 0], rcond=None)
    resid = data[:, 0] - x @ beta
    r2 = 1 - resid @ resid / ((data[:, 0] - data[:, 0].mean()) ** 2).sum()
    got = {r.term: r.coefficient for r in models.review_score_regression(wh).collect()}
    expected = dict(zip(["intercept", *models.REGRESSION_TERMS], beta), r2=r2)
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-12)


def test_classifier_matches_newton_solution(setup):
    wh, _ = setup
    rows = models.late_delivery_rows(wh).collect()
    y = np.array([r.label for r in rows])
    x = np.array([[r[c] for c in models.CLASSIFIER_TERMS] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    lam = np.diag([0.0] + [models.L2_PENALTY] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) / len(y) + lam @ w
        hess = (x.T * (p * (1 - p))) @ x / len(y) + lam
        w -= np.linalg.solve(hess, grad)
    got = {r.term: r.coefficient for r in models.late_delivery_classifier(wh).collect()}
    for term, value in zip(["intercept", *models.CLASSIFIER_TERMS], w):
        assert got[term] == pytest.approx(value, rel=1e-3, abs=1e-6)


def test_segments_cover_every_dated_person(setup):
    wh, _ = setup
    seg = models.customer_rfm_segments(wh)
    people = wh.dim_customers.where("last_order_date IS NOT NULL").count()
    assert seg.count() == people
    assert seg.select("customer_unique_id").distinct().count() == people
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(models.SEGMENTS))
    assert not any("stg_" in path for path in seg.inputFiles()), "the measures are computed once, not again for every pass"
