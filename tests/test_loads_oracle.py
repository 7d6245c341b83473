"""Each load writes what an independent DuckDB statement of its rules gives (load time aside)."""

import os

import pytest

from mercato import jobs
from mercato.operators.quality import LoadCheckError
from mercato.plans import sql as statements
from tests.oracle import assert_same_rows, duckdb_with_staging

PRELUDE = statements.statement("repeat_customers").split("\nSELECT count(*) AS total_customers")[0]

EXPECTED = {
    "load_dim_customers": """
        SELECT row_number() OVER (ORDER BY customer_unique_id) AS customer_sk, customer_unique_id, city, state, zipcode,
               first_order_date, last_order_date, total_orders FROM dim_customers""",
    "load_dim_sellers": """
        SELECT row_number() OVER (ORDER BY seller_id) AS seller_sk, seller_id, city, state, zipcode FROM dim_sellers""",
    "load_dim_products": """
        SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * FROM dim_products""",
    "load_fact_orders": """
        SELECT row_number() OVER (ORDER BY order_id) AS order_sk, * FROM fact_orders""",
    "load_fact_item_lines": """
        , ps AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_sk FROM dim_products),
        ss AS (SELECT seller_id, row_number() OVER (ORDER BY seller_id) AS seller_sk FROM dim_sellers)
        SELECT row_number() OVER (ORDER BY l.order_id, l.order_item_id) AS item_line_sk, l.order_id, l.order_item_id,
               l.product_id, l.seller_id, ps.product_sk, ss.seller_sk, l.shipping_limit_ts, l.price, l.freight_value
        FROM fact_item_lines l LEFT JOIN ps ON ps.product_id = l.product_id LEFT JOIN ss ON ss.seller_id = l.seller_id""",
    "load_dim_dates": "SELECT * FROM dim_dates",
    "load_order_customer": """
        , cs AS (SELECT customer_unique_id, row_number() OVER (ORDER BY customer_unique_id) AS customer_sk FROM dim_customers)
        SELECT f.order_id, f.customer_id, f.customer_unique_id, cs.customer_sk
        FROM fact_orders f LEFT JOIN cs ON cs.customer_unique_id = f.customer_unique_id""",
}


# Tables whose repeated keys (or, for customers, over-wide values) make a load refuse to write.
BLOCKERS = {
    "load_dim_customers": ["dim.customers"],
    "load_dim_sellers": ["dim.sellers"],
    "load_dim_products": ["dim.products"],
    "load_fact_orders": ["fact.orders"],
    "load_fact_item_lines": ["dim.products", "dim.sellers", "fact.item_lines"],
    "load_dim_dates": ["fact.orders", "dim.dates"],
    "load_order_customer": ["dim.customers", "fact.orders"],
}


def blocked(con, name):
    dupes = {t for t, _, _ in con.execute(statements.statement("key_duplicate_report")).fetchall()}
    wide = con.execute(PRELUDE + "\nSELECT count(*) FROM dim_customers WHERE length(state) > 2 OR length(city) > 100").fetchall()[0][0]
    if wide:
        dupes.add("dim.customers")
    return any(t in dupes for t in BLOCKERS[name])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def staged(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duckdb_with_staging(folder)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_load_matches_duckdb(spark, staged, tmp_path, name):
    folder, con = staged
    if blocked(con, name):
        with pytest.raises(LoadCheckError):
            getattr(jobs, name)(spark, folder, str(tmp_path / "wh"))
        return
    df = getattr(jobs, name)(spark, folder, str(tmp_path / "wh")).drop("created_at")
    body = EXPECTED[name].strip()
    assert_same_rows(df, con, PRELUDE + "\n" + body)
