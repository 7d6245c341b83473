"""Reports read from a stored warehouse equal the same reports derived from staging."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from mercato.operators.keys import surrogate_key
from mercato.operators.quality import LoadCheckError
from mercato.plans import analytics, erasure, loads, reports, warehouse_run
from mercato.plans.loads import Warehouse
from mercato.runtime import new_run_id
from mercato.sources.staging import Staging
from mercato.sources.store import TableStore
from tests.oracle import normalize

REPORTS = [
    reports.monthly_revenue, reports.repeat_customers, reports.days_to_second_order,
    reports.days_between_orders, reports.top_sellers, reports.seller_scorecard,
    reports.reviews_by_delay, reports.category_revenue, reports.outcomes_by_weight,
    analytics.weekday_order_pattern, analytics.yoy_monthly_revenue_growth,
    analytics.seller_customer_state_flows, analytics.customer_lifetime_value,
]


@pytest.fixture(scope="module")
def both(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.01")
    store = TableStore(spark, str(tmp_path_factory.mktemp("stored")))
    warehouse_run.full_load(spark, folder, store)
    return Warehouse.from_store(store), Warehouse.from_staging(Staging.read(spark, folder))


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_stored_equals_derived(both, report):
    stored, derived = both
    assert normalize(report(stored).collect()) == normalize(report(derived).collect())


def test_reload_keeps_keys_and_facts_follow(spark, data_dir, tmp_path):
    """The second load brings a product and a seller that sort before all others (made up for the test)."""
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, str(tmp_path / "warehouse"))
    warehouse_run.full_load(spark, st, store)
    before = {name: {r[0]: r[1] for r in store.read(name).select(natural, sk).collect()}
              for name, (natural, sk, _) in warehouse_run.KEY_USE.items()}

    first = st.products.limit(1).withColumn("product_id", F.lit("!new"))
    clean_id = F.trim(F.replace(F.col("product_id"), F.lit('"'), F.lit("")))
    sold = store.read("fact.item_lines").where("product_sk IS NOT NULL").orderBy("product_id").first()
    gone, gone_key = sold["product_id"], sold["product_sk"]
    products = st.products.where(clean_id != gone).unionByName(first)
    sellers = st.sellers.unionByName(st.sellers.limit(1).withColumn("seller_id", F.lit("!new")))
    newer = dataclasses.replace(st, products=products, sellers=sellers)
    for _ in range(2):
        report = {(r.table_name, r.natural_key): r for r in warehouse_run.reload(spark, newer, store).collect()}
        for name, keys in before.items():
            assert all(report[name, natural].surrogate_key == sk for natural, sk in keys.items() if natural != gone)
        assert report["dim.products", "!new"].surrogate_key == len(before["dim.products"]) + 1
        assert report["dim.sellers", "!new"].fact_rows == 0
    assert not any(r.is_new for r in report.values())

    assert ("dim.products", gone) not in report
    lines, products = store.read("fact.item_lines"), store.read("dim.products").withColumnRenamed("product_id", "p")
    assert lines.join(products, "product_sk").where("p <> product_id").count() == 0
    without = lines.where(F.col("product_id") == gone)
    assert without.count() > 0 and without.where("product_sk IS NOT NULL").count() == 0

    report = {(r.table_name, r.natural_key): r for r in warehouse_run.reload(spark, st, store).collect()}
    assert report["dim.products", gone].surrogate_key == gone_key and not report["dim.products", gone].is_new
    assert ("dim.products", "!new") not in report


def test_a_reload_after_an_erasure_changes_no_key(spark, data_dir, tmp_path):
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, str(tmp_path / "warehouse"))
    erasure.copy_tables(st, store)
    loads.load_dim_customers(st, store)
    keys = dict(store.read("dim.customers").select("customer_unique_id", "customer_sk").collect())
    erased = sorted(keys)[:3]
    erasure.erase_people(store, spark.createDataFrame([(p,) for p in erased], "customer_unique_id string"))
    assert store.read("keys.customers").where(F.col("customer_unique_id").isin(erased)).count() == 0
    loads.load_dim_customers(dataclasses.replace(st, customers=store.read("stg_customers")), store)
    left = dict(store.read("dim.customers").select("customer_unique_id", "customer_sk").collect())
    assert left == {person: key for person, key in keys.items() if person not in erased}


def test_tables_of_an_unfinished_build_are_invisible(spark, data_dir, tmp_path):
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, str(tmp_path / "warehouse"))
    loads.load_dim_sellers(st, store)
    shown = store.current_path("dim.sellers")
    run_id = new_run_id()
    store.write_text(f"{store.root}/_runs/{run_id}.started", run_id)
    store.write(store.read("dim.sellers").limit(1), "dim.sellers", run_id)
    assert store.current_path("dim.sellers") == shown
    store.write_text(f"{store.root}/_runs/{run_id}.done", run_id)
    assert store.current_path("dim.sellers") != shown


def test_a_load_refuses_repeated_and_missing_order_ids(spark, data_dir, tmp_path):
    """The repeated and the empty order id are made up for the test."""
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, str(tmp_path / "warehouse"))
    one = st.orders.limit(1).localCheckpoint()
    twice = dataclasses.replace(st, orders=st.orders.unionByName(one))
    with pytest.raises(LoadCheckError, match="repeated key .* x2"):
        loads.load_fact_orders(twice, store)
    missing = dataclasses.replace(st, orders=st.orders.unionByName(one.withColumn("order_id", F.lit(None).cast("string"))))
    with pytest.raises(LoadCheckError, match="1 NULL value"):
        loads.load_fact_orders(missing, store)
    assert not store.versions("fact.orders")


def test_the_order_fact_is_stored_once(spark, data_dir, tmp_path, monkeypatch):
    """A load's intermediate rows hold the order ids and their numbers, not the whole fact."""
    numbered = []
    monkeypatch.setattr(loads, "surrogate_key", lambda df, *a, **b: numbered.append(df.columns) or surrogate_key(df, *a, **b))
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    fact = loads.load_fact_orders(st, TableStore(spark, str(tmp_path / "warehouse")))
    assert numbered == [["order_id"]]
    rows = fact.orderBy("order_id").select("order_sk", "order_id").collect()
    assert [r.order_sk for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == st.orders.count()


def test_a_build_joins_customers_and_orders_once(spark, data_dir, tmp_path):
    """The customer dimension takes its order activity from the order fact, with the same rows."""
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, str(tmp_path / "warehouse"))
    run_id = new_run_id()
    warehouse_run.full_load(spark, st, store, run_id=run_id)
    built = warehouse_run._candidate("dim.customers", st, store, run_id)
    assert not any("stg_orders" in f for f in built.inputFiles())
    staged = loads.dim_customers_candidate(st.customers, st.orders)
    assert normalize(built.collect()) == normalize(staged.collect())


def test_a_load_takes_one_person_per_customer_id(spark, data_dir, tmp_path):
    """A copy of a customer row without person changes nothing; one with another person is refused (both made up)."""
    st = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    ordered = st.orders.orderBy("order_id").first()["customer_id"]
    one = st.customers.where(F.col("customer_id") == ordered).limit(1).localCheckpoint()

    def and_person(person):
        return dataclasses.replace(st, customers=st.customers.unionByName(
            one.withColumn("customer_unique_id", F.lit(person).cast("string"))))

    fact = loads.load_fact_orders(and_person(None), TableStore(spark, str(tmp_path / "copy"))).drop("order_sk", "created_at")
    assert normalize(fact.collect()) == normalize(loads.fact_orders_candidate(st).collect())
    with pytest.raises(LoadCheckError, match="several persons"):
        loads.load_fact_orders(and_person("!other"), TableStore(spark, str(tmp_path / "other")))
