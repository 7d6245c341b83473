"""Unpaid-order alerts over restarts, address history, erasure and review terms on small made-up rows."""

import os
import unicodedata
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import erasure, reports, warehouse_run
from mercato.plans.address_history import customer_history
from mercato.plans.loads import Warehouse
from mercato.schemas import staging_schema
from mercato.sources.staging import Staging
from mercato.sources.store import TableStore
from mercato.streaming import pipelines
from tests.oracle import normalize
from tests.test_streaming import land, split_landing


def staged_rows(spark, table, rows):
    """Rows of a staged table from dicts; what a dict lacks is NULL."""
    schema = staging_schema(table)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_alerts_are_given_once_over_restarts(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    orders = split_landing(spark, source, "stg_orders", str(tmp_path / "orders"))
    payments = split_landing(spark, source, "stg_payments", str(tmp_path / "payments"))
    land(spark, "stg_orders", landing, orders[2:])
    land(spark, "stg_payments", landing, payments[:1])
    # three quarters of the payments are still missing, so nothing is complete yet
    first = pipelines.run_unpaid_order_alerts(spark, landing, root, 1, complete_through=datetime(2000, 1, 1))
    assert first.count() == 0
    land(spark, "stg_orders", landing, orders[:2])
    land(spark, "stg_payments", landing, payments[1:])
    middle = datetime(2018, 6, 1)
    some = pipelines.run_unpaid_order_alerts(spark, landing, root, 1, complete_through=middle)
    expected = jobs.stream_unpaid_order_alerts(spark, source)
    assert normalize(some.collect()) == normalize(expected.where(F.col("deadline") <= F.lit(middle)).collect())
    for _ in range(2):
        final = pipelines.run_unpaid_order_alerts(spark, landing, root, 1)
        assert normalize(final.collect()) == normalize(expected.collect())
    written = spark.read.parquet(os.path.join(root, "table", "b=*"))
    assert written.count() == written.select("order_id").distinct().count() == expected.count()


def test_payment_exactly_at_the_deadline_counts(spark, tmp_path):
    at = datetime(2018, 1, 1, 2)
    landing = str(tmp_path)
    placed = [{"order_id": f'"o{i}" ', "customer_id": "c", "order_status": "created", "loaded_at": at} for i in range(3)]
    paid = [{"order_id": "o0", "loaded_at": at + timedelta(days=1)}, {"order_id": "o1", "loaded_at": at + timedelta(days=1, microseconds=1)}]
    staged_rows(spark, "stg_orders", placed).write.parquet(f"{landing}/stg_orders.parquet")
    staged_rows(spark, "stg_payments", paid).write.parquet(f"{landing}/stg_payments.parquet")
    found = pipelines.run_unpaid_order_alerts(spark, landing, str(tmp_path / "job"))
    assert sorted(r.order_id for r in found.collect()) == ["o1", "o2"]


def test_moving_back_is_a_new_version(spark):
    cities = [None, "São Paulo", unicodedata.normalize("NFD", "são paulo"), "rio", "", "Sao Paulo", "rio"]
    customers = [
        {"customer_id": f"c{i}", "customer_unique_id": "p", "customer_city": city, "customer_state": "sp" if i == 3 else None,
         "customer_zip_code_prefix": "01000"} for i, city in enumerate(cities)
    ]
    orders = [
        {"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": f"2018-01-0{i + 1} 10:00:00"} for i in range(len(cities))
    ]
    found = customer_history(staged_rows(spark, "stg_customers", customers), staged_rows(spark, "stg_orders", orders)).orderBy("version").collect()
    assert [(r.version, r.city, r.state, r.zipcode, r.valid_from.day, r.orders, r.is_current) for r in found] == [
        (1, "SÃO PAULO", "SP", 1000, 1, 3, False), (2, "RIO", "SP", 1000, 4, 2, False),
        (3, "SAO PAULO", "SP", 1000, 6, 1, False), (4, "RIO", "SP", 1000, 7, 1, True),
    ]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


@pytest.fixture()
def loaded(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    erasure.copy_tables(Staging.read(spark, os.path.join(data_dir, "sf0.001")), store)
    return store


def test_erasure_keeps_revenue_and_leaves_no_id(spark, data_dir, loaded):
    people = [r[0] for r in erasure.past_retention(loaded.read("dim.customers"), loaded.read("fact.orders")).collect()]
    ids = [r[0] for r in loaded.read("fact.orders").where(F.col("customer_unique_id").isin(people)).select("customer_id").collect()]
    asked = spark.createDataFrame([(p,) for p in people], "customer_unique_id string")
    found = {r.table_name: r for r in erasure.erase_people(loaded, asked).collect()}
    assert found["dim.customers"].erased_rows == len(people) > 0
    for name in erasure.held_tables(loaded):
        df = loaded.read(name)
        for column in {"customer_id", "customer_unique_id"} & set(df.columns):
            clean = F.trim(F.replace(F.col(column), F.lit('"'), F.lit("")))
            assert df.where(clean.isin(people + ids)).count() == 0, name
    staged = Staging.read(spark, os.path.join(data_dir, "sf0.001"))
    revenue = normalize(reports.monthly_revenue(Warehouse.from_staging(staged)).collect())
    staged.customers, staged.orders, staged.reviews = (loaded.read(t) for t in ("stg_customers", "stg_orders", "stg_reviews"))
    assert normalize(reports.monthly_revenue(Warehouse.from_staging(staged)).collect()) == revenue
    again = erasure.erase_people(loaded, asked).collect()
    assert [r.erased_rows for r in again] == [0] * 6
    assert {r.table_name: r.row_count for r in again} == {name: r.row_count for name, r in found.items()}


@pytest.mark.parametrize("held", [erasure.HELD_IDS, 0])
def test_an_erasure_moves_rows_only_for_a_long_list(spark, loaded, tmp_path, monkeypatch, held):
    people = erasure.past_retention(loaded.read("dim.customers"), loaded.read("fact.orders"))
    monkeypatch.setattr(erasure, "HELD_IDS", held)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = erasure.erased_tables(loaded, people, str(tmp_path / "ids"))
        for name, df in tables.items():
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert ("Exchange hashpartitioning" in plan) == (held == 0), name
        counts = {name: erasure._sizes(df, erasure.ERASED_COLUMNS[name]) for name, df in tables.items()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    erasure.erase_people(loaded, people)
    assert counts == {name: erasure._sizes(loaded.read(name), erasure.ERASED_COLUMNS[name]) for name in counts}


def test_a_stopped_erasure_changes_no_table(loaded, monkeypatch):
    before = {name: loaded.current_path(name) for name in erasure.held_tables(loaded)}
    people = erasure.past_retention(loaded.read("dim.customers"), loaded.read("fact.orders"))
    write, written = TableStore.write, []

    def stopping(self, df, name, run_id=None, **options):
        if len(written) == 3:
            raise RuntimeError("stopped")
        written.append(name)
        return write(self, df, name, run_id, **options)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(RuntimeError):
        erasure.erase_people(loaded, people)
    monkeypatch.undo()
    assert {name: loaded.current_path(name) for name in before} == before
    assert warehouse_run.unfinished_runs(loaded) == []
    assert sum(r.erased_rows for r in erasure.erase_people(loaded, people).collect()) > 0
