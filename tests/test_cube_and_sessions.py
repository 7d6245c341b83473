"""Stored sales cells, sessions over restarts and spelling pairs."""

import os

import pytest

from mercato import jobs
from mercato.plans import sales_cube
from mercato.plans.city_spelling import city_spelling_pairs
from mercato.streaming import pipelines
from tests.oracle import normalize
from tests.test_people_and_alerts import staged_rows
from tests.test_streaming import land, split_landing


def test_sessions_over_restarts(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    jobs.Staging.read(spark, source).customers.write.parquet(os.path.join(landing, "stg_customers.parquet"))
    orders = split_landing(spark, source, "stg_orders", str(tmp_path / "orders"))
    reviews = split_landing(spark, source, "stg_reviews", str(tmp_path / "reviews"))
    for order_files, review_files in ((orders[2:], reviews[:3]), (orders[:1], reviews[3:]), (orders[1:2], [])):
        land(spark, "stg_orders", landing, order_files)
        land(spark, "stg_reviews", landing, review_files)
        found = pipelines.run_person_sessions(spark, landing, root, 1)
    expected = jobs.stream_person_sessions(spark, source)
    assert normalize(found.collect()) == normalize(expected.collect())
    assert normalize(pipelines.run_person_sessions(spark, landing, root, 1).collect()) == normalize(expected.collect())


@pytest.mark.parametrize("a,b,errors", [
    ("São Paulo", "sao paulo", 0), ("Recife", "Recfie", 1), ("Recife", "Recif", 1), ("Recife", "Becife", 1),
    ("Recife", "Reecife", 1), ("Recife", "Refice", None), ("A", "B", 1), ("Recife", "Recifeee", None),
])
def test_one_typing_error(spark, a, b, errors):
    rows = [{"customer_unique_id": f"p{i}", "customer_city": city, "customer_state": "pe"} for i, city in enumerate([a, a, b])]
    found = city_spelling_pairs(staged_rows(spark, "stg_customers", rows), staged_rows(spark, "stg_sellers", [])).collect()
    assert [(r.likely_city, r.city, r.errors) for r in found] == ([] if errors is None else [(a.upper(), b.upper(), errors)])
