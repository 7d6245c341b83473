"""Streams survive a stop and restart: the final table equals the batch answer."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.sources.staging import read_staged
from mercato.streaming import pipelines
from tests.oracle import normalize

PARTS = 4

CASES = {
    "stg_orders": [
        ("run_order_ingest", pipelines.order_ingest_stream, None),
        ("run_late_delivery_alerts", pipelines.late_delivery_alerts_stream, None),
        ("run_hourly_orders", pipelines.hourly_orders_stream, ["hour_start"]),
    ],
    "stg_payments": [("run_payment_totals", pipelines.payment_totals_stream, ["order_id"])],
    "stg_reviews": [
        ("run_latest_review", pipelines.latest_review_stream, ["order_id"]),
        ("run_review_dedup", pipelines.review_dedup_stream, None),
    ],
    "stg_order_items": [("run_seller_daily_sales", pipelines.seller_daily_sales_stream, None)],
}


def split_landing(spark, source, table, folder):
    """Write the table as PARTS files; return their paths (the arrival units)."""
    df = read_staged(spark, source, table)
    bucket = F.abs(F.xxhash64(*df.columns)) % PARTS
    paths = []
    for k in range(PARTS):
        path = os.path.join(folder, f"part-{k}")
        df.where(bucket == k).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(spark, table, landing, parts):
    target = os.path.join(landing, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    for p in parts:
        name = next(f for f in os.listdir(p) if f.endswith(".parquet"))
        os.link(os.path.join(p, name), os.path.join(target, f"{os.path.basename(p)}.parquet"))


@pytest.mark.parametrize("table,case", [(t, c) for t, cs in CASES.items() for c in cs],
                         ids=lambda v: v if isinstance(v, str) else v[0])
def test_restart_gives_batch_answer(spark, data_dir, tmp_path, table, case):
    runner, transform, key = case
    source = os.path.join(data_dir, "odd")
    parts = split_landing(spark, source, table, str(tmp_path / "parts"))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    run = getattr(pipelines, runner)

    land(spark, table, landing, parts[:2])
    run(spark, landing, root, max_files_per_trigger=1)
    land(spark, table, landing, list(reversed(parts[2:])))
    run(spark, landing, root, max_files_per_trigger=1)
    final = run(spark, landing, root, max_files_per_trigger=1)

    expected = transform(read_staged(spark, source, table))
    cols = expected.columns
    assert normalize(final.select(*cols).collect()) == normalize(expected.collect())
    if key:
        assert final.count() == final.select(*key).distinct().count()
