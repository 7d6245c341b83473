from datetime import date
from decimal import Decimal as D

import pytest

from mercato import jobs
from mercato.operators.quality import LoadCheckError
from mercato.plans import reports
from mercato.plans.loads import Warehouse
from mercato.sources.staging import Staging
from tests.golden import ROWS, write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def wh(spark, golden):
    return Warehouse.from_staging(Staging.read(spark, golden))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_dimension(spark, golden, tmp_path):
    df = jobs.load_dim_customers(spark, golden, str(tmp_path / "wh"))
    assert rows(df, "customer_sk", "customer_unique_id", "city", "state", "zipcode",
                "first_order_date", "last_order_date", "total_orders") == [
        (1, "u1", "VITORIA", "SP", 29000, date(2017, 12, 30), date(2018, 3, 1), 3),
        (2, "u2", "NITEROI", "RJ", 20000, date(2018, 4, 1), date(2018, 4, 1), 2),
        (3, "u3", "BETIM", "mg", 30000, None, None, 0),
    ]


def test_seller_dimension_repairs_state(spark, golden, tmp_path):
    df = jobs.load_dim_sellers(spark, golden, str(tmp_path / "wh"))
    assert rows(df, "seller_sk", "seller_id", "city", "state", "zipcode") == [
        (1, "s1", "CAMPINAS", "SP", 1037), (2, "s2", "RIO", "RJ", 20000),
    ]


def test_order_fact_delivery_and_money(spark, golden, tmp_path):
    df = jobs.load_fact_orders(spark, golden, str(tmp_path / "wh"))
    got = {r.order_id: r for r in df.collect()}
    assert [got[o].order_sk for o in ["o1", "o2", "o3", "o4", "o5", "o6"]] == [1, 2, 3, 4, 5, 6]
    delivery = {o: (r.customer_unique_id, r.delivery_days, r.delivery_delay_days, r.is_late_delivery,
                    r.review_score, r.has_review_comment) for o, r in got.items()}
    assert delivery == {
        "o1": ("u1", 11, 0, True, 5, True),
        "o2": ("u1", 23, 15, True, 1, False),
        "o3": ("u1", 4, -18, False, 4, False),
        "o4": ("u2", None, None, None, None, None),
        "o5": ("u2", 25, 16, True, 1, True),
        "o6": (None, 2, None, None, 3, False),
    }
    money = {o: (r.item_count, r.items_value, r.freight_value, r.total_paid, r.payment_count,
                 r.max_installments, r.paid_credit_card, r.paid_boleto, r.paid_voucher, r.paid_debit_card)
             for o, r in got.items()}
    z = D("0.00")
    assert money["o1"] == (1, D("100.00"), D("10.00"), D("110.00"), 2, 3, D("100.00"), z, D("10.00"), z)
    assert money["o3"] == (2, D("37.00"), D("4.00"), D("41.00"), 1, 1, z, z, z, D("41.00"))
    assert money["o4"] == (1, D("40.00"), None, D("40.00"), 1, 1, z, z, z, z)
    assert money["o5"] == (1, D("60.00"), D("6.00"), None, None, None, None, None, None, None)
    assert money["o6"] == (None, None, None, D("20.00"), 1, 2, D("20.00"), z, z, z)


def test_line_fact_and_calendar_and_bridge(spark, golden, tmp_path):
    root = str(tmp_path / "wh")
    lines = jobs.load_fact_item_lines(spark, golden, root)
    assert rows(lines, "item_line_sk", "order_id", "order_item_id", "product_sk", "seller_sk") == [
        (1, "o1", 1, 1, 1), (2, "o2", 1, 2, 1), (3, "o2", 2, 2, 1), (4, "o2", 3, 3, 1),
        (5, "o3", 1, 3, 2), (6, "o4", 1, 4, 2), (7, "o5", 1, None, None),
    ]
    cal = jobs.load_dim_dates(spark, golden, root).orderBy("date").collect()
    assert len(cal) == 125
    first, last = cal[0], cal[-1]
    assert (first.date_sk, first.month_name, first.day_of_week, first.day_name, first.week_of_year,
            first.is_weekend) == (20171230, "December", 6, "Saturday", 52, True)
    assert (last.date_sk, last.quarter, last.day_of_week, last.day_name, last.week_of_year) == (
        20180503, 2, 4, "Thursday", 18)
    bridge = jobs.load_order_customer(spark, golden, root)
    assert rows(bridge, "order_id", "customer_sk") == [
        ("o1", 1), ("o2", 1), ("o3", 1), ("o4", 2), ("o5", 2), ("o6", None)]


def test_reports(wh):
    assert [tuple(r) for r in reports.monthly_revenue(wh).collect()] == [
        (2017, "December", D("110.00"), D("110.00"), D("110.000000")),
        (2018, "January", D("132.00"), D("132.00"), D("132.000000")),
        (2018, "March", D("41.00"), D("173.00"), D("86.500000")),
        (2018, "April", D("40.00"), D("213.00"), D("71.000000")),
        (2018, "May", D("20.00"), D("233.00"), D("33.666667")),
    ]
    assert tuple(reports.repeat_customers(wh).first()) == (3, 2, D("66.67"))
    assert reports.days_to_second_order(wh).first()[0] == 1
    assert rows(reports.days_between_orders(wh), "customer_unique_id", "avg_days_between_orders") == [
        ("u1", 30), ("u2", 0)]
    assert rows(reports.top_sellers(wh), "seller_sk", "seller_id", "seller_revenue", "orders_fulfilled") == [
        (1, "s1", D("242.00"), 2), (2, "s2", D("33.00"), 2)]
    assert rows(reports.seller_scorecard(wh, min_orders=2), "seller_id", "total_orders", "late_orders",
                "late_delivery_pct", "undelivered_orders") == [
        ("s1", 2, 3, D("150.00"), 0), ("s2", 2, 0, D("0.00"), 1)]
    assert rows(reports.seller_scorecard(wh, min_orders=2, grain="order"), "seller_id", "late_orders",
                "late_delivery_pct") == [("s1", 1, D("50.00")), ("s2", 0, D("0.00"))]
    assert reports.seller_scorecard(wh).count() == 0
    by_delay = {r.delay_bucket: (r.total_orders, r.avg_review_score) for r in reports.reviews_by_delay(wh).collect()}
    assert by_delay == {"ON TIME/ EARLY": (2, 4), None: (1, 3), "15 + days late": (1, 1), "6-15 Days late": (1, 1)}
    assert rows(reports.category_revenue(wh), "category_revenue", "product_category", "orders") == [
        (D("90.00"), None, 3), (D("200.00"), "beauty", 2)]
    assert rows(reports.outcomes_by_weight(wh), "weight_bucket", "avg_delivery_days", "avg_review_score") == [
        ("HEAVY", 15, 1), ("LIGHT", 0, 5), ("MEDIUM", -1, 2)]


def test_repeated_seller_address_fails_before_writing(spark, tmp_path):
    header, lines = ROWS["stg_sellers"]
    folder = write_golden(spark, str(tmp_path / "bad"), {"stg_sellers": lines + ["s1|1037|SANTOS|SP"]})
    root = str(tmp_path / "wh")
    with pytest.raises(LoadCheckError, match="repeated key"):
        jobs.load_dim_sellers(spark, folder, root)
    from mercato.sources.store import TableStore
    assert not TableStore(spark, root).is_complete("dim.sellers")


def test_customer_mapped_to_two_persons_fails_order_fact(spark, tmp_path):
    header, lines = ROWS["stg_customers"]
    folder = write_golden(spark, str(tmp_path / "bad"), {"stg_customers": lines + ["c1|u9|01037|x|SP"]})
    with pytest.raises(LoadCheckError, match="several persons"):
        jobs.load_fact_orders(spark, folder, str(tmp_path / "wh"))


def test_wide_state_fails_customer_dimension(spark, tmp_path):
    header, lines = ROWS["stg_customers"]
    folder = write_golden(spark, str(tmp_path / "bad"), {"stg_customers": lines + ["c7|u7|1|x|ABC"]})
    with pytest.raises(LoadCheckError, match="longer than 2"):
        jobs.load_dim_customers(spark, folder, str(tmp_path / "wh"))


def test_key_report_sees_orders_repeated_by_a_second_person(spark, tmp_path):
    from mercato.plans import quality_reports

    header, lines = ROWS["stg_customers"]
    folder = write_golden(spark, str(tmp_path / "bad"), {"stg_customers": lines + ["c1|u9|01037|x|SP"]})
    wh = Warehouse.from_staging(Staging.read(spark, folder))
    got = {(r.table_name, r.key_value, r.occurrences) for r in quality_reports.key_duplicate_report(wh).collect()}
    assert ("fact.orders", "o1", 2) in got and ("fact.order_customer", "o1", 2) in got


def test_no_orders_gives_default_calendar_and_null_gap(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path / "empty"), {"stg_orders": []})
    wh = Warehouse.from_staging(Staging.read(spark, folder))
    cal = wh.dim_dates.orderBy("date").collect()
    assert len(cal) == 1461
    assert (str(cal[0].date), str(cal[-1].date)) == ("2016-01-01", "2019-12-31")
    assert [tuple(r) for r in reports.days_to_second_order(wh).collect()] == [(None,)]
    assert tuple(reports.repeat_customers(wh).first()) == (3, 0, D("0.00"))


def test_repeated_line_key_fails_line_fact(spark, tmp_path):
    header, lines = ROWS["stg_order_items"]
    folder = write_golden(spark, str(tmp_path / "bad"), {"stg_order_items": lines + ["o1|1|p2|s2|5.00|1.00"]})
    with pytest.raises(LoadCheckError, match="repeated key"):
        jobs.load_fact_item_lines(spark, folder, str(tmp_path / "wh"))


def test_exact_repeat_of_a_customer_row_changes_nothing(spark, golden, tmp_path):
    header, lines = ROWS["stg_customers"]
    folder = write_golden(spark, str(tmp_path / "copies"), {"stg_customers": lines + [lines[0]] * 3})
    base = Warehouse.from_staging(Staging.read(spark, golden))
    copies = Warehouse.from_staging(Staging.read(spark, folder))
    for name in ["dim.customers", "fact.orders"]:
        assert sorted(map(tuple, base[name].collect())) == sorted(map(tuple, copies[name].collect()))
