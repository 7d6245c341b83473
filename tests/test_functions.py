from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions import (
    blank_to_null, clean_text, clean_upper, delay_bucket, fold_case, has_text, int_mean, last_token,
    parse_int, parse_money, parse_timestamp, percentage, weight_bucket,
)
from mercato.functions.measures import money_mean


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cleaning_removes_quotes_and_spaces_but_keeps_tabs(spark):
    vals = ['"abc"', "  a b  ", '""', "\t", None, ' "x" ']
    assert one_col(spark, vals, clean_text) == ["abc", "a b", "", "\t", None, "x"]
    assert one_col(spark, vals, blank_to_null) == ["abc", "a b", None, "\t", None, "x"]
    assert one_col(spark, vals, has_text) == [True, True, False, True, False, True]
    assert one_col(spark, ["são paulo", None], clean_upper) == ["SÃO PAULO", None]


def test_last_token_repairs_state(spark):
    vals = ["cora das flores, brasil, rj", "sp", " MG ", "a,", None]
    assert one_col(spark, vals, last_token) == ["RJ", "SP", "MG", "", None]


def test_parse_int_is_strict(spark):
    vals = ["5", '"4"', " 7 ", "5.0", "1.5", "n/a", "", "-", "10", "99999999999", None, "+3"]
    assert one_col(spark, vals, parse_int) == [5, 4, 7, None, None, None, None, None, 10, None, None, 3]


def test_parse_money(spark):
    vals = ["12.50", '"57.71"', "12,50", "n/a", "--", "", "3", "12.345", None]
    assert one_col(spark, vals, parse_money) == [
        Decimal("12.50"), Decimal("57.71"), None, None, None, None, Decimal("3.00"), Decimal("12.35"), None,
    ]


def test_parse_timestamp_forms(spark):
    vals = [
        "2018-05-01 10:20:30", "2018-05-01T10:20:30", "2018-05-01 10:20", "2018-05-01",
        "01/05/2018 10:20:30", "2018-02-30 10:00:00", "0000-00-00 00:00:00", "bad", "", None,
        '"2018-05-01 10:20:30"',
    ]
    assert one_col(spark, vals, parse_timestamp) == [
        datetime(2018, 5, 1, 10, 20, 30), datetime(2018, 5, 1, 10, 20, 30),
        datetime(2018, 5, 1, 10, 20), datetime(2018, 5, 1), None, None, None, None, None, None,
        datetime(2018, 5, 1, 10, 20, 30),
    ]


def test_bands(spark):
    df = spark.createDataFrame([(d,) for d in [-3, 0, 1, 5, 6, 15, 16, None]], "d int")
    got = [r[0] for r in df.select(delay_bucket("d")).collect()]
    assert got == ["ON TIME/ EARLY", "ON TIME/ EARLY", "1-5 Days late", "1-5 Days late",
                   "6-15 Days late", "6-15 Days late", "15 + days late", None]
    df = spark.createDataFrame([(w,) for w in [499, 500, 501, 1999, 2000, None]], "w int")
    got = [r[0] for r in df.select(weight_bucket("w")).collect()]
    assert got == ["LIGHT", "HEAVY", "MEDIUM", "MEDIUM", "HEAVY", "HEAVY"]


def test_int_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -11), (1, -12), (2, 30), (2, 31), (3, None)], "g int, x int")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(int_mean("x")).collect()}
    assert got == {1: -11, 2: 30, 3: None}


def test_percentage_rounds_half_up_and_guards(spark):
    rows = [(1, 8), (1, 3), (2, 3), (0, 0), (None, 5), (20, 1)]
    df = spark.createDataFrame(rows, "p long, w long")
    got = [r[0] for r in df.select(percentage("p", "w")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), None, None, None]


def test_shares_and_means_round_once(spark):
    row = spark.sql("""SELECT CAST(1234499.99 AS decimal(38,2)) AS total, 100000L AS n,
        CAST(12344999997 AS decimal(38,2)) AS part, CAST(100000000000 AS decimal(38,2)) AS whole""").select(
        money_mean("total", "n").alias("mean"), percentage("part", "whole").alias("share"),
        percentage(-F.col("part"), "whole").alias("negative"), percentage(F.lit(1), F.lit(0)).alias("none"),
        percentage(F.lit(1), F.lit(8)).alias("exact"), fold_case(F.lit(' "Boleto "')).alias("code"),
    ).first()
    assert [str(x) for x in row] == ["12.34", "12.34", "-12.34", "None", "12.50", " boleto"]
