import pytest
from pyspark.sql import functions as F

from mercato.operators.keys import running_sum_by_rank, surrogate_key
from mercato.operators.quality import LoadCheckError, check_unique, validate
from mercato.schemas import DIM_SELLERS


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_key_is_dense_and_ordered(spark, parts):
    keys = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "id string").repartition(parts)
    got = surrogate_key(df, ["id"], "sk").orderBy("sk").collect()
    assert [r.sk for r in got] == list(range(1, 501))
    assert [r.id for r in got] == sorted(keys)


def test_surrogate_key_descending_with_ties(spark):
    rows = [("a", 3), ("b", 5), ("c", 5), ("d", 1), ("e", None)]
    df = spark.createDataFrame(rows, "id string, v int")
    got = surrogate_key(df, [F.col("v").desc(), F.col("id")], "rank").orderBy("rank").collect()
    assert [r.id for r in got] == ["b", "c", "a", "d", "e"]


def test_running_sum_by_rank_matches_brute_force(spark):
    values = [(i + 1, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(values, "r long, v long")
    got = {r.r: r.cum for r in running_sum_by_rank(df, "r", "v", "cum", bucket_rows=16).collect()}
    total = 0
    for r, v in values:
        total += v
        assert got[r] == total


def test_check_unique_counts_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    got = {(r.k, r.occurrences) for r in check_unique(df, ["k"]).collect()}
    assert got == {("a", 2), (None, 2)}


def test_validate_rejects_repeats_nulls_and_widths(spark):
    ok = spark.createDataFrame([(1, "s1", "SP"), (2, "s2", "RJ")], "seller_sk long, seller_id string, state string")
    validate(ok, DIM_SELLERS, {"state": 2})
    dup = spark.createDataFrame([(1, "s1", "SP"), (2, "s1", "RJ")], "seller_sk long, seller_id string, state string")
    with pytest.raises(LoadCheckError, match="repeated key"):
        validate(dup, DIM_SELLERS, {"state": 2})
    wide = spark.createDataFrame([(1, "s1", "BRASIL")], "seller_sk long, seller_id string, state string")
    with pytest.raises(LoadCheckError, match="longer than 2"):
        validate(wide, DIM_SELLERS, {"state": 2})
    null = spark.createDataFrame([(1, None, "SP")], "seller_sk long, seller_id string, state string")
    with pytest.raises(LoadCheckError, match="NULL"):
        validate(null, DIM_SELLERS, {"state": 2})


def test_not_null_and_width_counts(spark):
    from mercato.operators.quality import check_not_null, check_width

    df = spark.createDataFrame([("SP", "a"), (None, "b"), ("BRASIL", None)], "state string, city string")
    assert tuple(check_not_null(df, ["state", "city"]).first()) == (1, 1)
    assert tuple(check_width(df, {"state": 2, "city": 1}).first()) == (1, 0)


def test_surrogate_key_counts_rows_of_equal_keys(spark):
    rows = [("b", 1), ("a", 2), ("b", 3), (None, 4), ("b", 2), (None, 5)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(3)
    got = surrogate_key(df, ["id"], "sk", ["v"], repeat="n").orderBy("sk").collect()
    assert [(r.id, r.v, r.n) for r in got] == [(None, 4, 1), (None, 5, 2), ("a", 2, 1), ("b", 1, 1), ("b", 2, 2), ("b", 3, 3)]
