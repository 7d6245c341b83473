"""Global ranks by a distributed radix sort.

Rows are ordered by one digit of their key after another, the least significant
first.  Each pass is a stable counting sort: every block of rows counts its
digits, prefix sums over the counts say where each digit of each block begins,
and a row's new place is that beginning plus its position among the equal
digits of its block.  No pass compares keys across blocks, and a digit that a
third of all rows share is spread over all blocks.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import stored, with_row_id

DIGIT_BITS = 12
MOST_ROWS_IN_BLOCK = 1 << 20


def _digits(rows: DataFrame, keys: list[str]) -> tuple[int, list[tuple[str, int, int]]]:
    """Number of rows, and (key, shift, bits) of every digit that varies, least significant first."""
    seen = rows.agg(
        F.count(F.lit(1)), *[f(k) for k in keys for f in (F.bit_or, F.bit_and)]
    ).first()
    digits = []
    for i, key in reversed(list(enumerate(keys))):
        if seen[0]:
            varying = ((seen[1 + 2 * i] ^ seen[2 + 2 * i]) & ((1 << 64) - 1)).bit_length()
            passes = -(-varying // DIGIT_BITS)
            width = -(-varying // passes) if passes else 0
            digits += [(key, shift, width) for shift in range(0, varying, width or 1)]
    return seen[0], digits


def _sorted_by_digit(spark: SparkSession, rows: DataFrame, key: str, shift: int, bits: int) -> DataFrame:
    """One pass: the same rows with the ``place`` that a stable sort by the digit gives them."""
    digit = F.expr(f"CAST(shiftrightunsigned(`{key}`, {shift}) & {(1 << bits) - 1} AS int)")
    numbered = stored(spark, rows.withColumn("digit", digit).selectExpr(
        "*", "row_number() OVER (PARTITION BY block, digit ORDER BY place) AS nth",
    ), "radix-digits")
    counts = numbered.groupBy("digit", "block").agg(F.max("nth").cast("long").alias("held"))
    # at most 2 ** DIGIT_BITS totals
    totals = sorted(tuple(r) for r in counts.groupBy("digit").agg(F.sum("held")).collect())
    begins = accumulate((held for _, held in totals), initial=0)
    first = spark.createDataFrame([(d, b) for (d, _), b in zip(totals, begins)], "digit int, first long")
    starts = counts.join(F.broadcast(first), "digit").selectExpr(
        "digit", "block", "first + sum(held) OVER (PARTITION BY digit ORDER BY block) - held AS start",
    )
    return numbered.join(starts, ["digit", "block"]).withColumn("place", F.expr("start + nth - 1")).drop(
        "digit", "nth", "start"
    )


def radix_ranked(spark: SparkSession, rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """Add the rank 1, 2, 3... of every row by the bigint columns ``keys``, the most significant first.

    Keys are compared as unsigned numbers and hold no NULL; rows that are equal in
    all keys get different ranks.  The columns ``place``, ``block``, ``digit``, ``nth``
    and ``start`` are used here.  An empty table stays empty.
    """
    rows = stored(spark, with_row_id(rows, "place"), "radix-rows")
    count, digits = _digits(rows, keys)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_block = max(1, min(MOST_ROWS_IN_BLOCK, -(-count // parts)))
    # before the first pass any order will do
    rows = rows.withColumn("block", F.expr(f"pmod(xxhash64(place), {max(1, -(-count // in_block))})"))
    if not digits:
        digits = [(keys[-1], 0, 1)]
    for key, shift, bits in digits:
        rows = _sorted_by_digit(spark, rows, key, shift, bits).withColumn("block", F.expr(f"place div {in_block}"))
    return rows.drop("block").withColumn(name, F.col("place") + 1).drop("place")
