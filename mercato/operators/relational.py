"""Reusable table operators: lookups, latest-per-key, sequences and frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_struct(ts: Column, *ties: Column) -> Column:
    """Aggregate picking the row with the latest ``ts`` (NULL oldest), then largest ties.

    ``max`` over a struct compares field by field with NULL lowest, so this
    is a combinable aggregate: partial results are reduced on the map side
    before the shuffle, unlike a window.  Spark sorts both the rows and the
    partial results by key for it.
    """
    return F.max(F.struct(ts.alias("ts"), *[t.alias(f"t{i}") for i, t in enumerate(ties)]))


def running_total(c: str, w: Window) -> Column:
    return F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def moving_mean(c: str, w: Window, n: int = 3) -> Column:
    """Mean of this row and up to ``n - 1`` earlier rows, NULLs skipped."""
    frame = w.rowsBetween(1 - n, Window.currentRow)
    return F.try_divide(F.sum(c).over(frame), F.count(c).over(frame))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def lookup(df: DataFrame, dim: DataFrame, natural: str, sk: str) -> DataFrame:
    """Attach ``dim``'s surrogate key by natural key; a miss or NULL key gives NULL.

    In a shuffled join all rows with a NULL key would land in one task.  They
    take part with a hash of the whole row instead, which spreads them and
    never matches, so one pass over ``df`` and one join are enough.
    """
    side = dim.select(F.col(natural).alias("_lk"), F.col(sk))
    spread = F.coalesce(F.col(natural), F.xxhash64(*df.columns).cast("string"))
    probe = df.withColumn("_probe", spread)
    return probe.join(
        side, (probe["_probe"] == side["_lk"]) & probe[natural].isNotNull(), "left"
    ).drop("_probe", "_lk")
