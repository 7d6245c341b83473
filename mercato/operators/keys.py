"""Dense surrogate keys and load timestamps.

Parquet tables have no identity columns, and a global ``row_number()`` runs in
a single task.  ``surrogate_key`` numbers rows 1..N in key order in parallel:

1. range-partition and sort by the key, so partition ``i`` holds keys smaller
   than those of partition ``i + 1``;
2. tag each row with ``monotonically_increasing_id`` (partition index in the
   upper bits, position in the partition in the lower 33 bits) and store the
   rows once as Parquet in the shared scratch folder, which fixes the sampled
   range bounds and survives lost executors;
3. count rows per partition (one small row per partition), turn the counts
   into offsets and broadcast them: their number is bounded by the partition
   count, not by the data;
4. key = offset of the partition + position + 1.

The numbering needs one full shuffle, the range exchange.  It also brings rows
with equal keys together, so they can be counted on the way and a uniqueness
check needs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.runtime import COMPRESSION, scratch_path

_POSITION_BITS = 33


def surrogate_key(df: DataFrame, order_by: list, name: str, ties: list[str] = (),
                  scratch: str | None = None, repeat: str | None = None) -> DataFrame:
    """Add ``name`` numbering rows 1..N in the order of ``order_by``.

    ``order_by`` holds column names (ascending, strings in byte order) or sort
    expressions such as ``F.col("x").desc()``; ``ties`` are further columns that
    order rows with equal keys.  The numbered rows stay in ``scratch``, a folder
    that must not exist yet (by default a new one), as long as the result is in use.
    ``repeat`` names a column that counts rows with an equal key from 1 upwards; it
    needs plain column names in ``order_by``.
    """
    scratch = scratch or scratch_path(df.sparkSession, "keys")
    numbered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by, *ties)
    )
    if repeat:
        # Partitioned and sorted as the window needs it.
        equal = Window.partitionBy(*order_by).orderBy(*(ties or order_by))
        numbered = numbered.withColumn(repeat, F.row_number().over(equal))
    kept = numbered.columns
    numbered = numbered.withColumn("_mk_id", F.monotonically_increasing_id())
    numbered.write.option("compression", COMPRESSION).parquet(scratch)
    tagged = df.sparkSession.read.schema(numbered.schema).parquet(scratch)
    part = F.shiftright("_mk_id", _POSITION_BITS)
    position = F.col("_mk_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(part.alias("_mk_part")).agg(F.count(F.lit(1)).alias("_mk_rows"))
    before = Window.orderBy("_mk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_mk_part", F.coalesce(F.sum("_mk_rows").over(before), F.lit(0)).alias("_mk_offset")
    )
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_mk_part"))
    return keyed.select(
        (F.col("_mk_offset") + position + 1).cast("long").alias(name),
        *[F.col(c) for c in kept],
    )


def load_timestamp(at=None) -> Column:
    """The ``created_at`` audit value: the load time, or a fixed time when given."""
    if at is None:
        return F.localtimestamp()
    return F.lit(at).cast("timestamp_ntz")


def running_sum_by_rank(df: DataFrame, rank: str, value: str, name: str,
                        bucket_rows: int = 1 << 16) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows with ``rank`` up to this row's.

    ``rank`` must number the rows 1..N (see ``surrogate_key``).  Ranks are cut
    into buckets of ``bucket_rows``: bucket totals (N / bucket_rows rows) give
    each bucket's offset, and a window sums within one bucket only, so no task
    ever holds more than ``bucket_rows`` rows.
    """
    bucket = F.floor((F.col(rank) - 1) / F.lit(bucket_rows)).cast("long")
    tagged = df.withColumn("_rs_bucket", bucket)
    totals = tagged.groupBy("_rs_bucket").agg(F.sum(value).alias("_rs_total"))
    before = Window.orderBy("_rs_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_rs_bucket", F.coalesce(F.sum("_rs_total").over(before), F.lit(0)).alias("_rs_offset")
    )
    within = Window.partitionBy("_rs_bucket").orderBy(rank).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        tagged.join(offsets, "_rs_bucket")
        .withColumn(name, F.col("_rs_offset") + F.sum(value).over(within))
        .drop("_rs_bucket", "_rs_offset")
    )
