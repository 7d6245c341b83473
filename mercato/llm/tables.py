"""Reading corpus tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.runtime import join_path, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    This cuts the lineage: later steps, and retries after a lost executor, read
    the files instead of computing the rows again.
    """
    path = scratch_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique row number.  Store the result before using the number twice."""
    return df.withColumn(name, F.monotonically_increasing_id())
