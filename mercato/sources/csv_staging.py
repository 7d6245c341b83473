"""Stage raw CSV extracts as all-text Parquet tables.

Each extract ``<csv_dir>/<table>.csv`` (a file or a folder of part files) has
a header row, comma separators and double-quote quoting with embedded quotes
doubled.  Columns are selected by header name, so extra columns and another
column order are fine, as long as all part files of an extract have the same
header; a part with another header is refused.  Every column is text
(``loaded_at`` is parsed back to a timestamp) and nothing is inferred.  Values
may span lines, so one task reads a file as a whole: large extracts must land
as many part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.runtime import join_path
from mercato.schemas import LOADED_AT, STAGING_COLUMNS, STAGING_TABLES, staging_schema
from mercato.sources.staging import staging_path

LOADED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_extract(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """Read one CSV extract with an explicit all-text schema, selecting columns by name."""
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    path = join_path(csv_dir, f"{table}.csv")
    # with a schema that is not enforced, every part file's header is compared with it
    df = reader.schema(reader.csv(path).schema).option("enforceSchema", False).csv(path)
    missing = [c for c in STAGING_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: CSV header lacks {missing}")
    cols = []
    for field in staging_schema(table).fields:
        c = F.col(field.name).cast("string")
        if field.name == LOADED_AT:
            c = F.to_timestamp_ntz(c, F.lit(LOADED_AT_FORMAT))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def stage_csv(spark: SparkSession, csv_dir: str, staging_dir: str,
              tables: list[str] | None = None) -> DataFrame:
    """Write each CSV extract as a staged Parquet table; one row per table with its rows."""
    counts = []
    for table in tables or STAGING_TABLES:
        path = staging_path(staging_dir, table)
        read_csv_extract(spark, csv_dir, table).write.mode("errorifexists").parquet(path)
        counts.append((table, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
