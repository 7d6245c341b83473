"""Compare Spark results with DuckDB statements over the same staged tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from mercato.schemas import STAGING_TABLES


def duckdb_with_staging(staging_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in STAGING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{staging_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, date):
        return ("t", datetime(v.year, v.month, v.day))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v).normalize())
    return ("s", v)


def normalize(rows, columns=None):
    out = []
    for r in rows:
        vals = list(r) if columns is None else [r[c] for c in columns]
        out.append(tuple(_norm(v) for v in vals))
    return Counter(out)


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same_rows(spark_df, con, sql: str, columns=None):
    """Spark rows equal the DuckDB rows as multisets, column for column."""
    cols, drows = duck_rows(con, sql)
    srows = spark_df.collect()
    scols = spark_df.columns
    assert scols == cols, f"columns differ: spark {scols} duckdb {cols}"
    s = normalize([tuple(r) for r in srows])
    d = normalize(drows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
