"""Constraint checks run before a load writes.

Parquet tables accept repeated keys and NULLs in required columns, so the
warehouse's unique, not-null and width constraints are Spark jobs that return
the violations.  ``validate`` raises ``LoadCheckError`` when there are any, so a
failing table is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.schemas import TableSpec


class LoadCheckError(ValueError):
    """A warehouse table failed a constraint check; nothing was written."""


def key_text(keys: list[str]):
    """Key value as text: composite parts joined by '|', NULL written as ''."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values carried by more than one row (a NULL key counts as a value)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(cols: list[str]) -> list:
    """Aggregates counting the NULLs of each column (named ``null:<column>``)."""
    return [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in cols]


def over_width_counts(widths: dict[str, int]) -> list:
    """Aggregates counting values longer than declared (named ``width:<column>``)."""
    return [F.count_if(F.char_length(c) > n).alias(f"width:{c}") for c, n in widths.items()]


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the number of NULLs in each column."""
    return df.agg(*null_counts(cols))


def check_width(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row with the number of values longer than declared, per column."""
    return df.agg(*over_width_counts(widths))


def violations(df: DataFrame, spec: TableSpec, check_widths: dict[str, int] | None = None,
               repeat: str | None = None) -> list[str]:
    """Human-readable constraint violations of ``df`` against ``spec``.

    ``repeat`` names a column that already counts the rows of each key from 1 upwards.
    """
    problems: list[str] = []
    if repeat:
        repeated = df.where(F.col(repeat) > 1).groupBy(*spec.key).agg(F.max(repeat).alias("occurrences"))
    else:
        repeated = check_unique(df, spec.key)
    dupes = repeated.limit(5).collect()
    if dupes:
        shown = ", ".join(
            "|".join("" if r[k] is None else str(r[k]) for k in spec.key) + f" x{r['occurrences']}"
            for r in dupes
        )
        problems.append(f"{spec.name}: repeated key {spec.key}: {shown}")
    widths = spec.widths if check_widths is None else check_widths
    cols = [c for c in spec.required if c in df.columns]
    wcols = {c: n for c, n in widths.items() if c in df.columns}
    exprs = null_counts(cols) + over_width_counts(wcols)
    if exprs:
        row = df.agg(*exprs).first()
        for label, n in row.asDict().items():
            if n:
                kind, c = label.split(":", 1)
                if kind == "null":
                    problems.append(f"{spec.name}: {n} NULL value(s) in required column {c}")
                else:
                    problems.append(f"{spec.name}: {n} value(s) of {c} longer than {wcols[c]}")
    return problems


def validate(df: DataFrame, spec: TableSpec, check_widths: dict[str, int] | None = None,
             repeat: str | None = None) -> None:
    """Raise ``LoadCheckError`` if ``df`` breaks a constraint of ``spec``."""
    problems = violations(df, spec, check_widths, repeat)
    if problems:
        raise LoadCheckError("; ".join(problems))
