"""Reading staged extracts.

A staging area is a folder holding one Parquet dataset per staged table, named
``<table>.parquet`` (a file or a folder of part files).  Every column is read
with the explicit all-text schema, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mercato.runtime import join_path
from mercato.schemas import STAGING_COLUMNS, STAGING_TABLES, staging_schema


def staging_path(staging_dir: str, table: str) -> str:
    return join_path(staging_dir, f"{table}.parquet")


def read_staged(spark: SparkSession, staging_dir: str, table: str) -> DataFrame:
    """Read one staged table with its declared schema (columns selected by name)."""
    if table not in STAGING_COLUMNS:
        raise KeyError(f"unknown staged table {table!r}")
    return (
        spark.read.schema(staging_schema(table))
        .parquet(staging_path(staging_dir, table))
        .select(*STAGING_COLUMNS[table])
    )


@dataclass
class Staging:
    """The eight staged extracts as DataFrames."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    translations: DataFrame
    sellers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, staging_dir: str) -> "Staging":
        def r(table: str) -> DataFrame:
            return read_staged(spark, staging_dir, table)

        return cls(
            customers=r("stg_customers"), orders=r("stg_orders"), items=r("stg_order_items"),
            payments=r("stg_payments"), reviews=r("stg_reviews"), products=r("stg_products"),
            translations=r("stg_translations"), sellers=r("stg_sellers"),
        )

    def table(self, name: str) -> DataFrame:
        return {
            "stg_customers": self.customers, "stg_orders": self.orders,
            "stg_order_items": self.items, "stg_payments": self.payments,
            "stg_reviews": self.reviews, "stg_products": self.products,
            "stg_translations": self.translations, "stg_sellers": self.sellers,
        }[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAGING_TABLES}

    def landed_through(self, last_day) -> "Staging":
        """Rows landed on or before ``last_day`` (tables without landing time stay whole)."""
        from pyspark.sql import functions as F

        def cut(df: DataFrame) -> DataFrame:
            if "loaded_at" not in df.columns:
                return df
            return df.where(F.to_date("loaded_at") <= F.lit(last_day).cast("date"))

        return Staging(**{k: cut(v) for k, v in self.__dict__.items()})
