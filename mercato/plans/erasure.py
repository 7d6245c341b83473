"""Erasing people from staged tables and the warehouse.

The changed tables are written as new versions of one run.  Readers see none of
them before the run is marked as done, and all of them after, so a failure
leaves every table as it was and the erasure is simply run again.

The ids to erase are found once and stored for the run.  They are few beside the
tables, so they are sent to the tables' rows rather than the rows to them; a list
too long for memory is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import clean_text
from mercato.plans import loads
from mercato.runtime import COMPRESSION, join_path, new_run_id, scratch_folder
from mercato.sources.staging import Staging
from mercato.sources.store import ERASURE_SUFFIX, RUNS_DIR, TableStore

RETENTION_MONTHS = 24

# Longest list of ids that every executor holds in memory, about 250 MB.
HELD_IDS = 2_000_000

# What is emptied in rows that stay; an entry without columns loses its rows.
ERASED_COLUMNS: dict[str, list[str]] = {
    "stg_customers": [],
    "stg_orders": ["customer_id"],
    "stg_reviews": ["review_comment_title", "review_comment_message"],
    "dim.customers": [],
    "fact.orders": ["customer_id", "customer_unique_id"],
    "fact.order_customer": ["customer_id", "customer_unique_id", "customer_sk"],
    "keys.customers": [],
}


def held_tables(store: TableStore) -> dict[str, list[str]]:
    """The entries of ``ERASED_COLUMNS`` in ``store``; only a reloaded warehouse has a key table."""
    return {name: emptied for name, emptied in ERASED_COLUMNS.items() if name != "keys.customers" or store.is_complete(name)}


def copy_tables(st: Staging, store: TableStore) -> None:
    """Copy the staged tables that name people and load the warehouse tables that do."""
    for name in ERASED_COLUMNS:
        if name.startswith("stg_"):
            store.write(st.table(name), name)
    loads.load_dim_customers(st, store)
    loads.load_fact_orders(st, store)
    loads.load_order_customer(store)


def past_retention(dim_customers: DataFrame, fact_orders: DataFrame, months: int = RETENTION_MONTHS) -> DataFrame:
    """People whose last order is more than ``months`` before the newest order."""
    newest = fact_orders.agg(F.max("purchase_date")).first()[0]
    limit = F.add_months(F.lit(newest).cast("date"), -months)
    return dim_customers.where(F.col("last_order_date") < limit).select("customer_unique_id")


def _without(df: DataFrame, ids: DataFrame, key: Column, emptied: list[str]) -> DataFrame:
    """Rows whose key is among ``ids`` (one column, distinct) go, or lose the values of ``emptied``."""
    ids = ids.toDF("_erased")
    if not emptied:
        return df.join(ids, key == F.col("_erased"), "left_anti")
    hit = F.col("_erased").isNotNull()
    return df.join(ids, key == F.col("_erased"), "left").select(*[
        F.when(~hit, F.col(c)).alias(c) if c in emptied else F.col(c) for c in df.columns
    ])


def _listed(ids: DataFrame, folder: str) -> DataFrame:
    """The distinct ids, stored in the new ``folder`` and marked for a broadcast if memory holds them."""
    ids.distinct().write.option("compression", COMPRESSION).parquet(folder)
    stored = ids.sparkSession.read.schema(ids.schema).parquet(folder)
    return F.broadcast(stored) if stored.count() <= HELD_IDS else stored


def erased_tables(store: TableStore, people: DataFrame, scratch: str) -> dict[str, DataFrame]:
    """The tables as they are without the people (``customer_unique_id``, clean).

    The ids concerned stay in ``scratch``, a new folder, as long as the tables are in use.
    """
    tables = {name: store.read(name) for name in held_tables(store)}
    people = _listed(people.select("customer_unique_id"), join_path(scratch, "people"))
    person, customer = clean_text("customer_unique_id"), clean_text("customer_id")
    ids = _listed(tables["stg_customers"].select(person.alias("_person"), customer.alias("_id")).join(
        people, F.col("_person") == people["customer_unique_id"], "left_semi").select("_id"), join_path(scratch, "ids"))
    orders = _listed(tables["stg_orders"].select(clean_text("order_id").alias("_order"), customer.alias("_customer")).join(
        ids, F.col("_customer") == F.col("_id"), "left_semi").select("_order"), join_path(scratch, "orders"))
    by = {
        "stg_customers": (people, person), "dim.customers": (people, person), "keys.customers": (people, person),
        "stg_reviews": (orders, clean_text("order_id")),
    }
    return {
        name: _without(df, *by.get(name, (ids, customer)), ERASED_COLUMNS[name]) for name, df in tables.items()
    }


def _sizes(df: DataFrame, emptied: list[str]) -> tuple[int, int]:
    """Rows, and rows with something that an erasure would remove."""
    filled = F.greatest(*[F.col(c).isNotNull() for c in emptied], F.lit(False)) if emptied else F.lit(True)
    return tuple(df.agg(F.count(F.lit(1)), F.count_if(filled)).first())


def erase_people(store: TableStore, people: DataFrame) -> DataFrame:
    """Erase people from all tables at once; rows left and rows erased per table."""
    run_id = new_run_id() + ERASURE_SUFFIX
    before = {name: _sizes(store.read(name), emptied) for name, emptied in held_tables(store).items()}
    store.write_text(join_path(store.root, RUNS_DIR, f"{run_id}.started"), run_id)
    with scratch_folder(store.spark, "erasure") as scratch:
        for name, df in erased_tables(store, people, scratch).items():
            store.write(df, name, run_id)
    store.write_text(join_path(store.root, RUNS_DIR, f"{run_id}.done"), run_id)
    rows = []
    for name, emptied in held_tables(store).items():
        left, filled = _sizes(store.read(name), emptied)
        rows.append((name, left, before[name][1] - filled))
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint, erased_rows bigint")
