"""Whole-warehouse builds, resumable after a failure, and the stored report suite.

A build is identified by a run id.  ``<root>/_runs/<run id>.started`` is
written when it begins and ``<run id>.done`` when all seven tables are
written.  Every table of a run is written as version ``v=<run id>[-r<n>]`` of
the table store, so a table is finished for a run exactly when such a version
carries Spark's ``_SUCCESS`` marker.  ``resume`` finds the newest unfinished
run and rebuilds, in dependency order, only the tables without a finished
version.  Readers see none of a run's tables before the run is done, so they
never mix two builds.  Loads are deterministic functions of the staged data and
of the keys stored before, so a resumed run ends with the same rows as an
uninterrupted one.

A build into an existing warehouse keeps every stored surrogate key of the
customer, seller and product dimensions; new members get the keys after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import loads, reports
from mercato.plans.loads import Warehouse
from mercato.runtime import join_path, new_run_id
from mercato.schemas import SPECS, WAREHOUSE_TABLES
from mercato.sources.staging import Staging
from mercato.sources.store import ERASURE_SUFFIX, RUNS_DIR, VERSION_PREFIX, TableStore

# Dependency order: dimensions and the order fact, then lines, calendar and bridge.
# The customer dimension takes each person's order activity from the order fact.
BUILD_ORDER = [
    "dim.sellers", "dim.products", "fact.orders", "dim.customers",
    "fact.item_lines", "dim.dates", "fact.order_customer",
]


def reset_namespaces(spark: SparkSession, store: TableStore) -> None:
    """Create the ``dim`` and ``fact`` namespaces of the catalog if missing."""
    for ns in ("dim", "fact"):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{join_path(store.root, ns)}'")


def _candidate(name: str, st: Staging, store: TableStore, run_id: str) -> DataFrame:
    """Candidate rows of one table; later tables read this run's earlier tables."""
    def this_run(dep: str) -> DataFrame:
        return _this_run(store, dep, run_id)

    if name == "dim.customers":
        return loads.dim_customers_of_fact(st.customers, this_run("fact.orders"))
    if name == "dim.sellers":
        return loads.dim_sellers_candidate(st.sellers)
    if name == "dim.products":
        return loads.dim_products_candidate(st.products, st.translations)
    if name == "fact.orders":
        return loads.checked_fact_orders(st)
    if name == "fact.item_lines":
        return loads.fact_item_lines_candidate(st.items, this_run("dim.products"), this_run("dim.sellers"))
    if name == "dim.dates":
        return loads.dim_dates_candidate(this_run("fact.orders"))
    if name == "fact.order_customer":
        return loads.order_customer_candidate(this_run("fact.orders"), this_run("dim.customers"))
    raise KeyError(name)


def _finished_versions(store: TableStore, name: str, run_id: str) -> list[str]:
    prefix = VERSION_PREFIX + run_id
    return [v for v in store.complete_versions(name) if v == prefix or v.startswith(prefix + "-r")]


def _finished_path(store: TableStore, name: str, run_id: str) -> str:
    finished = _finished_versions(store, name, run_id)
    if not finished:
        raise RuntimeError(f"{name} is not finished for run {run_id}")
    return join_path(store.table_dir(name), finished[-1])


def _this_run(store: TableStore, name: str, run_id: str) -> DataFrame:
    return store.spark.read.schema(SPECS[name].schema).parquet(_finished_path(store, name, run_id))


def build(spark: SparkSession, staging: str | Staging, store: TableStore, run_id: str,
          created_at=None, register: bool = True) -> DataFrame:
    """Build every table of ``run_id`` that is not finished yet, in dependency order.

    ``staging`` is a staging folder or its tables.
    """
    st = staging if isinstance(staging, Staging) else Staging.read(spark, staging)
    reset_namespaces(spark, store)
    for name in BUILD_ORDER:
        if _finished_versions(store, name, run_id):
            continue
        checked = None
        if name == "fact.orders":
            checked = loads.order_ids(st.orders)
        elif name == "fact.order_customer":
            checked = _this_run(store, "fact.orders", run_id).select("order_id")
        loads.write_table(store, _candidate(name, st, store, run_id), SPECS[name], created_at,
                          store.next_attempt(name, run_id), checked)
    store.write_text(join_path(store.root, RUNS_DIR, f"{run_id}.done"), run_id)
    if register:
        for name in BUILD_ORDER:
            store.register(SPECS[name])
    return table_counts(spark, store)


def table_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Row count of the current version of every warehouse table."""
    rows = [(spec.name, store.read(spec.name, spec).count()) for spec in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def full_load(spark: SparkSession, staging: str | Staging, store: TableStore, created_at=None,
              run_id: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the staged extracts; one row per table with its rows."""
    run_id = run_id or new_run_id()
    store.write_text(join_path(store.root, RUNS_DIR, f"{run_id}.started"), run_id)
    return build(spark, staging, store, run_id, created_at)


# Dimensions with lasting keys: natural key, surrogate key and the fact that carries it.
KEY_USE = {
    "dim.customers": ("customer_unique_id", "customer_sk", "fact.order_customer"),
    "dim.products": ("product_id", "product_sk", "fact.item_lines"),
    "dim.sellers": ("seller_id", "seller_sk", "fact.item_lines"),
}


def reload(spark: SparkSession, staging: str | Staging, store: TableStore, created_at=None) -> DataFrame:
    """Load newer extracts into an existing warehouse and report every dimension key.

    One row per member of the new extracts: its table, natural and surrogate key,
    whether the warehouse never had it before, and how many fact rows carry the
    key.  Members that the extracts lack leave the dimension and their fact rows
    lose the key; if they return, they get it back.
    """
    before = {name: loads.given_keys(store, name) for name in KEY_USE}
    full_load(spark, staging, store, created_at)
    report = None
    for name, (natural, sk, fact) in KEY_USE.items():
        used = store.read(fact).where(F.col(sk).isNotNull()).groupBy(sk).agg(F.count(F.lit(1)).alias("_rows"))
        members = store.read(name).select(natural, sk).join(used, sk, "left")
        if before[name] is None:
            members = members.withColumn("_known", F.lit(None).cast("boolean"))
        else:
            members = members.join(before[name].select(natural, F.lit(True).alias("_known")), natural, "left")
        rows = members.select(
            F.lit(name).alias("table_name"), F.col(natural).alias("natural_key"), F.col(sk).alias("surrogate_key"),
            F.col("_known").isNull().alias("is_new"), F.coalesce("_rows", F.lit(0)).cast("long").alias("fact_rows"),
        )
        report = rows if report is None else report.unionByName(rows)
    return report


def unfinished_runs(store: TableStore) -> list[str]:
    """Interrupted builds, oldest first (an interrupted erasure is run again, not resumed)."""
    return [run_id for run_id in store.unfinished_runs() if not run_id.endswith(ERASURE_SUFFIX)]


def incomplete_tables(store: TableStore, run_id: str) -> list[str]:
    """Tables of ``run_id`` without a finished version, in build order."""
    return [n for n in BUILD_ORDER if not _finished_versions(store, n, run_id)]


def resume(spark: SparkSession, staging_dir: str, store: TableStore, created_at=None) -> DataFrame:
    """Finish the newest interrupted build (or start one if there is none)."""
    pending = unfinished_runs(store)
    if not pending:
        return full_load(spark, staging_dir, store, created_at)
    return build(spark, staging_dir, store, pending[-1], created_at)


def report_suite(spark: SparkSession, store: TableStore, out_root: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Run the nine reports on the stored warehouse and store each under its name.

    Reads only the warehouse tables, never staging.  Returns one row per
    report with the number of rows stored.
    """
    wh = Warehouse.from_store(store)
    out = TableStore(spark, out_root or join_path(store.root, "reports"))
    run_id = run_id or new_run_id()
    rows = []
    for name, report in reports.REPORTS.items():
        out.write(report(wh), name, run_id)
        rows.append((name, out.read(name).count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")

