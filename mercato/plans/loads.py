"""Warehouse loads: staged extracts to the star schema.

Each ``*_candidate`` function computes a table's rows from staged (or already
loaded) DataFrames without surrogate keys or load time.  ``finish`` adds the
dense key and ``created_at`` and casts to the declared schema; ``load_table``
checks the result and writes it as a new version of the table.

Plan notes:

* Children of an order (lines, payments, reviews) are reduced to one row per
  order before they are joined, so the four joins are one-to-one and the
  aggregations run map-side first.  All four reductions are hash-partitioned
  on ``order_id``, so the joins reuse that partitioning.
* The newest review is found with ``max`` over a struct, a combinable
  aggregate, rather than a window that sorts every review of an order.
* Lookup joins scatter NULL keys, which would otherwise all hash to one task,
  and leave the choice between broadcast and shuffle to the planner.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.calendar import DEFAULT_END, DEFAULT_START, calendar_columns
from mercato.functions.parse import parse_int, parse_money, parse_timestamp
from mercato.functions.text import blank_to_null, clean_text, clean_upper, fold_case, has_text, last_token
from mercato.operators.keys import load_timestamp, surrogate_key
from mercato.operators.quality import LoadCheckError, check_unique, validate
from mercato.operators.relational import latest_struct, lookup
from mercato.runtime import scratch_folder
from mercato.schemas import (
    DIM_CUSTOMERS, DIM_DATES, DIM_PRODUCTS, DIM_SELLERS, FACT_ITEM_LINES,
    FACT_ORDER_CUSTOMER, FACT_ORDERS, PRODUCT_SIZE_COLUMNS, SPECS, TableSpec,
)
from mercato.sources.staging import Staging
from mercato.sources.store import TableStore, cast_to_spec

# Payment types with their own column in the order fact, in column order.
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]

# Staged product columns feeding the seven typed size attributes (source spelling kept).
PRODUCT_SIZE_SOURCES = {
    "product_name_length": "product_name_lenght",
    "product_description_length": "product_description_lenght",
    "product_photos_qty": "product_photos_qty",
    "product_weight_g": "product_weight_g",
    "product_length_cm": "product_length_cm",
    "product_height_cm": "product_height_cm",
    "product_width_cm": "product_width_cm",
}


# -- typed staging views --------------------------------------------------
def typed_orders(orders: DataFrame) -> DataFrame:
    """Staged orders with clean ids and status and parsed timestamps."""
    return orders.select(
        clean_text("order_id").alias("order_id"),
        clean_text("customer_id").alias("customer_id"),
        clean_text("order_status").alias("order_status"),
        parse_timestamp("order_purchase_timestamp").alias("purchase_ts"),
        parse_timestamp("order_approved_at").alias("approved_ts"),
        parse_timestamp("order_delivered_carrier_date").alias("delivered_carrier_ts"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_customer_ts"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_delivery_ts"),
        F.col("loaded_at"),
    )


def typed_lines(items: DataFrame) -> DataFrame:
    """Staged order lines, typed; nothing dropped."""
    return items.select(
        clean_text("order_id").alias("order_id"),
        parse_int("order_item_id").alias("order_item_id"),
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("seller_id").alias("seller_id"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_ts"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight_value"),
    )


def person_map(customers: DataFrame) -> DataFrame:
    """Distinct clean (customer_id, customer_unique_id) pairs.

    The distinct runs a partial aggregation before its shuffle, so repeated
    copies of one customer row collapse map-side however many there are.
    """
    return customers.select(
        clean_text("customer_id").alias("customer_id"),
        clean_text("customer_unique_id").alias("customer_unique_id"),
    ).distinct()


def person_of_customer(customers: DataFrame) -> DataFrame:
    """One row per clean customer id with its person.

    In any loadable warehouse a customer id has one person (the order fact
    load refuses otherwise, see ``check_person_map``), so taking the largest
    person is the same mapping.  Being unique on the customer id, it lets
    Catalyst drop the join from plans that never read the person, and the
    aggregation collapses copies of a customer row map-side.
    """
    return customers.groupBy(clean_text("customer_id").alias("customer_id")).agg(
        F.max(clean_text("customer_unique_id")).alias("customer_unique_id"))


def person_conflicts(customers: DataFrame) -> DataFrame:
    """Clean customer ids mapped to more than one person."""
    return (
        person_map(customers)
        .groupBy("customer_id")
        .agg(F.count("customer_unique_id").alias("persons"))
        .where(F.col("persons") > 1)
    )


def checked_persons(customers: DataFrame) -> DataFrame:
    """The person of each customer id, for customers that passed ``check_person_map``.

    The pairs are then one per customer id.  They are reduced on both columns, so the
    join with the orders deals them out anew and can split a hot customer id.
    """
    return person_map(customers).where(F.col("customer_unique_id").isNotNull())


def line_totals(items: DataFrame) -> DataFrame:
    """Per clean order id: all staged lines, item value and freight sums."""
    return items.groupBy(clean_text("order_id").alias("order_id")).agg(
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.sum(parse_money("price")).alias("items_value"),
        F.sum(parse_money("freight_value")).alias("freight_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per clean order id: amount, rows, most installments and amount by type.

    A type matches ignoring case and surrounding spaces; an unknown type adds
    to no per-type column, and a type that is not used gives 0.
    """
    ptype = fold_case("payment_type")
    value = parse_money("payment_value")
    by_type = [
        F.sum(F.when(ptype == t, value).otherwise(F.lit(0))).alias(f"paid_{t}")
        for t in PAYMENT_TYPES
    ]
    return payments.groupBy(clean_text("order_id").alias("order_id")).agg(
        F.sum(value).alias("total_paid"),
        F.count(F.lit(1)).cast("int").alias("payment_count"),
        F.max(parse_int("payment_installments")).alias("max_installments"),
        *by_type,
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per clean order id, the newest review's score and comment flag.

    Newest by creation time (NULL oldest); ties go to the higher score (NULL
    lowest), then to a review with a comment.
    """
    latest = latest_struct(
        parse_timestamp("review_creation_date"),
        parse_int("review_score"),
        has_text("review_comment_message"),
    )
    return (
        reviews.groupBy(clean_text("order_id").alias("order_id"))
        .agg(latest.alias("r"))
        .select("order_id", F.col("r.t0").alias("review_score"),
                F.col("r.t1").alias("has_review_comment"))
    )


# -- candidates -----------------------------------------------------------
def dim_customers_candidate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person: merged address, first/last order date, order count.

    Every attribute is maximised on its own, so one address can mix rows.
    People without orders get NULL dates and a count of 0.

    Plan: address attributes are reduced to one row per person; order
    activity comes from an inner join of (customer id, person) links with the
    orders, so AQE can split a hot key on either side, and is then reduced to
    one row per person; the two meet one-to-one.  Both reductions of the
    customer rows aggregate map-side first, so copies of a row collapse before
    any shuffle.
    """
    links = person_map(customers)
    o = orders.select(
        clean_text("customer_id").alias("customer_id"),
        clean_text("order_id").alias("order_id"),
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"),
    )
    activity = links.join(o, "customer_id").groupBy("customer_unique_id").agg(
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("_orders"),
    )
    return _people(customers, activity)


def dim_customers_of_fact(customers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """``dim_customers_candidate`` from the loaded order fact instead of the staged orders.

    The fact has every order once, with its person, so the customers are not
    joined with the orders again and the orders of a person are simply counted.
    """
    activity = fact_orders.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return _people(customers, activity)


def _people(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per person with the largest value of each address attribute and the order activity."""
    attributes = customers.groupBy(clean_text("customer_unique_id").alias("customer_unique_id")).agg(
        F.max(clean_upper("customer_city")).alias("city"),
        F.max(clean_text("customer_state")).alias("state"),
        F.max(parse_int("customer_zip_code_prefix")).alias("zipcode"),
    )
    return attributes.join(activity, "customer_unique_id", "left").select(
        "customer_unique_id", "city", "state", "zipcode", "first_order_date", "last_order_date",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("int").alias("total_orders"),
    )


def dim_sellers_candidate(sellers: DataFrame) -> DataFrame:
    """Clean sellers; rows equal after cleaning collapse to one."""
    return sellers.select(
        clean_text("seller_id").alias("seller_id"),
        clean_upper("seller_city").alias("city"),
        last_token("seller_state").alias("state"),
        parse_int("seller_zip_code_prefix").alias("zipcode"),
    ).distinct()


def dim_products_candidate(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Typed products with the English category; neither input is de-duplicated."""
    p = products.select(
        clean_text("product_id").alias("product_id"),
        blank_to_null("product_category_name").alias("product_category_name_pt"),
        *[parse_int(src).alias(dst) for dst, src in PRODUCT_SIZE_SOURCES.items()],
    )
    t = translations.select(
        clean_text("product_category_name").alias("_tr_pt"),
        clean_text("product_category_name_english").alias("product_category_name_en"),
    )
    joined = p.join(t, p["product_category_name_pt"] == t["_tr_pt"], "left")
    return joined.select(
        "product_id", "product_category_name_pt", "product_category_name_en",
        *PRODUCT_SIZE_COLUMNS,
    )


def fact_orders_candidate(st: Staging, person_pairs: bool = False, persons: DataFrame | None = None) -> DataFrame:
    """One row per staged order with person, delivery measures and child totals.

    ``person_pairs=True`` joins every distinct (customer id, person) pair, so a
    customer id with two persons repeats its orders, as the pre-write checks
    must see; otherwise the one-row-per-customer mapping is used, or ``persons``
    where a load has it (see ``checked_persons``).
    """
    o = typed_orders(st.orders).drop("loaded_at")
    if person_pairs:
        persons = person_map(st.customers)
    elif persons is None:
        # An aggregate joined on its own grouping key keeps Spark from splitting a hot
        # customer id among the orders; rebalancing the small side lifts that.
        persons = person_of_customer(st.customers).hint("rebalance")
    joined = (
        o.join(persons, "customer_id", "left")
        .join(line_totals(st.items), "order_id", "left")
        .join(payment_totals(st.payments), "order_id", "left")
        .join(latest_reviews(st.reviews), "order_id", "left")
    )
    return order_measures(joined)


def checked_fact_orders(st: Staging) -> DataFrame:
    """Rows of the order fact for a load; fails when a customer id maps to two persons."""
    check_person_map(st.customers)
    return fact_orders_candidate(st, persons=checked_persons(st.customers))


def order_ids(orders: DataFrame) -> DataFrame:
    """Clean ids of the staged orders, which are those of the order fact."""
    return orders.select(clean_text("order_id").alias("order_id"))


def order_measures(df: DataFrame) -> DataFrame:
    """Derive dates and delivery measures of joined order rows."""
    purchase_date = F.to_date("purchase_ts")
    delivered_date = F.to_date("delivered_customer_ts")
    estimated_date = F.to_date("estimated_delivery_ts")
    money = [
        F.col(c).try_cast("decimal(18,2)").alias(c)
        for c in ["items_value", "freight_value", "total_paid"]
    ]
    paid = [F.col(f"paid_{t}").try_cast("decimal(18,2)").alias(f"paid_{t}") for t in PAYMENT_TYPES]
    return df.select(
        "order_id", "customer_id", "customer_unique_id", "order_status",
        "purchase_ts", "approved_ts", "delivered_carrier_ts", "delivered_customer_ts",
        "estimated_delivery_ts",
        purchase_date.alias("purchase_date"),
        delivered_date.alias("delivered_date"),
        F.datediff(delivered_date, purchase_date).alias("delivery_days"),
        F.datediff(delivered_date, estimated_date).alias("delivery_delay_days"),
        (F.col("delivered_customer_ts") > F.col("estimated_delivery_ts")).alias("is_late_delivery"),
        "item_count", *money[:2], money[2], "payment_count", "max_installments", *paid,
        "review_score", "has_review_comment",
    )


def fact_item_lines_candidate(items: DataFrame, dim_products: DataFrame,
                              dim_sellers: DataFrame) -> DataFrame:
    """Typed lines with product and seller keys; lines without order id or number dropped.

    ``dim_products`` and ``dim_sellers`` must carry their surrogate keys.
    """
    lines = typed_lines(items).where(
        F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
    )
    lines = lookup(lines, dim_products, "product_id", "product_sk")
    lines = lookup(lines, dim_sellers, "seller_id", "seller_sk")
    return lines


def date_bounds(fact_orders: DataFrame) -> DataFrame:
    """One row: earliest and latest purchase or delivered date, with defaults."""
    return fact_orders.agg(
        F.coalesce(
            F.least(F.min("purchase_date"), F.min("delivered_date")),
            F.lit(DEFAULT_START).cast("date"),
        ).alias("start"),
        F.coalesce(
            F.greatest(F.max("purchase_date"), F.max("delivered_date")),
            F.lit(DEFAULT_END).cast("date"),
        ).alias("end"),
    )


def dim_dates_candidate(fact_orders: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest purchase or delivered date.

    The bounds are one aggregated row; the days are generated by a distributed
    ``range``, so a far-off date in dirty data widens the calendar without
    putting it in one task.
    """
    bounds = date_bounds(fact_orders).first()
    days = max((bounds["end"] - bounds["start"]).days + 1, 0)
    start = F.lit(bounds["start"]).cast("date")
    dates = fact_orders.sparkSession.range(days).select(
        F.date_add(start, F.col("id").cast("int")).alias("date"))
    cols = calendar_columns("date")
    return dates.select(cols.pop("date_sk").alias("date_sk"), "date",
                        *[c.alias(n) for n, c in cols.items()])


def order_customer_candidate(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each order with its person's customer key (NULL when unknown).

    ``dim_customers`` has a person once, so the bridge has the order ids of the fact.
    """
    base = fact_orders.select("order_id", "customer_id", "customer_unique_id")
    return lookup(base, dim_customers, "customer_unique_id", "customer_sk")


# -- keys, checks and writes ----------------------------------------------
KEY_ORDER = {
    "dim.customers": (["customer_unique_id"], "customer_sk"),
    "dim.sellers": (["seller_id"], "seller_sk"),
    "dim.products": (["product_id"], "product_sk"),
    "fact.orders": (["order_id"], "order_sk"),
    "fact.item_lines": (["order_id", "order_item_id"], "item_line_sk"),
}

# Column of a load's intermediate rows: number of the row among those with its natural key.
REPEAT = "_repeat"

# Widths whose violation fails a load (the other declared widths are reported only).
LOAD_WIDTH_CHECKS = {
    "dim.customers": {"state": 2, "city": 100},
    "dim.sellers": {"state": 2},
}


def key_table(name: str) -> str:
    """Table with the surrogate key of every member that the dimension ``name`` ever had."""
    return f"keys.{name.split('.')[1]}"


def given_keys(store: TableStore, name: str) -> DataFrame | None:
    """Natural and surrogate keys that ``store`` has given out for a dimension, or None.

    A warehouse loaded once has no key table yet; its dimension has all of them.
    """
    (natural,), sk = KEY_ORDER[name]
    for table in (key_table(name), name):
        if store.is_complete(table):
            return store.read(table).select(natural, sk)
    return None


def finish(candidate: DataFrame, spec: TableSpec, created_at=None, scratch: str | None = None,
           given: DataFrame | None = None, repeat: str | None = None) -> DataFrame:
    """Add the dense surrogate key (if the table has one) and ``created_at``; cast.

    ``scratch`` is a new folder for the numbered rows (see ``surrogate_key``).
    Members with a key in ``given`` keep it; new ones continue after the largest
    given key, in the order of the natural key.  ``repeat`` names a further column of
    a table with keys, which counts the rows of each natural key.
    """
    df = candidate
    if spec.name in KEY_ORDER:
        order_by, sk = KEY_ORDER[spec.name]
        # The remaining columns break ties, so keys stay deterministic even on
        # rows a check will reject (repeated natural keys).
        ties = [c for c in df.columns if c not in order_by]
        if given is None:
            df = surrogate_key(df, order_by, sk, ties, scratch, repeat)
        else:
            newest = given.agg(F.coalesce(F.max(sk), F.lit(0))).first()[0]
            df = df.join(given.withColumnRenamed(sk, "_given"), order_by[0], "left")
            # New members, whose given key is NULL, come first, so their positions count from 1.
            df = surrogate_key(df, ["_given", *order_by], "_position", ties, scratch, repeat)
            df = df.withColumn(sk, F.coalesce("_given", F.col("_position") + newest))
    df = df.withColumn("created_at", load_timestamp(created_at))
    return cast_to_spec(df, spec, [repeat] if repeat else [])


def check(df: DataFrame, spec: TableSpec, repeat: str | None = None) -> None:
    """Fail before writing on repeated or NULL keys and on over-wide values."""
    validate(df, spec, LOAD_WIDTH_CHECKS.get(spec.name, {}), repeat)


def write_fact_orders(store: TableStore, candidate: DataFrame, created_at=None, run_id: str | None = None,
                      ids: DataFrame | None = None) -> None:
    """Key, check and write the order fact.

    Its checks concern the order id alone and its rows are already grouped by it
    for the joins.  So the ids are numbered and checked on their own, and the
    numbers joined to the rows, which are then neither sorted nor stored twice.
    ``ids`` has the order ids where they are known without the other columns.
    """
    order_by, sk = KEY_ORDER[FACT_ORDERS.name]
    with scratch_folder(store.spark, "keys") as scratch:
        numbers = surrogate_key((candidate if ids is None else ids).select(*order_by), order_by, sk, scratch=scratch, repeat=REPEAT)
        check(numbers, FACT_ORDERS, REPEAT)
        keyed = candidate.join(numbers.drop(REPEAT), order_by)
        store.write(cast_to_spec(keyed.withColumn("created_at", load_timestamp(created_at)), FACT_ORDERS),
                    FACT_ORDERS.name, run_id)


def write_table(store: TableStore, candidate: DataFrame, spec: TableSpec, created_at=None,
                run_id: str | None = None, checked: DataFrame | None = None) -> None:
    """Key, check and write one table.

    ``checked`` has the constrained columns of the order fact or of a table without
    surrogate key, where they are known without computing the whole ``candidate``.

    A dimension holds the members of the candidate only.  Those that left keep
    their keys in the key table, which is written first: a load that stops in
    between has given no key away.
    """
    if spec.name == FACT_ORDERS.name:
        write_fact_orders(store, candidate, created_at, run_id, checked)
        return
    if spec.name not in KEY_ORDER:
        final = finish(candidate, spec, created_at)
        check(final if checked is None else checked, spec)
        store.write(final, spec.name, run_id)
        return
    lasting = spec.namespace == "dim"
    given = given_keys(store, spec.name) if lasting else None
    with scratch_folder(store.spark, "keys") as scratch:
        final = finish(candidate, spec, created_at, scratch, given, REPEAT)
        check(final, spec, REPEAT)
        final = final.drop(REPEAT)
        if given is not None:
            members = final.select(*given.columns)
            left = given.join(members, given.columns[0], "left_anti")
            store.write(members.unionByName(left), key_table(spec.name), store.next_attempt(key_table(spec.name), run_id))
        store.write(final, spec.name, run_id)


def load_table(store: TableStore, candidate: DataFrame, spec: TableSpec,
               created_at=None, run_id: str | None = None, register: bool = False,
               checked: DataFrame | None = None) -> DataFrame:
    """Key, check and write one table; return the written table."""
    write_table(store, candidate, spec, created_at, run_id, checked)
    if register:
        store.register(spec)
    return store.read(spec.name, spec)


def check_person_map(customers: DataFrame) -> None:
    """The order fact load fails when a customer id maps to two persons."""
    person = clean_text("customer_unique_id")
    persons = customers.groupBy(clean_text("customer_id").alias("customer_id")).agg(
        F.min(person).alias("first"), F.max(person).alias("last"))
    bad = persons.where(F.col("first") != F.col("last")).limit(5).collect()
    if bad:
        ids = ", ".join(r["customer_id"] for r in bad)
        raise LoadCheckError(f"fact.orders: customer_id mapped to several persons: {ids}")


# -- the warehouse as DataFrames -------------------------------------------
@dataclass
class Warehouse:
    """Warehouse tables as DataFrames.

    ``from_staging`` derives every table lazily from the staged extracts
    (candidate rows; surrogate keys are added only when ``keyed`` asks for
    them), so a report reads just the staged columns it needs.  ``from_store``
    reads the tables a load wrote.  Reports join on natural keys, which is
    equivalent to joining on surrogate keys because both are unique per
    dimension row, and works with either form.
    """

    tables: dict[str, DataFrame]
    has_keys: bool = False
    created_at: object = None
    staging: Staging | None = None
    _keyed: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_staging(cls, st: Staging, created_at=None) -> "Warehouse":
        fo = fact_orders_candidate(st)
        tables = {
            "dim.customers": dim_customers_candidate(st.customers, st.orders),
            "dim.sellers": dim_sellers_candidate(st.sellers),
            "dim.products": dim_products_candidate(st.products, st.translations),
            "fact.orders": fo,
            "fact.item_lines": typed_lines(st.items).where(
                F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
            ),
        }
        return cls(tables, has_keys=False, created_at=created_at, staging=st)

    @classmethod
    def from_staging_dir(cls, spark: SparkSession, staging_dir: str, created_at=None) -> "Warehouse":
        return cls.from_staging(Staging.read(spark, staging_dir), created_at)

    @classmethod
    def from_store(cls, store: TableStore) -> "Warehouse":
        return cls({spec.name: store.read(spec.name, spec) for spec in SPECS.values()}, has_keys=True)

    def __getitem__(self, name: str) -> DataFrame:
        if name == "fact.order_customer" and name not in self.tables:
            return self.keyed(name)
        if name == "dim.dates" and name not in self.tables:
            self.tables[name] = dim_dates_candidate(self.tables["fact.orders"])
        return self.tables[name]

    @property
    def dim_customers(self) -> DataFrame:
        return self["dim.customers"]

    @property
    def dim_sellers(self) -> DataFrame:
        return self["dim.sellers"]

    @property
    def dim_products(self) -> DataFrame:
        return self["dim.products"]

    @property
    def dim_dates(self) -> DataFrame:
        return self["dim.dates"]

    @property
    def fact_orders(self) -> DataFrame:
        return self["fact.orders"]

    @property
    def fact_item_lines(self) -> DataFrame:
        return self["fact.item_lines"]

    def with_calendar(self, df: DataFrame, date_col: str, attributes: list[str]) -> DataFrame:
        """Attach calendar attributes to rows by date; rows without a calendar day drop out.

        A stored warehouse joins its ``dim.dates``.  Derived from staging, the
        calendar covers every purchase date by construction and its attributes
        are functions of the date, so they are computed on the rows directly
        instead of building the calendar (a second scan of the orders) to join.
        """
        if self.has_keys:
            cal = self.dim_dates.select(F.col("date").alias("_cal_date"), *attributes)
            return df.join(cal, df[date_col] == cal["_cal_date"]).drop("_cal_date")
        columns = calendar_columns(date_col)
        return df.where(F.col(date_col).isNotNull()).withColumns({a: columns[a] for a in attributes})

    def keyed(self, name: str) -> DataFrame:
        """The table with its surrogate keys and ``created_at`` (computed once)."""
        if self.has_keys:
            return self.tables[name]
        if name not in self._keyed:
            spec = SPECS[name]
            if name == "fact.item_lines":
                cand = fact_item_lines_candidate_from_typed(
                    self.tables[name], self.keyed("dim.products"), self.keyed("dim.sellers")
                )
            elif name == "fact.order_customer":
                cand = order_customer_candidate(self.tables["fact.orders"], self.keyed("dim.customers"))
            else:
                cand = self[name]
            self._keyed[name] = finish(cand, spec, self.created_at)
        return self._keyed[name]


def fact_item_lines_candidate_from_typed(lines: DataFrame, dim_products: DataFrame,
                                         dim_sellers: DataFrame) -> DataFrame:
    lines = lookup(lines, dim_products, "product_id", "product_sk")
    return lookup(lines, dim_sellers, "seller_id", "seller_sk")


# -- single-table load jobs -------------------------------------------------
def load_dim_customers(st: Staging, store: TableStore, created_at=None) -> DataFrame:
    return load_table(store, dim_customers_candidate(st.customers, st.orders), DIM_CUSTOMERS, created_at)


def load_dim_sellers(st: Staging, store: TableStore, created_at=None) -> DataFrame:
    return load_table(store, dim_sellers_candidate(st.sellers), DIM_SELLERS, created_at)


def load_dim_products(st: Staging, store: TableStore, created_at=None) -> DataFrame:
    return load_table(store, dim_products_candidate(st.products, st.translations), DIM_PRODUCTS,
                      created_at)


def load_fact_orders(st: Staging, store: TableStore, created_at=None) -> DataFrame:
    return load_table(store, checked_fact_orders(st), FACT_ORDERS, created_at, checked=order_ids(st.orders))


def load_fact_item_lines(st: Staging, store: TableStore, created_at=None) -> DataFrame:
    """Needs the product and seller dimensions in ``store``."""
    cand = fact_item_lines_candidate(st.items, store.read("dim.products"), store.read("dim.sellers"))
    return load_table(store, cand, FACT_ITEM_LINES, created_at)


def load_dim_dates(store: TableStore, created_at=None) -> DataFrame:
    """Needs the order fact in ``store``."""
    return load_table(store, dim_dates_candidate(store.read("fact.orders")), DIM_DATES, created_at)


def load_order_customer(store: TableStore, created_at=None) -> DataFrame:
    """Needs the customer dimension and the order fact in ``store``."""
    orders = store.read("fact.orders")
    cand = order_customer_candidate(orders, store.read("dim.customers"))
    return load_table(store, cand, FACT_ORDER_CUSTOMER, created_at, checked=orders.select("order_id"))
