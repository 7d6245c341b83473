"""Staging and warehouse schemas, keys, required columns and declared widths."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Staged extracts: every column is text; loaded_at (landing time) is typed.
STAGING_COLUMNS: dict[str, list[str]] = {
    "stg_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    "stg_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "loaded_at",
    ],
    "stg_order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value", "loaded_at",
    ],
    "stg_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value", "loaded_at",
    ],
    "stg_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
        "loaded_at",
    ],
    "stg_products": [
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "stg_translations": ["product_category_name", "product_category_name_english"],
    "stg_sellers": [
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    ],
}

STAGING_TABLES: list[str] = list(STAGING_COLUMNS)

# Landing-time column, the only typed staging column.
LOADED_AT = "loaded_at"


def staging_schema(table: str) -> T.StructType:
    """Explicit all-text schema of a staged table (loaded_at is a timestamp)."""
    fields = []
    for name in STAGING_COLUMNS[table]:
        dtype = T.TimestampNTZType() if name == LOADED_AT else T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


MONEY = T.DecimalType(18, 2)
LONG, INT, STR, DATE, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: qualified name, typed columns, key and constraints."""

    name: str
    columns: list[tuple[str, T.DataType]]
    key: list[str]
    required: list[str]
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def namespace(self) -> str:
        return self.name.split(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.split(".")[1]


ID_WIDTH = 50

DIM_CUSTOMERS = TableSpec(
    "dim.customers",
    [("customer_sk", LONG), ("customer_unique_id", STR), ("city", STR), ("state", STR),
     ("zipcode", INT), ("first_order_date", DATE), ("last_order_date", DATE),
     ("total_orders", INT), ("created_at", TS)],
    key=["customer_unique_id"],
    required=["customer_sk", "customer_unique_id"],
    widths={"customer_unique_id": ID_WIDTH, "city": 100, "state": 2},
)

DIM_SELLERS = TableSpec(
    "dim.sellers",
    [("seller_sk", LONG), ("seller_id", STR), ("city", STR), ("state", STR),
     ("zipcode", INT), ("created_at", TS)],
    key=["seller_id"],
    required=["seller_sk", "seller_id"],
    widths={"seller_id": ID_WIDTH, "city": 100, "state": 2},
)

PRODUCT_SIZE_COLUMNS = [
    "product_name_length", "product_description_length", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]

DIM_PRODUCTS = TableSpec(
    "dim.products",
    [("product_sk", LONG), ("product_id", STR), ("product_category_name_pt", STR),
     ("product_category_name_en", STR)]
    + [(c, INT) for c in PRODUCT_SIZE_COLUMNS]
    + [("created_at", TS)],
    key=["product_id"],
    required=["product_sk", "product_id"],
    widths={"product_id": ID_WIDTH, "product_category_name_pt": 100,
            "product_category_name_en": 100},
)

DIM_DATES = TableSpec(
    "dim.dates",
    [("date_sk", INT), ("date", DATE), ("year", INT), ("quarter", INT), ("month", INT),
     ("month_name", STR), ("day_of_month", INT), ("day_of_week", INT), ("day_name", STR),
     ("week_of_year", INT), ("is_weekend", BOOL), ("created_at", TS)],
    key=["date"],
    required=["date_sk", "date", "year", "quarter", "month", "month_name", "day_of_month",
              "day_of_week", "day_name", "week_of_year", "is_weekend"],
    widths={"month_name": 15, "day_name": 10},
)

FACT_ORDERS = TableSpec(
    "fact.orders",
    [("order_sk", LONG), ("order_id", STR), ("customer_id", STR), ("customer_unique_id", STR),
     ("order_status", STR), ("purchase_ts", TS), ("approved_ts", TS),
     ("delivered_carrier_ts", TS), ("delivered_customer_ts", TS), ("estimated_delivery_ts", TS),
     ("purchase_date", DATE), ("delivered_date", DATE), ("delivery_days", INT),
     ("delivery_delay_days", INT), ("is_late_delivery", BOOL), ("item_count", INT),
     ("items_value", MONEY), ("freight_value", MONEY), ("total_paid", MONEY),
     ("payment_count", INT), ("max_installments", INT), ("paid_credit_card", MONEY),
     ("paid_boleto", MONEY), ("paid_voucher", MONEY), ("paid_debit_card", MONEY),
     ("review_score", INT), ("has_review_comment", BOOL), ("created_at", TS)],
    key=["order_id"],
    required=["order_sk", "order_id"],
    widths={"order_id": ID_WIDTH, "customer_id": ID_WIDTH, "customer_unique_id": ID_WIDTH,
            "order_status": 30},
)

FACT_ITEM_LINES = TableSpec(
    "fact.item_lines",
    [("item_line_sk", LONG), ("order_id", STR), ("order_item_id", INT), ("product_id", STR),
     ("seller_id", STR), ("product_sk", LONG), ("seller_sk", LONG), ("shipping_limit_ts", TS),
     ("price", MONEY), ("freight_value", MONEY), ("created_at", TS)],
    key=["order_id", "order_item_id"],
    required=["item_line_sk", "order_id", "order_item_id"],
    widths={"order_id": ID_WIDTH, "product_id": ID_WIDTH, "seller_id": ID_WIDTH},
)

FACT_ORDER_CUSTOMER = TableSpec(
    "fact.order_customer",
    [("order_id", STR), ("customer_id", STR), ("customer_unique_id", STR),
     ("customer_sk", LONG), ("created_at", TS)],
    key=["order_id"],
    required=["order_id"],
    widths={"order_id": ID_WIDTH, "customer_id": ID_WIDTH, "customer_unique_id": ID_WIDTH},
)

WAREHOUSE_TABLES: list[TableSpec] = [
    DIM_CUSTOMERS, DIM_SELLERS, DIM_PRODUCTS, DIM_DATES,
    FACT_ORDERS, FACT_ITEM_LINES, FACT_ORDER_CUSTOMER,
]

SPECS: dict[str, TableSpec] = {spec.name: spec for spec in WAREHOUSE_TABLES}
