"""A small hand-checked staging set (made up for the tests) with dirty values.

Values are written as staged: quotes are part of the value, an empty field is
an empty string and columns not listed are NULL.
"""

from __future__ import annotations

import os
from datetime import datetime

from mercato.schemas import STAGING_COLUMNS, staging_schema

LOADED = datetime(2018, 6, 1, 2, 0, 0)

ROWS = {
    "stg_customers": ("customer_id|customer_unique_id|customer_zip_code_prefix|customer_city|customer_state", [
        '"c1"|"u1"|"01037"|sao paulo|SP',
        "c2| u1 |29000|vitoria|ES",
        "c3|u1|abc|sao paulo|SP",
        "c4|u2|20000|niteroi|RJ",
        "c5|u2|20000|niteroi|RJ",
        "c6|u3|30000|betim|mg",
    ]),
    "stg_orders": ("order_id|customer_id|order_status|order_purchase_timestamp|order_delivered_customer_date|order_estimated_delivery_date", [
        '"o1"|c1|delivered|2017-12-30 23:00:00|2018-01-10 09:00:00|2018-01-10 00:00:00',
        "o2|c2|delivered|2018-01-02 01:00:00|2018-01-25 12:00:00|2018-01-10 00:00:00",
        "o3|c3|delivered|2018-03-01 10:00:00|2018-03-05 10:00:00|2018-03-23 00:00:00",
        "o4|c4|canceled|2018-04-01 08:00:00||2018-04-20 00:00:00",
        "o5|c5|delivered|2018-04-01 09:00:00|2018-04-26 10:00:00|2018-04-10 00:00:00",
        "o6|c9|delivered|2018-05-01 09:00:00|2018-05-03 10:00:00|bad",
    ]),
    "stg_order_items": ("order_id|order_item_id|product_id|seller_id|price|freight_value", [
        'o1|1|p1|s1|"100.00"|10.00',
        "o2|1|p2|s1|50.00|5.00",
        "o2|2|p2|s1|50.00|5.00",
        "o2|3|p3|s1|20.00|2.00",
        "o3|1|p3|s2|30.00|3.00",
        "o3|x|p3|s2|7.00|1.00",
        "o4|1|p4|s2|40.00|",
        "o5|1|p9|s9|60.00|6.00",
    ]),
    "stg_payments": ("order_id|payment_type|payment_installments|payment_value", [
        "o1|credit_card|3|100.00",
        'o1|"voucher"|1|10.00',
        "o2|boleto|1|132.00",
        "o3|debit_card|1|41.00",
        "o4|not_defined|1|40.00",
        "o6|credit_card|2|20.00",
    ]),
    "stg_reviews": ("order_id|review_score|review_comment_message|review_creation_date", [
        "o1|2||2018-01-11 00:00:00",
        'o1|5|"ok"|2018-01-12 00:00:00',
        'o2|1|""|2018-01-26 00:00:00',
        "o2|5|undated|bad",
        "o3|4||2018-03-06 00:00:00",
        "o5|1|late|2018-04-27 00:00:00",
        "o6|3||2018-05-04 00:00:00",
    ]),
    "stg_products": ("product_id|product_category_name|product_weight_g", [
        "p1|beleza|499",
        'p2|"beleza"|500',
        "p3|moveis|501",
        "p4||n/a",
    ]),
    "stg_translations": ("product_category_name|product_category_name_english", [
        "beleza|beauty",
    ]),
    "stg_sellers": ("seller_id|seller_zip_code_prefix|seller_city|seller_state", [
        '"s1"|01037|campinas|sp',
        "s1|1037|CAMPINAS|SP",
        's2|20000|"rio|rio de janeiro, brasil", rj',
    ]),
}


def _parse(header: str, lines: list[str]) -> list[dict]:
    cols = header.split("|")
    rows = []
    for line in lines:
        if line.startswith('s2|20000|"rio|'):
            values = ["s2", "20000", '"rio', 'rio de janeiro, brasil", rj']
        else:
            values = line.split("|")
        rows.append(dict(zip(cols, values)))
    return rows


def write_golden(spark, folder: str, overrides: dict[str, list[str]] | None = None) -> str:
    """Write the golden staged tables (optionally with replaced rows) as Parquet."""
    overrides = overrides or {}
    for table, (header, lines) in ROWS.items():
        rows = _parse(header, overrides.get(table, lines))
        cols = STAGING_COLUMNS[table]
        data = [tuple(LOADED if c == "loaded_at" else r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, staging_schema(table)).coalesce(1).write.parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder
