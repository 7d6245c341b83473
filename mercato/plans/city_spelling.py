"""City names that are probably one city with a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import clean_text, clean_upper, composed, last_token, without_accents


def city_addresses(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Number of different addresses per state and city, customers and sellers together."""
    def places(df: DataFrame, key: str, kind: str) -> DataFrame:
        return df.select(clean_text(key).alias("id"), composed(clean_upper(f"{kind}_city")).alias("city"),
                         last_token(f"{kind}_state").alias("state")).distinct()

    both = places(customers, "customer_unique_id", "customer").unionAll(places(sellers, "seller_id", "seller"))
    return both.where("city <> '' AND state <> ''").groupBy("state", "city").agg(F.count(F.lit(1)).alias("addresses"))


def city_spelling_pairs(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pairs of a state's cities that are equal without accents or one typing error apart.

    Names one error apart have a form in common once at most one character is left
    out of each.  Only names that share such a form are compared, so the work
    grows with the number of names and not with its square.
    """
    cities = city_addresses(customers, sellers).withColumn("plain", without_accents("city"))
    left_out = F.transform(
        F.sequence(F.lit(1), F.length("plain")),
        lambda i: F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain"))),
    )
    forms = cities.withColumn("form", F.explode(F.array_distinct(F.concat(F.array("plain"), left_out))))
    a = forms.select("state", "form", *[F.col(c).alias(f"a_{c}") for c in ("city", "plain", "addresses")])
    b = forms.select("state", "form", *[F.col(c).alias(f"b_{c}") for c in ("city", "plain", "addresses")])
    met = a.join(b, ["state", "form"]).where("a_city < b_city").drop("form").distinct()
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length("a_plain") - 1, F.lit(1))),
        lambda i: F.concat(F.substring("a_plain", F.lit(1), i - 1), F.substring("a_plain", i + 1, F.lit(1)), F.substring("a_plain", i, F.lit(1)),
                           F.substring("a_plain", i + 2, F.length("a_plain"))) == F.col("b_plain"),
    )
    near = (F.levenshtein("a_plain", "b_plain") <= 1) | ((F.length("a_plain") == F.length("b_plain")) & swapped)
    likely = F.col("a_addresses") >= F.col("b_addresses")
    return met.where(near).select(
        "state", F.when(likely, F.col("b_city")).otherwise(F.col("a_city")).alias("city"),
        F.when(likely, F.col("a_city")).otherwise(F.col("b_city")).alias("likely_city"),
        (F.col("a_plain") != F.col("b_plain")).cast("int").alias("errors"),
        F.least("a_addresses", "b_addresses").alias("addresses"), F.greatest("a_addresses", "b_addresses").alias("likely_addresses"),
    )
