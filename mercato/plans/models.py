"""Statistical models of review scores, late deliveries and customer segments.

* ``review_score_regression``: ordinary least squares.  One distributed pass
  computes the feature means, a second the centred cross-product matrix
  (a fixed 6 x 6 = 21 sums, whatever the row count); the small system is solved
  on the driver.  Centring keeps the normal equations well conditioned.
* ``late_delivery_classifier``: L2-regularised logistic regression with Spark
  ML on features standardised by their mean and population deviation.
* ``customer_rfm_segments``: k-means (Spark ML) on log-scaled, standardised
  recency, frequency and spend.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.plans.analytics import rfm_values
from mercato.plans.loads import Warehouse
from mercato.runtime import COMPRESSION, scratch_path

REGRESSION_TERMS = ["delivery_delay_days", "delivery_days", "items_value", "freight_value", "item_count"]
CLASSIFIER_TERMS = ["promised_days", "items_value", "freight_value", "item_count"]
L2_PENALTY = 0.01
SEGMENTS = 4
SEED = 7


def _coefficients(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(t, float(c)) for t, c in pairs], "term string, coefficient double")


def _centred_moments(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and centred cross-product matrix of ``cols`` (two passes)."""
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = first["n"]
    means = np.array([first[c] or 0.0 for c in cols], dtype=float)
    centred = [(F.col(c).cast("double") - F.lit(float(m))) for c, m in zip(cols, means)]
    sums = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            sums.append(F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}"))
    row = df.agg(*sums).first()
    m = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            m[i, j] = m[j, i] = row[f"s{i}_{j}"] or 0.0
    return n, means, m


def review_score_regression(wh: Warehouse) -> DataFrame:
    """OLS of review score on delay, duration, order value, freight and line count, with R²."""
    cols = ["review_score", *REGRESSION_TERMS]
    rows = wh.fact_orders.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    n, means, m = _centred_moments(rows, cols)
    sxx, sxy, syy = m[1:, 1:], m[1:, 0], m[0, 0]
    beta = np.linalg.solve(sxx, sxy)
    intercept = means[0] - beta @ means[1:]
    r2 = float(beta @ sxy / syy) if syy else float("nan")
    spark = wh.fact_orders.sparkSession
    return _coefficients(spark, [("intercept", intercept), *zip(REGRESSION_TERMS, beta), ("r2", r2)])


def late_delivery_rows(wh: Warehouse) -> DataFrame:
    """Label and purchase-time features of orders with a known late flag."""
    fo = wh.fact_orders
    return fo.select(
        F.col("is_late_delivery").cast("double").alias("label"),
        F.datediff(F.to_date("estimated_delivery_ts"), F.col("purchase_date")).cast("double").alias("promised_days"),
        F.col("items_value").cast("double").alias("items_value"),
        F.col("freight_value").cast("double").alias("freight_value"),
        F.col("item_count").cast("double").alias("item_count"),
    ).dropna()


def late_delivery_classifier(wh: Warehouse, penalty: float = L2_PENALTY) -> DataFrame:
    """Logistic model of late arrival from facts known at purchase (standardised scale).

    Minimises the mean logistic loss plus ``0.5 * penalty * |w|^2`` (intercept
    not penalised), which is Spark ML's objective with ``regParam=penalty`` and
    no elastic-net mixing.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = late_delivery_rows(wh)
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in CLASSIFIER_TERMS],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in CLASSIFIER_TERMS]).first()
    scaled = rows.select("label", *[
        ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c)
        for c in CLASSIFIER_TERMS
    ])
    data = VectorAssembler(inputCols=CLASSIFIER_TERMS, outputCol="features").transform(scaled)
    # Each optimiser iteration is a pass over the rows: keep the five numbers
    # per order in memory and on disk (recomputed from lineage if lost).
    data = data.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LogisticRegression(
            featuresCol="features", labelCol="label", regParam=penalty, elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
        ).fit(data)
    finally:
        data.unpersist()
    pairs = [("intercept", model.intercept), *zip(CLASSIFIER_TERMS, model.coefficients.toArray())]
    return _coefficients(wh.fact_orders.sparkSession, pairs)


def customer_rfm_segments(wh: Warehouse, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """People grouped into ``k`` behavioural segments by recency, frequency and spend.

    Returns one row per person with the segment number (segments are numbered
    by ascending mean spend, so 0 is the lowest-spend group) and the three
    measures.

    Scaling, clustering and assigning each pass over the people, so their
    measures are computed once and kept in memory and on disk meanwhile.  The
    assigned rows stay in the shared scratch folder.
    """
    values = rfm_values(wh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found, folder = _clustered(values, k, seed), scratch_path(values.sparkSession, "segments")
        found.write.option("compression", COMPRESSION).parquet(folder)
    finally:
        values.unpersist()
    assigned = values.sparkSession.read.schema(found.schema).parquet(folder)
    order = assigned.groupBy("cluster").agg(F.avg("monetary").alias("_spend"))
    ranked = order.select("cluster", (F.row_number().over(Window.orderBy("_spend", "cluster")) - 1).alias("segment"))
    return assigned.join(F.broadcast(ranked), "cluster").select(
        "customer_unique_id", F.col("segment").cast("int").alias("segment"),
        "recency_days", "frequency", "monetary")


def _clustered(values: DataFrame, k: int, seed: int) -> DataFrame:
    """The people with the number of their cluster."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    logged = values.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("lr"),
        F.log1p(F.col("frequency").cast("double")).alias("lf"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("lm"),
    )
    vec = VectorAssembler(inputCols=["lr", "lf", "lm"], outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    training = scaled.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(training)
    finally:
        training.unpersist()
    return model.transform(scaled).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "cluster")
