"""Whitening of embeddings with exact components.

Entries are rounded down to whole steps, so that sums over all vectors are exact
whatever the order in which tasks add them.  Their scatter matrix gives the
components (see ``exact_eigen``); each vector is projected on them and scaled to
variance 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.exact_eigen import largest_components
from mercato.llm.tables import stored

#: Steps of one unit.
STEPS = 1024
DIGIT_BITS = 40


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def _products(steps: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python numbers."""
    total = np.zeros((steps.shape[1],) * 2, dtype=object)
    top = np.abs(steps).max(axis=1)
    small = steps[top < 1 << 24]
    # so many rows at once that their float sums stay exact
    block = int((1 << 53) // max(float(top[top < 1 << 24].max(initial=1)) ** 2, 1))
    for start in range(0, len(small), block):
        part = small[start:start + block]
        total += (part.T @ part).astype(np.int64).astype(object)
    for row in steps[top >= 1 << 24]:
        whole = np.array([int(v) for v in row], dtype=object)
        total += np.outer(whole, whole)
    return total


def _steps(vectors: pa.Array, size: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * STEPS)


def moments(vectors: DataFrame, size: int) -> list[list[int]]:
    """Exact sums of products of (1, steps...) over all rows of a column of vectors of ``size`` doubles.

    Each sum travels as digits of DIGIT_BITS bits, the last one signed, so it may have any length.
    """
    upper = np.triu_indices(size + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            steps = _steps(batch.column(0), size)
            if len(steps):
                total += _products(np.concatenate([np.ones((len(steps), 1)), steps], axis=1))
        rows = []
        for slot, value in enumerate(total[upper]):
            digit = 0
            while not -(1 << DIGIT_BITS) < value < 1 << DIGIT_BITS:
                rows.append((slot, digit, value & ((1 << DIGIT_BITS) - 1)))
                value, digit = value >> DIGIT_BITS, digit + 1
            rows.append((slot, digit, value))
        slots, digits, values = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots, pa.int32()), pa.array(digits, pa.int32()), pa.array(values, pa.int64())], ["slot", "digit", "held"]
        )

    sums = [0] * len(upper[0])
    found = vectors.mapInArrow(add, "slot int, digit int, held long").groupBy("slot", "digit").agg(F.sum("held"))
    for slot, digit, held in found.collect():
        sums[slot] += held << (DIGIT_BITS * digit)
    whole = [[0] * (size + 1) for _ in range(size + 1)]
    for i, j, value in zip(*(u.tolist() for u in upper), sums):
        whole[i][j] = whole[j][i] = value
    return whole


def _projected(vector: Column, sums: list[int], count: int, scaled: np.ndarray) -> Column:
    """Struct of the exact ``deviation`` and the ``whitened`` coordinates of a vector column."""
    total, squares = np.array(sums, dtype=object), sum(s * s for s in sums)
    mean = np.array([s / count for s in sums])

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        steps = np.floor(np.stack(vectors.to_list()).astype(np.float64) * STEPS)
        whole = np.vectorize(int, otypes=[object])(steps)
        deviation = count * (count * (whole * whole).sum(1) - 2 * (whole @ total)) + squares
        return pd.DataFrame({
            "deviation": [Decimal(d) if d < 10 ** 38 else None for d in deviation],
            "whitened": list((steps - mean) @ scaled),
        })

    return project(vector)


def whiten(
    spark: SparkSession, embeddings: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8,
) -> DataFrame:
    """Coordinates of every vector on the main components, with mean 0 and variance 1.

    Returns ``id``, ``n`` (vectors taken), ``deviation`` (n squared times the squared
    distance from the mean, in steps; NULL beyond 38 digits), ``whitened`` (array by falling
    variance), ``explained`` (array, each component's share of the variance) and
    ``identity_error`` (largest difference between the covariance of ``whitened``
    and the identity).  Rows whose vector is NULL, empty or has a NULL or
    non-finite entry are left out, as are vectors of another length than most
    (of equally frequent lengths the larger one stays).  Repeated rows and NULL ids
    count like others.  Directions without variance are no components, so the
    arrays can be shorter; without any the result is empty.
    """
    rows = embeddings.select(
        embeddings[id_col].alias("id"), embeddings[vector_col].cast("array<double>").alias("vector")
    ).where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    commonest = sizes.first()
    schema = (
        "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    )
    nothing = embeddings.where("false").select(
        embeddings[id_col].alias("id"), F.from_json(F.lit(None).cast("string"), schema).alias("found")
    ).select("id", "found.*")
    if commonest is None:
        return nothing
    rows = rows.where(F.size("vector") == commonest["size"])
    whole = moments(rows.select("vector"), commonest["size"])
    count, sums = whole[0][0], whole[0][1:]
    # count ** 2 times the covariance
    scatter = [[count * v - s * t for v, t in zip(row[1:], sums)] for s, row in zip(sums, whole[1:])]
    found = largest_components(spark, scatter, components)
    if not found:
        return nothing
    scaled = np.array([[x * count / math.sqrt(value) for x in vector] for value, _, vector in found]).T
    projected = stored(
        spark, rows.select("id", _projected(F.col("vector"), sums, count, scaled).alias("found")).select("id", "found.*"),
        "whitened",
    )
    pairs = [(i, j) for i in range(len(found)) for j in range(i, len(found))]
    covariance = projected.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    return projected.select(
        "id", F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(share) for _, share, _ in found]).alias("explained"), F.lit(error).alias("identity_error"),
    )
