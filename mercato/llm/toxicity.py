"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A text has a feature for every distinct word and for every distinct word start
in it.  Only features typical of toxic texts have a weight, so that clean text
around toxic words takes nothing away.  All grades share one weight per feature;
ordered thresholds on the sum of the weights divide the grades.  The model is fitted on a bounded sample of
labelled texts and sent to the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import stored

#: Bytes of a word that make up its start.
START = 5

#: Turns ASCII characters that are no letters into spaces.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def text_features(text: str | None) -> set[bytes]:
    """Distinct words, and distinct starts of longer words, marked by a trailing star."""
    words = set((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())
    return words | {word[:START] + b"*" for word in words if len(word) >= START}


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and the thresholds between neighbouring grades."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def above(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text's grade lies above each threshold."""
        known = self.weights.keys()
        score = np.array([sum(self.weights[f] for f in text_features(t) & known) for t in texts], dtype=float)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score[:, None], -50, 50)))


def _with_features(texts: DataFrame) -> DataFrame:
    """Replace ``body`` by the text's ``features``; ``texts`` has ``id``, ``toxic`` and ``body``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(text_features(t.as_py())) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.binary()))], ["id", "toxic", "features"]
            )

    return texts.mapInArrow(extract, f"id {dict(texts.dtypes)['id']}, toxic boolean, features array<binary>")


def _informative(sample: DataFrame, n_toxic: int, n_other: int, most: int) -> list[bytes]:
    """Features that toxic texts have most more often than others, in units of the difference's error."""
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o")
    )
    total = n_toxic + n_other
    contrast = (
        f"(t / {n_toxic} - o / {n_other}) / "
        f"sqrt(greatest((t + o) / {total} * (1 - (t + o) / {total}), 1e-9D) * (1D / {n_toxic} + 1D / {n_other}))"
    )
    chosen = counts.where(F.col("t") + F.col("o") >= max(2, total // 2000)).selectExpr("feature", f"{contrast} AS contrast")
    rows = chosen.where("contrast > 4").orderBy(F.desc("contrast"), "feature").limit(most).collect()
    return [bytes(r["feature"]) for r in rows]


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_features: int, n_grades: int, steps: int = 400,
                ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights, none below 0, and rising thresholds that maximise the likelihood of the grades.

    ``rows`` holds the feature numbers of each text.  The grade is above threshold
    k with probability sigmoid(score - threshold k).
    """
    lengths = np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(len(rows)), lengths)
    feature = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    # the first threshold, then the logs of the distances to the next ones
    values = np.zeros(n_features + n_grades - 1)
    moment, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, shape = values[:n_features], values[n_features:]
        thresholds = np.cumsum(np.concatenate((shape[:1], np.exp(shape[1:]))))
        score = np.bincount(owner, weights[feature], len(rows))
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        padded = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        index = np.arange(len(rows))
        high, low = padded[index, grades], padded[index, grades + 1]
        likelihood = np.maximum(high - low, 1e-12)
        pull = (high * (1 - high) - low * (1 - low)) / likelihood
        slopes = np.zeros((len(rows), n_grades + 1))
        slopes[index, grades] -= high * (1 - high) / likelihood
        slopes[index, grades + 1] += low * (1 - low) / likelihood
        by_threshold = slopes[:, 1:-1].sum(0)
        tail = by_threshold[::-1].cumsum()[::-1]
        gradient = np.concatenate((
            np.bincount(feature, pull[owner], n_features) / len(rows) - ridge * weights,
            tail[:1] / len(rows), tail[1:] * np.exp(shape[1:]) / len(rows),
        ))
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        values = values + 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
        values[:n_features] = np.maximum(values[:n_features], 0)
    shape = values[n_features:]
    return values[:n_features], np.cumsum(np.concatenate((shape[:1], np.exp(shape[1:]))))


def fit_severity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", sample_rows: int = 8000, max_features: int = 4000,
) -> SeverityModel:
    """Fit grades 0 (not toxic), 1 (toxic) and 2 (heavily toxic) from yes/no labels.

    At most ``sample_rows`` labelled documents, chosen by a hash of their id, are
    used, and of their features the ``max_features`` that tell most.  Only these
    come to the driver.  A toxic text counts as heavily toxic when it holds more of
    them than the median toxic text.  Rows without an id, a text or a label are
    not used; without any toxic or any other sample the model gives every text
    grade 0.
    """
    chosen = (
        labels.select(labels[id_col].alias("id"), (labels[label_col] > 0).alias("toxic")).dropna()
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows)
    )
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("body")).dropna()
    # the sample is bounded, so it can be sent to every task
    sample = stored(spark, _with_features(texts.join(F.broadcast(chosen), "id").select("id", "toxic", "body")), "toxicity-sample")
    n_toxic, n_other = sample.select(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_other:
        return SeverityModel({}, (20.0, 21.0))
    names = _informative(sample, n_toxic, n_other, max_features)
    number = {f: i for i, f in enumerate(names)}

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[number[f] for f in features if f in number] for features in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["id", "toxic", "known"]
            )

    rows = sample.mapInArrow(known, f"id {dict(sample.dtypes)['id']}, toxic boolean, known array<bigint>").toPandas()
    rows = rows.iloc[np.lexsort((rows["known"].map(len), rows["id"]))]
    toxic, found = rows["toxic"].to_numpy(dtype=bool), rows["known"].map(len).to_numpy()
    grades = np.where(toxic, 1 + (found > np.median(found[toxic])), 0)
    weights, thresholds = fit_ordinal([np.asarray(k, np.int64) for k in rows["known"]], grades, len(names), 3)
    return SeverityModel(dict(zip(names, weights.tolist())), tuple(thresholds.tolist()))


def expected_severity(text: Column, model: SeverityModel) -> Column:
    """Struct of ``severity`` (expected grade), ``toxic_probability`` and ``grade`` (most likely)."""

    @F.pandas_udf("severity double, toxic_probability double, grade int")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            above = model.above(texts.tolist())
            shares = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]), axis=1)
            yield pd.DataFrame({
                "severity": above.sum(1), "toxic_probability": above[:, 0], "grade": shares.argmax(1).astype("int32"),
            })

    return score(text)


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, *, id_col: str = "doc_id", text_col: str = "text", limit: float = 0.5
) -> DataFrame:
    """One row per input row: id, severity, probability, grade, and ``toxic`` above ``limit``.

    NULL and empty texts have no features and so the grade of plain texts;
    repeated rows are scored one by one; extra columns are ignored.
    """
    scored = docs.select(docs[id_col].alias("doc_id"), expected_severity(docs[text_col], model).alias("s"))
    return scored.select("doc_id", "s.*", (F.col("s.toxic_probability") > limit).alias("toxic"))
