"""Draw the documents that resemble a target collection.

Words are hashed into buckets.  A bucket's gain says how much more frequent it
is in the target texts than in the documents; a document's weight is the sum of
the gains of its words.  Noise that depends only on the document's id is added
(the Gumbel trick), so that taking the highest scores draws documents without
replacement with probabilities that follow their weights, and draws the same
ones each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.radix_rank import radix_ranked
from mercato.llm.tables import stored
from mercato.llm.words import word_blocks
from mercato.operators.keys import surrogate_key

BUCKETS = 10_000
#: Distinct features whose buckets a task remembers.
REMEMBERED = 1 << 19

#: Bytes of the folded text: A-Z in lower case, a space for ASCII that is neither letter nor digit.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


class _Buckets(dict):
    """Bucket of every feature seen lately."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.buckets
        return bucket

    def of(self, features: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def features(text: bytes | None, longest_run: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of 1 to ``longest_run`` words, in lists, each with the length of its runs."""
    before: list[bytes] = []
    for words in word_blocks((text or b"").translate(_FOLD)):
        yield 1, words
        near = before + words
        for n in range(2, longest_run + 1):
            run = near[max(len(before) - n + 1, 0):]
            yield n, [b" ".join(r) for r in zip(*(run[i:] for i in range(n)))]
        before = near[-(longest_run - 1):] if longest_run > 1 else []


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, runs in features(text.as_py(), longest_run):
                    found += np.bincount(known.of(runs), minlength=buckets)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bucket", "held"])

    rows = texts.select(texts[text_col].cast("binary").alias("text")).mapInArrow(count, "bucket long, held long")
    total = np.zeros(buckets, np.int64)
    for bucket, held in rows.groupBy("bucket").agg(F.sum("held")).collect():
        total[bucket] = held
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and documents, rounded down."""
    size, s_all, t_all = len(documents), float(documents.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
        for s, t in zip(documents.astype(float).tolist(), target.astype(float).tolist())
    ], dtype=np.int64)


def weight(text: Column, gains: np.ndarray, longest_run: int) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight`` of a text column."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Buckets(len(gains))
        for texts in batches:
            rows = np.zeros((len(texts), 3), np.int64)
            for row, text in zip(rows, texts):
                for n, runs in features(text, longest_run):
                    row += (len(runs) if n == 1 else 0, len(runs), gains[known.of(runs)].sum())
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    target_text_col: str = "text", percent: int = 10, min_words: int = 20, buckets: int = BUCKETS,
    longest_run: int = 1, seed: int = 2024, carry: tuple[str, ...] = (),
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, the best scores first.

    Returns one row per input row: ``id``, ``n_words``, ``n_features``, ``weight``,
    ``score``, ``rank`` (1 for the best score; NULL for rows not drawn) and the
    ``carry`` columns as ``carried`` (struct).  Equal scores go to the smaller id,
    numeric or text, NULL last; repeated rows take part each for themselves.  NULL
    and empty texts have no features and weight 0.  Without target texts rare
    words count most; an empty table gives an empty result.
    """
    gains = bucket_gains(
        bucket_counts(docs, text_col, buckets, longest_run), bucket_counts(target, target_text_col, buckets, longest_run)
    )
    noise = F.expr(
        f"floor(-1000 * ln(-ln((CAST(conv(substr(sha2(concat('{seed}:', coalesce(CAST(id AS string), '')), 256), 1, 8),"
        " 16, 10) AS bigint) + 0.5D) / 4294967296)))"
    )
    scored = docs.select(
        docs[id_col].alias("id"), weight(docs[text_col], gains, longest_run).alias("found"),
        *([F.struct(*[docs[c] for c in carry]).alias("carried")] if carry else []),
    ).select(
        "id", "found.*", (F.col("found.weight") + noise).alias("score"), *(["carried"] if carry else [])
    )
    scored = stored(spark, scored, "resampling-scores")
    enough = scored.where(F.col("n_words") >= min_words)
    drawn = enough.count() * percent // 100
    if scored.schema["id"].dataType.typeName() in ("long", "integer", "short", "byte"):
        enough = enough.withColumn("id_order", F.col("id").cast("long"))
    else:
        enough = surrogate_key(enough, [F.col("id").asc_nulls_last()], "id_order", ["score"])
    # Compared as unsigned numbers: the highest score first, then ids from the lowest, NULL after all others.
    top_bit = F.lit(-(1 << 63))
    enough = enough.select(
        *scored.columns, F.bitwise_not(F.col("score").bitwiseXOR(top_bit)).alias("by_score"),
        F.col("id").isNull().cast("long").alias("by_absence"),
        F.coalesce("id_order", F.lit(0)).bitwiseXOR(top_bit).alias("by_id"),
    )
    ranked = radix_ranked(spark, enough, ["by_score", "by_absence", "by_id"])
    return ranked.select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    )
