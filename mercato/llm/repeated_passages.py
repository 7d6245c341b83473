"""Passages that several texts share, by a sparse suffix array.

Of all suffixes of a text only those at minimisers are kept: positions whose
next few words have the smallest hash in some window.  Texts that share a long
passage keep the same positions in it.

The kept suffixes are sorted over all partitions by their first words, so that
suffixes with a common beginning are neighbours, and each is compared with the
ones beside it, also across the borders of partitions.  A match is then extended
to the left and to the right: the suffixes that start up to a window before it
are sorted in the same way, and neighbours that agree over the shortest passage
that counts are parts of a repeated passage.  The neighbour with the longest
match to the right need not be the one that matches to the left, so one
comparison with the neighbour would miss passages that this finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import stored

#: Words whose hash decides which positions are minimisers (at most four), and positions per window.
ANCHOR, WINDOW = 4, 24

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class WordHashes:
    """Hashes of all runs of words of a text, from running sums."""

    def __init__(self, text: str | None):
        words = (text or "").encode("utf-8", "replace").split()
        self.n = len(words)
        hashes = self.words = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        self.back, self.sums = np.ones(self.n + 1, np.uint64), np.zeros(self.n + 1, np.uint64)
        self.back[1:] = np.cumprod(np.full(self.n, _INVERSE, np.uint64))
        powers = np.cumprod(np.full(self.n, _BASE, np.uint64)) * np.uint64(_INVERSE)
        self.sums[1:] = np.cumsum(hashes * powers)

    def runs(self, starts: np.ndarray, length: int) -> np.ndarray:
        x = (self.sums[starts + length] - self.sums[starts]) * self.back[starts]
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))

    def leading(self, starts: np.ndarray) -> np.ndarray:
        """Sort key of the suffixes at ``starts``: 16 bits of each of their first words, in order."""
        key = np.zeros(len(starts), np.uint64)
        for i in range(ANCHOR):
            key = (key << np.uint64(16)) | (self.words[starts + i] >> np.uint64(48))
        return key


def kept_suffixes(hashes: WordHashes, min_words: int) -> np.ndarray:
    """Positions of the minimisers whose first words can lie in a passage that counts.

    Every passage of ``min_words`` words has a kept position among its first
    ``WINDOW``, followed by at least ``min_words - WINDOW + 1`` words of it.
    """
    if hashes.n < min_words:
        return np.zeros(0, dtype=np.int64)
    low = np.uint64(0xFFFFFFFF)
    place = np.arange(hashes.n - ANCHOR + 1)
    least = (hashes.runs(place, ANCHOR) & ~low) | place.astype(np.uint64)
    span = 1
    while 2 * span <= WINDOW:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < WINDOW:
        least = np.minimum(least[:span - WINDOW], least[WINDOW - span:])
    kept = np.unique(least & low).astype(np.int64)
    return kept[kept + min_words - WINDOW + 1 <= hashes.n]


def _map(rows: DataFrame, schema: str, columns) -> DataFrame:
    """Apply ``columns`` to each batch, giving Arrow arrays in the order of ``schema``."""
    names = [part.strip().split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_arrays(columns(batch.slice(at, 256)), names)

    return rows.mapInArrow(run, schema)


def repeated_passages(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """Texts that share a passage of at least ``min_words`` words with another text.

    Returns one row per such input row: ``doc_id``, ``n_words``, ``copies`` (rows with
    the same text), ``repeated_words`` and ``passages`` (array of start and end, in
    words).  All of a text with copies is repeated.  Repeats inside one text do not
    count.  NULL and short texts have no passages; rows without an id take part;
    an empty table gives no rows.
    """
    head = min_words - WINDOW + 1
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("body")).select(
        "doc_id", F.xxhash64("body").alias("text"), "body"
    )
    id_type = dict(rows.dtypes)["doc_id"]

    def suffixes(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes = [WordHashes(t.as_py()) for t in batch.column(2)]
        kept = [kept_suffixes(h, min_words) for h in hashes]
        return [
            batch.column(0), batch.column(1), pa.array([h.n for h in hashes], pa.int64()),
            pa.array([k.tolist() for k in kept], pa.list_(pa.int64())),
            pa.array([h.leading(k).view(np.int64).tolist() for h, k in zip(hashes, kept)], pa.list_(pa.int64())),
            pa.array([h.runs(k, head).view(np.int64).tolist() for h, k in zip(hashes, kept)], pa.list_(pa.int64())),
        ]

    lists = "places array<bigint>, leading array<bigint>, heads array<bigint>"
    texts = stored(
        spark, _map(rows, f"doc_id {id_type}, text bigint, n_words bigint, {lists}", suffixes), "passage-suffixes",
    ).where(f"n_words >= {min_words}")
    # copies of a text are looked at once
    single = texts.groupBy("text").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.max("n_words").alias("n_words"),
        *[F.first(c).alias(c) for c in ("places", "leading", "heads")],
    )
    single = stored(spark, single, "passage-texts")
    suffix = single.select("text", F.explode(F.arrays_zip("leading", "heads", "places")).alias("s")).select(
        F.col("s.leading").alias("leading"), F.col("s.heads").alias("run"), "text", F.col("s.places").alias("place")
    )
    suffix = stored(spark, suffix, "passage-array")
    matched = matching_neighbours(spark, suffix, "leading", "run").groupBy("text").agg(F.collect_list("place").alias("places"))
    matched = single.select("text", "first_id").join(matched, "text").withColumnRenamed("text", "of_text")

    def windows(batch: pa.RecordBatch) -> list[pa.Array]:
        owners, starts, runs = [], [], []
        for text, body, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            hashes = WordHashes(body.as_py())
            near = np.unique(np.array(places)[:, None] - np.arange(WINDOW))
            near = near[(near >= 0) & (near + min_words <= hashes.n)]
            owners.append(np.full(len(near), text))
            starts.append(near)
            runs.append(hashes.runs(near, min_words).view(np.int64))
        return [pa.array(np.concatenate(x), pa.int64()) for x in (owners, runs, starts)]

    around = rows.join(matched, F.expr("text = of_text AND doc_id <=> first_id")).select("text", "body", "places")
    window = stored(spark, _map(around, "text bigint, run bigint, place bigint", windows), "passage-windows")
    last = "size(starts) - 1"
    spans = (
        matching_neighbours(spark, window, "run").groupBy("text").agg(F.sort_array(F.collect_set("place")).alias("starts"))
        .selectExpr(
            "text AS of_text",
            f"filter(starts, (s, k) -> k = 0 OR s > starts[greatest(k - 1, 0)] + {min_words}) AS begins",
            f"transform(filter(starts, (s, k) -> k = {last} OR starts[least(k + 1, {last})] > s + {min_words}), s -> s + {min_words}) AS ends",
        )
        .selectExpr("of_text", "zip_with(begins, ends, (b, e) -> struct(b AS start, e AS end)) AS passages")
    )
    found = single.select("text", "copies", "n_words").join(spans, F.expr("text = of_text"), "left").selectExpr(
        "text AS of_text", "copies",
        "CASE WHEN copies > 1 THEN array(struct(0L AS start, n_words AS end)) ELSE passages END AS passages",
    ).where("passages IS NOT NULL")
    # read from files, so that Spark can split a text with very many copies
    found = stored(spark, found, "passages-found")
    return texts.join(found, F.expr("text = of_text")).selectExpr(
        "doc_id", "n_words", "copies",
        "aggregate(passages, 0L, (t, p) -> t + p.end - p.start) AS repeated_words", "passages",
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows (``run``, ``text``, ``place``) of a partition with their neighbours.

    Gives the rows whose run has several texts (``sure``) and those that only
    other partitions can decide: the partition's first and last run with one text.
    Rows without a place tell the texts at both ends of these two runs.  What is
    held back at a time is one text's part of one run.
    """
    def rows(run, text, place, sure):
        return pa.RecordBatch.from_arrays(
            [pa.array(run), pa.array(text), place if isinstance(place, pa.Array) else pa.array(place), pa.array(np.full(len(run), sure))],
            ["run", "text", "place", "sure"],
        )

    def ends(run, low, high):
        return rows(np.array([run, run]), np.array([low, high]), pa.nulls(2, pa.int64()), False)

    held = [np.zeros(0, np.int64)] * 3
    first = current = None  # the run that opened the partition; run, lowest and highest text of the one being read
    for batch in batches:
        new = [column.to_numpy() for column in batch.columns]
        if not len(new[0]):
            continue
        run, text, place = (np.concatenate(pair) for pair in zip(held, new))
        begins = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        stops = np.r_[begins[1:], len(run)]
        low, high = text[begins], text[stops - 1]
        if current is None:
            first = run[0]
        elif current[0] == run[0]:
            low[0] = current[1]
        elif current[0] == first:
            yield ends(*current)
        shared = low < high
        if run[0] == first and len(begins) > 1:
            yield ends(first, low[0], high[0])
            if not shared[0]:
                yield rows(run[:stops[0]], text[:stops[0]], place[:stops[0]], False)
        take = np.repeat(shared, stops - begins)
        yield rows(run[take], text[take], place[take], True)
        current = run[-1], low[-1], high[-1]
        rest = len(run) if shared[-1] else begins[-1]
        held = [run[rest:], text[rest:], place[rest:]]
    if current is not None:
        yield ends(*current)
        yield rows(*held, False)


def matching_neighbours(spark: SparkSession, places: DataFrame, *order: str) -> DataFrame:
    """``text`` and ``place`` of the rows whose ``run`` occurs in more than one text.

    The rows are sorted over all partitions by ``order``, which ends with ``run``,
    then by text and place, so a run in very many texts is spread over partitions.
    """
    in_order = places.orderBy(*order, "text", "place").select("run", "text", "place")
    compared = stored(
        spark, in_order.mapInArrow(_compare, "run bigint, text bigint, place bigint, sure boolean"), "passage-neighbours"
    )
    # at most two runs a partition
    across = compared.where("place IS NULL").groupBy("run").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    open_rows = compared.where("place IS NOT NULL AND NOT sure").join(F.broadcast(across.where("low < high")), "run")
    return compared.where("sure").select("text", "place").unionByName(open_rows.select("text", "place"))
