"""Near-duplicate documents by MinHash with one permutation.

A document is the set of its word shingles.  One hash per shingle fills all
slots of its signature: the upper part of the hash chooses the slot, the
smallest hash of a slot stays, and an empty slot borrows from one that its own
fixed sequence of choices finds filled, so that two sets agree in any slot with
a probability equal to their similarity.  Slots are hashed in bands; documents
that agree in a band share a bucket.

A bucket of n sets does not give all its pairs.  First all members are compared
with one hub, another one in each band.  Only where members of a bucket are
still apart, and there are at least three, their signatures are compared, in
blocks.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.tables import stored, with_row_id
from mercato.llm.words import word_blocks

BANDS, SLOTS_IN_BAND = 40, 6
SLOTS = BANDS * SLOTS_IN_BAND
#: Pairs at the similarity limit agree in fewer slots than this share below the limit with a chance under 1e-9.
SLACK = 0.15
#: Most members of a bucket in one block, and most shingles; two blocks meet in a task.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: The slots from which an empty slot borrows, in order of preference.
_CHOICES = (_mixed(np.arange(1, 2048 * SLOTS + 1, dtype=np.uint64) * _ODD) % np.uint64(SLOTS)).astype(np.uint8).reshape(-1, SLOTS)


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; a shorter text is one shingle."""
    parts, before = [], np.empty(0, np.uint64)
    for words in word_blocks((text or b"").lower()):
        hashes = np.concatenate([before, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))])
        count = len(hashes) - shingle_words + 1
        if count > 0:
            joined = np.zeros(count, np.uint64)
            for i in range(shingle_words):
                joined = _mixed((joined + hashes[i:i + count]) * _ODD)
            parts.append(joined)
        before = hashes[max(count, 0):]
    if parts:
        return np.unique(np.concatenate(parts))
    joined = np.zeros(min(len(before), 1), np.uint64)
    for value in before:
        joined = _mixed((joined + value) * _ODD)
    return joined


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low byte of the smallest hash in each slot, empty slots filled from others."""
    starts = np.searchsorted(shingles, (np.arange(SLOTS, dtype=np.uint64) * np.uint64((1 << 64) // SLOTS)))
    ends = np.append(starts[1:], len(shingles))
    filled = starts < ends
    smallest = _mixed(shingles[np.minimum(starts, len(shingles) - 1)] * _ODD).astype(np.uint8)
    empty = np.flatnonzero(~filled)
    for choices in (_CHOICES[:32], _CHOICES):
        if not len(empty):
            return smallest
        lends = filled[choices[:, empty]]
        found = lends.any(0)
        smallest[empty[found]] = smallest[choices[lends.argmax(0)[found], empty[found]]]
        empty = empty[~found]
    # a chance of 2e-4 for a slot of a single shingle: take the first filled slot
    smallest[empty] = smallest[np.argmax(filled)]
    return smallest


def described(text: Column, shingle_words: int) -> Column:
    """Struct of ``n_shingles``, two numbers that identify the set, and its ``signature``."""

    @F.pandas_udf("n_shingles long, high long, low long, signature binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, shingle_words)
                digest = xxhash.xxh128_intdigest(found.tobytes())
                high, low = np.array([digest >> 64, digest & ((1 << 64) - 1)], np.uint64).view(np.int64).tolist()
                rows.append((len(found), high, low, signature(found).tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "high", "low", "signature"])

    return describe(text.cast("binary"))


def _in_buckets(sets: DataFrame) -> DataFrame:
    """Every set in its bucket of each band."""
    places = sets.selectExpr("node", "n_shingles", "signature", f"explode(sequence(0, {BANDS - 1})) AS band")
    part = f"substr(signature, band * {SLOTS_IN_BAND} + 1, {SLOTS_IN_BAND})"
    return places.selectExpr("node", "n_shingles", "band", f"xxhash64(band, {part}) AS bucket").selectExpr(
        "*", "xxhash64(node, bucket) AS turn"
    )


def _full_sets(nodes: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """The whole shingle sets of some nodes, made again from their texts; of equal texts one is taken."""

    @F.pandas_udf("binary")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield pd.Series([shingle_set(text, shingle_words).tobytes() for text in found], dtype=object)

    wanted = nodes.join(sets, "node").select("node", "text_key")
    found = texts.withColumn("text_key", F.xxhash64("text")).join(wanted, "text_key").groupBy("node").agg(F.first("text").alias("text"))
    return found.select("node", shingles(F.col("text").cast("binary")).alias("shingles"))


def _similar(a: bytes, b: bytes, percent: int) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _star_links(shared: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between the hub of each bucket and its other members."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_similar(a, b, percent) for a, b in zip(left, right)], dtype=bool)

    hubs = shared.where("is_hub").select("bucket", F.col("node").alias("hub"), F.col("n_shingles").alias("hub_size"))
    pairs = shared.where("NOT is_hub").join(hubs, "bucket").where(
        f"100 * least(n_shingles, hub_size) >= {percent} * greatest(n_shingles, hub_size)"
    ).select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    a = full.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    b = full.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(a, "a").join(b, "b").where(similar("left", "right")).select("a", "b")


def _likely_partners(table: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Members of one group, each with those that are in another component and agree in enough slots.

    The group holds one or two blocks of a bucket; pairs are made across the two,
    and only in the first bucket that both members share.
    """
    node, size, component, band, block, left, right = (
        table.column(c).to_numpy() for c in ("node", "n_shingles", "component", "band", "block", "left", "right")
    )
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)
    others = np.flatnonzero(block == right)
    for i in np.flatnonzero(block == left):
        apart = others[(component[others] != component[i]) & ((left[0] != right[0]) | (node[others] > node[i]))]
        apart = apart[100 * np.minimum(size[apart], size[i]) >= percent * np.maximum(size[apart], size[i])]
        agree = signatures[apart] == signatures[i]
        near = agree.sum(1) >= int(SLOTS * (percent / 100 - SLACK))
        first = agree[near].reshape(-1, BANDS, SLOTS_IN_BAND).all(2).argmax(1) == band[i]
        if first.any():
            yield i, apart[near][first]


def _remaining_links(spark: SparkSession, rest: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different components.

    Signatures tell who has likely partners; only those members meet again with their full sets.
    """
    keys = ["bucket", "left", "right"]

    def candidates(table: pa.Table) -> pa.Table:
        found = [np.append(partners, i) for i, partners in _likely_partners(table, percent)]
        chosen = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
        return table.take(pa.array(chosen))

    def linked(table: pa.Table) -> pa.Table:
        node, component = table.column("node").to_pylist(), table.column("component").to_pylist()
        shingles, links = table.column("shingles").to_pylist(), []
        for i, partners in _likely_partners(table, percent):
            met = set()
            for j in partners:
                # one link joins two components
                if component[j] not in met and _similar(shingles[i], shingles[j], percent):
                    met.add(component[j])
                    links.append((node[i], node[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    crowded = rest.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("held"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low <> high").selectExpr("bucket", f"CAST(ceil(greatest(members / {BLOCK}, held / {BLOCK_SHINGLES})) AS int) AS blocks")
    met = rest.join(crowded, "bucket").selectExpr("*", "CAST(pmod(xxhash64(node), blocks) AS int) AS block").selectExpr(
        "bucket", "band", "node", "n_shingles", "component", "signature", "block", "explode(sequence(0, blocks - 1)) AS other",
    ).selectExpr("*", "least(block, other) AS left", "greatest(block, other) AS right").drop("other")
    likely = stored(spark, met.groupBy(*keys).applyInArrow(candidates, met.schema), "minhash-likely")
    return likely.join(full, "node").groupBy(*keys).applyInArrow(linked, "a long, b long")


def similar_sets(spark: SparkSession, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Components (``node``, ``component``) of the sets that have a link.

    ``sets`` holds distinct sets: ``node``, ``n_shingles``, ``signature`` and ``text_key``.
    """
    placed = _in_buckets(sets)
    hubs = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("turn").alias("first")).where("members > 1")
    shared = stored(spark, placed.join(hubs, "bucket").selectExpr(
        "bucket", "band", "node", "n_shingles", "members", "turn = first AS is_hub"
    ), "minhash-buckets")
    full = stored(spark, _full_sets(shared.select("node").distinct(), sets, texts, shingle_words), "minhash-sets")
    links = stored(spark, _star_links(shared, full, percent), "minhash-links")
    found = stored(spark, connected_components(spark, links), "minhash-components")
    # the hubs have been compared with all others
    rest = shared.where("members > 2 AND NOT is_hub").join(found, "node", "left").join(
        sets.select("node", "signature"), "node"
    ).withColumn("component", F.coalesce("component", "node"))
    return connected_components(spark, links.union(_remaining_links(spark, rest, full, percent)))


def minhash_groups(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 5, percent: int = 80, carry: tuple[str, ...] = (),
) -> DataFrame:
    """Group documents linked by a similarity of ``percent`` or more, directly or through others.

    Similarity is the shared part of the union of two shingle sets (lower-cased
    words).  Returns one row per input row: ``row_id``, ``id``, ``n_shingles``,
    ``component_id`` (smallest id in the group), ``first_row`` (true for exactly one
    row of each group, one with the smallest id) and the ``carry`` columns as
    ``carried`` (struct).  Texts that are NULL or have no word are linked with
    nothing.  Rows without an id take part; a group of only such rows has a NULL
    ``component_id``.  An empty table gives an empty result.
    """
    rows = docs.select(
        docs[id_col].alias("id"), described(docs[text_col], shingle_words).alias("found"),
        F.xxhash64(docs[text_col]).alias("text_key"),
        *([F.struct(*[docs[c] for c in carry]).alias("carried")] if carry else []),
    ).select("id", "found.*", "text_key", *(["carried"] if carry else []))
    rows = stored(spark, with_row_id(rows), "minhash-rows")
    # smallest id first, rows without an id last
    head = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row_id")).alias("head")
    sets = stored(spark, rows.where("n_shingles > 0").groupBy("high", "low").agg(
        F.min("row_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.min_by(F.struct("signature", "text_key"), "row_id").alias("one"), head,
    ).select("high", "low", "node", "n_shingles", "one.*", "head"), "minhash-distinct")
    texts = docs.select(docs[text_col].alias("text"))
    linked = similar_sets(spark, sets, texts, shingle_words, percent)
    labelled = sets.select("high", "low", "node", "head").join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    heads = labelled.groupBy("component").agg(F.min("head").alias("head"))
    found = stored(spark, labelled.drop("head").join(heads, "component").select("high", "low", "head"), "minhash-heads")
    columns = ["row_id", "id", "n_shingles"]
    carried = ["carried"] if carry else []
    return rows.where("n_shingles > 0").join(found, ["high", "low"]).select(
        *columns, F.col("head.id").alias("component_id"), (F.col("row_id") == F.col("head.row_id")).alias("first_row"), *carried
    ).unionByName(rows.where("n_shingles = 0").select(
        *columns, F.col("id").alias("component_id"), F.lit(True).alias("first_row"), *carried
    ))
