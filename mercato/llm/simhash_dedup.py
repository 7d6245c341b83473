"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A document's fingerprint holds 64 majority votes over the hashes of its word
shingles.  Two fingerprints are linked when they differ in at most ``max_bits``
bits.  Instead of comparing pairs, every fingerprint emits the values within
half that distance; linked fingerprints meet at a value between them.  For an
odd distance the fingerprints with an even number of set bits reach one bit
further than the others, because two fingerprints at an odd distance never have
the same parity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.tables import stored, with_row_id

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, HASH_SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths).tolist()
        hashes = [digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[shingle_words - 1:].tolist())]
    values = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    votes = np.zeros(BITS, dtype=np.int64)
    for block in range(0, len(values), 1 << 16):
        votes += np.unpackbits(values[block:block + (1 << 16)], axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column over shingles of ``shingle_words`` lower-cased words."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _ball(rows: DataFrame, steps: int) -> DataFrame:
    """Emit every value within ``reach`` flipped bits of ``value``, each once.

    ``rows`` has the columns ``value`` and ``reach`` (at most ``steps``); ``flipped``
    is added, the number of bits changed.  Each step flips one more bit above the
    last one or, as the choice -1, stops.
    """
    rows = rows.selectExpr("*", "0 AS flipped", "-1 AS last")
    keep = [c for c in rows.columns if c not in ("value", "flipped", "last")]
    for step in range(steps):
        more = f"flipped = {step} AND flipped < reach AND last < {BITS - 1}"
        rows = rows.selectExpr(
            *keep, "value", "flipped", "last",
            f"explode(CASE WHEN {more} THEN sequence(last, {BITS - 1}) ELSE array(last) END) AS flip",
        ).selectExpr(
            *keep, "CASE WHEN flip > last THEN value ^ shiftleft(1L, flip) ELSE value END AS value",
            "flipped + CAST(flip > last AS int) AS flipped", "flip AS last",
        )
    return rows.drop("last")


def _possible_partners(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Keep fingerprints that may have a neighbour at an odd distance.

    Of the differing bits at least one lies in one of the ``blocks`` equal parts
    of the fingerprint.  Without that part the rest differs in at most
    ``max_bits - 1`` bits, so both emit a common value within half of that.
    """
    width = BITS // blocks
    parts = [_signed(((1 << width) - 1) << (block * width)) for block in range(blocks)]
    blanked = prints.select(
        "print", F.explode(F.array(*[F.lit(p) for p in parts])).alias("part")
    ).selectExpr("print", "part", "print & ~part AS value", f"{max_bits // 2} AS reach")
    met = _ball(blanked, max_bits // 2).where("value & part = 0")
    return met.selectExpr("print", "count(*) OVER (PARTITION BY value) AS members").where("members > 1").select("print").distinct()


def fingerprint_links(spark: SparkSession, prints: DataFrame, max_bits: int = 3, blocks: int = 4) -> DataFrame:
    """Links between distinct fingerprints that join all within ``max_bits`` bits.

    ``prints`` has one long column ``print`` of distinct values.  Returns ``a``,
    ``b``: every returned pair differs in at most ``max_bits`` bits, and any two
    fingerprints that close are connected through returned pairs.  At each
    meeting value all members link to one hub, so a group of n members gives
    n - 1 links; a group is never larger than the ball around its value.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    if far > near:
        prints = stored(spark, _possible_partners(prints, max_bits, blocks), "simhash-partners")
    reach = F.when(F.bit_count("print") % 2 == 0, F.lit(far)).otherwise(F.lit(near))
    met = _ball(prints.select("print", F.col("print").alias("value"), reach.alias("reach")), far).selectExpr(
        "print", f"min(CASE WHEN flipped <= {near} THEN print END) OVER (PARTITION BY value) AS hub"
    )
    return (
        met.where(f"hub <> print AND bit_count(hub ^ print) <= {int(max_bits)}")
        .select(F.col("hub").alias("a"), F.col("print").alias("b"))
        .distinct()
    )


def simhash_groups(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 3, carry: tuple[str, ...] = (),
) -> DataFrame:
    """Group documents whose fingerprints are linked directly or through others.

    Returns one row per input row: ``row_id``, ``id``, ``print`` (long),
    ``component_id`` (smallest id in the group), ``first_row`` (true for exactly
    one row of each group, one with the smallest id) and the ``carry`` columns
    as ``carried`` (struct).  NULL and blank texts have fingerprint 0 and group
    with each other.  Rows without an id take part; a group of only such rows
    has a NULL ``component_id``.  An empty table gives an empty result.
    """
    rows = docs.select(
        docs[id_col].alias("id"), fingerprint(docs[text_col], shingle_words).alias("print"),
        *([F.struct(*[docs[c] for c in carry]).alias("carried")] if carry else []),
    )
    rows = stored(spark, with_row_id(rows), "simhash-rows")
    # smallest id first, rows without an id last
    head = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row_id")).alias("head")
    prints = stored(spark, rows.groupBy("print").agg(head), "simhash-prints")
    linked = connected_components(spark, fingerprint_links(spark, prints.select("print"), max_bits))
    labelled = prints.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    heads = labelled.groupBy("component").agg(F.min("head").alias("head"))
    found = stored(
        spark, labelled.drop("head").join(heads, "component").select("print", "head"), "simhash-components"
    )
    return rows.join(found, "print").select(
        "row_id", "id", "print", F.col("head.id").alias("component_id"),
        (F.col("row_id") == F.col("head.row_id")).alias("first_row"), *(["carried"] if carry else []),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 3,
) -> DataFrame:
    """Keep one whole row of each group of near-duplicate documents."""
    grouped = simhash_groups(
        spark, docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words,
        max_bits=max_bits, carry=tuple(docs.columns),
    )
    return grouped.where("first_row").select("carried.*")
