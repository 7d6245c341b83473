"""Mix sources to target sizes by pivotal dependent rounding.

Every document gets the same fractional number of copies as its source needs.
To make the numbers whole, documents meet in small groups of similar size: in
turn, two documents with a fraction of a copy left exchange words at random
until one of them holds a whole copy or none.  The one left over from each group
goes on to the next level, so a source is reduced in a tree of groups instead of
one long pass.  Words are only moved, never made or lost.  What the last document
of a source holds goes to smaller ones, so that the source comes close to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import stored, with_row_id

WORD = r"[^\\x20\\x09-\\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), budget: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Target words of every source.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Sources in
    code point order, NULL last, take the weights in turn and share ``budget``
    times all words.  A target stops at ``max_copies`` times its source's size;
    the excess goes to the others by weight.  Sources fill up in the order of
    size per weight, so running sums over that order give the final level.
    """
    table = ", ".join(str(w) for w in weights)
    ranked = sizes.selectExpr(
        "source", "source_size",
        f"array({table})[(row_number() OVER (ORDER BY source ASC NULLS LAST) - 1) % {len(weights)}] AS weight",
    )
    filled = ranked.selectExpr(
        "*", f"CAST({max_copies} * source_size AS double) AS most",
        "sum(source_size) OVER () AS total", "sum(weight) OVER () AS weights",
        "row_number() OVER (ORDER BY source_size / weight, source ASC NULLS LAST) AS place",
    ).selectExpr(
        "*", "coalesce(sum(most) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D) AS full_words",
        "coalesce(sum(weight) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS full_weight",
    ).selectExpr("*", f"({budget}D * total - full_words) / (weights - full_weight) AS level")
    # the first source that does not fill up fixes the level of all after it
    return filled.selectExpr(
        "source", "source_size",
        "min(CASE WHEN level * weight <= most THEN struct(place, level) END) OVER () AS open", "place", "weight", "most",
    ).selectExpr(
        "source", "source_size",
        "CASE WHEN open IS NULL OR place < open.place THEN most ELSE least(most, open.level * weight) END AS target",
    )


#: Parts that a word is divided into while words move between documents.
PARTS = 1 << 16

UNIT = "struct<size:bigint,held:bigint,id:bigint,row_id:bigint>"


def _settle(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Settle the units of each ``source`` and ``bucket`` one after another.

    The carried unit and the next one exchange as many words as fill or empty
    one of them; the direction is random and leaves both expected sizes as they
    were.  The smaller of two documents is settled, so a large one tends to be left.
    Returns ``whole`` (row ids that got a whole copy) and ``rest`` (the unit that
    still holds a part, or NULL) for every group.
    """
    pick = f"(xxhash64(acc.rest.id, y.id, {seed}L, {level}) & 9007199254740991) / 9007199254740992D"
    gain, loss = "least(acc.rest.size - acc.rest.held, y.held)", "least(y.size - y.held, acc.rest.held)"
    moved = f"CASE WHEN {pick} * ({gain} + {loss}) < {loss} THEN {gain} ELSE -{loss} END"
    none = "CAST(array() AS array<bigint>)"
    step = f"""(acc, y) -> CASE WHEN acc.rest IS NULL THEN named_struct('whole', acc.whole, 'rest', y)
        ELSE transform(array({moved}), d -> named_struct(
            'whole', concat(acc.whole,
                CASE WHEN acc.rest.held + d = acc.rest.size THEN array(acc.rest.row_id) ELSE {none} END,
                CASE WHEN y.held - d = y.size THEN array(y.row_id) ELSE {none} END),
            'rest', CASE
                WHEN acc.rest.held + d > 0 AND acc.rest.held + d < acc.rest.size THEN named_struct(
                    'size', acc.rest.size, 'held', acc.rest.held + d, 'id', acc.rest.id, 'row_id', acc.rest.row_id)
                WHEN y.held - d > 0 AND y.held - d < y.size THEN named_struct(
                    'size', y.size, 'held', y.held - d, 'id', y.id, 'row_id', y.row_id)
            END))[0] END"""
    start = f"named_struct('whole', {none}, 'rest', CAST(NULL AS {UNIT}))"
    return (
        units.groupBy("source", "bucket")
        .agg(F.expr("sort_array(collect_list(struct(size, held, id, row_id)), false)").alias("units"))
        .selectExpr("source", f"aggregate(units, {start}, {step}) AS settled")
        .selectExpr("source", "settled.whole AS whole", "settled.rest AS rest")
    )


def _buckets(units: DataFrame, group_size: int, level: int) -> DataFrame:
    """Deal units of similar size into groups of about ``group_size``.

    Each level takes sizes as similar that are twice as far apart, so that units
    of a size of their own meet others in the end.  A source with few units left
    forms a single group.
    """
    classed = units.selectExpr("*", f"CAST(2 * log2(size) / {2 ** level} AS int) AS class")
    counts = classed.groupBy("source", "class").agg(F.count("*").alias("n"))
    totals = counts.selectExpr("source AS s", "class AS c", "n", "sum(n) OVER (PARTITION BY source) AS n_source")
    return classed.join(totals, F.expr("source <=> s AND class = c")).selectExpr(
        "source", "size", "held", "id", "row_id",
        f"CASE WHEN n_source > {group_size} THEN struct(class, pmod(xxhash64(id, {level}), "
        f"CAST(ceil(n / {group_size}) AS bigint)) AS part) ELSE struct(-1 AS class, 0L AS part) END AS bucket",
    )


def _fill(others: DataFrame, left: DataFrame) -> DataFrame:
    """Row ids of documents that together hold about what is ``left`` at the root of each source.

    Of ``others``, which got no copy so far, the largest of every power of two is
    taken where it fits, from the largest down.  The root itself is taken if it is fuller than empty
    and nothing smaller is there.
    """
    sizes = others.where("size > 0").groupBy("source", F.expr("CAST(log2(size) AS int)").alias("class")).agg(
        F.max(F.struct("size", F.xxhash64("doc_id").alias("turn"), "row_id")).alias("doc"))
    fitting = sizes.join(left.selectExpr("source AS s", f"held / {PARTS} AS missing", "row_id AS root", "2 * held >= size AS fuller"), F.expr("source <=> s"))
    none = "CAST(array() AS array<bigint>)"
    return fitting.groupBy("source", "missing", "root", "fuller").agg(
        F.expr("sort_array(collect_list(doc), false)").alias("docs")
    ).selectExpr("root", "fuller", f"""aggregate(docs, named_struct('missing', missing, 'taken', {none}), (acc, d) -> CASE
        WHEN d.size <= acc.missing THEN named_struct('missing', acc.missing - d.size, 'taken', concat(acc.taken, array(d.row_id)))
        ELSE acc END).taken AS taken""").selectExpr(
        "explode(CASE WHEN size(taken) = 0 AND fuller THEN array(root) ELSE taken END) AS chosen")


def mix_sources(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1), budget: float = 1.5, max_copies: int = 2,
    seed: int = 1, group_size: int = 256, row_col: str | None = None,
) -> DataFrame:
    """Whole copies of every document so that each source comes near its target.

    Returns one row per input row: ``row_id`` (``row_col`` where given), ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (words wanted of its source),
    ``copies`` (0 to ``max_copies``) and ``taken`` (words taken, repeats counted).
    Documents without words are never taken.  A NULL source is a source like any
    other; repeated rows and rows without an id count one by one.  The same input
    and seed give the same mix.  An empty table gives no rows.
    """
    rows = docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.expr(f"'{WORD}'")), F.lit(0)).cast("long").alias("size"),
        *([docs[row_col].alias("row_id")] if row_col else []),
    )
    rows = stored(spark, rows if row_col else with_row_id(rows), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(spark, source_targets(sizes, weights, budget, max_copies), "mix-targets")
    share = rows.join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s")).selectExpr(
        "row_id", "doc_id", "source", "size", "source_size", "target",
        "CASE WHEN source_size > 0 THEN target / source_size ELSE 0D END AS share",
    )
    number = "doc_id" if dict(rows.dtypes)["doc_id"] in ("bigint", "int", "smallint", "tinyint") else "xxhash64(doc_id)"
    units = share.selectExpr(
        "source", f"size * {PARTS} AS size", f"CAST(round((share - floor(share)) * size * {PARTS}) AS bigint) AS held",
        f"coalesce({number}, row_id) AS id", "row_id",
    ).where("held > 0 AND held < size")
    whole = []
    level = 0
    while True:
        settled = stored(spark, _settle(_buckets(units, group_size, level), seed, level), "mix-level")
        whole.append(settled.select(F.explode("whole").alias("chosen")))
        units = settled.where("rest IS NOT NULL").select("source", "rest.*")
        most = units.groupBy("source").count().agg(F.max("count")).first()[0]
        level += 1
        if (most or 0) <= 1:
            break
    chosen = whole[0]
    for part in whole[1:]:
        chosen = chosen.union(part)
    chosen = stored(spark, chosen, "mix-chosen")
    chosen = chosen.union(_fill(share.join(chosen, F.col("row_id") == F.col("chosen"), "left_anti"), units))
    return (
        share.join(chosen, F.col("row_id") == F.col("chosen"), "left")
        .selectExpr(
            "row_id", "doc_id", "size", "source_size", "target",
            "CASE WHEN size = 0 THEN 0 ELSE CAST(floor(share) AS int) + CAST(chosen IS NOT NULL AS int) END AS copies",
        )
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def take_copies(spark: SparkSession, docs: DataFrame, *, row_col: str = "mix_row_id", **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`mix_sources` takes it."""
    numbered = stored(spark, with_row_id(docs, row_col), "mix-documents")
    copies = mix_sources(spark, numbered, row_col=row_col, **options).where("copies > 0").select(
        F.col("row_id").alias(row_col), F.expr("sequence(1, copies)").alias("mix_copies")
    )
    taken = numbered.join(copies, row_col)
    return taken.withColumn("mix_copies", F.explode("mix_copies")).select(*[numbered[c] for c in docs.columns])
