"""Secrets in texts, told apart by how widely each value is owned.

Patterns find places that look like credentials.  The hash of every value found
is then counted over the whole corpus: a value that many owners have in texts of
their own is a copied example or a checksum, any other value looks like a live
credential.  Copies of one text count once, as they show that the text was copied
and not that its credentials are examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import stored, with_row_id

#: name, pattern, group with the value, shortest value; in the order in which
#: kinds with the same start are listed.  Patterns match greedily from the left.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"((?<![0-9a-f])[0-9a-f]{24,})", 1, 24),
    ("header", r"(?i:bearer|basic)\x20+([A-Za-z0-9+/_.=-]{20,})", 1, 20),
    ("issued", r"((?<![A-Za-z0-9_])(?:ghp_|gho_|glpat-|sk_live_|xox[abp]-|AIza)[A-Za-z0-9_-]{16,})", 1, 20),
]

#: Kinds that every scan reports; the others are added by this module's patterns.
BASE_KINDS = ("assign", "access", "hex")


#: Matches whose places are summed together; longer lists are made of such blocks.
BLOCK = 256
#: Characters in which a text is read when values are cut out of it.
CHUNK = 4096


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _found(order: int, kind: str, pattern: str, group: int, shortest: int) -> str:
    """SQL for the places of one pattern: (start, order, end, kind, value), in code points.

    The text between matches comes from splitting at the pattern; the lengths of
    both, summed from the left, give the places.  They are summed in blocks, each
    from 0, which then move to where the block before them ends, so a text with
    very many matches takes no more time for each.
    """
    regex = _literal(pattern)
    places = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
    none = f"CAST(array() AS {places})"
    matches = f"regexp_extract_all(body, {regex}, 0)"
    zipped = (
        f"arrays_zip({matches}, regexp_extract_all(body, {regex}, {group}), slice(split(body, {regex}), 1, size({matches})))"
    )
    in_block = (
        f"aggregate(slice(z, b * {BLOCK} + 1, {BLOCK}), named_struct('at', 0, 'places', {none}), (acc, x) -> named_struct("
        f"'at', acc.at + length(x.`2`) + length(x.`0`), 'places', concat(acc.places, array(named_struct("
        f"'start', acc.at + length(x.`2`), 'rank', {order}, 'end', acc.at + length(x.`2`) + length(x.`0`), "
        f"'kind', '{kind}', 'value', x.`1`)))))"
    )
    moved = (
        "named_struct('start', acc.at + x.start, 'rank', x.rank, 'end', acc.at + x.end, 'kind', x.kind, 'value', x.value)"
    )
    # the list of one element keeps z from being computed again for every block
    walk = (
        f"transform(array({zipped}), z -> aggregate(transform(sequence(0, size(z) div {BLOCK}), b -> {in_block}), "
        f"named_struct('at', 0, 'blocks', CAST(array() AS array<{places}>)), (acc, block) -> named_struct("
        f"'at', acc.at + block.at, 'blocks', concat(acc.blocks, array(transform(block.places, x -> {moved})))), "
        f"acc -> flatten(acc.blocks)))[0]"
    )
    return f"CASE WHEN body RLIKE {regex} THEN filter({walk}, x -> length(x.value) >= {shortest}) ELSE {none} END"


def _listed(places: str) -> str:
    return f"array_join(transform({places}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Replace ``body`` by its ``text_hash`` and ``places``: every match of every pattern, by start and kind."""
    keep = [c for c in docs.columns if c != "body"]
    columns = [f"{_found(i, *pattern)} AS found_{i}" for i, pattern in enumerate(PATTERNS)]
    lists = ", ".join(f"found_{i}" for i in range(len(PATTERNS)))
    return docs.selectExpr(*keep, "xxhash64(body) AS text_hash", *columns).selectExpr(
        *keep, "text_hash", f"sort_array(concat({lists})) AS places"
    )


def ownership(places: DataFrame, max_owners: int) -> DataFrame:
    """Per value hash: owners and their repositories with texts of their own, and whether it looks live.

    ``places`` has one row per (``value_hash``, ``text_hash``, ``owner``,
    ``repository``), repeats allowed.  A text with several owners counts for the
    first of them only.  There are never fewer repositories than owners, so a value
    with more than ``max_owners`` owners is in more than as many repositories too.
    Distinct texts, repositories and owners are reduced before the value's own
    count, so that a value in a third of all texts is counted in many tasks.
    """
    per_text = places.groupBy("value_hash", "text_hash").agg(
        F.min(F.struct("owner", "repository")).alias("first"), F.count("*").alias("uses")
    ).select("value_hash", "first.owner", "first.repository", "uses")
    per_owner = per_text.groupBy("value_hash", "owner", "repository").agg(F.sum("uses").alias("uses")).groupBy(
        "value_hash", "owner"
    ).agg(F.count("*").alias("repositories"), F.sum("uses").alias("uses"))
    return per_owner.groupBy("value_hash").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("uses").alias("uses")
    ).withColumn("live", F.col("owners") <= max_owners)


def scan_secrets(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    owner_col: str = "source", repository_col: str = "doc_id", max_owners: int = 4, row_col: str | None = None,
) -> DataFrame:
    """Places of secrets in every text, each with how many owners share its value.

    Returns one row per input row: ``row_id`` (``row_col`` where given), ``doc_id``,
    ``places`` (array of start, rank, end, kind, value; code points, end exclusive),
    ``n_live`` and ``n_copied`` (places whose value at most ``max_owners`` owners
    have in texts of their own, or more) and ``live_spans`` (start and end of the
    values of the former).  NULL texts are empty.  A NULL owner is an owner like any other, repeated
    rows count as one repository, and an empty table gives no rows.
    """
    rows = docs.select(
        docs[id_col].alias("doc_id"), docs[owner_col].alias("owner"), docs[repository_col].alias("repository"),
        *([docs[row_col].alias("row_id")] if row_col else []), F.coalesce(docs[text_col], F.lit("")).alias("body"),
    )
    scanned = stored(spark, find_secrets(rows if row_col else with_row_id(rows)), "secret-places")
    values = scanned.select(
        "row_id", "text_hash", "owner", "repository", F.explode("places").alias("place")
    ).selectExpr("*", "xxhash64(place.value) AS value_hash")
    shared = stored(spark, ownership(values, max_owners), "secret-owners")
    judged = (
        values.join(shared, "value_hash").groupBy("row_id")
        .agg(
            F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied"),
            # every pattern ends with its value
            F.expr(
                "collect_list(CASE WHEN live THEN struct(place.end - length(place.value) AS start, place.end AS end) END)"
            ).alias("live_spans"),
        )
    )
    return scanned.join(judged, "row_id", "left").selectExpr(
        "row_id", "doc_id", "places", "coalesce(n_live, 0L) AS n_live", "coalesce(n_copied, 0L) AS n_copied",
        "coalesce(live_spans, CAST(array() AS array<struct<start:int,end:int>>)) AS live_spans",
    )


def secret_summary(scanned: DataFrame) -> DataFrame:
    """Counts per kind and the places as text, from the result of :func:`scan_secrets`."""
    base = f"filter(places, x -> x.rank < {len(BASE_KINDS)})"
    return scanned.selectExpr(
        "doc_id",
        *[f"CAST(size(filter(places, x -> x.kind = '{kind}')) AS bigint) AS n_{kind}" for kind in BASE_KINDS],
        f"sha2({_listed(base)}, 256) AS base_sha256", f"{_listed('places')} AS spans", "n_live", "n_copied",
    )


def _joined_spans(scanned: DataFrame, row_col: str) -> DataFrame:
    """``cuts``: per row with live values their spans in order, overlapping ones made one."""
    before = "OVER (PARTITION BY row_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    spans = scanned.where("n_live > 0").selectExpr("row_id", "inline(live_spans)")
    apart = spans.selectExpr("*", f"coalesce(start >= max(end) {before.format('1 PRECEDING')}, true) AS apart")
    joined = apart.selectExpr("*", f"count_if(apart) {before.format('CURRENT ROW')} AS nth").groupBy("row_id", "nth").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.groupBy(F.col("row_id").alias(row_col)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))


def _without_spans(text: str, mask: str) -> str:
    """SQL for a text with ``mask`` in place of every span of ``cuts``.

    The text is read in chunks, so that a cut far inside does not count the characters before it.
    """
    begin = "CASE WHEN i = 0 THEN 0 ELSE cuts[i - 1].end END"
    end = f"CASE WHEN i = size(cuts) THEN length({text}) ELSE cuts[i].start END"
    kept = (
        f"substr(array_join(slice(chunks, p.a div {CHUNK} + 1, p.b div {CHUNK} - p.a div {CHUNK} + 1), ''), "
        f"p.a % {CHUNK} + 1, p.b - p.a)"
    )
    parts = f"transform(transform(sequence(0, size(cuts)), i -> struct({begin} AS a, {end} AS b)), p -> {kept})"
    chunks = f"regexp_extract_all({text}, '(?s).{{1,{CHUNK}}}', 0)"
    return f"transform(array({chunks}), chunks -> array_join({parts}, {_literal(mask)}))[0]"


def redact_secrets(
    spark: SparkSession, docs: DataFrame, *, text_col: str = "text", length_col: str | None = None,
    mask: str = "[secret]", row_col: str = "secret_row_id", **options,
) -> DataFrame:
    """Replace live-looking values where they stand in the texts; widely copied examples stay.

    All rows and columns are kept; ``length_col``, where given, gets the new
    length of the text.  The same characters elsewhere in a text stay.
    """
    numbered = stored(spark, with_row_id(docs, row_col), "secret-documents")
    live = _joined_spans(scan_secrets(spark, numbered, text_col=text_col, row_col=row_col, **options), row_col)
    # stored, so that its size is known: a small table goes to the documents instead of them to it
    live = stored(spark, live, "secret-cuts")
    # a name of its own keeps the list apart from a column of the documents
    joined = numbered.select(row_col, F.struct(*docs.columns).alias("doc")).join(live, row_col, "left")
    text = f"doc.`{text_col}`"
    redacted = joined.selectExpr("doc", "cuts", f"CASE WHEN cuts IS NULL THEN {text} ELSE {_without_spans(text, mask)} END AS masked")
    changed = {text_col: F.col("masked")}
    if length_col:
        new = F.when(F.col("cuts").isNull(), F.col("doc")[length_col]).otherwise(F.length("masked"))
        changed[length_col] = new.cast(docs.schema[length_col].dataType)
    return redacted.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
