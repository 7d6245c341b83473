"""Document quality rules: base counts and divergence from language references.

A document is compared with the typical document of its language in two
respects: the share of characters in each character class, and the share of
each common word of the language among its words.  The Jensen-Shannon distance (0 to 1) to the
reference tells unusual text, such as tables, symbol noise or shouting, from
prose.  Short texts have unreliable histograms and are not judged by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.tables import stored

#: Common words that are compared, for each language.
COMMON_WORDS = 12

SPACE = r"[\\x20\\x09-\\x0D]"


def _js_distance(p: str, q: str) -> str:
    """SQL for the square root of the Jensen-Shannon divergence (base 2) of two histograms."""
    part = "CASE WHEN {0} > 0 THEN {0} * log2(2 * {0} / (x.p + x.q)) ELSE 0D END"
    return (
        f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (p, q) -> struct(p, q)), 0D, "
        f"(t, x) -> t + ({part.format('x.p')} + {part.format('x.q')}) / 2)))"
    )


def _same_window(a: str, b: str) -> str:
    """SQL: entries ``a`` and ``b`` of ``windows`` have equal hashes and equal words."""
    place = "CAST(windows[{}] & (shiftleft(1L, bits) - 1) AS int) + {}"
    words = " AND ".join(f"words[{place.format(a, i)}] = words[{place.format(b, i)}]" for i in range(3))
    return f"(shiftright(windows[{a}] ^ windows[{b}], bits) = 0 AND {words})"


def base_counts(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over the whole of ``body``: words, symbols, repeated lines and repeated windows.

    A window is three consecutive words.  Its hash shares a long with its
    position, so that sorting longs brings equal windows together; their words
    are compared where the hashes agree.
    """
    words = rows.selectExpr(*keep, "body", f"array_remove(split(body, '{SPACE}+'), '') AS words")
    sized = words.selectExpr(
        *keep, "body", "words", "CAST(size(words) AS bigint) AS n_words",
        "length(bin(size(words))) AS bits",
        r"filter(split(body, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]') AS lines",
    )
    windows = sized.selectExpr(
        "*",
        "CASE WHEN n_words > 3 THEN sort_array(transform(sequence(0, size(words) - 3), "
        "i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)) "
        "ELSE CAST(array() AS array<bigint>) END AS windows",
    )
    repeated = windows.selectExpr(
        "*",
        "CASE WHEN n_words > 3 THEN filter(sequence(0, size(windows) - 1), "
        f"k -> (k > 0 AND {_same_window('k', 'greatest(k - 1, 0)')}) "
        f"OR (k < size(windows) - 1 AND {_same_window('k', 'least(k + 1, size(windows) - 1)')})) "
        "ELSE CAST(array() AS array<int>) END AS again",
    )
    return repeated.selectExpr(
        *keep, "body", "words", "n_words",
        f"CAST(length(regexp_replace(body, '{SPACE}+', '')) AS bigint) AS word_chars",
        "CAST(length(regexp_replace(body, '[^#*$%&|<>]+', '')) AS bigint) AS n_symbols",
        "CAST(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
        "CAST(size(array_distinct(flatten(transform(again, k -> transform(sequence(0, 2), "
        "j -> (windows[k] & (shiftleft(1L, bits) - 1)) + j))))) AS bigint) AS n_repeat_words",
    )


def common_words(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``lang`` and ``common``: the words found in most texts of each language.

    A text counts once for each of its words, so repetition inside a text has no
    weight.  Words with other characters than letters are left out, and texts
    without a language (``''``) have no common words.
    """
    found = rows.where("lang <> ''").selectExpr(
        "lang", f"explode(array_distinct(array_remove(split(lower(body), '{SPACE}+'), ''))) AS word"
    ).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("texts")).where(r"word RLIKE '^[\\p{L}\\p{M}]+$'")
    by_use = Window.partitionBy("lang").orderBy(F.desc("texts"), "word")
    top = found.withColumn("place", F.row_number().over(by_use)).where(f"place <= {COMMON_WORDS}")
    return stored(spark, top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common")), "quality-words")


def _histograms(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Shares of the character classes and of the language's common words."""
    counted = rows.selectExpr(
        *keep, "n_words", "common", f"filter(split(lower(body), '{SPACE}+'), w -> array_contains(common, w)) AS seen",
        r"length(regexp_replace(body, '[^\\p{Lu}]+', '')) AS upper",
        r"length(regexp_replace(body, '[^\\p{N}]+', '')) AS digits",
        r"length(regexp_replace(body, '[\\p{L}\\p{N}\\s]+', '')) AS marks",
        "length(body) - word_chars AS blanks", "greatest(length(body), 1) AS chars",
    )
    return counted.selectExpr(
        *keep,
        "transform(array(upper, digits, marks, blanks, chars - upper - digits - marks - blanks), "
        "x -> CAST(greatest(x, 0) AS double) / chars) AS char_shares",
        "transform(concat(transform(common, c -> size(filter(seen, w -> w = c))), array(CAST(n_words AS int) - size(seen))), "
        "x -> CAST(x AS double) / greatest(n_words, 1)) AS word_shares",
    )


def _mean_histogram(shares: str, size: int) -> Column:
    return F.array(*[F.avg(F.get(shares, F.lit(i))) for i in range(size)])


def quality_rules(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    min_words: int = 50, max_repeat_percent: int = 50, min_chars: int = 200, min_common_words: int = 100,
    max_char_distance: float = 0.22, max_word_distance: float = 0.28,
) -> DataFrame:
    """Judge every document by base counts and by divergence from its language.

    The references are the mean histograms over all documents of a language that
    pass the base rules.  Texts shorter than ``min_chars`` characters are not
    compared by character classes, texts with fewer than ``min_common_words``
    words not by common words.  NULL texts count as empty and fail the base rules;
    rows with a NULL language form a group of their own, which is compared by
    character classes only.  Repeated rows are judged one by one, extra columns are
    ignored, an empty table gives no rows.
    """
    rows = docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[lang_col], F.lit("")).alias("lang"),
        F.coalesce(docs[text_col], F.lit("")).alias("body"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # Small unless there are very many languages, so the planner broadcasts it.
    rows = rows.join(common_words(spark, rows), "lang", "left").withColumn(
        "common", F.coalesce("common", F.expr("CAST(array() AS array<string>)"))
    )
    based = base_counts(rows, ["doc_id", "lang", "common"]).selectExpr(
        "*", f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed",
        "length(body) AS n_chars",
    )
    rows = stored(spark, _histograms(based, ["doc_id", "lang", *counts, "base_failed", "n_chars"]), "quality-rules")
    reference = (
        rows.where("NOT base_failed").groupBy("lang")
        .agg(
            _mean_histogram("char_shares", 5).alias("char_reference"),
            _mean_histogram("word_shares", 1 + COMMON_WORDS).alias("word_reference"),
        )
    )
    judged = rows.join(reference, "lang", "left").selectExpr(
        "doc_id", *counts, "base_failed",
        f"CASE WHEN n_chars >= {min_chars} THEN {_js_distance('char_shares', 'char_reference')} END AS char_distance",
        f"CASE WHEN n_words >= {min_common_words} AND size(word_shares) > 1 "
        f"THEN {_js_distance('word_shares', 'word_reference')} END AS word_distance",
    )
    return judged.selectExpr(
        "doc_id", *counts, "base_failed",
        f"NOT base_failed AND coalesce(char_distance <= {max_char_distance}D, true) "
        f"AND coalesce(word_distance <= {max_word_distance}D, true) AS kept",
        "char_distance", "word_distance",
    )
