"""Languages of texts and web pages by fusing several kinds of evidence.

Bayes' rule combines the likelihood of the text under character models, the
language declared in the markup, the suffix of the address, and a prior for the
host.  The tables for declared language, suffix and host are counted over the
whole corpus from what the texts alone say.  A host's prior leans on its domain
and that on the corpus, the more so the fewer texts there are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import stored

#: Buckets for hashed runs of three characters.
BUCKETS = 1 << 14

#: Neighbouring runs say much the same, so a text's log likelihood counts in part.
TEXT_WEIGHT = 0.25

#: Share of the whole corpus in every language's model: what no language has says nothing.
COMMON_SHARE = 0.1

#: Runs by which a language's count is taken to be larger, so that a few texts prove little.
FEW_RUNS = 5000

_MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def plain_text(page: str | None) -> str:
    """Visible text of a web page."""
    return html.unescape(_MARKUP.sub(" ", page or ""))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of lower-cased character trigrams occurs."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    if len(codes) < 3:
        return np.zeros(BUCKETS)
    mixed = (codes[:-2] * 1_000_003 + codes[1:-1]) * 1_000_003 + codes[2:]
    return np.bincount((mixed ^ (mixed >> 17)) % BUCKETS, minlength=BUCKETS)


def fit_text_model(labelled: DataFrame, sample_rows: int = 8000) -> tuple[list[str], np.ndarray]:
    """Languages and the log likelihood of every bucket in each of them.

    Each language is mixed with the whole corpus, by the same share whatever its
    size; a language known from few texts gains little by their runs.

    ``labelled`` has ``id``, ``body`` and ``lang``.  All rows of a language with up to
    ``sample_rows`` rows are used, and about ``sample_rows`` of any other, chosen by a
    hash, so that rare languages are known too.  Their counts are added up in Spark.
    """
    rows = labelled.select("id", "lang", "body").dropna(subset=["lang", "body"])
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n_rows"))
    share = F.pmod(F.xxhash64("id", "body"), F.lit(1 << 32)) / (1 << 32)
    sample = rows.join(F.broadcast(sizes), "lang").where(share * F.col("n_rows") < sample_rows).select("lang", "body")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[lang] = sums.get(lang, 0) + trigram_counts(text.as_py())
            for lang, total in sums.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used].astype(np.int64))],
                    ["lang", "bucket", "n"],
                )

    counts = sample.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")
    ).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS, len(languages)))
    for column, lang in enumerate(languages):
        rows = counts[counts["lang"] == lang]
        table[rows["bucket"], column] += rows["n"]
    common = (table.sum(1, keepdims=True) + 0.5) / (table.sum() + 0.5 * BUCKETS)
    return languages, np.log((1 - COMMON_SHARE) * table / (table.sum(0) + FEW_RUNS) + COMMON_SHARE * common)


def text_likelihoods(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``body`` by ``scores``, the weighted log likelihood under each language.

    The texts of rows with ``markup`` are taken from their markup first.
    """
    keep = [c for c in rows.columns if c not in ("body", "markup")]
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.select(*keep).dtypes) + ", scores array<double>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (trigram_counts(plain_text(t.as_py()) if m.as_py() else t.as_py()) @ model * TEXT_WEIGHT).tolist()
                for t, m in zip(batch.column("body"), batch.column("markup"))
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(found, pa.list_(pa.float64()))], [*keep, "scores"]
            )

    return rows.select(*keep, "body", "markup").mapInArrow(score, schema)


def _posterior(scores: str) -> str:
    """SQL for probabilities from log scores."""
    shifted = f"transform({scores}, s -> exp(s - array_max({scores})))"
    return f"transform({shifted}, e -> e / aggregate({shifted}, 0D, (t, x) -> t + x))"


def _summed(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("share")[i]) for i in range(size)]).alias("seen"))


def identify_languages(
    spark: SparkSession, rows: DataFrame, languages: list[str], model: np.ndarray, *, strength: float = 5.0
) -> DataFrame:
    """Most probable language of every row.

    ``rows`` has ``body``, ``markup`` (true for web pages), ``declared`` (language
    code), ``suffix``, ``domain`` and ``host``, each of which may be NULL for lack of
    evidence; other columns are kept, but for those named like a result.  ``strength`` is the number of texts that the
    next higher level counts for in a prior.  Adds ``language``, ``confidence`` and
    ``text_language`` (from the text alone; NULL without text evidence).  Without
    languages or rows the result is empty or has NULL languages.
    """
    n = len(languages)
    evidence, results = ["body", "markup", "declared", "suffix", "domain", "host"], ["language", "confidence", "text_language"]
    keep = [c for c in rows.columns if c not in [*evidence, *results]]
    if not n:
        return rows.selectExpr(
            *keep, "CAST(NULL AS string) AS language", "CAST(NULL AS double) AS confidence", "CAST(NULL AS string) AS text_language"
        )
    # in a struct the other columns cannot clash with those made here
    rows = rows.select(F.struct(*keep).alias("kept"), *evidence)
    scored = stored(spark, text_likelihoods(rows, model).selectExpr("*", f"{_posterior('scores')} AS share"), "language-scores")
    overall = [float(x or 0) for x in scored.agg(*[F.sum(F.col("share")[i]) for i in range(n)]).first()]
    corpus = "array(" + ", ".join(f"{(x + 1) / (sum(overall) + n)!r}D" for x in overall) + ")"
    leaning = "transform(zip_with(seen, {0}, (s, p) -> s + {1}D * p), x -> x / (aggregate(seen, 0D, (t, y) -> t + y) + {1}D))"
    domains = _summed(scored.where("domain IS NOT NULL"), ["domain"], n).selectExpr(
        "domain AS of_domain", f"{leaning.format(corpus, strength)} AS domain_prior"
    )
    hosts = _summed(scored.where("host IS NOT NULL"), ["domain", "host"], n).join(
        domains, F.expr("domain <=> of_domain"), "left"
    ).selectExpr("host AS of_host", f"{leaning.format(f'coalesce(domain_prior, {corpus})', strength)} AS prior")
    # stored, so that its size is known before the join: either it is broadcast or Spark splits a host with very many texts
    hosts = stored(spark, hosts.groupBy("of_host").agg(F.max("prior").alias("prior")), "language-hosts")
    # how much more often than by chance a language goes with a declaration or a suffix
    lift = f"transform(zip_with({leaning.format(corpus, strength)}, {corpus}, (p, q) -> p / q), x -> ln(x))"
    tables = [
        stored(spark, _summed(scored.where(f"{kind} IS NOT NULL"), [kind], n).selectExpr(
            f"{kind} AS of_{kind}", f"{lift} AS {kind}_lift"
        ), f"language-{kind}")
        for kind in ("declared", "suffix")
    ]
    fused = scored.join(hosts, F.expr("host = of_host"), "left")
    for kind, table in zip(("declared", "suffix"), tables):
        fused = fused.join(table, F.expr(f"{kind} = of_{kind}"), "left")
    none = f"array_repeat(0D, {n})"
    total = (
        f"zip_with(zip_with(scores, transform(coalesce(prior, {corpus}), p -> ln(p)), (a, b) -> a + b), "
        f"zip_with(coalesce(declared_lift, {none}), coalesce(suffix_lift, {none}), (a, b) -> a + b), (a, b) -> a + b)"
    )
    names = "array(" + ", ".join("'" + lang.replace("'", "\\'") + "'" for lang in languages) + ")"
    best = "element_at({0}, CAST(array_position({1}, array_max({1})) AS int))"
    return fused.selectExpr("kept", "scores", f"{total} AS total").selectExpr(
        "kept", "scores", "total", f"{_posterior('total')} AS posterior"
    ).selectExpr(
        "kept.*", f"{best.format(names, 'total')} AS language", "array_max(posterior) AS confidence",
        f"CASE WHEN array_min(scores) < 0 THEN {best.format(names, 'scores')} END AS text_language",
    )


def page_evidence(pages: DataFrame, *, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Columns ``body``, ``markup``, ``declared``, ``suffix``, ``domain`` and ``host`` of web pages."""
    address = pages.withColumns({
        "host": F.expr(f"nullif(lower(regexp_extract(`{url_col}`, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1)), '')"),
        "declared": F.expr(f"nullif(lower(regexp_extract(`{html_col}`, '(?i)<html[^>]*\\\\slang=[\"\\']?([a-z]+)', 1)), '')"),
        "body": F.col(html_col), "markup": F.lit(True),
    })
    return address.withColumns({
        "suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2),
    })
