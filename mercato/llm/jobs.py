"""Corpus jobs: each applies one operator to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.importance_resampling import resample
from mercato.llm.language_id import fit_text_model, identify_languages, page_evidence
from mercato.llm.license_scan import license_summary, scan_licenses
from mercato.llm.minhash_dedup import minhash_groups
from mercato.llm.packing import pack_documents
from mercato.llm.quality_rules import quality_rules
from mercato.llm.repeated_passages import repeated_passages
from mercato.llm.secret_scan import scan_secrets, secret_summary
from mercato.llm.simhash_dedup import simhash_groups
from mercato.llm.source_mixing import mix_sources
from mercato.llm.tables import read_table
from mercato.llm.toxicity import fit_severity, grade_toxicity
from mercato.llm.whitening import whiten


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash_groups(spark, docs, shingle_words=3, max_bits=3)
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document and whether the quality rules keep it."""
    return quality_rules(spark, read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    mixed = mix_sources(spark, read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document and how many of them look live."""
    return secret_summary(scan_secrets(spark, read_table(spark, folder, "documents")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases of every document and the labels of all notices found."""
    return license_summary(scan_licenses(read_table(spark, folder, "documents")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), length=2048, with_ids=False)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, from a model of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return grade_toxicity(docs, fit_severity(spark, docs, read_table(spark, folder, "labels")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document (``doc_id``) and of every web page (``page_id``)."""
    docs = read_table(spark, folder, "documents")
    texts = docs.selectExpr(
        "doc_id", "CAST(NULL AS bigint) AS page_id", "text AS body", "false AS markup",
        "CAST(NULL AS string) AS declared", "CAST(NULL AS string) AS suffix", "CAST(NULL AS string) AS domain", "source AS host",
    )
    pages = page_evidence(read_table(spark, folder, "pages")).selectExpr(
        "CAST(NULL AS bigint) AS doc_id", "page_id", "body", "markup", "declared", "suffix", "domain", "host",
    )
    known, model = fit_text_model(docs.selectExpr("doc_id AS id", "text AS body", "lang"))
    return identify_languages(spark, texts.unionByName(pages), known, model)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another one."""
    return repeated_passages(spark, read_table(spark, folder, "documents"), min_words=50)


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document towards the benchmark texts and the rank of the tenth that is drawn."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = resample(spark, docs, target, percent=10, min_words=20)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding on the eight main components, one row for each."""
    found = whiten(spark, read_table(spark, folder, "embeddings"), components=8)
    return found.select(
        F.col("id").alias("vec_id"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at"), "identity_error",
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest id of every document's group of texts that share most of their shingles."""
    found = minhash_groups(spark, read_table(spark, folder, "documents"), shingle_words=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.equal_null("id", "component_id").alias("kept")
    )
