"""From raw documents to packed training sequences.

The stages run in order.  Each gets all documents that the stage before it kept
and returns documents with the same columns, the last one packed sequences:

* toxicity: documents graded as toxic go;
* near_duplicates: one document of each group of near copies stays;
* secrets: live-looking credentials are masked, their documents stay;
* source_mix: documents are repeated or left out to give each source its share;
* packing: token ids in sequences of 2048.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.packing import pack_documents
from mercato.llm.secret_scan import redact_secrets
from mercato.llm.simhash_dedup import remove_near_duplicates
from mercato.llm.source_mixing import take_copies
from mercato.llm.tables import read_table, stored
from mercato.llm.toxicity import expected_severity, fit_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; the model learns from the labelled ones."""
    model = fit_severity(spark, docs, read_table(spark, sf_dir, "labels"))
    return docs.where(expected_severity(docs["text"], model)["toxic_probability"] <= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three words differ in at most three bits."""
    return remove_near_duplicates(spark, docs, shingle_words=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the credentials that few sources have."""
    return redact_secrets(spark, docs, length_col="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_copies(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in the sequences."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
