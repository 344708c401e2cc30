"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the source directory.
All stages except the last preserve the input columns. Every stage handles nulls in any column,
duplicate rows, extra columns and empty input, as documented by its underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tallystar.llm.decontamination import drop_contaminated
from tallystar.llm.language import drop_unidentified
from tallystar.llm.near_duplicates import drop_near_duplicates
from tallystar.llm.queries import read_table, load_standard_codec
from tallystar.llm.secret_scan import redact_secrets
from tallystar.llm.tables import checkpoint_step
from tallystar.llm.text_likelihood import fit_text_model


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null or empty ones.

    ``lang`` is both the training label and the declared language; ``source`` is used as the host.
    Documents without either are classified by text. If no document has a ``lang``, all are dropped.
    """
    return drop_unidentified(docs, fit_text_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of a passage in the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked parts, then recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded text."""
    encoded = load_standard_codec(spark).round_trip(docs)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs
