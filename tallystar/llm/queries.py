"""Predefined queries over the text operators, each taking a session and a source directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallystar.llm.bpe import Codec, Vocabulary
from tallystar.llm.chat_template import format_chats, extract_loss_texts, parse_turns
from tallystar.llm.decontamination import find_contamination
from tallystar.llm.language import identify_languages, extract_page_evidence
from tallystar.llm.near_duplicates import near_duplicates
from tallystar.llm.quality import apply_quality_rules, fit_quality_rules
from tallystar.llm.repeated_passages import remove_repeated_passages
from tallystar.llm.secret_scan import scan_secrets
from tallystar.llm.text_likelihood import fit_text_model
from tallystar.llm.token_counts import count_tokens
from tallystar.llm.toxicity import fit_toxicity, score_toxicity
from tallystar.operators.joins import union_by_name
from tallystar.queries.workspace import create_warehouse
from tallystar.sources.folder import Source

CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the source directory without enforcing a schema."""
    return spark.read.parquet(Source(spark, source_dir).path(table_name))


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_standard_codec(spark: SparkSession) -> Codec:
    """Load the codec for the 50,000-token byte-level BPE vocabulary."""
    return Codec(
        spark, Vocabulary.from_rank_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a cold cache, flagging context window overflows."""
    documents = read_table(spark, source_dir, "documents")
    counts = count_tokens(
        documents, get_tokenizer_path("byte_bpe_50k.json"), create_warehouse(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and an 80% Jaccard threshold."""
    documents = read_table(spark, source_dir, "documents")
    return near_duplicates(documents, shingle_words=4, percent=80).drop("row_key")


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's expected severity: 0 harmless, 1 abusive, 2 abusive 3+ times."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, source_dir, "labels"), severe_from=3
    )
    return score_toxicity(documents, model)


def identify_text_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by ``doc_id`` or ``page_id``.

    The text model is trained on the documents. Their ``lang`` and ``source`` columns substitute
    for a page's markup and URL, and the reliability of those signals is estimated per table.
    """
    documents, pages = (
        read_table(spark, source_dir, name) for name in ("documents", "pages")
    )
    model = fit_text_model(documents)
    evidence = documents.selectExpr(
        "doc_id", "text", "lang AS declared", "source AS address"
    )
    return union_by_name(
        identify_languages(evidence, model, "doc_id"),
        identify_languages(extract_page_evidence(pages), model, "page_id"),
    ).select("doc_id", "page_id", "language", "confidence", "accepted")


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = load_standard_codec(spark)
    return codec.encode(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(codec.pack("token_ids"), 256).alias("ids_sha256"),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the overlapping words."""
    documents = read_table(spark, source_dir, "documents")
    return find_contamination(documents, read_table(spark, source_dir, "benchmark"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the strong matches, plus all spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    return scan_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        sha2(
            serialize_spans(F.filter("spans", lambda span: ~span["is_weak"])), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records and return sizes and digests of the parsed turns and loss-span text."""
    formatted = col("formatted")
    parsed = format_chats(records).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias(
            "learned"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
        "layout",
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and summarize the remaining text."""
    documents = read_table(spark, source_dir, "documents")
    return remove_repeated_passages(documents, window_words=50).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and the rule that rejected it, if any."""
    documents = read_table(spark, source_dir, "documents")
    rules = fit_quality_rules(documents, read_table(spark, source_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(documents, rules)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )
