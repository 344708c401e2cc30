"""Shared DataFrame helpers for the text operators: row keys, checkpoints and skew-safe joins."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tallystar.operators.layout import fits_broadcast
from tallystar.session import materialize, overridden

ROW_KEY_TYPE = "STRUCT<lacks_id: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"

# Skewed keys are split so that this many splits fit in an average shuffle partition.
_SPLITS_PER_PARTITION = 2

# A checkpointed step is never recomputed, so its shuffle files can be deleted to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def row_key(documents: DataFrame) -> Column:
    """Build a document key that handles duplicate and null ids. Sorts by id, nulls last."""
    doc_id = documents["doc_id"].cast("bigint")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a column with the Unicode replacement character."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``row_key`` and ``text`` of each document."""
    return documents.select(row_key(documents).alias("row_key"), sanitize_utf8())


def select_doc_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(sanitize_utf8(), lit("")).alias("text")
    return documents.select(col("doc_id").cast("bigint").alias("doc_id"), text)


def exclude_rows(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in ``excluded_df``, preserving all columns."""
    keys = checkpoint_step(excluded_df.select("row_key").distinct(), "unwanted")
    return documents.join(keys, row_key(documents) == keys["row_key"], "left_anti")


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df``, handling skewed join keys in ``df``.

    ``lookup_df`` is broadcast if it is under the session's broadcast threshold. Otherwise, keys
    that would fill a large share of a partition are salted, and their lookup rows are replicated
    per salt. Only a few keys per partition can be that frequent. ``sizes`` optionally provides a
    precomputed row ``count`` for each key.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    split_counts = _compute_split_counts(
        df.groupBy(key).count() if sizes is None else sizes, key
    )
    if not split_counts:
        return df.join(lookup_df, key, how)
    hashes = ", ".join(f"{key_hash}L" for key_hash in split_counts)
    entries = ", ".join(
        f"{value}L" for value in chain.from_iterable(split_counts.items())
    )
    num_salts = expr(
        f"IF(xxhash64({key}) IN ({hashes}), map({entries})[xxhash64({key})], 1)"
    )
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        df.withColumn("salt", salt).join(replicated_df, [key, "salt"], how).drop("salt")
    )


def sample_labelled(
    documents: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``text`` and ``label`` by hashing the id.

    Null ids and labels are dropped. Duplicate ids are reduced to their maximum label and text.
    """
    sampled = (
        _deduplicate_labels(labels, column)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = select_doc_texts(documents).join(broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sample_distinct_labelled(
    documents: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) pairs, with the text's ``digest``.

    ``copies`` is the number of ids that share the pair. Pairs are deduplicated before sampling so
    that duplicates do not displace other texts. Null ids and labels are dropped, and a duplicate
    id gets its maximum label.
    """
    texts = select_doc_texts(documents).withColumn("digest", unhex(sha2("text", 256)))
    labelled = texts.drop("text").join(_deduplicate_labels(labels, column), "doc_id")
    agg_exprs = F.min("doc_id").alias("doc_id"), count_distinct("doc_id").alias(
        "copies"
    )
    deduplicated = labelled.groupBy("digest", "label").agg(*agg_exprs)
    sampled = deduplicated.orderBy(xxhash64("doc_id"), "digest").limit(max_rows)
    examples = texts.join(broadcast(sampled), ["doc_id", "digest"])
    return examples.groupBy("digest", "label", "copies").agg(
        F.max("text").alias("text")
    )


def _deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col(column).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _compute_split_counts(sizes: DataFrame, key: str) -> dict[int, int]:
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_size = sizes.select(
        F.sum("count") / (num_partitions * _SPLITS_PER_PARTITION) + 1
    ).scalar()
    split_counts = sizes.select(
        xxhash64(key), ceil(col("count") / split_size).alias("pieces")
    )
    return dict(split_counts.filter("pieces > 1").collect())
