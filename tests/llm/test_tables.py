"""Tests for the skew-safe join and size-limited sampling."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tallystar.llm.tables import (
    skew_safe_join,
    sample_distinct_labelled,
    sample_labelled,
)
from tallystar.session import create_local_df, overridden
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_documents_df


def test_hot_key_is_spread_across_partitions_even_with_identical_rows(
    spark, large_dimensions
):
    skewed_df = spark.range(0, 32_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 7, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(skewed_df, lookup_df, "key", "left")
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert max(partition_sizes.values()) < 32_000 / 4
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_sample_respects_size_limit_with_duplicate_ids(spark):
    documents_df = create_documents_df(
        spark, [(i % 50, f"text {i}") for i in range(200)]
    )
    label_rows = [(i % 50, i % 2) for i in range(100)] + [(None, 1), (3, None)]
    labels_df = create_local_df(spark, label_rows, "doc_id BIGINT, good INT")
    assert sample_labelled(documents_df, labels_df, "good", 20).count() == 20
    assert sample_labelled(documents_df, labels_df, "good", 1000).count() == 50


def test_distinct_sample_deduplicates_before_applying_size_limit(spark):
    texts = [(i, "copy" if i < 500 else f"text {i}") for i in range(510)] + [
        (0, "other")
    ]
    label_rows = [(i, int(i == 7)) for i in range(509)] + [(None, 1), (509, None)]
    documents_df = create_documents_df(spark, texts * 2)
    labels_df = create_local_df(spark, label_rows, "doc_id BIGINT, bad INT")
    sample_df = sample_distinct_labelled(documents_df, labels_df, "bad", 12)
    expected = [("copy", 0, 499), ("copy", 1, 1), ("other", 0, 1)]
    expected += [(f"text {i}", 0, 1) for i in range(500, 509)]
    assert (
        sorted(map(tuple, sample_df.select("text", "label", "copies").collect()))
        == expected
    )
    assert sample_distinct_labelled(documents_df, labels_df, "bad", 4).count() == 4
