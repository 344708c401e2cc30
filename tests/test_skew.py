"""Test joins and partitioning on skewed data where one key accounts for a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallystar.operators.cell_selections import (
    compute_filter_signatures,
    with_product_filter,
)
from tallystar.operators.joins import lookup, spread_join, union_by_name
from tallystar.operators.layout import cluster_by, fits_broadcast
from tallystar.operators.validation import classify_sales
from tallystar.retail import CALENDAR
from tallystar.session import materialize, overridden
from tests.comparing import assert_same_rows, get_physical_plan

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 <> 1 THEN id % 1000 END AS key"
    return materialize(spark.range(ROW_COUNT).selectExpr("id", key_expr), "skewed")


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("join", [lookup, spread_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_dimensions, how, join):
    lookup_df = spark.range(1200).selectExpr("id % 600 AS key", "id AS value")
    assert_same_rows(
        join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key(spark, skewed, large_dimensions):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max(get_partition_sizes(skewed.join(lookup_df, "key", "left")))
            > ROW_COUNT / 3
        )
        assert (
            max(get_partition_sizes(lookup(skewed, lookup_df, "key", "left")))
            < ROW_COUNT / 6
        )


@pytest.mark.parametrize("join", [lookup, spread_join])
def test_salted_join_distributes_duplicate_rows(spark, large_dimensions, join):
    duplicates_df = spark.range(0, ROW_COUNT, 1, 64).selectExpr(
        "IF(id % 3 = 0, 7, id % 1000) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with overridden(spark, settings):
        assert (
            max(get_partition_sizes(join(duplicates_df, lookup_df, "key", "left")))
            < ROW_COUNT / 6
        )


def test_keep_together_distributes_hot_key_and_colocates_by_key_and_input_partition(
    spark, large_dimensions
):
    df = spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "id",
        "IF(id % 3 = 0, 7, id % 1000) AS key",
        f"id div {ROW_COUNT // 16} AS origin",
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with overridden(spark, settings):
        joined_df = spread_join(
            df, spark.range(1000).toDF("key"), "key", keep_together=True
        )
        sizes = get_partition_sizes(joined_df)
        group_partition_count = (
            joined_df.select("key", "origin", spark_partition_id()).distinct().count()
        )
    assert sum(sizes) == ROW_COUNT and max(sizes) < ROW_COUNT / 6
    assert group_partition_count == df.select("key", "origin").distinct().count()


def test_classify_sales_distributes_hot_product_key(spark, skewed, large_dimensions):
    sales_df = skewed.selectExpr(
        "key AS product_key", "id AS store_key", "20180101 AS date_key"
    )
    classified_df = classify_sales(
        sales_df, spark.range(900).toDF("product_key"), CALENDAR
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with overridden(spark, settings):
        assert (
            max(get_partition_sizes(classified_df.filter("reject_reason IS NULL")))
            < ROW_COUNT / 6
        )


def test_hot_model_name_in_logged_filters_is_salted(spark, source, star):
    model_filters_df = spark.range(3000).selectExpr(
        "array('Everyday', STRING(id)) AS model_names"
    )
    cells_df = with_product_filter(
        union_by_name(source.table("report_cells").limit(0), model_filters_df)
    )
    signatures_df = compute_filter_signatures(cells_df, star.products)
    assert "salt" in get_physical_plan(signatures_df)
    product_count = star.products.filter("model_name = 'Everyday'").count()
    assert signatures_df.groupBy("key_count").count().collect() == [
        (product_count, 3000)
    ]


def test_only_tables_known_to_be_small_are_broadcast(spark, star, skewed):
    assert fits_broadcast(star.products)
    assert not fits_broadcast(spark.range(10**10))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id INT")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(skewed, spark.range(10**10), "id", "left")
    )


def test_clustering_splits_hot_key_and_colocates_other_keys(skewed):
    clustered_df = cluster_by(skewed.dropna(), "key", "id", file_bytes=15_000)
    assert max(get_partition_sizes(clustered_df)) < ROW_COUNT / 6
    partition_counts_df = (
        clustered_df.select("key", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    partitions_per_key = dict(partition_counts_df.collect())
    assert partitions_per_key.pop(7) > 2
    assert max(partitions_per_key.values()) <= 2


def test_clustering_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    sizes = get_partition_sizes(cluster_by(duplicates_df, "key", file_bytes=15_000))
    assert sum(sizes) == ROW_COUNT and max(sizes) < ROW_COUNT / 6
