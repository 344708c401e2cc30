"""Tests for join strategies when the products table exceeds the broadcast threshold."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tallystar import Source, Star, retail
from tallystar.analysis.trading import aggregate_by_range
from tallystar.operators import joins, product_sets
from tallystar.operators.layout import columns_fit_broadcast, get_source_bytes
from tallystar.plans.answer import answer
from tallystar.plans.report import Report
from tallystar.queries import reports
from tallystar.session import create_local_df, materialize, overridden
from tests.comparing import get_operator_input_plan

REPORTS = [
    reports.drill_calendar,
    reports.drill_store_areas,
    reports.store_yoy_scorecard,
    reports.weekday_month_report,
    reports.formatted_report,
    reports.trading_calendar,
    reports.measure_filter_report,
    reports.drill_color_models,
    reports.hit_map,
]


@pytest.fixture
def outgrown(spark, sample_dir) -> Iterator[Source]:
    """Yield a source whose products table is too large to broadcast without column pruning."""
    source = Source(spark, sample_dir)
    threshold = get_source_bytes(source.table("products")) * 3 // 4
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        yield source


@pytest.mark.parametrize("join", [joins.lookup, joins.spread_join])
def test_salted_rows_are_not_broadcast(outgrown, join):
    keys = outgrown.table("products").select("product_key")
    result = join(outgrown.table("fact_sales"), keys, "product_key")
    assert not get_operator_input_plan(result, "BroadcastExchange")


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_report_does_not_broadcast_salted_rows(spark, outgrown, query):
    assert "salt" not in get_operator_input_plan(
        query(spark, outgrown.folder), "BroadcastExchange"
    )


def test_product_existence_check_does_not_shuffle_sales(spark, sample_dir):
    half_key_bytes = Source(spark, sample_dir).table("products").count() * 4
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(half_key_bytes)}
    ):
        plan = get_operator_input_plan(
            reports.drill_store_areas(spark, sample_dir), "AdaptiveSparkPlan"
        )
    assert plan and "hashpartitioning(product_key" not in plan


@pytest.mark.parametrize("salted_keys", [0, joins.MAX_SALTED_KEYS])
def test_group_members_of_materialized_products_are_not_broadcast(
    outgrown, monkeypatch, salted_keys
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", salted_keys)
    products = materialize(retail.load_products(outgrown), "products")
    catalog = materialize(
        product_sets.build_product_sets(products, retail.PRODUCT_SETS), "sets"
    )
    members = product_sets.build_group_members(products, retail.PRODUCT_SETS)
    bridge = product_sets.signature_bridge(members, catalog)
    assert "Generate" not in get_operator_input_plan(bridge, "BroadcastExchange")


@pytest.mark.parametrize("measure", ["sales_amount", "store_day_count"])
def test_long_names_that_compress_well_are_not_broadcast(outgrown, measure):
    products = outgrown.table("products").selectExpr(
        "product_key", "repeat(model_name, 99) AS name"
    )
    star = Star(outgrown.table("fact_sales"), retail.CALENDAR, products)
    result = aggregate_by_range(star, retail.measures(measure), "name")
    assert "model_name" not in get_operator_input_plan(result, "BroadcastExchange")


def test_unmatched_key_detection_does_not_broadcast_products(outgrown, monkeypatch):
    broadcast_plans = []

    def materialize_spy(df, label):
        broadcast_plans.append(get_operator_input_plan(df, "BroadcastExchange"))
        return materialize(df, label)

    monkeypatch.setattr(joins, "materialize", materialize_spy)
    joins.flag_matched_rows(
        outgrown.table("fact_sales"), outgrown.table("products"), "product_key"
    )
    assert broadcast_plans == [""]


def test_broadcast_check_uses_uncompressed_column_size(outgrown):
    products = outgrown.table("products")
    assert columns_fit_broadcast(products.select("product_key", "color"))
    assert not columns_fit_broadcast(
        products.selectExpr("product_key", "repeat(color, 99) AS c")
    )


@pytest.mark.parametrize(
    "query", [reports.ytd_store_days_pairs, reports.yoy_change_direct]
)
def test_narrow_attribute_lookup_does_not_shuffle_sales(spark, outgrown, query):
    result = query(spark, outgrown.folder)
    assert "salt" not in get_operator_input_plan(result, "AdaptiveSparkPlan")
    assert "product_key" in get_operator_input_plan(result, "BroadcastExchange")


def test_sales_filter_does_not_shuffle_by_product(spark, outgrown):
    result = reports.store_days_without_returns(spark, outgrown.folder)
    assert "hashpartitioning(product_key" not in get_operator_input_plan(
        result, "AdaptiveSparkPlan"
    )
    assert "product_key" in get_operator_input_plan(result, "BroadcastExchange")


@pytest.fixture
def packed(spark) -> Iterator[DataFrame]:
    """Yield products whose files fit the broadcast threshold but whose uncompressed keys do not."""
    df = spark.range(100_000).selectExpr("id AS product_key", "'Red' AS color")
    products = materialize(df, "packed-products")
    threshold = 700_000
    assert get_source_bytes(products) < threshold
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": str(threshold),
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with overridden(spark, settings):
        yield products


@pytest.mark.parametrize(("by", "value"), [("date_key", 20180301), ("color", "Red")])
def test_many_products_in_small_files_are_not_broadcast(spark, packed, by, value):
    sales_rows = [
        (1, 20180301, 5),
        (1, 20180301, 6),
        (2, 20180301, 5),
        (3, 20180301, -1),
    ]
    sales = create_local_df(
        spark, sales_rows, "store_key BIGINT, date_key INT, product_key BIGINT"
    )
    report = Report(retail.measures("store_day_count"), [by])
    result = answer(Star(sales, retail.CALENDAR, packed), report)
    assert "packed-products" not in get_operator_input_plan(result, "BroadcastExchange")
    assert result.collect() == [(value, 2)]


def test_many_unmatched_keys_in_small_files_are_not_broadcast(spark, packed):
    dimension_keys = spark.range(99_990, 200_000).toDF("product_key")
    result = joins.flag_matched_rows(packed, dimension_keys, "product_key")
    assert not get_operator_input_plan(result, "BroadcastExchange")
    assert dict(result.groupBy("is_listed").count().collect()) == {
        True: 10,
        False: 99_990,
    }
