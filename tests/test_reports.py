"""Test that routed, direct and brute-force results match, and that hits use the preaggregate."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from tallystar import Between, Build, IsHit, Report, StoreDays, Total, answer
from tallystar.jobs.rebuild import append_counts, clear_counts
from tallystar.plans import routing
from tallystar.queries import reports
from tallystar.retail import measures
from tallystar.session import overridden
from tests.brute_force import BruteForceStar
from tests.comparing import assert_same_rows, get_physical_plan
from tests.odd_tables import COLLIDING_MODEL_KEYS

YTD = {"ytd_flag": True}
STORE_DAY_AND_HIT_MEASURES = measures("store_day_count", "is_hit")
MARK = 1000

GROUPINGS = [
    *[
        "color",
        "model_name",
        "category_code",
        "subcategory_name",
        "product_line",
        "product_key",
    ],
    *["calendar_year", "month_number", "ytd_flag", "prior_ytd_flag", "day_name"],
    *["country", "district", "store_key", "territory_group", "order_quantity"],
]
FILTERS = [
    *[
        YTD,
        YTD,
        {"ytd_flag": False},
        {"month_number": [9, 10]},
        {"calendar_year": 2017},
    ],
    *[
        {"color": ["Black", "Grey"]},
        {"finished_goods_flag": True},
        {"model_name": None},
    ],
    *[
        {"safety_stock_level": Between(low=20)},
        {"country": None},
        {"store_key": Between(0, 7)},
    ],
    *[
        {"same_store_sales_flag": True},
        {"territory_key": 1},
        {"order_quantity": Between(high=0)},
    ],
]
PERIODS = [
    {},
    {},
    YTD,
    YTD,
    {"prior_ytd_flag": True},
    {"calendar_year": 2018, "month_number": 9},
]
MEASURE_FILTERS = [
    *[{}, {"color": ["Black", "Grey"], **YTD}, {"finished_goods_flag": False, **YTD}],
    *[{"country": "North", **YTD}, {"store_key": 7}, {"territory_group": "West"}],
    *[
        {"model_name": "Twin", "district": "d1", "calendar_year": 2017},
        {"order_quantity": 1},
    ],
]


@pytest.fixture(scope="module")
def brute_force(star) -> BruteForceStar:
    return BruteForceStar(star)


@pytest.fixture(scope="module")
def marked_build(build) -> Build:
    """Return a build with counts scaled by MARK to identify results read from the preaggregate."""
    draft = build.version.draft()
    clear_counts(draft)
    scaled_count = col("store_day_count") * MARK
    append_counts(draft, build.counts().withColumn("store_day_count", scaled_count))
    return Build(draft)


def generate_random_report(seed: int, measure_filters: list[dict] = PERIODS) -> Report:
    rng = random.Random(seed)
    by = rng.sample(GROUPINGS, rng.choice([0, 1, 1, 2, 2, 3]))
    filters = {}
    for sampled_filter in rng.sample(FILTERS, rng.randrange(3)):
        filters |= sampled_filter
    base_measures = [
        StoreDays(),
        *rng.sample([StoreDays(), Total("extended_amount")], seed % 3),
    ]
    report_measures = {
        f"m{i}": measure.during(**rng.choice(measure_filters))
        for i, measure in enumerate(base_measures)
    }
    return Report(
        report_measures, by, filters, rng.choice([None, 0, rng.randint(0, len(by))])
    )


@pytest.mark.parametrize("seed", range(40))
def test_random_report_matches_brute_force(
    spark, star, build, brute_force, monkeypatch, seed
):
    report = generate_random_report(seed)
    is_large = seed % 4 == 0
    if is_large:
        monkeypatch.setattr(routing, "MAX_INLINE_CELLS", 1)
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} if is_large else {}
    ):
        rows = answer(star, report, None if seed % 5 == 1 else build).collect()
    assert Counter(map(tuple, rows)) == Counter(brute_force.answer(report))


@pytest.mark.parametrize("seed", range(101, 125, 3))
def test_random_report_with_measure_filters_matches_brute_force(
    star, build, brute_force, seed
):
    report = generate_random_report(seed, MEASURE_FILTERS)
    rows = answer(star, report, build).collect()
    assert Counter(map(tuple, rows)) == Counter(brute_force.answer(report))


@pytest.mark.parametrize(
    "by",
    [["color", "country"], ["model_name", "color", "store_key"], ["territory_group"]],
)
def test_measure_filters_override_groupings_and_report_filters(
    star, build, brute_force, by
):
    report_measures = {
        f"m{i}": StoreDays().during(**filters)
        for i, filters in enumerate(MEASURE_FILTERS[:6])
    }
    report = Report(
        report_measures, by, {**YTD, "finished_goods_flag": True}, subtotals_from=0
    )
    rows = answer(star, report, build).collect()
    assert rows and Counter(map(tuple, rows)) == Counter(brute_force.answer(report))


def test_each_measure_is_routed_by_its_own_filters(star, marked_build):
    report_measures = {
        "grey": StoreDays().during(color="Grey"),
        "west": StoreDays().during(territory_key=1),
    }
    report = Report(report_measures, [], YTD)
    grey_count, west_count = answer(star, report).first()
    assert answer(star, report, marked_build).first() == (grey_count * MARK, west_count)


def test_report_supports_more_periods_than_bitmask_width(star, build, brute_force):
    months = [(year, month) for year in range(2013, 2019) for month in range(1, 13)]
    report_measures = {
        f"m{y}_{m}": StoreDays().during(calendar_year=y, month_number=m)
        for y, m in months
    }
    assert answer(star, Report(report_measures), build).collect() == brute_force.answer(
        Report(report_measures)
    )


@pytest.mark.parametrize(
    ("by", "filters", "outcomes"),
    [
        (["subcategory_code"], YTD, {True}),
        (["country", "color"], {**YTD, "same_store_sales_flag": True}, {True}),
        (
            [],
            {
                "date_key": Between(20180101, 20181217),
                "product_key": COLLIDING_MODEL_KEYS,
            },
            {True},
        ),
        (["model_name"], {**YTD, "product_key": Between(high=20)}, {True, False}),
        (["calendar_year", "month_number"], {}, {True, False}),
        (
            ["model_name", "month_name"],
            {**YTD, "product_key": Between(high=20)},
            {True, False},
        ),
        ([], {**YTD, "day_number_of_week": Between(1, 6)}, {False}),
        (["territory_group"], YTD, {False}),
        (["color"], {**YTD, "order_quantity": Between(low=1)}, {False}),
    ],
)
def test_only_hits_use_preaggregated_counts(
    star, marked_build, brute_force, by, filters, outcomes
):
    rows = answer(
        star, Report(STORE_DAY_AND_HIT_MEASURES, by, filters), marked_build
    ).collect()
    unscaled_rows = [
        (*cell, count / MARK if is_hit else count) for *cell, count, is_hit in rows
    ]
    expected = brute_force.answer(Report(measures("store_day_count"), by, filters))
    assert {row.is_hit for row in rows} == outcomes
    assert Counter(unscaled_rows) == Counter(expected)


@pytest.mark.parametrize("by", [["date_key"], ["calendar_year", "ytd_flag"]])
def test_subtotal_includes_period_days_absent_from_detail_rows(
    star, build, brute_force, by
):
    report_measures = {
        "ytd": StoreDays().during(**YTD),
        "september": Total("extended_amount").during(calendar_year=2018, ytd_flag=True),
    }
    report = Report(
        report_measures, by, {"ytd_flag": False, "month_number": 9}, subtotals_from=0
    )
    rows = answer(star, report, build).collect()
    assert rows and Counter(map(tuple, rows)) == Counter(brute_force.answer(report))


def test_date_range_with_one_day_gap_is_a_miss(star, build):
    filters = {**YTD, "date_key": col("date_key") != 20180615}
    assert not answer(star, Report({"hit": IsHit()}, [], filters), build).first().hit


def test_set_matching_only_signature_stats_is_a_miss(star, build):
    draft = build.version.draft()
    draft.write(
        "signature_catalog", build.catalog.filter("NOT group_type LIKE 'Color%'")
    )

    def is_hit(**filters: str) -> bool:
        return (
            answer(star, Report({"hit": IsHit()}, [], YTD | filters), Build(draft))
            .first()
            .hit
        )

    assert is_hit(model_name="Twin") and not is_hit(color="Twin")


def test_empty_product_selection_is_a_hit_with_null_count(star, build):
    report = Report(STORE_DAY_AND_HIT_MEASURES, [], {**YTD, "color": []})
    assert answer(star, report, build).isEmpty()
    assert answer(star, replace(report, keep_empty=True), build).collect() == [
        (None, True)
    ]


def test_changed_products_miss_instead_of_using_stale_counts(star, build):
    updated_color = when(col("product_key") == 1, "Black").otherwise(col("color"))
    updated_star = replace(
        star, products=star.products.withColumn("color", updated_color)
    )
    routed_df = answer(
        updated_star, Report(STORE_DAY_AND_HIT_MEASURES, ["color"], YTD), build
    )
    assert {row.color for row in routed_df.collect() if not row.is_hit} == {
        "Black",
        "Twin",
    }
    direct_df = answer(
        updated_star, Report(measures("store_day_count"), ["color"], YTD)
    )
    assert_same_rows(routed_df.drop("is_hit"), direct_df)


def test_hit_only_report_reads_one_partition_and_no_sales(star, build):
    result_df = answer(
        star, Report(STORE_DAY_AND_HIT_MEASURES, ["subcategory_code"], YTD), build
    )
    assert result_df.inputFiles()
    assert all(
        "/date_range_key=20181217351/" in path for path in result_df.inputFiles()
    )
    assert "In(signature_key" in get_physical_plan(result_df)


def test_hit_only_report_runs_at_most_four_jobs(spark, odd_dir, build):
    spark.sparkContext.addJobTag("hits")
    try:
        result_df = reports.ytd_store_days_routed(spark, odd_dir)
        assert result_df.collect() and all(
            "/set_totals/" in path for path in result_df.inputFiles()
        )
    finally:
        spark.sparkContext.removeJobTag("hits")
    assert 0 < len(spark._jsc.sc().statusTracker().getJobIdsForTag("hits")) <= 4


def test_large_dimensions_do_not_add_sales_scans(star, large_dimensions):
    report = Report(measures("yoy_change"), ["color", "country", "territory_group"])
    unreadable_star = replace(
        star, sales=star.sales.filter("assert_true(loaded_at IS NULL) IS NULL")
    )
    for df in (
        answer(unreadable_star, report),
        unreadable_star.sales_with("color", "country"),
    ):
        assert get_physical_plan(df).count("fact_sales.parquet") == 1


def test_all_periods_and_levels_share_one_pruned_sales_scan(star, build):
    report_measures = measures("yoy_change", "store_days_ytd")
    plan = get_physical_plan(
        answer(
            star,
            Report(report_measures, ["color", "size_range"], subtotals_from=0),
            build,
        )
    )
    assert plan.count("fact_sales.parquet") == 1
    assert "GreaterThanOrEqual(date_key,20170101)" in plan
    assert "loaded_at" not in plan and "territory_key" not in plan


def test_hit_flag_alone_lists_every_cell_without_reading_sales(star, build):
    result_df = answer(
        star, Report({"hit": IsHit()}, ["color", "country", "ytd_flag"]), build
    )
    colors = {row.color for row in star.products.collect()}
    countries = {None, *(row.country for row in star.stores.collect())}
    cells = product(colors, countries, (True, False))
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*cell, cell[-1]) for cell in cells
    )
    assert "fact_sales" not in get_physical_plan(result_df)


def test_month_names_sort_in_calendar_order(star):
    report = Report(measures("store_day_count"), ["month_name"], ordered=True)
    names = [row.month_name for row in answer(star, report).collect()]
    assert names[:4] == ["January", "February", "March", "April"]


def test_invalid_report_raises_descriptive_error(star):
    with pytest.raises(ValueError, match="unknown column 'colour'"):
        answer(star, Report(STORE_DAY_AND_HIT_MEASURES, ["colour"]))
    with pytest.raises(ValueError, match="unknown column 'colour'"):
        answer(star, Report({"red": StoreDays().during(colour="Red")}))
    with pytest.raises(ValueError, match="depth from 0 to 1"):
        Report(STORE_DAY_AND_HIT_MEASURES, ["color"], subtotals_from=2)
