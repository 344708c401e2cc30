"""Tests for pre-aggregate builds and maintenance: reuse, recomputation and reader isolation."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod

from tallystar import Build, DateRange, IsHit, Report, Source, answer, rebuild, retail
from tallystar.functions.dates import is_loaded_before
from tallystar.jobs import catalogs, maintenance
from tallystar.jobs.audit import AuditError, audit
from tallystar.jobs.rebuild import Rebuild, stage_counts
from tallystar.operators import day_tables
from tallystar.operators.product_sets import build_product_sets
from tallystar.operators.validation import DuplicateKeyError
from tallystar.plans.build import NoBuildError
from tallystar.queries.workspace import get_or_create_build
from tallystar.retail import CALENDAR, PRODUCT_SETS
from tests.comparing import assert_same_rows
from tests.odd_tables import (
    generate_edge_case_tables,
    write_source_table,
    write_source_tables,
)

FIRST_BUILD_AT = datetime(2018, 6, 1)


def folders(build: Build, date_range: DateRange) -> list[str]:
    return build.version.tables["preaggregate"].folders_of([date_range.key])


@pytest.fixture
def early_build(star, warehouse) -> Build:
    early_star = replace(
        star, sales=star.sales.filter(is_loaded_before(FIRST_BUILD_AT))
    )
    return rebuild(warehouse, early_star, PRODUCT_SETS)


def test_rebuild_replaces_previous_build_with_deterministic_keys(
    star, build, warehouse, early_build
):
    early_counts = early_build.counts().toArrow()
    repartitioned_star = replace(star, products=star.products.repartition(3))
    rebuilt = rebuild(warehouse, repartitioned_star, PRODUCT_SETS)
    for table in ("signature_catalog", "signature_bridge", "preaggregate"):
        assert_same_rows(rebuilt.version.read(table), build.version.read(table))
    assert_same_rows(early_build.counts(), early_counts)


def test_interrupted_rebuild_stays_unpublished_and_reuses_completed_ranges(
    source, star, build, warehouse
):
    interrupted = Rebuild.start(warehouse, star, PRODUCT_SETS)
    interrupted.step(5)
    completed_folders = {
        date_range: folders(Build(interrupted.draft), date_range)
        for date_range in Build(interrupted.draft).ranges
    }
    [pending_range, *_] = interrupted.pending_ranges()
    stage_counts(
        interrupted.draft,
        [pending_range],
        interrupted.draft.read("product_days").limit(3),
    )
    with pytest.raises(NoBuildError):
        Build.latest(warehouse)

    resumed = rebuild(
        warehouse, retail.load_star(source), PRODUCT_SETS, ranges_per_step=4
    )
    assert len(completed_folders) == 5
    assert {
        date_range: folders(resumed, date_range) for date_range in completed_folders
    } == completed_folders
    assert_same_rows(resumed.counts(), build.counts())


def test_interrupted_rebuild_restarts_if_new_sales_arrived(
    spark, build, warehouse, tmp_path
):
    tables = generate_edge_case_tables()
    early_sales = [sale for sale in tables["fact_sales"] if sale[-1] < FIRST_BUILD_AT]
    source = Source(
        spark, write_source_tables(tmp_path, tables | {"fact_sales": early_sales})
    )
    Rebuild.start(warehouse, retail.load_star(source), PRODUCT_SETS).step(5)
    write_source_table(
        Path(source.path("fact_sales")), "fact_sales", tables["fact_sales"]
    )
    rebuilt = rebuild(warehouse, retail.load_star(source), PRODUCT_SETS)
    assert_same_rows(rebuilt.counts(), build.counts())


def test_build_fails_on_duplicate_catalog_key(star, warehouse):
    product_sets = build_product_sets(star.products, PRODUCT_SETS).withColumn(
        "signature_key", lit(2)
    )
    with pytest.raises(DuplicateKeyError, match="signature_catalog.signature_key = 2"):
        catalogs.stage_signature_catalog(warehouse.latest().draft(), product_sets)


def test_build_fails_on_as_of_date_beyond_calendar(warehouse):
    with pytest.raises(ValueError, match="extend the calendar"):
        catalogs.stage_range_catalog(
            warehouse.latest().draft(), CALENDAR.on(date(2019, 1, 1))
        )


def test_extra_range_is_served_from_preaggregate(star, warehouse):
    date_range = DateRange(date(2016, 11, 15), date(2017, 2, 28))
    custom_star = replace(
        star, calendar=replace(CALENDAR, extra_ranges={"Winter": date_range})
    )
    build = rebuild(warehouse, custom_star, PRODUCT_SETS)
    report = Report({"hit": IsHit()}, [], {"date_key": date_range.date_keys()})
    assert answer(custom_star, report, build).first().hit
    assert (
        audit(build, star.sales).filter(col("date_range_key") == date_range.key).count()
        > 0
    )


def test_refresh_replaces_only_the_named_partitions(
    star, build, warehouse, early_build
):
    ytd_range = CALENDAR.named_ranges()["YTD"]
    for _ in range(2):
        refreshed = maintenance.refresh_ranges(warehouse, star.sales, ["YTD"])
        assert_same_rows(refreshed.counts([ytd_range]), build.counts([ytd_range]))
    for date_range in set(CALENDAR.ranges()) - {ytd_range}:
        assert folders(refreshed, date_range) == folders(early_build, date_range)

    emptied = maintenance.refresh_ranges(warehouse, star.sales.limit(0), ["YTD"])
    assert ytd_range in emptied.ranges and not folders(emptied, ytd_range)
    with pytest.raises(ValueError, match="unknown ranges"):
        maintenance.refresh_ranges(warehouse, star.sales, ["Fortnight"])
    with pytest.raises(ValueError, match="rebuild instead"):
        catalogs.build_catalogs(warehouse, star.products, PRODUCT_SETS, CALENDAR)


@pytest.mark.parametrize("fold_every", [1, 10])
def test_merge_matches_full_build_and_is_idempotent(
    star, build, warehouse, early_build, fold_every
):
    late_sales = star.sales.filter(~is_loaded_before(FIRST_BUILD_AT))
    assert not maintenance.merge_sales(warehouse, late_sales, fold_every).isEmpty()
    merged = Build.latest(warehouse)
    assert merged.has_increments == (fold_every > 1)
    assert_same_rows(merged.counts(), build.counts())
    report = Report(retail.measures("store_days_ytd"), ["color", "country"])
    assert_same_rows(answer(star, report, merged), answer(star, report))

    assert maintenance.merge_sales(warehouse, star.sales, fold_every).isEmpty()
    assert warehouse.latest().number == merged.version.number


def test_merge_after_partial_refresh_matches_full_build(
    star, build, warehouse, early_build
):
    maintenance.refresh_ranges(
        warehouse, star.sales, ["CompletedThreeMonths-Total", "PriorYTD"]
    )
    maintenance.merge_sales(
        warehouse, star.sales.filter(~is_loaded_before(FIRST_BUILD_AT))
    )
    assert_same_rows(Build.latest(warehouse).counts(), build.counts())


def test_roll_forward_reuses_renamed_ranges_and_needs_only_new_dates(
    star, build, warehouse
):
    november_star = replace(star, calendar=CALENDAR.on(date(2018, 11, 30)))
    before = rebuild(warehouse, november_star, PRODUCT_SETS)
    december_sales = star.sales.filter("date_key % 10000 > 1200")
    after = maintenance.roll_forward(warehouse, december_sales, CALENDAR)
    november_range = before.named_ranges()["MTD"]
    assert after.named_ranges()["CompletedThreeMonths-1"] == november_range
    assert folders(after, november_range) == folders(before, november_range) != []
    assert after.calendar == CALENDAR and set(after.ranges) == set(CALENDAR.ranges())
    assert_same_rows(after.counts(), build.counts())


def test_extending_catalog_preserves_keys_and_files(star, warehouse, early_build):
    maintenance.merge_sales(warehouse, star.sales, fold_every=10)
    before = Build.latest(warehouse)
    definition = PRODUCT_SETS.extended({"ProductLine": "product_line"})
    after = maintenance.update_sets(warehouse, star.products, definition)
    assert set(before.version.paths("preaggregate")) < set(
        after.version.paths("preaggregate")
    )
    assert before.bridge.exceptAll(after.bridge).isEmpty()
    assert Build.latest(warehouse).definition == definition
    audit(after, star.sales)


def test_product_change_preserves_keys_and_files_of_unaffected_sets(
    star, warehouse, early_build
):
    maintenance.merge_sales(warehouse, star.sales, fold_every=10)
    before = warehouse.latest()
    after = maintenance.update_sets(
        warehouse, star.products.filter("product_key <> 12")
    )
    assert set(before.paths("preaggregate")) < set(after.version.paths("preaggregate"))

    def collect_signature_keys(build: Build) -> dict[frozenset, int]:
        product_sets = build.bridge.groupBy("signature_key").agg(
            collect_list("product_key")
        )
        return {frozenset(products): key for key, products in product_sets.collect()}

    old_keys = collect_signature_keys(early_build)
    new_keys = collect_signature_keys(after)
    assert all(
        new_keys[products] == key
        for products, key in old_keys.items()
        if 12 not in products
    )
    assert all(
        key > max(old_keys.values())
        for products, key in new_keys.items()
        if products not in old_keys
    )
    audit(after, star.sales)
    assert_same_rows(
        maintenance.compact_counts(warehouse).count_parts(), after.counts()
    )


@pytest.mark.parametrize("seed", [1])
def test_counts_stay_correct_after_maintenance_jobs_in_random_order(
    star, warehouse, seed
):
    rng = random.Random(seed)
    batch_col = pmod(F.hash(*star.sales.columns, lit(seed)), 5)
    rebuild(
        warehouse, replace(star, sales=star.sales.filter(batch_col == 0)), PRODUCT_SETS
    )
    for batch_id, job in enumerate(
        rng.sample(["roll", "roll", "refresh", "sets"], 4), start=1
    ):
        loaded_sales = star.sales.filter(batch_col <= batch_id)
        if job == "roll":
            as_of = date(rng.choice([2017, 2018]), rng.choice([1, 10, 12]), 28)
            maintenance.roll_forward(warehouse, loaded_sales, CALENDAR.on(as_of))
        elif job == "refresh":
            maintenance.refresh_ranges(
                warehouse, loaded_sales, ["CompletedThreeMonths-1", "PriorYTD"]
            )
        else:
            maintenance.update_sets(
                warehouse, star.products.filter("product_key % 4 <> 1")
            )
        maintenance.merge_sales(
            warehouse, star.sales.filter(batch_col == batch_id), fold_every=3
        )
    assert (
        audit(Build.latest(warehouse), star.sales)
        .filter("stored_store_days > 0")
        .count()
        > 0
    )


def test_audit_detects_incorrect_count_and_incomplete_bridge(star, build):
    duplicate_count_draft = build.version.draft()
    duplicate_count_draft.append("preaggregate", build.counts().limit(1))
    with pytest.raises(AuditError, match="stored counts differ") as exc_info:
        audit(Build(duplicate_count_draft), star.sales)
    assert exc_info.value.differences.count() == 1

    missing_product_draft = build.version.draft()
    missing_product_draft.write(
        "signature_bridge", build.bridge.filter("product_key <> 12")
    )
    with pytest.raises(AuditError, match="bridge"):
        audit(Build(missing_product_draft), star.sales)


def test_audit_independently_detects_day_mask_bug(star, warehouse, monkeypatch):
    monkeypatch.setattr(day_tables, "day_mask", lambda: lit(1).cast("bigint"))
    with pytest.raises(AuditError, match="stored counts differ"):
        audit(rebuild(warehouse, star, PRODUCT_SETS), star.sales)


def test_deduplicated_range_resolves_by_either_name(star, warehouse):
    january_calendar = CALENDAR.on(date(2018, 1, 17))
    stored_catalogs = catalogs.build_catalogs(
        warehouse, star.products, PRODUCT_SETS, january_calendar
    )
    mtd_counts, ytd_counts = (
        catalogs.count_range(stored_catalogs, star.sales, name)
        for name in ("MTD", "YTD")
    )
    assert not mtd_counts.isEmpty()
    assert_same_rows(mtd_counts, ytd_counts)
    statistics = warehouse.latest().tables["signature_bridge"].statistics
    assert statistics.keys() == {"product_key", "signature_key"}


def test_build_is_reused_until_source_changes(spark, tmp_path):
    tables = generate_edge_case_tables()
    source = Source(spark, write_source_tables(tmp_path, tables))
    initial_build = get_or_create_build(source)
    assert get_or_create_build(source).version.tables == initial_build.version.tables
    write_source_tables(tmp_path, tables | {"fact_sales": []})
    assert (
        not initial_build.counts().isEmpty()
        and get_or_create_build(source).counts().isEmpty()
    )
