"""Incremental maintenance of a published build.

Each job starts from the latest version, writes only what changes and publishes the next version.
The ``stage_`` functions apply the same updates to a draft, so that a job can publish several
changes atomically.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallystar.functions.dates import is_in_loads
from tallystar.functions.day_masks import build_day_masks
from tallystar.functions.signatures import SIGNATURE_COLUMNS
from tallystar.jobs.catalogs import stage_product_sets, stage_range_catalog
from tallystar.jobs.rebuild import (
    append_counts,
    drop_counts,
    record_coverage,
    replace_counts,
    stage_counts,
)
from tallystar.operators.calendar import (
    Calendar,
    DateRange,
    ranges_to_date_keys,
    date_keys_to_ranges,
)
from tallystar.operators.day_tables import (
    collect_date_keys,
    merge_day_masks,
    filter_days,
    filter_ranges_containing_dates,
    find_new_days,
)
from tallystar.operators.joins import union_by_name
from tallystar.operators.layout import materialize_in_small_tasks, small_tasks
from tallystar.operators.preaggregate import (
    COUNT_KEY,
    compute_count_increments,
    preaggregate,
    product_days,
    with_previous_counts,
)
from tallystar.operators.product_sets import SetDefinition, build_product_sets
from tallystar.plans.build import Build
from tallystar.plans.coverage import Coverage
from tallystar.session import cached, run_in_parallel, materialize
from tallystar.sources.schemas import MODEL_SCHEMAS
from tallystar.sources.warehouse import Draft, Warehouse


class ChangedSalesError(RuntimeError):
    """Raised when already processed loads have gained or lost rows, which a merge cannot handle."""


def refresh_ranges(
    warehouse: Warehouse, sales: DataFrame, range_names: Sequence[str]
) -> Build:
    """Recompute the named ranges from ``sales`` without rewriting other partitions."""
    build = Build.latest(warehouse)
    ranges_by_name = build.named_ranges()
    if unknown_names := [name for name in range_names if name not in ranges_by_name]:
        raise ValueError(
            f"unknown ranges {unknown_names}; the catalog has {sorted(ranges_by_name)}"
        )
    ranges = sorted({ranges_by_name[name] for name in range_names})
    draft = build.version.draft()
    product_days_df, coverage = run_in_parallel(
        draft.spark,
        lambda: _stage_days(draft, sales, build.ranges, read_again=ranges),
        lambda: Coverage.of(sales),
    )
    stage_counts(draft, ranges, product_days_df)
    record_coverage(draft, build.coverage | dict.fromkeys(ranges, coverage))

    overlapping = {
        other for other in build.ranges if any((other & r).days for r in ranges)
    }
    lagging = overlapping.union(build.lagging_ranges).difference(ranges)
    draft.properties["lagging_ranges"] = sorted(r.key for r in lagging)
    return Build(draft.publish())


def roll_forward(warehouse: Warehouse, sales: DataFrame, calendar: Calendar) -> Build:
    """Advance the build to the calendar's ranges, computing counts only for new ranges.

    A range is identified by its dates, so a renamed range is reused. Sales are read only for dates
    outside all previous ranges: two dates when advancing by one reporting day. Loads that the
    build does not cover yet are left for a later merge.
    """
    build = Build.latest(warehouse)
    draft = build.version.draft()
    coverage_by_range = build.coverage
    stage_ranges(draft, build.covered(sales), calendar)
    min_coverage = min(coverage_by_range.values())
    record_coverage(
        draft, {r: coverage_by_range.get(r, min_coverage) for r in calendar.ranges()}
    )
    return Build(draft.publish())


def merge_new_loads(
    warehouse: Warehouse, sales: DataFrame, fold_every: int = 1
) -> DataFrame:
    """Merge the loads in the full ``sales`` table that the build does not cover yet.

    Returns the new and increased counts; see :func:`stage_merge`.
    """
    version = Build.latest(warehouse).version
    draft = version.draft()
    changes = _stage_new_loads(draft, sales, fold_every)
    draft.publish_unless_like(version)
    return changes


def merge_sales(
    warehouse: Warehouse, sales: DataFrame, fold_every: int = 1
) -> DataFrame:
    """Merge one batch of sales and return the new and increased counts.

    Rows from loads that the build already covers are assumed to be replays. If they are not, the
    counts are still correct, but reports treat them as stale until the next rebuild.
    """
    build = Build.latest(warehouse)
    draft = build.version.draft()
    changes = stage_merge(draft, sales, fold_every)
    extended = {
        cov: cov + Coverage.of(cov.newer(sales)) for cov in set(build.coverage.values())
    }
    record_coverage(draft, {r: extended[cov] for r, cov in build.coverage.items()})
    draft.publish_unless_like(build.version)
    return changes


def retract_loads(
    warehouse: Warehouse, sales: DataFrame, loads: Collection[datetime | date]
) -> DataFrame:
    """Retract erroneous loads of the ``sales`` table and return the decreased counts.

    A datetime selects the load with that ``loaded_at``; a date selects all loads on that day. A
    store day is still counted if another sale covers it, so only the affected dates are reread.
    The build records the retracted loads, so reports, later merges and rebuilds also exclude them.
    """
    version = Build.latest(warehouse).version
    draft = version.draft()
    _stage_new_loads(draft, sales, fold_every=1)
    previous = Build(draft.snapshot())
    draft.properties["retracted_loads"] = sorted(
        map(str, {*previous.retracted_loads, *loads})
    )

    retracted = previous.without_retracted(sales).filter(is_in_loads(loads))
    with small_tasks(draft.spark), cached(
        product_days(retracted, previous.ranges)
    ) as affected:
        is_affected_date = col("date_key").isin(collect_date_keys(affected))
        remaining = Build(draft).without_retracted(sales).filter(is_affected_date)
        removed_days = materialize(
            find_new_days(affected, product_days(remaining, previous.ranges)), "lost"
        )
    date_keys = collect_date_keys(removed_days)
    affected_ranges = filter_ranges_containing_dates(date_keys, previous.ranges)
    blocks = build_day_masks(date_keys)
    decrements = draft.read("increments", partitions=[])
    if affected_ranges:
        retained_days = _replace_days(
            draft, blocks, find_new_days(previous.product_days(blocks), removed_days)
        )
        # Compute the decrements by negating the increments from adding the removed days back.
        increments = compute_count_increments(
            removed_days, retained_days, previous.bridge, affected_ranges
        )
        negated = increments.withColumn("store_day_count", -col("store_day_count"))
        decrements = draft.append("increments", negated)
        _compact_increments(draft)
    draft.publish_unless_like(version)
    return materialize_in_small_tasks(
        with_previous_counts(decrements, previous.count_parts(affected_ranges)), "falls"
    )


def update_sets(
    warehouse: Warehouse, products: DataFrame, definition: SetDefinition | None = None
) -> Build:
    """Update the product sets after a product or definition change; see :func:`stage_sets`."""
    build = Build.latest(warehouse)
    draft = build.version.draft()
    stage_sets(draft, products, definition or build.definition)
    return Build(draft.publish())


def compact_counts(warehouse: Warehouse) -> Build:
    """Compact the pre-aggregate, applying its increments and purging rows of removed sets."""
    build = Build.latest(warehouse)
    draft = build.version.draft()
    _rewrite_counts(draft, build.ranges)
    draft.create("vanished_sets", MODEL_SCHEMAS["vanished_sets"])
    return Build(draft.publish())


def stage_ranges(draft: Draft, sales: DataFrame, calendar: Calendar) -> None:
    """Drop ranges that are no longer in the calendar and compute counts for new ones."""
    previous_ranges = Build(draft).ranges
    ranges = calendar.ranges()
    missing_ranges = date_keys_to_ranges(
        ranges_to_date_keys(ranges) - ranges_to_date_keys(previous_ranges)
    )
    product_days_df, _ = run_in_parallel(
        draft.spark,
        lambda: _stage_days(draft, sales, ranges, read_again=missing_ranges),
        lambda: stage_range_catalog(draft, calendar),
    )
    drop_counts(draft, [r for r in previous_ranges if r not in ranges])
    stage_counts(
        draft, [r for r in ranges if r not in previous_ranges], product_days_df
    )


def stage_merge(draft: Draft, sales: DataFrame, fold_every: int = 1) -> DataFrame:
    """Merge new sales, including late-arriving ones, and return the new and increased counts.

    Reads only ``sales`` and the stored day blocks it affects. Days that are already counted are
    skipped, so the merge is idempotent. Changes are first stored as increments, which reports add
    to the base counts, and are compacted into their partitions every ``fold_every`` merges.
    """
    build = Build(draft.snapshot())
    with cached(
        product_days(build.without_retracted(sales), build.ranges)
    ) as incoming_days:
        existing_days = build.product_days(
            build_day_masks(collect_date_keys(incoming_days))
        )
        new_days = draft.append(
            "product_days", find_new_days(incoming_days, existing_days)
        )
    affected_ranges = filter_ranges_containing_dates(
        collect_date_keys(new_days), build.ranges
    )

    # Increments are relative to the existing product days, so recompute lagging ranges first.
    if build.lagging_ranges:
        stage_counts(draft, build.lagging_ranges, build.product_days())
    previous_counts = Build(draft).count_parts(affected_ranges)
    increments = draft.read("increments", partitions=[])
    if affected_ranges:
        deltas = compute_count_increments(
            new_days, existing_days, build.bridge, affected_ranges
        )
        is_first_load = not draft.paths("set_totals")
        increments = append_counts(
            draft, deltas, "preaggregate" if is_first_load else "increments"
        )
        if len(draft.tables["increments"].writes) >= fold_every:
            _compact_increments(draft)
    return with_previous_counts(increments, previous_counts)


def stage_sets(draft: Draft, products: DataFrame, definition: SetDefinition) -> None:
    """Update the set catalog for changed products or a new definition, without reading sales.

    Sets whose members are unchanged keep their keys, counts and files. Counts for new sets are
    computed from the stored product days. Removed sets are dropped from the catalog immediately,
    which makes their rows unreachable; the rows are purged when their partition is next rewritten.
    """
    build = Build(draft.snapshot())
    keys_in_use = union_by_name(build.catalog, draft.read("vanished_sets"))
    max_key = keys_in_use.agg(F.max("signature_key")).first()[0]
    existing_sets = build.catalog.selectExpr(
        "signature_key AS known_key", *SIGNATURE_COLUMNS
    )
    sets = (
        build_product_sets(products, definition, after_key=max_key)
        .join(existing_sets, list(SIGNATURE_COLUMNS), "left")
        .withColumn("signature_key", coalesce("known_key", "signature_key"))
    )
    stage_product_sets(draft, products, definition, sets)
    staged = Build(draft)

    removed_sets = build.catalog.join(staged.catalog, "signature_key", "left_anti")
    if not removed_sets.isEmpty():
        draft.append("vanished_sets", removed_sets)
    added_members = staged.bridge.filter(col("signature_key") > max_key)
    append_counts(
        draft, preaggregate(build.product_days(), added_members, build.ranges)
    )


def _stage_new_loads(draft: Draft, sales: DataFrame, fold_every: int) -> DataFrame:
    build = Build(draft)
    coverages = set(build.coverage.values())
    if any(cov.days_added(sales, build.ranges) is None for cov in coverages):
        raise ChangedSalesError(
            "earlier loads have changed since they were counted; rebuild"
        )
    changes = stage_merge(draft, min(coverages).newer(sales), fold_every)
    record_coverage(
        draft, dict.fromkeys(build.ranges, min(coverages).extended_to(sales))
    )
    return changes


def _stage_days(
    draft: Draft,
    sales: DataFrame,
    ranges: Sequence[DateRange],
    read_again: Sequence[DateRange],
) -> DataFrame:
    """Update the product days to match ``ranges``, rewriting only the day blocks that change."""
    build = Build(draft)
    retained_keys = ranges_to_date_keys(ranges) - ranges_to_date_keys(read_again)
    blocks = build_day_masks(
        ranges_to_date_keys([*build.ranges, *read_again]) - retained_keys
    )
    reloaded_days = product_days(build.without_retracted(sales), read_again)
    days = union_by_name(
        filter_days(build.product_days(blocks), retained_keys), reloaded_days
    )
    _replace_days(draft, blocks, merge_day_masks(days))
    return build.product_days()


def _replace_days(draft: Draft, blocks: Collection[int], days: DataFrame) -> DataFrame:
    draft.drop_partitions("product_days", blocks)
    with small_tasks(days.sparkSession):
        return draft.append("product_days", days)


def _compact_increments(draft: Draft) -> None:
    """Compact the ranges that have increments, along with their fragmented day blocks."""
    staged = Build(draft)
    increments_table = draft.tables["increments"]
    days_table = draft.tables["product_days"]
    changed_ranges = [r for r in staged.ranges if increments_table.folders_of([r.key])]
    blocks = [
        b
        for b in build_day_masks(ranges_to_date_keys(changed_ranges))
        if len(days_table.folders_of([b])) > 1
    ]
    _rewrite_counts(draft, changed_ranges)
    _replace_days(draft, blocks, merge_day_masks(staged.product_days(blocks)))


def _rewrite_counts(draft: Draft, ranges: Sequence[DateRange]) -> None:
    replace_counts(
        draft, ranges, Build(draft).counts(ranges).sortWithinPartitions(*COUNT_KEY)
    )
