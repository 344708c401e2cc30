"""Full rebuild of the catalogs, bridge table and pre-aggregate, published atomically."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.jobs.catalogs import stage_product_sets, stage_range_catalog
from tallystar.operators.calendar import DateRange
from tallystar.operators.layout import small_tasks, get_source_fingerprint
from tallystar.operators.preaggregate import preaggregate, product_days
from tallystar.operators.product_sets import SetDefinition
from tallystar.plans.build import Build
from tallystar.plans.coverage import Coverage
from tallystar.plans.star import Star
from tallystar.session import run_in_parallel
from tallystar.sources.schemas import MODEL_SCHEMAS
from tallystar.sources.warehouse import Draft, Warehouse

# The base counts, the increments merged since the last compaction, and the sum of both across all
# stores. Each table is partitioned by date range.
_COUNT_SCHEMAS = {
    "preaggregate": MODEL_SCHEMAS["preaggregate"],
    "increments": MODEL_SCHEMAS["preaggregate"],
    "set_totals": MODEL_SCHEMAS["set_totals"],
}


def stage_inputs(draft: Draft, star: Star, definition: SetDefinition) -> None:
    """Stage the aggregation inputs and clear the pre-aggregate. Later steps do not read sales."""
    ranges = star.calendar.ranges()
    product_days_df = product_days(Build(draft).without_retracted(star.sales), ranges)
    draft.create(
        "product_days", MODEL_SCHEMAS["product_days"], partition_by="day_block"
    )
    with small_tasks(draft.spark):
        run_in_parallel(
            draft.spark,
            lambda: stage_product_sets(draft, star.products, definition),
            lambda: stage_range_catalog(draft, star.calendar),
            lambda: draft.append("product_days", product_days_df),
            lambda: record_coverage(
                draft, dict.fromkeys(ranges, Coverage.of(star.sales))
            ),
        )
    clear_counts(draft)
    draft.properties |= {"counted_ranges": [], "lagging_ranges": []}


def record_coverage(draft: Draft, coverage: Mapping[DateRange, Coverage]) -> None:
    """Record which sales each range's counts were computed from."""
    draft.properties["coverage"] = {
        str(r.key): asdict(cov) for r, cov in coverage.items()
    }


def clear_counts(draft: Draft) -> None:
    """Reset the pre-aggregate and its related tables to empty."""
    for name, schema in _COUNT_SCHEMAS.items():
        draft.create(name, schema, partition_by="date_range_key")
    draft.create("vanished_sets", MODEL_SCHEMAS["vanished_sets"])


def drop_counts(draft: Draft, ranges: Sequence[DateRange]) -> None:
    """Drop the pre-aggregate partitions for ``ranges``."""
    keys = {r.key for r in ranges}
    for name in _COUNT_SCHEMAS:
        draft.drop_partitions(name, keys)
    for name in ("counted_ranges", "lagging_ranges"):
        draft.properties[name] = sorted(set(draft.properties[name]) - keys)


def append_counts(
    draft: Draft, counts: DataFrame, table: str = "preaggregate"
) -> DataFrame:
    """Append counts or increments along with their totals, and return the stored rows."""
    with small_tasks(counts.sparkSession):
        stored = draft.append(table, counts)
    group_keys = ("date_range_key", "signature_key")
    totals = stored.groupBy(*group_keys).agg(
        F.sum("store_day_count").alias("store_day_count")
    )
    draft.append("set_totals", totals.sortWithinPartitions(*group_keys))
    return stored


def replace_counts(
    draft: Draft, ranges: Sequence[DateRange], counts: DataFrame
) -> None:
    """Overwrite the stored counts and increments for ``ranges`` with ``counts``."""
    for name in _COUNT_SCHEMAS:
        draft.drop_partitions(name, [r.key for r in ranges])
    append_counts(draft, counts)


def stage_counts(
    draft: Draft, ranges: Sequence[DateRange], product_days_df: DataFrame
) -> None:
    """Compute counts for ``ranges`` from stored product days, overwriting any existing rows."""
    if not ranges:
        return
    staged = Build(draft)
    drop_counts(draft, ranges)
    append_counts(draft, preaggregate(product_days_df, staged.bridge, ranges))
    draft.properties["counted_ranges"] = sorted(
        r.key for r in [*staged.ranges, *ranges]
    )


@dataclass(frozen=True)
class Rebuild:
    """A full rebuild that checkpoints its progress so that an interrupted run can resume.

    Sales and products are read only in the first step, so ranges computed after a restart use the
    same data and signature keys as those computed before it.
    """

    draft: Draft
    name: str
    ranges: Sequence[DateRange]

    @classmethod
    def start(
        cls, warehouse: Warehouse, star: Star, definition: SetDefinition
    ) -> Rebuild:
        """Resume an unfinished run with the same parameters and input files, or start a new one."""
        fingerprints = [
            get_source_fingerprint(star.sales),
            get_source_fingerprint(star.products),
        ]
        request = json.dumps(
            [star.calendar.to_record(), asdict(definition), fingerprints]
        )
        name = (
            f"{star.calendar.as_of}-{hashlib.sha256(request.encode()).hexdigest()[:12]}"
        )

        latest_version = warehouse.latest()
        draft = latest_version.resume_draft(name) if all(fingerprints) else None
        if draft is None:
            draft = latest_version.draft()
            stage_inputs(draft, star, definition)
            draft.save(name)
        return cls(draft, name, star.calendar.ranges())

    def pending_ranges(self) -> list[DateRange]:
        """Return the ranges not yet marked as completed, including partially written ones."""
        completed_ranges = Build(self.draft).ranges
        return [r for r in self.ranges if r not in completed_ranges]

    def step(self, range_count: int | None = None) -> None:
        """Compute the next ``range_count`` pending ranges (all by default), then checkpoint."""
        if range_count is not None and range_count < 1:
            raise ValueError("a step must count at least one range")
        ranges = self.pending_ranges()[:range_count]
        stage_counts(self.draft, ranges, self.draft.read("product_days"))
        self.draft.save(self.name)

    def finish(self, ranges_per_step: int | None = None) -> Build:
        """Compute the pending ranges and publish.

        Smaller steps lose less progress on interruption but share less work between ranges.
        """
        while self.pending_ranges():
            self.step(ranges_per_step)
        return Build(self.draft.publish())


def rebuild(
    warehouse: Warehouse,
    star: Star,
    definition: SetDefinition,
    ranges_per_step: int | None = None,
) -> Build:
    """Run a full rebuild for the star's reporting day.

    Readers see the previous build until the new one is published.
    """
    return Rebuild.start(warehouse, star, definition).finish(ranges_per_step)
