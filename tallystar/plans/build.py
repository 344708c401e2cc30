"""Read access to published catalogs and builds for reports and maintenance jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from tallystar.functions.dates import is_in_loads, parse_load
from tallystar.functions.signatures import SIGNATURE_STAT_COLUMNS
from tallystar.operators.calendar import Calendar, DateRange
from tallystar.operators.day_tables import filter_ranges_containing_dates
from tallystar.operators.joins import lookup, union_by_name
from tallystar.operators.layout import (
    estimate_file_count,
    materialize_in_small_tasks,
    get_source_bytes,
)
from tallystar.operators.preaggregate import COUNT_KEY
from tallystar.operators.product_sets import SetDefinition
from tallystar.plans.coverage import Coverage
from tallystar.sources.warehouse import Version, Warehouse

# Target input size per task when merging stored counts with their increments.
_COUNTS_PER_TASK_BYTES = 4 << 20


class NoBuildError(RuntimeError):
    """Raised when no complete build has been published at a location."""


@dataclass(frozen=True)
class Catalogs:
    """The signature catalog, bridge table and range catalog of one version."""

    version: Version

    @property
    def calendar(self) -> Calendar:
        """The calendar and reporting date used to generate the ranges."""
        return Calendar.from_record(self.version.properties["calendar"])

    @property
    def definition(self) -> SetDefinition:
        """The groupings and filters that define the product sets."""
        return SetDefinition(**self.version.properties["definition"])

    @cached_property
    def catalog(self) -> DataFrame:
        """The signature catalog: one row per product set, plus one for the empty set."""
        return self.version.read("signature_catalog")

    @cached_property
    def bridge(self) -> DataFrame:
        """The bridge table: one row per product set and member."""
        return self.version.read("signature_bridge")

    @cached_property
    def range_catalog(self) -> DataFrame:
        """The range catalog: one row per date range."""
        return self.version.read("range_catalog")

    def named_ranges(self) -> dict[str, DateRange]:
        """Map every name and alias in the range catalog to its date range."""
        names_df = self.range_catalog.select(explode("all_names"), "date_range_key")
        return {name: DateRange.from_key(key) for name, key in names_df.collect()}

    def with_signatures(self, df: DataFrame) -> DataFrame:
        """Add the five signature statistics columns, joining on ``signature_key``."""
        signatures = self.catalog.select("signature_key", *SIGNATURE_STAT_COLUMNS)
        return lookup(df, signatures, "signature_key", "left")


@dataclass(frozen=True)
class Build(Catalogs):
    """Catalogs together with the pre-aggregate computed from them."""

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Build:
        """Return the latest published build in ``warehouse``."""
        version = warehouse.latest()
        if "preaggregate" not in version.tables:
            raise NoBuildError(
                f"no pre-aggregate is published at {warehouse.root.path}"
            )
        return cls(version)

    @property
    def ranges(self) -> list[DateRange]:
        """The pre-aggregated ranges, including those without sales."""
        return [
            DateRange.from_key(key) for key in self.version.properties["counted_ranges"]
        ]

    @property
    def lagging_ranges(self) -> list[DateRange]:
        """The ranges that were not updated when an overlapping range was refreshed."""
        return [
            DateRange.from_key(key) for key in self.version.properties["lagging_ranges"]
        ]

    @property
    def has_increments(self) -> bool:
        """Whether the build has uncompacted increments from merged sales."""
        return bool(self.version.tables["increments"].folders)

    @property
    def coverage(self) -> dict[DateRange, Coverage]:
        """The sales coverage of each range's counts."""
        records = self.version.properties["coverage"]
        return {
            DateRange.from_key(int(key)): Coverage(**record)
            for key, record in records.items()
        }

    @property
    def retracted_loads(self) -> list[datetime | date]:
        """The loads that were delivered in error and are excluded from results."""
        return [
            parse_load(load)
            for load in self.version.properties.get("retracted_loads", [])
        ]

    def without_retracted(self, sales: DataFrame) -> DataFrame:
        """Filter out sales from retracted loads."""
        loads = self.retracted_loads
        return sales.filter(~is_in_loads(loads).eqNullSafe(True)) if loads else sales

    def covered(self, sales: DataFrame) -> DataFrame:
        """Return the sales as of this build's latest load watermark."""
        return max(self.coverage.values()).covered(sales)

    def current_ranges(self, sales: DataFrame) -> list[DateRange]:
        """Return the ranges that are up to date for ``sales``, i.e. unaffected by later loads.

        If the row count of earlier loads has changed, the affected dates are unknown, so all are stale.
        """
        coverage_by_range = self.coverage
        fresh_ranges = []
        for coverage in set(coverage_by_range.values()):
            ranges = [
                date_range
                for date_range in self.ranges
                if coverage_by_range[date_range] == coverage
            ]
            if (affected_dates := coverage.days_added(sales, ranges)) is not None:
                fresh_ranges += set(ranges).difference(
                    filter_ranges_containing_dates(affected_dates, ranges)
                )
        return sorted(fresh_ranges)

    def product_days(self, blocks: Iterable[int] | None = None) -> DataFrame:
        """Read the underlying day masks per store and product, optionally limited to ``blocks``."""
        return self.version.read("product_days", blocks)

    def total_parts(self, ranges: Iterable[DateRange]) -> DataFrame:
        """Read the partial counts that sum to each set's total across all stores."""
        return self.version.read(
            "set_totals", [date_range.key for date_range in ranges]
        )

    def count_parts(self, ranges: Iterable[DateRange] | None = None) -> DataFrame:
        """Read the partial counts: the union of stored counts and uncompacted increments.

        The result may include rows for sets that have been removed from the catalog.
        """
        range_keys = (
            None if ranges is None else [date_range.key for date_range in ranges]
        )
        table_names = (
            ["preaggregate", "increments"] if self.has_increments else ["preaggregate"]
        )
        return union_by_name(
            *(self.version.read(name, range_keys) for name in table_names)
        )

    def counts(self, ranges: Iterable[DateRange] | None = None) -> DataFrame:
        """Return the pre-aggregate: one row per store, catalogued set and range with sales."""
        df = partial_counts = self.count_parts(ranges)
        if self.version.paths("vanished_sets"):
            df = lookup(
                df, self.version.read("vanished_sets"), "signature_key", "left_anti"
            )
        if self.has_increments:
            # Keys are unique within each write, so map-side aggregation would only waste memory.
            num_partitions = estimate_file_count(
                get_source_bytes(partial_counts), _COUNTS_PER_TASK_BYTES
            )
            df = df.repartitionByRange(num_partitions, *COUNT_KEY)
            total = F.sum("store_day_count").alias("store_day_count")
            df = df.groupBy(*COUNT_KEY).agg(total).filter("store_day_count > 0")
        return df.select(*partial_counts.columns)

    def store_totals(self) -> DataFrame:
        """Return the number of sets with sales and the sum of their counts, per store and range."""
        agg_exprs = count("*").alias("set_count"), F.sum("store_day_count").alias(
            "store_day_sum"
        )
        per_store = self.counts().groupBy("store_key", "date_range_key").agg(*agg_exprs)
        return materialize_in_small_tasks(per_store, "store-totals")

    def range_totals(self) -> DataFrame:
        """Return each range's row count, store count and store-day sum; all 0 if it has no sales."""
        ranges = self.range_catalog.select("date_range_key")
        df = self.store_totals().unionByName(ranges, allowMissingColumns=True)
        return df.groupBy("date_range_key").agg(
            expr("coalesce(sum(set_count), 0) AS stored_rows"),
            expr("count(set_count) AS store_count"),
            expr("coalesce(sum(store_day_sum), 0) AS store_day_sum"),
        )
