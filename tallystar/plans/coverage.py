"""Track which sales a stored count was computed from, so that stale counts can be detected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallystar.operators.calendar import DateRange, is_day_in_ranges
from tallystar.operators.layout import get_source_fingerprint
from tallystar.session import run_in_parallel


@dataclass(frozen=True, order=True)
class Coverage:
    """The watermark, row count and source fingerprint of a sales snapshot. Sorts oldest first.

    Attributes:
        loaded_through: The watermark (latest ``loaded_at``) as a string; empty if there is none.
        row_count: The number of sales rows, used to detect changes to earlier loads.
        identity: The result of :func:`get_source_fingerprint`; empty unless read from one set of files.
    """

    loaded_through: str
    row_count: int
    identity: str = ""

    @classmethod
    def of(cls, sales: DataFrame) -> Coverage:
        """Compute the coverage of ``sales``."""
        watermark_sql = (
            "CAST(max(loaded_at) AS TIMESTAMP_NTZ)"
            if "loaded_at" in sales.columns
            else "NULL"
        )
        loaded_through, row_count = sales.selectExpr(watermark_sql, "count(*)").first()
        return cls(str(loaded_through or ""), row_count, get_source_fingerprint(sales))

    @property
    def next_moment(self) -> datetime:
        """The earliest possible ``loaded_at`` after the watermark."""
        if not self.loaded_through:
            return datetime.min
        return datetime.fromisoformat(self.loaded_through) + timedelta(microseconds=1)

    def __add__(self, other: Coverage) -> Coverage:
        if not other.row_count:
            return self
        return Coverage(
            max(self, other).loaded_through, self.row_count + other.row_count
        )

    def extended_to(self, sales: DataFrame) -> Coverage:
        """Return this coverage extended to all of ``sales``, reading only rows after the watermark."""
        return replace(
            self + Coverage.of(self.newer(sales)),
            identity=get_source_fingerprint(sales),
        )

    def newer(self, sales: DataFrame) -> DataFrame:
        """Return the sales loaded after the watermark."""
        return sales.filter(self._is_newer(sales))

    def covered(self, sales: DataFrame) -> DataFrame:
        """Return the sales not selected by :meth:`newer`."""
        return sales.filter(f"({self._is_newer(sales)}) IS NOT TRUE")

    def days_added(
        self, sales: DataFrame, ranges: Sequence[DateRange]
    ) -> set[int] | None:
        """Return the date keys in ``ranges`` with newly loaded sales, or None if earlier loads changed.

        If the source fingerprint is unchanged, no data is read. Otherwise, Parquet statistics
        still allow the earlier loads to be skipped.
        """
        if self.identity and self.identity == get_source_fingerprint(sales):
            return set()
        new_counts_df = (
            self.newer(sales)
            .groupBy(when(is_day_in_ranges(ranges), col("date_key")))
            .count()
        )
        row_count, daily_counts = run_in_parallel(
            sales.sparkSession, sales.count, new_counts_df.collect
        )
        if row_count != self.row_count + sum(count for _, count in daily_counts):
            return None
        return {key for key, _ in daily_counts if key is not None}

    def _is_newer(self, sales: DataFrame) -> str:
        if "loaded_at" not in sales.columns:
            return "false"
        if not self.loaded_through:
            return "loaded_at IS NOT NULL"
        return f"loaded_at > TIMESTAMP_NTZ '{self.loaded_through}'"
