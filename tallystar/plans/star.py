"""The star schema that reports query."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.operators.calendar import Calendar, DateRange, is_day_in_ranges
from tallystar.operators.joins import filter_matched_rows, spread_join
from tallystar.session import create_local_df
from tallystar.sources.schemas import MODEL_SCHEMAS


class TableRole(Enum):
    """The star schema table that a column belongs to."""

    DATE = "date"
    PRODUCT = "product"
    STORE = "store"
    TERRITORY = "territory"
    SALE = "sale"

    @property
    def key(self) -> str:
        """The join key between the sales fact table and this dimension."""
        return f"{self.value}_key"

    @property
    def join(self) -> str:
        """The join type from the fact table. Only sales with no matching product are dropped."""
        return "inner" if self is TableRole.PRODUCT else "left"


@dataclass(frozen=True)
class Star:
    """A sales fact table and its dimensions. Each dimension has a unique key.

    A ``sales`` row is valid only if its product is in the product dimension and its date key is in
    the calendar. Sales with an unknown store or territory are kept, with null attributes.

    Any fact table with an entity, an item and a date is supported: name those three columns
    ``store_key``, ``product_key`` and ``date_key``.
    """

    sales: DataFrame
    calendar: Calendar
    products: DataFrame
    stores: DataFrame | None = None
    territories: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.sales.sparkSession

    @cached_property
    def days(self) -> DataFrame:
        """The date dimension."""
        return _get_date_dimension(self.calendar, self.spark)

    @cached_property
    def dimensions(self) -> dict[TableRole, DataFrame]:
        """The dimension tables by role, excluding the date dimension."""
        roles = (TableRole.PRODUCT, TableRole.STORE, TableRole.TERRITORY)
        tables = (self.products, self.stores, self.territories)
        return {role: table for role, table in zip(roles, tables) if table is not None}

    @cached_property
    def _roles(self) -> dict[str, TableRole]:
        roles = dict.fromkeys(self.sales.columns, TableRole.SALE)
        for role, dimension in self.dimensions.items():
            roles |= dict.fromkeys(dimension.columns, role)
        roles |= dict.fromkeys(
            StructType.fromDDL(MODEL_SCHEMAS["date"]).names, TableRole.DATE
        )
        return roles | {"store_key": TableRole.STORE}

    def role(self, column: str) -> TableRole:
        """Return the role of the table that ``column`` belongs to."""
        if column not in self._roles:
            raise ValueError(
                f"unknown column {column!r}; the star has {sorted(self._roles)}"
            )
        return self._roles[column]

    def columns_of(self, role: TableRole, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` that belong to the given table."""
        return [column for column in columns if self.role(column) is role]

    def attributes_of(self, role: TableRole, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` that require a join to the given dimension."""
        return [
            name
            for name in self.columns_of(role, columns)
            if name != f"{role.value}_key"
        ]

    def sales_with(
        self,
        *columns: str,
        during: Iterable[DateRange] | None = None,
        join: Callable[[DataFrame, DataFrame, str, str], DataFrame] = spread_join,
    ) -> DataFrame:
        """Return one row per valid sale with the given columns, joining dimensions as needed."""
        date_ranges = (
            [self.calendar.span]
            if during is None
            else [self.calendar.span & d for d in during]
        )
        role_attributes = {
            role: self.attributes_of(role, columns) for role in self.dimensions
        }
        keys = {
            "date_key",
            "product_key",
            *(role.key for role in role_attributes if role_attributes[role]),
        }
        fact_columns = [
            name for name in self.sales.columns if name in keys or name in columns
        ]
        df = self.sales.filter(is_day_in_ranges(date_ranges)).select(*fact_columns)

        if not role_attributes[TableRole.PRODUCT]:
            df = filter_matched_rows(df, self.products, "product_key")
        for role, attributes in role_attributes.items():
            if attributes:
                dimension = self.dimensions[role].select(role.key, *attributes)
                df = join(df, dimension, role.key, role.join)
        if date_attributes := self.attributes_of(TableRole.DATE, columns):
            df = df.join(
                self.days.select("date_key", *date_attributes).hint("broadcast"),
                "date_key",
            )
        return df.select(*columns)


@lru_cache(maxsize=8)
def _get_date_dimension(calendar: Calendar, spark: SparkSession) -> DataFrame:
    """Return the date dimension, cached per calendar and session as it depends on no table."""
    days = calendar.dimension(spark)
    return create_local_df(spark, days.collect(), days.schema)
