"""Build the groups, catalog and bridge table of the product sets to pre-aggregate.

A *group* is one value of one grouping under one filter, such as the finished goods of a model.
Many groups have the same members; each distinct membership is a *set* and is counted only once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from tallystar.functions.signatures import SIGNATURE_COLUMNS, signature_aggregates
from tallystar.operators.joins import lookup
from tallystar.session import create_local_df

GROUP_COLUMNS = ("group_type", "group_value")

# Key of the catalog row that matches an empty product selection.
EMPTY_SET_KEY = 1

# Surrogate keys are assigned within this many buckets to avoid a global sort.
_KEY_BUCKETS = 1 << 20


@dataclass(frozen=True)
class SetDefinition:
    """Defines the product groups in the catalog: every combination of grouping and filter.

    ``groupings`` maps a name to a SQL expression over the product dimension, and ``filters`` maps
    a suffix to a SQL predicate. Name and suffix are concatenated to form a group's ``group_type``.
    """

    groupings: Mapping[str, str]
    filters: Mapping[str, str] = field(default_factory=lambda: {"": "true"})

    def extended(self, groupings: Mapping[str, str]) -> SetDefinition:
        """Return a copy of this definition with additional groupings."""
        return SetDefinition({**self.groupings, **groupings}, self.filters)

    def group_types(self) -> list[str]:
        """Return the ``group_type`` of every combination of grouping and filter."""
        return [name + suffix for name in self.groupings for suffix in self.filters]

    def passed_suffixes(self) -> Column:
        """Return an array of filter suffixes, with null for each filter the product fails."""
        return array(
            *(
                when(F.expr(predicate), suffix)
                for suffix, predicate in self.filters.items()
            )
        )


def build_group_members(products: DataFrame, definition: SetDefinition) -> DataFrame:
    """Return one row per group and member product, in a single pass over the products."""
    groups = [
        struct(
            lit(name).alias("grouping"),
            F.expr(f"CAST({expr} AS STRING) AS group_value"),
        )
        for name, expr in definition.groupings.items()
    ]
    return (
        products.withColumn("suffix", explode(definition.passed_suffixes()))
        .filter("suffix IS NOT NULL")
        .select("product_key", "suffix", inline(array(*groups)))
        .select(
            concat("grouping", "suffix").alias("group_type"),
            "group_value",
            "product_key",
        )
    )


def compute_group_signatures(members: DataFrame) -> DataFrame:
    """Compute the signature of each group."""
    return members.groupBy(*GROUP_COLUMNS).agg(*signature_aggregates())


def deduplicate_sets(groups: DataFrame, after_key: int = EMPTY_SET_KEY) -> DataFrame:
    """Deduplicate groups by signature and assign each set a ``signature_key`` above ``after_key``.

    Each set keeps its first group as a representative. The keys depend only on the sets, so they
    are deterministic across reruns and task retries.
    """
    bucket = pmod("digest_low", lit(_KEY_BUCKETS))
    signature = struct(*SIGNATURE_COLUMNS)
    bucket_window = Window.partitionBy("bucket").orderBy(
        *SIGNATURE_COLUMNS, *GROUP_COLUMNS
    )
    position = row_number().over(bucket_window).cast("bigint") - 1
    signature_key = position * _KEY_BUCKETS + col("bucket") + after_key + 1
    return (
        groups.withColumn("bucket", bucket)
        .withColumn(
            "is_repeat", lag(signature).over(bucket_window).eqNullSafe(signature)
        )
        .filter("NOT is_repeat")
        .select(
            signature_key.alias("signature_key"), *SIGNATURE_COLUMNS, *GROUP_COLUMNS
        )
    )


def build_product_sets(
    products: DataFrame, definition: SetDefinition, after_key: int = EMPTY_SET_KEY
) -> DataFrame:
    """Build the distinct sets that ``definition`` produces for ``products``."""
    return deduplicate_sets(
        compute_group_signatures(build_group_members(products, definition)), after_key
    )


def signature_catalog(sets: DataFrame) -> DataFrame:
    """Return the distinct sets plus a sentinel row for the empty set, null except for its key."""
    empty_set = create_local_df(
        sets.sparkSession, [(EMPTY_SET_KEY,)], "signature_key BIGINT"
    )
    return sets.unionByName(empty_set, allowMissingColumns=True)


def signature_bridge(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per set and member, joining only representative groups to avoid duplicates."""
    group_key = struct(*GROUP_COLUMNS).alias("product_group")
    representatives = catalog.select(group_key, "signature_key")
    return lookup(
        members.select(group_key, "product_key"), representatives, "product_group"
    ).select("product_key", "signature_key")
