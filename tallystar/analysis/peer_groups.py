"""K-means clustering of stores into peer groups by product mix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tallystar.plans.answer import answer
from tallystar.plans.build import Build
from tallystar.plans.measures import StoreDays
from tallystar.plans.report import Report
from tallystar.plans.star import Star
from tallystar.session import materialize


def build_store_profiles(
    star: Star, code_col: str, filters: Mapping[str, Any], build: Build | None = None
) -> DataFrame:
    """Return each store's sales-day count and ``profile``: the share of those days each code sold.

    A profile has one entry per ``code_col`` value in the product dimension, in ascending order.
    """
    codes = (
        star.products.select(code_col)
        .distinct()
        .agg(sort_array(collect_list(code_col)))
        .scalar()
    )
    report = Report(
        {"days": StoreDays()}, ["store_key", code_col], filters, subtotals_from=1
    )
    map_entry = when(col(code_col).isNotNull(), struct(code_col, "days"))

    def compute_day_share(code: Column) -> Column:
        return coalesce(col("days_by_code")[code], lit(0)) / col("store_day_count")

    return (
        answer(star, report, build)
        .groupBy("store_key")
        .agg(
            expr("sum(IF(depth = 1, days, 0)) AS store_day_count"),
            map_from_entries(collect_list(map_entry)).alias("days_by_code"),
        )
        .withColumn("codes", codes)
        .select(
            "store_key",
            "store_day_count",
            transform("codes", compute_day_share).alias("profile"),
        )
    )


def peer_groups(profiles: DataFrame, clusters: int = 5, seed: int = 1) -> DataFrame:
    """Return each store's k-means ``cluster_id`` and its ``distance`` to the cluster centroid."""
    profiles = materialize(profiles, "store-profiles")
    centroids = [
        row.profile for row in profiles.select("profile").distinct().take(clusters + 1)
    ]
    if not centroids:
        return profiles.selectExpr(
            "* EXCEPT (profile)", "0 AS cluster_id", "0D AS distance"
        )
    target_k = min(len(centroids), clusters)
    if len(centroids) > clusters:
        features_df = profiles.select(array_to_vector("profile").alias("features"))
        model = KMeans(k=clusters, maxIter=100, seed=seed).fit(features_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids = sorted(centroids)

    # K-means can leave a cluster empty. Reseed it with the profile farthest from any centroid.
    while len(means := _compute_centroids(profiles, centroids)) < target_k:
        centroids = [centroids[cluster] for cluster in sorted(means)]
        farthest = profiles.orderBy(
            array_min(_centroid_distances(centroids)).desc(), "store_key"
        ).first()
        centroids.append(farthest.profile)

    distances = _centroid_distances([means[cluster] for cluster in range(target_k)])
    assignments = profiles.withColumn("cluster_id", _nearest_centroid(centroids))
    return assignments.withColumn("distance", distances[col("cluster_id")]).drop(
        "profile"
    )


def _compute_centroids(
    profiles: DataFrame, centroids: list[list[float]]
) -> dict[int, list[float]]:
    shares = profiles.select(_nearest_centroid(centroids), posexplode("profile")).toDF(
        "id", "at", "share"
    )
    means: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(shares.groupBy("id", "at").avg("share").collect()):
        means.setdefault(cluster, []).append(mean)
    return means


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _centroid_distances(centroids: Sequence[Sequence[float]]) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs_sql = "zip_with(profile, centre, (a, b) -> pow(a - b, 2))"
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    return expr(f"transform(array({centroids_sql}), centre -> {distance_sql})")
