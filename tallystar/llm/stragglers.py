"""Find the similarity edges within star clusters that member-to-leader comparisons miss.

A *straggler* is a member not known to be connected to its star's leader. It may still be similar
to any set in the star. Large stars are first pruned of sets that provably cannot match. The rest
are partitioned into blocks of bounded size, and each *tile* (a pair of blocks) returns only a
spanning forest of its edges. Members that are already connected are never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tallystar.llm import hyperminhash
from tallystar.llm.tables import ROW_KEY_TYPE, skew_safe_join, checkpoint_step
from tallystar.llm.words import mix64, run_sums
from tallystar.operators.joins import union_by_name

# Target number of shingles per block. Each set counts as at least _MIN_LOAD shingles, which
# limits a block to about a thousand sets.
BLOCK_SHINGLES = 1 << 20
_MIN_LOAD = 1 << 10


def assign_known_groups(
    memberships: DataFrame, stars: DataFrame, edges: DataFrame
) -> DataFrame:
    """Assign each set in a star an ``anchor`` and a ``group``; sets sharing either are connected.

    A set's anchor is its single leader in ``edges``, or the set itself if it has none. Its group
    is the star's leader if that leader is its anchor or shares its anchor, otherwise its anchor.
    """
    anchors = edges.selectExpr("member", "leader AS anchor")
    members = union_by_name(memberships, stars.withColumn("member", col("leader")))
    members = members.join(anchors, "member", "left").selectExpr(
        "leader", "member AS set_id", "n_shingles", "coalesce(anchor, member) AS anchor"
    )
    with_leader_anchor = skew_safe_join(
        members, anchors.toDF("leader", "leader_anchor"), "leader", "left", stars
    )
    group_expr = "IF(anchor IN (leader, leader_anchor), leader, anchor) AS group"
    return with_leader_anchor.selectExpr(*members.columns, group_expr)


def link_stragglers(
    members: DataFrame, shingle_sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return edges between stragglers and similar members, as row keys ``one`` and ``other``."""
    stars = _open_stars(members, block_shingles)
    large_stars = stars.filter("open_blocks > 1 OR settled_blocks > 1")
    if not large_stars.isEmpty():
        members = checkpoint_step(
            _drop_isolated_members(members, large_stars, shingle_sets, percent),
            "hopefuls",
        )
        stars = _open_stars(members, block_shingles)

    # Straggler blocks are numbered first and paired with every block. The remaining blocks are
    # never paired with each other.
    block_expr = """IF(group = leader, open_blocks + pmod(xxhash64(set_id), settled_blocks),
                  pmod(xxhash64(set_id), open_blocks))"""
    partner_expr = (
        "explode(sequence(0, open_blocks + IF(group = leader, 0, settled_blocks) - 1))"
    )
    tiled = (
        skew_safe_join(members, stars, "leader", sizes=stars)
        .join(shingle_sets, "set_id")
        .selectExpr(
            "leader",
            "group",
            *shingle_sets.columns,
            f"{block_expr} block",
            f"{partner_expr} partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    return tiled.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: _link_tile(tile, percent),
        f"one {ROW_KEY_TYPE}, other {ROW_KEY_TYPE}",
    )


def _open_stars(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the stars that have stragglers, with block counts for straggler and connected sets."""

    def count_blocks(condition: Column) -> Column:
        load = when(condition, greatest("n_shingles", lit(_MIN_LOAD))).otherwise(0)
        return least(ceil(F.sum(load) / block_shingles), count_if(condition))

    stars = members.groupBy("leader").agg(
        count("*").alias("count"),
        F.min("n_shingles").alias("smallest"),
        count_blocks(col("group") != col("leader")).alias("open_blocks"),
        count_blocks(col("group") == col("leader")).alias("settled_blocks"),
    )
    return checkpoint_step(stars.filter("open_blocks > 0"), "open-stars")


def _drop_isolated_members(
    members: DataFrame, large_stars: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop the members of large stars that share too few shingles with sets of other anchors.

    They cannot gain an edge even if a single set contained all their shared shingles. Texts that
    share only a template or a footer therefore cost one shingle count and no pairwise comparisons.
    """
    with_star_stats = skew_safe_join(
        members, large_stars, "leader", "left", large_stars
    )
    large_star_sets = (
        with_star_stats.filter("smallest IS NOT NULL")
        .select("set_id", "anchor")
        .distinct()
    )
    large_star_sets = large_star_sets.join(shingle_sets, "set_id")
    shingles = large_star_sets.select(
        "set_id", "anchor", explode("shingles").alias("hash")
    )
    shingle_counts = shingles.groupBy("hash").agg(
        count("*").alias("count"),
        (F.min("anchor") < F.max("anchor")).alias("is_shared"),
    )
    shared = checkpoint_step(shingle_counts.filter("is_shared"), "shared-shingles")
    shared_by_set = skew_safe_join(
        shingles, shared, "hash", "left_semi", shared
    ).groupBy("set_id")
    min_total_size = col("n_shingles") + greatest("n_shared", "smallest")
    may_link = hyperminhash.is_similar(col("n_shared"), min_total_size, percent)
    with_shared_counts = with_star_stats.join(
        shared_by_set.agg(count("*").alias("n_shared")), "set_id", "left"
    )
    return with_shared_counts.filter(col("smallest").isNull() | may_link).select(
        *members.columns
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the edges between similar sets in a tile's two blocks."""
    groups = tile["group"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    registers = hyperminhash.from_binary(tile["registers"])
    rows_per_band = hyperminhash.choose_rows_per_band(percent / 100)
    banded = registers[
        :, : hyperminhash.BUCKETS // rows_per_band * rows_per_band
    ].reshape(len(tile), -1, rows_per_band)
    band_hashes = banded @ mix64(np.arange(1, rows_per_band + 1, dtype=np.uint64))

    is_pending = blocks == tile["high"][0].as_py()
    edges = []
    for src in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[src] = False
        candidates = np.flatnonzero(is_pending & (groups != groups[src]))
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[src]).any(axis=1)
        ]
        if not len(candidates):
            continue
        sketch_args = (
            registers[src],
            registers[candidates],
            sizes[src],
            sizes[candidates],
        )
        candidates = candidates[
            hyperminhash.may_reach_threshold(percent / 100, *sketch_args)
        ]
        candidate_shingles = shingles.take(candidates)
        is_common = pc.is_in(candidate_shingles.values, shingles[src].values).cast(
            pa.int64()
        )
        intersection_sizes = run_sums(
            is_common.to_numpy(), candidate_shingles.offsets.to_numpy()
        )
        for dst in candidates[
            hyperminhash.is_similar(
                intersection_sizes, sizes[src] + sizes[candidates], percent
            )
        ]:
            if groups[dst] != groups[src]:
                groups[groups == groups[dst]] = groups[src]
                edges.append((src, dst))
    endpoints = np.array(edges, dtype=np.int64).reshape(-1, 2)
    row_keys = tile["row_key"]
    return pa.table(
        {"one": row_keys.take(endpoints[:, 0]), "other": row_keys.take(endpoints[:, 1])}
    )
