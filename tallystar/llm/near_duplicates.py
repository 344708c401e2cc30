"""Near-duplicate detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Sketch every text, and deduplicate texts with identical shingle sets.
2. Assign sets that match on a band of registers to the same LSH *bucket*. The bucket's *leader* is
   the member with the most bucket collisions, which among edited copies is the one closest to the
   original. A leader and the members of all its buckets form a *star* graph.
3. Compare each member with its leaders using the collision-corrected Jaccard estimate, then verify
   it against the top-ranked plausible leader using the full shingle sets. This resolves a cluster
   of close copies with one exact comparison per member.
4. Compare any member still not connected to a leader with the rest of that star; see
   :mod:`tallystar.llm.stragglers`. No bucket is capped or skipped.
5. Compute connected components over the verified edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallystar.llm import hyperminhash
from tallystar.llm.batches import map_batches
from tallystar.llm.components import connected_components
from tallystar.llm.stragglers import (
    BLOCK_SHINGLES,
    assign_known_groups,
    link_stragglers,
)
from tallystar.llm.tables import (
    ROW_KEY_TYPE,
    skew_safe_join,
    select_keyed_texts,
    row_key,
    checkpoint_step,
)
from tallystar.llm.words import to_list_array


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the minimum id in the connected component, and that document is
    marked ``kept``. Every edge is verified on the full sets. The false negative rate is a few per
    million for pairs exactly at the threshold, and a few per billion at five points above it.

    Null texts and texts without words never match. Duplicate rows get the same result. Different
    texts with the same id are treated as separate documents. Null ids sort last.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need one word or more, and percent lies between 1 and 100"
        )
    texts = select_keyed_texts(documents)
    sketches = checkpoint_step(_compute_text_sketches(texts, shingle_words), "sketches")
    sets = checkpoint_step(_deduplicate_shingle_sets(sketches), "sets")
    candidates = checkpoint_step(
        _filter_candidate_edges(_build_candidate_edges(sets, percent), sets, percent),
        "screened",
    )
    agg_exprs = count("*").alias("count"), F.min("leader_shingles").alias("n_shingles")
    stars = checkpoint_step(candidates.groupBy("leader").agg(*agg_exprs), "stars")
    full_sets = checkpoint_step(
        _load_shingle_sets(texts, sets, candidates, shingle_words), "full-sets"
    )
    leader_edges = checkpoint_step(
        _verify(_select_best_leaders(candidates), stars, full_sets, percent), "links"
    )
    members = checkpoint_step(
        assign_known_groups(candidates, stars, leader_edges), "groups"
    )
    member_edges = link_stragglers(members, full_sets, percent, block_shingles)
    components = connected_components(
        leader_edges.select("one", "other").union(member_edges)
    )

    canonical_keys = sets.join(
        components, sets["row_key"] == components["node"], "left"
    )
    canonical_keys = canonical_keys.selectExpr(
        "digest", "coalesce(component, row_key) AS first"
    )
    # A text without shingles has no matching digest, so it becomes a singleton component.
    assignments = skew_safe_join(
        sketches.drop("registers"), canonical_keys, "digest", "left"
    )
    return assignments.withColumn("first", coalesce("first", "row_key")).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "row_key = first AS kept",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per :func:`near_duplicates` component, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    kept_keys = (
        near_duplicates(documents, shingle_words, percent)
        .filter("kept")
        .select("row_key")
    )
    keyed_rows = documents.select(
        row_key(documents).alias("row_key"), struct("*").alias("row")
    )
    deduplicated = keyed_rows.dropDuplicates(["row_key"])
    return deduplicated.join(kept_keys.distinct(), "row_key", "left_semi").select(
        "row.*"
    )


def _compute_text_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(keys: pa.Array, batch: pa.Array) -> tuple:
        hashes, offsets = hyperminhash.hash_shingles(batch, shingle_words)
        digests = [
            xxh3_128_digest(shingles) for shingles in np.split(hashes, offsets[1:-1])
        ]
        registers = hyperminhash.to_binary(hyperminhash.build_sketches(hashes, offsets))
        return keys, np.diff(offsets), digests, registers

    schema = (
        f"row_key {ROW_KEY_TYPE}, n_shingles BIGINT, digest BINARY, registers BINARY"
    )
    return map_batches(texts, sketch_batch, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with a ``set_id`` and its minimum ``row_key``."""
    agg_exprs = [
        F.min(name).alias(name) for name in ("row_key", "n_shingles", "registers")
    ]
    sets = sketches.filter("n_shingles > 0").groupBy("digest").agg(*agg_exprs)
    return sets.withColumn("set_id", monotonically_increasing_id())


def _build_candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each ``member`` with each bucket's ``leader`` and its ``reach`` (sum of bucket sizes).

    ``has_company`` is true if any bucket that produced the edge contains more than two sets.
    """
    rows_per_band = hyperminhash.choose_rows_per_band(percent / 100)
    band_bytes = rows_per_band * hyperminhash.REGISTER_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(hyperminhash.BUCKETS // rows_per_band)
    ]
    members = sets.select("set_id", explode(array(band_hashes))).toDF(
        "member", "bucket"
    )
    bucket_sizes = checkpoint_step(
        members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    # Each member has one bucket per band, which bounds the window partition size.
    reach = F.sum("count").over(Window.partitionBy("member"))
    collisions = skew_safe_join(members, bucket_sizes, "bucket", sizes=bucket_sizes)
    collisions = checkpoint_step(
        collisions.select("bucket", "member", reach.alias("reach")), "members"
    )
    top_member = F.max(struct("reach", "member"))
    has_other_members = count("*") > 2
    leaders = collisions.groupBy("bucket").agg(
        top_member["member"], top_member["reach"], has_other_members
    )
    leaders = checkpoint_step(
        leaders.toDF("bucket", "leader", "reach", "has_company"), "leaders"
    )
    edges = skew_safe_join(
        collisions.drop("reach"), leaders, "bucket", sizes=bucket_sizes
    ).filter("member != leader")
    grouped_edges = edges.groupBy("leader", "reach", "member")
    return checkpoint_step(
        grouped_edges.agg(F.max("has_company").alias("has_company")), "spokes"
    )


def _join_endpoint_columns(
    edges: DataFrame, sets: DataFrame, *columns: str, stars: DataFrame | None = None
) -> DataFrame:
    """Join ``columns`` from ``sets`` to both endpoints, prefixed ``member_`` and ``leader_``."""

    def select_prefixed(role: str) -> DataFrame:
        return sets.selectExpr(
            f"set_id AS {role}", *(f"{name} AS {role}_{name}" for name in columns)
        )

    star_sizes = edges.groupBy("leader").count() if stars is None else stars
    with_members = edges.join(select_prefixed("member"), "member")
    return skew_safe_join(
        with_members, select_prefixed("leader"), "leader", sizes=star_sizes
    )


def _filter_candidate_edges(
    edges: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep edges that may reach the threshold or come from a bucket with more than two sets."""

    def screen_batch(
        left, right, left_sizes, right_sizes, *edge_cols: pa.Array
    ) -> tuple:
        registers = hyperminhash.from_binary(left), hyperminhash.from_binary(right)
        sizes = left_sizes.to_numpy(), right_sizes.to_numpy()
        return (
            hyperminhash.may_reach_threshold(percent / 100, *registers, *sizes),
            *sizes,
            *edge_cols,
        )

    sketch_cols = (
        "leader_registers",
        "member_registers",
        "leader_n_shingles",
        "member_n_shingles",
    )
    with_sketches = _join_endpoint_columns(edges, sets, "registers", "n_shingles")
    with_sketches = with_sketches.select(*sketch_cols, *edges.columns)
    extra_fields = "is_plausible BOOLEAN, leader_shingles BIGINT, n_shingles BIGINT"
    screened = map_batches(
        with_sketches, screen_batch, f"{extra_fields}, {edges.schema.toDDL()}"
    )
    return screened.filter("is_plausible OR has_company")


def _select_best_leaders(edges: DataFrame) -> DataFrame:
    """Select the plausible ``leader`` with the highest ``reach`` for each ``member``."""
    leader = max_by("leader", struct("reach", "leader")).alias("leader")
    return edges.filter("is_plausible").groupBy("member").agg(leader)


def _load_shingle_sets(
    texts: DataFrame, sets: DataFrame, edges: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the full ``shingles`` for each endpoint of ``edges``, from one document per set."""
    endpoint_ids = edges.select(
        explode(array("leader", "member")).alias("set_id")
    ).distinct()
    endpoint_sets = sets.join(endpoint_ids, "set_id").select(
        "set_id", "row_key", "registers"
    )

    def shingle_batch(
        set_ids: pa.Array, keys: pa.Array, registers: pa.Array, batch: pa.Array
    ) -> tuple:
        hashes, offsets = hyperminhash.hash_shingles(batch, shingle_words)
        return set_ids, keys, registers, to_list_array(hashes.view(np.int64), offsets)

    with_texts = endpoint_sets.join(texts.dropDuplicates(["row_key"]), "row_key")
    schema = f"set_id BIGINT, row_key {ROW_KEY_TYPE}, registers BINARY, shingles ARRAY<BIGINT>"
    return map_batches(
        with_texts.select(*endpoint_sets.columns, "text"), shingle_batch, schema
    )


def _verify(
    edges: DataFrame, stars: DataFrame, full_sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges that pass the exact Jaccard check, with row keys as ``one`` and ``other``."""
    intersection_size = size(
        array_intersect("member_shingles", "leader_shingles")
    ).cast("bigint")
    total_size = size("member_shingles").cast("bigint") + size("leader_shingles")
    with_shingles = _join_endpoint_columns(
        edges, full_sets, "row_key", "shingles", stars=stars
    )
    return with_shingles.filter(
        hyperminhash.is_similar(intersection_size, total_size, percent)
    ).selectExpr("leader", "member", "member_row_key AS one", "leader_row_key AS other")
