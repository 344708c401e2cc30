"""Detect benchmark contamination in documents using spaced seeds (Ma, Tromp and Li, 2002).

A *seed* hashes only the words of an n-gram that a fixed mask selects, so it tolerates substitutions
at the other positions. Document seeds are joined to benchmark seeds. Each seed carries its
surrounding words as context, so hits can be verified without rereading either text. A benchmark
item shorter than a mask has a single seed: the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    sort_array,
    when,
    xxhash64,
)

from tallystar.llm.batches import map_batches
from tallystar.llm.tables import (
    ROW_KEY_TYPE,
    skew_safe_join,
    select_keyed_texts,
    checkpoint_step,
    sanitize_utf8,
    exclude_rows,
)
from tallystar.llm.words import (
    Words,
    extend,
    to_list_array,
    counts_to_offsets,
    split_terms,
    window_hashes,
    window_starts,
)

# A Bloom filter of benchmark seeds drops nearly all non-matching seeds before the join. Its size is
# capped at 16 MB; beyond that, a larger benchmark only raises the false positive rate.
_BLOOM_BITS_PER_SEED = 256
_MAX_BLOOM_BITS = 1 << 27
_BLOOM_HASH_SHIFTS = (0, 32)

# Padding for context positions outside a text. The values differ so that padding never matches.
_BEYOND_ITEM, _BEYOND_DOCUMENT = 0, 1

_SEED_SCHEMA = "n_words BIGINT, start BIGINT, seed BIGINT, context ARRAY<BIGINT>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Matcher for *overlaps*: ``window`` words matching an item with at most ``substitutions``.

    A ``1`` in a mask marks a word to hash. Masks are rejected unless, for every combination of
    substituted positions, at least one mask fits in the window without hashing any of them.
    """

    masks: tuple[str, ...] = ("11001111", "11101011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(
            len(mask) != self.span or mask[0] + mask[-1] != "11" for mask in self.masks
        ):
            raise ValueError("masks must be equally long, and begin and end with 1")
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.margin + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"these masks miss substitutions at the words {substituted}"
                )

    @property
    def span(self) -> int:
        """The mask length, in words."""
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """The maximum number of words a window can extend past a seed it contains."""
        return self.window - self.span

    def seeds(
        self,
        keys: pa.Array,
        texts: pa.Array,
        pad_value: int,
        seed_filter: Callable | None = None,
        short_lengths: Sequence[int] | None = None,
    ) -> tuple:
        """Return the key, word count, position, hash and context of seeds passing ``seed_filter``.

        Every n-gram whose length is in ``short_lengths`` also produces a seed. If ``short_lengths``
        is ``None``, each text shorter than a mask produces one seed for the whole text.
        """
        words = split_terms(texts)
        hashes = words.hashes()
        starts, seeds = [], []
        for valid_starts, seed_hashes in self._candidates(words, hashes, short_lengths):
            selected = (
                valid_starts
                if seed_filter is None
                else valid_starts[seed_filter(seed_hashes[valid_starts])]
            )
            starts.append(selected)
            seeds.append(seed_hashes[selected])
        starts = np.concatenate(starts)
        seeds = np.concatenate(seeds)
        rows = words.texts[starts]
        context_idx = starts[:, None] + np.arange(-self.margin, self.window)
        in_bounds = (context_idx >= words.offsets[rows, None]) & (
            context_idx < words.offsets[rows + 1, None]
        )
        context = np.where(
            in_bounds, hashes.take(context_idx, mode="clip").view(np.int64), pad_value
        )
        contexts = to_list_array(
            context.ravel(), np.arange(len(starts) + 1) * context_idx.shape[1]
        )
        positions = starts - words.offsets[rows]
        return (
            keys.take(rows),
            words.counts[rows],
            positions,
            seeds.view(np.int64),
            contexts,
        )

    def verify(
        self, keys, starts, contexts, item_sets, min_matches, item_contexts
    ) -> tuple:
        """Return the key, item set and matching word positions of each hit within an overlap."""
        width = self.margin + self.window
        is_equal = contexts.flatten().to_numpy() == item_contexts.flatten().to_numpy()
        is_equal = is_equal.reshape(-1, width)
        in_overlap = np.zeros_like(is_equal)
        for shift in range(self.margin + 1):
            window = slice(shift, shift + self.window)
            in_overlap[
                is_equal[:, window].sum(axis=1) >= min_matches.to_numpy(), window
            ] = True
        is_match = is_equal & in_overlap
        hit_idx, context_idx = np.nonzero(is_match)
        positions = starts.to_numpy()[hit_idx] + context_idx - self.margin
        verified = np.flatnonzero(is_match.any(axis=1))
        offsets = counts_to_offsets(is_match[verified].sum(axis=1))
        return (
            keys.take(verified),
            item_sets.take(verified),
            to_list_array(positions, offsets),
        )

    def _candidates(
        self, words: Words, hashes: np.ndarray, short_lengths: Sequence[int] | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the valid start positions and the hash at every position for each seed type."""
        valid_starts = window_starts(words.offsets, self.span)
        for mask_idx, mask in enumerate(self.masks):
            seed_hashes = hashes + mask_idx
            for position in _mask_positions(mask)[1:]:
                seed_hashes = extend(seed_hashes, hashes, position)
            yield valid_starts, seed_hashes
        for length in range(1, self.span):
            if short_lengths is None:
                yield words.offsets[:-1][words.counts == length], window_hashes(
                    hashes, length
                )
            elif length in short_lengths:
                yield window_starts(words.offsets, length), window_hashes(
                    hashes, length
                )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and ``n_items`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case and punctuation. Items
    shorter than the window allow correspondingly fewer substitutions, or none; items shorter than
    a mask must match exactly. A passage shared by several items counts for each of them.
    ``n_items`` counts distinct ids, so an item with a null id flags a document but is not counted.

    Null and empty texts never match. Duplicate rows and null ids are handled like any other row.
    """
    overlaps = find_overlaps(documents, benchmark, seeds)
    return (
        select_keyed_texts(documents)
        .join(overlaps, "row_key", "left")
        .selectExpr(
            "row_key.doc_id",
            "positions IS NOT NULL AS contaminated",
            "CAST(coalesce(array_size(positions), 0) AS BIGINT) AS n_overlap_words",
            "CAST(coalesce(array_size(item_ids), 0) AS BIGINT) AS n_items",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    seeds = seeds or SpacedSeeds()
    index, _ = _build_seed_index(benchmark, seeds)
    return exclude_rows(documents, _find_verified_hits(documents, index, seeds))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return ``row_key``, ``item_ids`` and matching word ``positions`` per contaminated document."""
    seeds = seeds or SpacedSeeds()
    index, item_sets = _build_seed_index(benchmark, seeds)
    hits = _find_verified_hits(documents, index, seeds)
    matched_words = hits.select(
        "row_key", "item_set", explode("positions").alias("position")
    )
    matches = matched_words.groupBy("row_key", "item_set").agg(
        collect_set("position").alias("positions")
    )
    with_item_ids = skew_safe_join(
        checkpoint_step(matches, "matches"),
        checkpoint_step(item_sets, "item-sets"),
        "item_set",
    )
    agg_exprs = (
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in ("item_ids", "positions")
    )
    return checkpoint_step(with_item_ids.groupBy("row_key").agg(*agg_exprs), "overlaps")


def _find_verified_hits(
    documents: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return ``row_key``, ``item_set`` and matching word ``positions`` for each verified hit."""
    bloom = documents.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))
    short_lengths = [
        row[0] for row in index.select("short_length").dropna().distinct().collect()
    ]

    def extract_candidate_seeds(keys: pa.Array, texts: pa.Array) -> tuple:
        seed_filter = partial(_probe_bloom_filter, bloom.value)
        return seeds.seeds(keys, texts, _BEYOND_DOCUMENT, seed_filter, short_lengths)

    schema = f"row_key {ROW_KEY_TYPE}, {_SEED_SCHEMA}"
    probes = checkpoint_step(
        map_batches(select_keyed_texts(documents), extract_candidate_seeds, schema),
        "probes",
    )
    hits = skew_safe_join(probes, index, "seed")
    return map_batches(
        hits.select(
            "row_key", "start", "context", "item_set", "needed", "item_context"
        ),
        seeds.verify,
        f"row_key {ROW_KEY_TYPE}, item_set BIGINT, positions ARRAY<BIGINT>",
    )


def _build_seed_index(
    benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Index distinct benchmark seeds and contexts, with the number of matching words ``needed``.

    ``short_length`` is the word count of an item shorter than a mask, and null otherwise.
    Passages shared by several items are deduplicated so they are verified only once. ``item_set``
    identifies those items, and the second DataFrame maps each ``item_set`` to its ``item_ids``.
    """
    item_seeds = map_batches(
        benchmark.select(
            col("item_id").cast("bigint").alias("item_id"), sanitize_utf8()
        ),
        lambda item_ids, texts: seeds.seeds(item_ids, texts, _BEYOND_ITEM),
        f"item_id BIGINT, {_SEED_SCHEMA}",
    )
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    short_length = when(col("n_words") < seeds.span, col("n_words")).alias(
        "short_length"
    )
    passages = item_seeds.groupBy(
        "seed", col("context").alias("item_context"), min_matches, short_length
    )
    with_item_ids = passages.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    index = checkpoint_step(
        with_item_ids.withColumn("item_set", xxhash64("item_ids")), "benchmark-seeds"
    )
    return index.drop("item_ids"), index.select("item_set", "item_ids").distinct()


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    target_bits = max(index.count(), 1) * _BLOOM_BITS_PER_SEED
    n_bits = min(1 << target_bits.bit_length(), _MAX_BLOOM_BITS)
    bit_exprs = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}"
        for shift in _BLOOM_HASH_SHIFTS
    )
    set_bits = index.selectExpr(f"explode(array({bit_exprs})) AS place")
    bitmap_words = set_bits.groupBy(expr("place DIV 64")).agg(
        expr("bit_or(1L << (place % 64))")
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bloom = np.zeros(n_bits // 64, dtype=np.int64)
    bloom[indices] = values
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    candidates = np.arange(len(seeds))
    for shift in _BLOOM_HASH_SHIFTS:
        bit_idx = (seeds[candidates] >> shift).view(np.int64) & (64 * len(bloom) - 1)
        candidates = candidates[bloom[bit_idx >> 6] >> (bit_idx & 63) & 1 == 1]
    return candidates


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]
