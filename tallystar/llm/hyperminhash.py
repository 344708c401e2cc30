"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash as a 16-bit
*register*: five bits for the leading zero count and ten for the mantissa after the first set bit.
Buckets left empty by short texts are *densified* by copying another bucket's register, probed in a
fixed random order (Shrivastava, 2017), so every band is comparable. The top bit flags these copies.
"""

from __future__ import annotations

from math import sqrt
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallystar.llm.words import (
    mix64,
    counts_to_offsets,
    offsets_to_run_ids,
    split_words,
    is_run_start,
    window_hashes,
    window_starts,
)

Counts = TypeVar("Counts", Column, np.ndarray)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_LEVEL = 31
DENSIFIED_FLAG = 1 << 15
REGISTER_DTYPE = np.dtype("<u2")

# For a pair exactly at the similarity threshold: the maximum probability of sharing no band, and
# the number of standard errors by which its estimate may fall below the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
STD_ERROR_MARGIN = 5.5

_DENSIFICATION_ORDER = (
    mix64(np.arange(BUCKETS**2, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    padded_offsets = counts_to_offsets(words.counts + padding)
    starts = window_starts(padded_offsets, shingle_words)
    hashes = window_hashes(padded, shingle_words)[starts]
    offsets = np.searchsorted(starts, padded_offsets)
    for start, end in zip(offsets[:-1], offsets[1:]):
        hashes[start:end].sort()
    is_first = is_run_start(hashes) | is_run_start(offsets_to_run_ids(offsets))
    return hashes[is_first], counts_to_offsets(is_first)[offsets]


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per sorted hash set. Empty sets produce all zeros."""
    flat_idx = offsets_to_run_ids(offsets) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    is_min = is_run_start(flat_idx)
    # 52 bits fit exactly in a double, whose exponent and fraction give the two register fields.
    fraction, exponent = np.frexp(
        (hashes[is_min] << BUCKET_BITS >> 12 | 1).astype(np.float64)
    )
    levels = np.minimum(53 - exponent, MAX_LEVEL)
    mantissas = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    sparse_registers = np.zeros((len(offsets) - 1, BUCKETS), dtype=REGISTER_DTYPE)
    sparse_registers.ravel()[flat_idx[is_min]] = levels << MANTISSA_BITS | mantissas
    return _densify_registers(sparse_registers)


def to_binary(registers: np.ndarray) -> pa.Array:
    """Serialize each row of registers to a binary value."""
    return pa.array([row.tobytes() for row in registers], pa.binary())


def from_binary(sketches: pa.Array) -> np.ndarray:
    """Deserialize binary sketches into rows of registers."""
    return np.frombuffer(b"".join(sketches.to_pylist()), REGISTER_DTYPE).reshape(
        -1, BUCKETS
    )


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest LSH band size within the false negative limit at ``threshold``, or 1."""
    miss_rates = {
        rows: (1 - threshold**rows) ** (BUCKETS // rows) for rows in range(1, 33)
    }
    return max(
        (rows for rows, rate in miss_rates.items() if rate <= MAX_FALSE_NEGATIVE_RATE),
        default=1,
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of occupied buckets that match, corrected for expected collisions."""
    n_matching = np.count_nonzero((left == right) & (left < DENSIFIED_FLAG), axis=-1)
    n_occupied = np.count_nonzero((left & right) < DENSIFIED_FLAG, axis=-1)
    return (n_matching - expected_collisions(left_sizes, right_sizes)) / n_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall in the same quantization step of a level, and the step size halves with each level.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    rate = left_rate + right_rate
    level_starts = 0.5 ** np.arange(1, MAX_LEVEL + 1)
    tail_probs = np.exp(-np.multiply.outer(rate, level_starts))
    step_sizes = level_starts / (1 << MANTISSA_BITS)
    per_bucket = ((tail_probs - tail_probs**2) * step_sizes).sum(axis=-1)
    return BUCKETS * per_bucket * left_rate * right_rate / rate


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Flag pairs to verify: those estimated at or above ``threshold`` minus the error margin."""
    std_error = sqrt(threshold * (1 - threshold) / BUCKETS)
    lower_bound = threshold - max(STD_ERROR_MARGIN * std_error, 1 / BUCKETS)
    return estimate_jaccard(left, right, left_sizes, right_sizes) >= lower_bound


def is_similar(intersection_size: Counts, total_size: Counts, percent: int) -> Counts:
    """Check that exact Jaccard similarity reaches ``percent``. ``total_size`` is ``|A| + |B|``."""
    return intersection_size * (100 + percent) >= total_size * percent


def _densify_registers(sparse_registers: np.ndarray) -> np.ndarray:
    registers = sparse_registers.copy()
    rows, buckets = np.nonzero(
        (sparse_registers == 0) & sparse_registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_values = sparse_registers[rows, source_buckets[buckets]]
        can_fill = source_values != 0
        registers[rows[can_fill], buckets[can_fill]] = (
            source_values[can_fill] | DENSIFIED_FLAG
        )
        rows = rows[~can_fill]
        buckets = buckets[~can_fill]
    return registers
