"""Cross-document passage deduplication by level-wise doubling of the window length.

A window of words can be a duplicate only if its sub-windows are. Short windows are therefore
compared first, and only the duplicates are extended to twice the length, until no candidates
remain or the target length is reached: 13, 26 and then 50 words by default.

The shorter levels do not need every position. Each full window is represented by its *seed*, the
short window with the minimum hash near its start (winnowing; Schleimer, Wilkerson and Aiken,
2003). Identical windows select the same seed, so no duplicates are missed, and adjacent windows
usually share a seed, so only about one position in thirteen is shuffled. The last level compares
every remaining candidate window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    spark_partition_id,
    when,
)

from tallystar.llm.batches import map_batches
from tallystar.llm.tables import skew_safe_join, select_doc_texts, checkpoint_step
from tallystar.llm.words import (
    Words,
    to_list_array,
    mix64,
    split_words,
    is_run_start,
    window_hashes,
    window_starts,
)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, seed_words: int = 13
) -> DataFrame:
    """Deduplicate passages, returning ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if it is covered by a window of ``window_words`` words that also occurs in a
    document with a smaller id. Windows come from the original input and are compared by 96-bit
    hashes. ``kept_text`` holds the remaining words, joined by single spaces. ``seed_words`` is the
    window length of the first level and does not affect the result.

    A null text has no words. Duplicates within a document are kept, including across rows that
    share its id. Rows with a null id cannot be ordered, so they are excluded from matching.
    """
    if not 0 < seed_words <= window_words:
        raise ValueError("seed_words must lie between 1 and window_words")
    hasher = _WindowHasher(seed_words, window_words)
    texts = select_doc_texts(documents)
    seeds = _find_shared_seeds(texts.filter("doc_id IS NOT NULL"), hasher)
    first_occurrences = checkpoint_step(
        _find_first_occurrences(texts.join(seeds, "doc_id"), hasher), "first-windows"
    )
    # Null ids never match, so salt them to avoid skewing the join into one partition.
    salt = when(col("doc_id").isNull(), spark_partition_id()).otherwise(0)
    matches = seeds.join(first_occurrences, "doc_id", "left").withColumn(
        "spread", lit(0)
    )
    joined = texts.withColumn("spread", salt).join(
        matches, ["doc_id", "spread"], "left"
    )
    schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept_text STRING"
    return map_batches(
        joined.select("doc_id", "text", "seeds", "firsts"), hasher.cut, schema
    )


def _find_shared_seeds(texts: DataFrame, hasher: _WindowHasher) -> DataFrame:
    """Return, per ``doc_id``, the positions of seeds shared with other documents at every level."""
    hash_columns = [f"name_{length}" for length in hasher.seed_lengths]
    schema = ", ".join(
        ["doc_id BIGINT, start INT", *(f"{column} BIGINT" for column in hash_columns)]
    )
    seeds = checkpoint_step(map_batches(texts, hasher.name_seeds, schema), "seeds")
    for column in hash_columns:
        if seeds.isEmpty():
            break
        hash_counts = seeds.groupBy(column).agg(
            count("*").alias("count"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        shared = checkpoint_step(
            hash_counts.filter("is_shared").select(column, "count"), "shared-windows"
        )
        seeds = checkpoint_step(
            skew_safe_join(seeds, shared, column, "left_semi", shared).drop(column),
            "seeds",
        )
    return checkpoint_step(
        seeds.groupBy("doc_id").agg(collect_set("start").alias("seeds")), "survivors"
    )


def _find_first_occurrences(candidates: DataFrame, hasher: _WindowHasher) -> DataFrame:
    """Return, per ``doc_id``, the hashes of candidate windows not found in an earlier document."""
    schema = "doc_id BIGINT, name BIGINT, second_name INT"
    windows = map_batches(
        candidates.select("doc_id", "text", "seeds"), hasher.name_windows, schema
    )
    earliest = windows.groupBy("name", "second_name").agg(
        F.min("doc_id").alias("doc_id")
    )
    return earliest.groupBy("doc_id").agg(collect_list("name").alias("firsts"))


@dataclass(frozen=True)
class _WindowHasher:
    """Hashes and removes word windows in Arrow batches. A window's ``name`` is its hash."""

    seed_words: int
    window_words: int

    @property
    def seed_lengths(self) -> list[int]:
        lengths = [self.seed_words]
        while 2 * lengths[-1] < self.window_words:
            lengths.append(2 * lengths[-1])
        return lengths

    def name_seeds(self, doc_ids: pa.Array, texts: pa.Array) -> list:
        """Return each seed's document id, position and hash at each seed length."""
        words = split_words(texts)
        hashes = window_hashes(words.hashes(), self.seed_words)
        seeds = self._choose_seeds(hashes)[
            window_starts(words.offsets, self.window_words)
        ]
        seeds = seeds[is_run_start(seeds)]
        rows = words.texts[seeds]
        columns = [
            doc_ids.take(rows),
            seeds - words.offsets[rows],
            hashes[seeds].view(np.int64),
        ]
        for length in self.seed_lengths[1:]:
            hashes = window_hashes(hashes, length, span=length // 2)
            columns.append(hashes[seeds].view(np.int64))
        return columns

    def name_windows(
        self, doc_ids: pa.Array, texts: pa.Array, seeds: pa.Array
    ) -> tuple:
        """Return the document id and two independent hashes per full window with a shared seed."""
        words = split_words(texts)
        starts, hashes = self._candidates(words, seeds)
        secondary_hashes = window_hashes(words.hashes(seed=1), self.window_words)[
            starts
        ]
        rows = words.texts[starts]
        return (
            doc_ids.take(rows),
            hashes.view(np.int64),
            secondary_hashes.astype(np.int32),
        )

    def cut(
        self,
        doc_ids: pa.Array,
        texts: pa.Array,
        seeds: pa.Array,
        first_occurrences: pa.Array,
    ) -> tuple:
        """Remove the candidate windows that are not among a document's ``first_occurrences``."""
        words = split_words(texts)
        starts, hashes = self._candidates(words, seeds)
        first_rows = pc.list_parent_indices(first_occurrences).to_numpy()
        first_hashes = _salt_hashes_by_row(
            first_occurrences.flatten().to_numpy().view(np.uint64), first_rows
        )
        is_first = pc.is_in(
            _salt_hashes_by_row(hashes, words.texts[starts]), first_hashes
        )
        duplicate_starts = starts[~is_first.to_numpy(zero_copy_only=False)]
        coverage_deltas = np.zeros(len(words.codes) + 1, dtype=np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.window_words] -= 1
        kept_words = words.only(np.cumsum(coverage_deltas[:-1]) == 0)
        kept_texts = pc.binary_join(
            to_list_array(
                kept_words.vocabulary.take(kept_words.codes), kept_words.offsets
            ),
            " ",
        )
        return doc_ids, words.counts, words.counts - kept_words.counts, kept_texts

    def _choose_seeds(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's seed position: the leftmost minimum hash extendable within it."""
        n_candidates = self.window_words - self.seed_lengths[-1] + 1
        rolling_min = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            rolling_min = np.minimum(rolling_min, np.roll(rolling_min, -step))
            span = span + step
        return (rolling_min & 0xFFFFFFFF).astype(np.int64)

    def _candidates(
        self, words: Words, seeds: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the full windows whose seed is in ``seeds``."""
        rows = pc.list_parent_indices(seeds).to_numpy()
        positions = seeds.flatten().to_numpy()
        is_shared_seed = np.zeros(len(words.codes), dtype=bool)
        # Rows with the same id share its seeds, so a position may be out of range for some rows.
        is_shared_seed[
            (words.offsets[rows] + positions)[positions < words.counts[rows]]
        ] = True
        hashes = window_hashes(words.hashes(), self.seed_words)
        starts = window_starts(words.offsets, self.window_words)
        starts = starts[is_shared_seed[self._choose_seeds(hashes)[starts]]]
        return (
            starts,
            window_hashes(hashes, self.window_words, span=self.seed_words)[starts],
        )


def _salt_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Salt hashes with their row index so they match only within the same row of a batch."""
    return pa.array(hashes ^ mix64(rows.astype(np.uint64)))
