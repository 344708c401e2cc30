"""Per-language text likelihoods from a naive Bayes model over within-word character trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract

from tallystar.llm.batches import map_batches
from tallystar.llm.tables import sanitize_utf8
from tallystar.llm.words import (
    Words,
    counts_to_offsets,
    offsets_to_run_ids,
    run_sums,
    split_terms,
    window_hashes,
    window_starts,
)

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

NUM_HASH_BUCKETS = 1 << 16
_NGRAM_SIZE = 3

# Smoothing weight: the expected fraction of trigrams that do not belong to a text's language.
_NOISE_RATE = 0.02

# Scoring allocates one value per word and language, so languages are batched to limit memory use.
_LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios per trigram hash bucket and language, against a uniform baseline.

    The last language is ``und``, which is uniform over all buckets. It scores highest on texts
    that match no other language.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihood (up to a constant) and trigram count."""
        words = split_terms(texts)
        buckets, offsets = _hash_trigrams(words)
        text_scores = np.empty((len(texts), len(self.languages)))
        for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
            batch = slice(start, start + _LANGUAGE_BATCH_SIZE)
            # Trigrams overlap, so each character would otherwise be counted three times.
            term_scores = (
                run_sums(self.log_ratios[buckets, batch], offsets).astype(np.float64)
                / _NGRAM_SIZE
            )
            text_scores[:, batch] = run_sums(term_scores[words.codes], words.offsets)
        return text_scores, run_sums(np.diff(offsets)[words.codes], words.offsets)


def primary_language(tag: Column | str) -> Column:
    """Extract the lowercase language code from a tag such as ``de-AT``, or null if it has none."""
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), lit(""))


def fit_text_model(documents: DataFrame, language_column: str = "lang") -> TextModel:
    """Fit the model on trigram counts from all labelled texts, including rare languages.

    Collects at most one count per language and bucket, and the model takes 256 KB per language.
    If there are no labels, every text is classified as undetermined.
    """
    labelled = documents.select(
        primary_language(language_column).alias("language"), sanitize_utf8()
    )
    train_df = labelled.filter(col("language") != UNDETERMINED)
    languages = sorted(
        row.language for row in train_df.select("language").distinct().collect()
    )

    def count_trigrams(labels: pa.Array, texts: pa.Array) -> tuple:
        words = split_terms(texts)
        buckets, offsets = _hash_trigrams(words)
        text_lang_ids = pc.index_in(labels, pa.array(languages)).to_numpy()
        word_lang_ids = text_lang_ids[words.texts]
        term_ids = offsets_to_run_ids(offsets)
        results = []
        for lang_id in np.unique(text_lang_ids):
            term_counts = np.bincount(
                words.codes[word_lang_ids == lang_id], minlength=len(words.vocabulary)
            )
            counts = np.bincount(buckets, term_counts[term_ids], NUM_HASH_BUCKETS)
            nonzero = np.flatnonzero(counts)
            results.append((np.full(len(nonzero), lang_id), nonzero, counts[nonzero]))
        return tuple(map(np.concatenate, zip(*results)))

    partial_counts = map_batches(
        train_df, count_trigrams, "language INT, cell INT, n DOUBLE"
    )
    total_counts = (
        partial_counts.groupBy("language", "cell").agg(F.sum("n").alias("n")).toArrow()
    )
    lang_ids, buckets, counts = (column.to_numpy() for column in total_counts.columns)
    probs = counts / np.bincount(lang_ids, counts)[lang_ids]
    log_ratios = np.full(
        (NUM_HASH_BUCKETS, len(languages) + 1), np.log(_NOISE_RATE), np.float32
    )
    log_ratios[buckets, lang_ids] = np.log(
        (1 - _NOISE_RATE) * probs * NUM_HASH_BUCKETS + _NOISE_RATE
    )
    log_ratios[:, -1] = 0
    return TextModel((*languages, UNDETERMINED), log_ratios)


def _hash_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return trigram buckets and offsets per space-padded term. Terms with digits have none."""
    has_digit = pc.match_substring_regex(words.vocabulary, r"\pN")
    padded = pc.binary_join_element_wise(
        " ", pc.if_else(has_digit, "", words.vocabulary), " ", ""
    )
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    starts = window_starts(offsets, _NGRAM_SIZE)
    buckets = (
        window_hashes(code_points.astype(np.uint64), _NGRAM_SIZE)[starts]
        % NUM_HASH_BUCKETS
    )
    return buckets.astype(np.int64), np.searchsorted(starts, offsets)
