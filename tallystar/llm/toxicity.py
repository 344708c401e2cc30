"""Toxicity scoring as an expected severity grade, using ordinal regression on sparse features.

A text's features are its terms and their *stems*: proper prefixes that let one weight cover
inflections and compounds. Features are binary (present or absent), so an insult has the same
weight regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, try_divide, when, zeroifnull

from tallystar.llm.batches import map_batches
from tallystar.llm.ordinal import exceedance_probabilities, fit_cumulative_link
from tallystar.llm.tables import (
    sample_distinct_labelled,
    select_doc_texts,
    checkpoint_step,
)
from tallystar.llm.words import (
    hash_strings,
    to_list_array,
    counts_to_offsets,
    split_terms,
    is_run_start,
)

STEM_LENGTHS = range(3, 9)

# Minimum G statistic for selecting a feature as overrepresented in toxic texts.
# Corresponds to a one-sided p-value of about 0.0005.
_MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected features, their weights, and the grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    severe_from: int | None = None,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels``, which holds ``doc_id`` and a grade (0 is non-toxic).

    Uses at most ``max_examples`` distinct labelled texts. Spark counts their features and selects
    those significantly more frequent in toxic texts; only the presence of these is collected for
    fitting. Duplicate texts increase the sample weight but do not affect feature selection.
    Features with stronger evidence are penalised less (Zou, 2006), so a single well-known insult
    is enough to flag a text.

    For binary labels, ``severe_from`` adds a severe grade. An initial fit finds the toxicity
    threshold, toxic texts scoring at least ``severe_from`` times that threshold are relabelled as
    severe, and the model is refitted. With no toxic examples, every text is predicted non-toxic.
    """
    valid_labels = labels.filter(col(grade_column).cast("int") >= 0)
    sampled = sample_distinct_labelled(
        documents, valid_labels, grade_column, max_examples
    )
    train_df = checkpoint_step(sampled, "examples")
    feature_hashes, g_statistics = _select_features(train_df)
    penalties = (_MIN_G_STATISTIC / g_statistics) ** 2
    grades, sample_weights, rows, features = _build_design_matrix(
        train_df, feature_hashes
    )
    weights, thresholds = fit_cumulative_link(
        rows, features, grades, penalties, sample_weights
    )
    if severe_from is not None and len(thresholds) == 1:
        scores = np.bincount(rows, weights[features], len(grades))
        grades = grades * (1 + (scores >= severe_from * thresholds[0]))
        weights, thresholds = fit_cumulative_link(
            rows, features, grades, penalties, sample_weights
        )
    return ToxicityModel(feature_hashes[weights > 0], weights[weights > 0], thresholds)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the median ``grade`` and ``toxic`` for each row.

    A text is ``toxic`` if P(grade > 0) exceeds 0.5. Texts are scored in full, in a single pass
    without a shuffle. Null or empty text has no features and gets the lowest severity.
    Duplicate rows and null ids are scored like any other row.
    """

    def score_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        rows, features = _extract_known_features(texts, model.features)
        scores = np.bincount(rows, model.weights[features], len(texts))
        exceedance_probs = exceedance_probabilities(scores, model.thresholds)
        grades = np.count_nonzero(exceedance_probs > 0.5, axis=1)
        return doc_ids, exceedance_probs.sum(axis=1), grades, grades > 0

    schema = "doc_id BIGINT, expected_severity DOUBLE, grade INT, toxic BOOLEAN"
    return map_batches(select_doc_texts(documents), score_batch, schema)


def _select_features(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G statistics of features overrepresented in toxic texts."""

    def count_features(texts: pa.Array, labels: pa.Array) -> tuple:
        feature_hashes, rows, features = _extract_features(texts)
        toxic_counts = np.bincount(
            features, labels.to_numpy()[rows] > 0, len(feature_hashes)
        )
        return (
            feature_hashes,
            toxic_counts,
            np.bincount(features, minlength=len(feature_hashes)),
        )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        parts = (
            zeroifnull(n * log(try_divide(n, total))) for n in (toxic, total - toxic)
        )
        return sum(parts)

    n_toxic, n_all = map(
        lit, train_df.selectExpr("count_if(label > 0)", "count(*)").first()
    )
    counts = map_batches(
        train_df.select("text", "label"),
        count_features,
        "hash BIGINT, t DOUBLE, n DOUBLE",
    )
    toxic, total = F.sum("t"), F.sum("n")
    g_statistic = 2 * (
        log_likelihood(toxic, total)
        + log_likelihood(n_toxic - toxic, n_all - total)
        - log_likelihood(n_toxic, n_all)
    )
    scored = counts.groupBy("hash").agg(
        when(toxic * n_all > total * n_toxic, g_statistic).alias("g")
    )
    selected = scored.filter(col("g") >= _MIN_G_STATISTIC).toArrow().sort_by("hash")
    return selected["hash"].to_numpy(), selected["g"].to_numpy()


def _build_design_matrix(
    train_df: DataFrame, feature_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return grades, sample weights, and the sparse design matrix's row and feature indices."""

    def featurize(texts: pa.Array, *passthrough_cols: pa.Array) -> tuple:
        rows, features = _extract_known_features(texts, feature_hashes)
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
        return *passthrough_cols, to_list_array(features.astype(np.int32), offsets)

    schema = "digest BINARY, label INT, copies BIGINT, features ARRAY<INT>"
    features_df = map_batches(
        train_df.select("text", "digest", "label", "copies"), featurize, schema
    )
    table = features_df.toArrow().sort_by(
        [("digest", "ascending"), ("label", "ascending")]
    )
    lists = table["features"].combine_chunks()
    columns = (
        table["label"],
        table["copies"],
        pc.list_parent_indices(lists),
        lists.flatten(),
    )
    return tuple(column.to_numpy() for column in columns)


def _extract_known_features(
    texts: pa.Array, feature_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _extract_features(texts, feature_hashes)[1:]


def _extract_features(
    texts: pa.Array, feature_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted feature hashes (given or inferred) and distinct (text, feature) index pairs."""
    words = split_terms(texts)
    # Append "." to distinguish a full term from an identical stem.
    terms = pc.binary_join_element_wise(words.vocabulary, ".", "")
    forms = [terms]
    term_lengths = pc.utf8_length(words.vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms, 0, length)
        forms.append(pc.if_else(pc.greater(term_lengths, length), stems, terms))
    encoded = pa.concat_arrays(forms).dictionary_encode()
    hashes = hash_strings(encoded.dictionary).view(np.int64)
    feature_hashes = np.sort(hashes) if feature_hashes is None else feature_hashes
    feature_ids = pc.index_in(hashes, pa.array(feature_hashes)).fill_null(-1).to_numpy()
    term_features = feature_ids[encoded.indices.to_numpy()].reshape(len(forms), -1).T
    words = words.only((term_features >= 0).any(axis=1)[words.codes])
    word_features = term_features[words.codes]
    pairs = np.sort((words.texts[:, None] << 32 | word_features)[word_features >= 0])
    pairs = pairs[is_run_start(pairs)]
    return feature_hashes, pairs >> 32, pairs & 0xFFFFFFFF
