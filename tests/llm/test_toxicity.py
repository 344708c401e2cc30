"""Tests for ordinal regression parameter recovery and toxicity scoring of unseen documents."""

from __future__ import annotations

import random

import numpy as np

from tallystar.llm.ordinal import fit_cumulative_link
from tallystar.llm.queries import read_table
from tallystar.llm.toxicity import fit_toxicity, score_toxicity
from tallystar.session import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_words,
)

# Synthetic words used as placeholders for insults.
INSULTS = ["zyxxa", "qwoph", "vuzzj", "xiphy", "wyqqo", "jaxxu"]


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(12)
    weights = np.array([0, 1, 2.5, 4])
    thresholds = np.array([1, 2.5, 5])
    features = rng.random((20_000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        *np.nonzero(features), grades, penalties=np.full(4, 0.5)
    )
    np.testing.assert_allclose(
        np.concatenate(fitted), [*weights, *thresholds], atol=0.12
    )


def test_sample_weights_are_equivalent_to_repeated_examples():
    rng = np.random.default_rng(16)
    features = rng.random((500, 3)) < 0.3
    sample_weights = rng.integers(1, 9, 500)
    grades = np.searchsorted(
        [1, 3], features @ [1, 2, 3] + rng.logistic(size=len(features))
    )
    weighted_fit = fit_cumulative_link(
        *np.nonzero(features), grades, np.ones(3), sample_weights
    )
    indices = np.repeat(np.arange(len(features)), sample_weights)
    repeated_fit = fit_cumulative_link(
        *np.nonzero(features[indices]), grades[indices], np.ones(3)
    )
    np.testing.assert_allclose(
        np.concatenate(weighted_fit), np.concatenate(repeated_fit), atol=0.01
    )


def test_severity_matches_grade_regardless_of_text_length(spark):
    rng = random.Random(13)

    def generate_text(num_insults: int, num_words: int = 30) -> str:
        return " ".join(
            generate_words(rng, num_words) + rng.sample(INSULTS, num_insults)
        )

    documents = create_documents_df(
        spark, {i: generate_text(i % 4) for i in range(800)}
    )
    labels = create_local_df(
        spark, [(i, i % 4) for i in range(800)], "doc_id BIGINT, grade INT"
    )
    model = fit_toxicity(documents, labels, "grade")
    test_texts = {grade: generate_text(grade).upper() + "!" for grade in range(4)}
    test_texts |= {4: generate_text(1, 50_000), 5: None}
    scores = collect_by_id(
        score_toxicity(create_documents_df(spark, test_texts), model),
        "expected_severity",
        "grade",
    )
    expected = [(grade, grade) for grade in (0, 1, 2, 3, 1, 0)]
    np.testing.assert_allclose([scores[i] for i in range(6)], expected, atol=0.2)


def test_detects_all_insults_despite_exact_and_near_duplicate_training_texts(spark):
    rng = random.Random(15)

    def generate_word_lists(count: int) -> list[list[str]]:
        return [
            generate_words(rng, 30) + rng.sample(INSULTS, i % 4 == 0)
            for i in range(count)
        ]

    duplicated_words = generate_words(rng, 600) + INSULTS[:1]
    word_lists = (
        generate_word_lists(1200)
        + [duplicated_words] * 300
        + [replace_random_words(rng, duplicated_words, 3) for _ in range(150)]
    )
    label_rows = [(i, int(i % 4 == 0 or i >= 1200)) for i in range(len(word_lists))]
    documents = create_documents_df(spark, enumerate(map(" ".join, word_lists)))
    model = fit_toxicity(
        documents, create_local_df(spark, label_rows, "doc_id BIGINT, toxic INT")
    )
    test_documents = create_documents_df(
        spark, enumerate(map(" ".join, generate_word_lists(200)))
    )
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(test_documents, model).filter("toxic").collect()
    }
    assert flagged_ids == set(range(0, 200, 4))


def test_model_agrees_with_held_out_labels(spark, large_dir):
    documents, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(documents, labels.filter("doc_id % 4 > 0"), severe_from=3)
    test_labels = labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS label")
    predictions = score_toxicity(documents, model).join(test_labels, "doc_id")
    positive_rates = dict(
        predictions.selectExpr("label", "INT(toxic) t")
        .groupBy("label")
        .avg("t")
        .collect()
    )
    assert (
        len(model.thresholds) == 2
        and positive_rates[1] > 0.85
        and positive_rates[0] < 0.02
    )
