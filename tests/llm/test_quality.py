"""Tests that quality statistics match brute force and learned rules generalize to held-out data."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql.functions import expr

from tallystar.llm.decision_list import Condition, first_matching_rule, learn_rules
from tallystar.llm.quality import apply_quality_rules, fit_quality_rules
from tallystar.llm.queries import read_table
from tallystar.session import create_local_df
from tests.comparing import get_physical_plan
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_without_shuffle_or_python_udfs(spark):
    rng = random.Random(10)
    fragments = ["a ", "b ", "ab ", "😀\t", "\n", "\r\n", " ", "#", "<a>", "A "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    words = generate_words(rng, 75)
    texts += map(
        " ".join, (words[:49], words[:50], words + words[:25], words + words[:26])
    )
    texts = dict(enumerate([*texts, *EDGE_CASE_TEXTS]))
    result_df = apply_quality_rules(create_documents_df(spark, texts), [])
    expected = {doc_id: compute_quality_counts(text) for doc_id, text in texts.items()}
    assert collect_by_id(result_df, *COUNT_COLUMNS, "kept") == {
        doc_id: (*counts, not counts[-1]) for doc_id, counts in expected.items()
    }
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_sequential_covering_recovers_threshold_and_conjunction_from_noisy_labels():
    rng = np.random.default_rng(11)
    features = {name: rng.random(6000) for name in "xyzw"}
    true_labels = (features["x"] > 0.8) | (
        (features["y"] <= 0.3) & (features["z"] > 0.6)
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(
        {name: values[:3000] for name, values in features.items()}, noisy_labels[:3000]
    )
    rule_masks = [
        np.all([condition.holds(features) for condition in rule], axis=0)
        for rule in rules
    ]
    assert (np.any(rule_masks, axis=0) == true_labels)[3000:].mean() > 0.99
    assert len(rules) <= 4 and max(map(len, rules[:2])) <= 3


def test_learns_no_rules_from_single_class_or_constant_features():
    varying_features = {"x": np.arange(9.0)}
    constant_features = {"x": np.ones(9)}
    assert not learn_rules(varying_features, np.zeros(9, bool)) and not learn_rules(
        varying_features, np.ones(9, bool)
    )
    assert not learn_rules(constant_features, np.arange(9) % 2 == 0)


def test_returns_name_of_first_matching_rule(spark):
    range_rule = (Condition("x", True, 1.5), Condition("x", False, 2.5))
    rule_col = first_matching_rule([range_rule, (Condition("x", True, 1e-05),)])
    result_df = create_local_df(spark, [(0.0,), (2.0,), (3.0,)], "x DOUBLE").select(
        rule_col
    )
    assert [name for (name,) in result_df.collect()] == [
        None,
        "x > 1.5 AND x <= 2.5",
        "x > 1e-05",
    ]


def test_learned_rules_agree_with_held_out_labels(spark, large_dir):
    documents_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(
        documents_df, labels_df.filter("doc_id % 4 > 0"), max_examples=1000
    )
    held_out_df = documents_df.filter("doc_id % 4 = 0")
    predictions_df = (
        apply_quality_rules(held_out_df, rules)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    retention_rates = dict(
        predictions_df.groupBy("quality").agg(expr("avg(INT(kept))")).collect()
    )
    assert rules and retention_rates[1] > 0.99 and retention_rates[0] < 0.05
