"""Tests that passage deduplication by level-wise doubling matches brute-force window comparison."""

from __future__ import annotations

import random

import pytest

from tallystar.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_words,
)

RESULT_COLUMNS = ("n_words", "n_removed", "kept_text")


def test_passages_near_window_size_match_brute_force(spark, large_dimensions):
    rng = random.Random(2)
    passage = generate_words(rng, 200)
    boilerplate = generate_words(rng, 60)
    single_doc_passage = generate_words(rng, 70)
    doc_words = [
        passage,
        passage,
        replace_random_words(rng, passage, 2),
        single_doc_passage + single_doc_passage,
    ]
    for length in (12, 13, 26, 49, 50, 51, 99, 100):
        start = rng.randrange(100)
        doc_words.append(
            generate_words(rng, 20)
            + passage[start : start + length]
            + generate_words(rng, 40)
        )
    doc_words += [
        generate_words(rng, rng.randrange(9)) + boilerplate for _ in range(40)
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in doc_words]
    texts += [" ".join(passage).upper(), "again " * 50, "again " * 49, *EDGE_CASE_TEXTS]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_passages(create_documents_df(spark, texts))
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force.passage_dedup(texts)


@pytest.mark.parametrize(("window", "seed"), [(9, 1), (8, 8)])
def test_two_word_vocabulary_matches_brute_force_across_doubling_levels(
    spark, window, seed
):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(30))) for doc_id in range(40)
    }
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), window, seed
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force.passage_dedup(
        texts, window
    )


def test_duplicate_and_null_ids_do_not_count_as_earlier_documents(spark):
    text = " ".join(generate_words(random.Random(1), 50))
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, f"with {text}"),
        (1, "short"),
        (2, text),
    ]
    result = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    removed_counts = sorted((row.doc_id or 0, row.n_removed) for row in result)
    assert removed_counts == [(0, 0), *[(1, 0)] * 4, (2, 50)]
