"""Tests that spaced seeds find exactly the same overlaps as brute-force alignment."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallystar.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
    find_overlaps,
)
from tallystar.session import create_local_df
from tests.llm.brute_force import find_overlapping_words
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_words,
)


def create_benchmark_df(spark, items):
    return create_local_df(spark, enumerate(items), "item_id BIGINT, text STRING")


def test_overlaps_match_brute_force_for_all_substitution_positions(
    spark, large_dimensions
):
    rng = random.Random(4)
    items = [generate_words(rng, length) for length in (13, 40, 12, 9, 8, 7)]
    pairs = list(combinations(range(13), 2))
    passages = [
        ["x" if pos in pair else word for pos, word in enumerate(items[0])]
        for pair in pairs
    ]
    passages += [
        replace_random_words(rng, item, n_replacements)
        for item in items
        for n_replacements in (0, 1, 2, 3, 7)
    ]
    passages += [items[1][5 : 5 + length] for length in (8, 10, 11, 20)] + [
        items[1]
    ] * 60
    doc_words = [
        generate_words(rng, i % 4) + passage + generate_words(rng, i % 3)
        for i, passage in enumerate(passages)
    ]
    texts, items = dict(enumerate(map(" ".join, doc_words))), list(map(" ".join, items))

    overlaps_df = find_overlaps(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    expected = {
        doc_id: find_overlapping_words(text, items) for doc_id, text in texts.items()
    }
    actual = {row.row_key.doc_id: set(row.positions) for row in overlaps_df.collect()}
    assert actual == {
        doc_id: positions for doc_id, positions in expected.items() if positions
    }
    assert actual.keys() >= set(range(len(pairs))) and len(actual) < len(texts)


def test_matches_ignore_case_and_punctuation_and_do_not_span_rows(spark):
    words = generate_words(random.Random(6), 14)
    item = " ".join(words)
    reformatted = "«" + ",\n".join(words).upper() + "»"
    documents_df = create_documents_df(
        spark, {1: reformatted, 2: " ".join(words[:7]), 3: " ".join(words[7:])}
    )
    result_df = find_contamination(
        documents_df, create_benchmark_df(spark, [None, "", item, item])
    )
    actual = collect_by_id(result_df, "contaminated", "n_overlap_words", "n_items")
    assert actual == {1: (True, 14, 2), 2: (False, 0, 0), 3: (False, 0, 0)}


def test_items_shorter_than_mask_require_exact_match(spark):
    rng = random.Random(17)
    items = {length: generate_words(rng, length) for length in range(1, 8)}
    doc_words = {
        n: generate_words(rng, n % 3) + item + generate_words(rng, n % 2)
        for n, item in items.items()
    }
    doc_words |= {
        -n: replace_random_words(rng, item, 1) + generate_words(rng, 9)
        for n, item in items.items()
    }
    documents_df = create_documents_df(
        spark, {n: " ".join(words) for n, words in doc_words.items()}
    )
    benchmark_df = create_benchmark_df(spark, map(" ".join, items.values()))
    actual = collect_by_id(
        find_contamination(documents_df, benchmark_df), "n_overlap_words", "n_items"
    )
    assert actual == {n: (n, 1) if n > 0 else (0, 0) for n in doc_words}
    assert collect_by_id(drop_contaminated(documents_df, benchmark_df)).keys() == {
        -n for n in items
    }


def test_shared_passage_matches_all_items_containing_it(spark):
    rng = random.Random(19)
    shared = generate_words(rng, 60)
    items = [
        " ".join(generate_words(rng, 20) + shared + generate_words(rng, 20))
        for _ in range(3)
    ]
    texts = {
        1: " ".join(shared[20:40]),
        2: " ".join(items[1].split()[:15]),
        3: items[2],
    }
    overlaps_df = find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [*items, items[1]]),
    )
    actual = {row.row_key.doc_id: row.item_ids for row in overlaps_df.collect()}
    assert actual == {1: [0, 1, 2, 3], 2: [1, 3], 3: [0, 1, 2, 3]}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeeds(masks=("111111",))
    with pytest.raises(ValueError, match="equally long"):
        SpacedSeeds(masks=("1101", "111"))
