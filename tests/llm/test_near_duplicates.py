"""Tests that sketch estimates are accurate and near-duplicate groups match all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallystar.llm import hyperminhash, stragglers
from tallystar.llm.components import connected_components
from tallystar.llm.near_duplicates import near_duplicates
from tallystar.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_words,
)


def sketch_pairs(n_pairs: int, n_shared: int, n_exclusive: int) -> list[np.ndarray]:
    """Return registers and sizes for random set pairs with ``n_exclusive`` unshared elements per set."""
    hashes = np.random.default_rng(7).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    size = n_shared + n_exclusive
    offsets = np.arange(n_pairs + 1) * size
    sides = [
        np.sort(side, axis=1).ravel()
        for side in (hashes[:, :size], hashes[:, n_exclusive:])
    ]
    return [
        *(hyperminhash.build_sketches(side, offsets) for side in sides),
        *[np.full(n_pairs, size)] * 2,
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("00000011" + "0001" + "1010000001" + "0" * 42, 2)
    [registers] = hyperminhash.build_sketches(
        np.array([min_hash, min_hash + 2**54], np.uint64), np.array([0, 2])
    )
    assert registers[3] == 4 << 10 | 0b1010000001
    assert set(np.delete(registers, 3)) == {registers[3] | hyperminhash.DENSIFIED_FLAG}


@pytest.mark.parametrize("own", [1, 5, 30, 400])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(own):
    left, right, *sizes = sketch_pairs(2000, 8 * own, own)
    rows_per_band = hyperminhash.choose_rows_per_band(0.8)
    register_matches = (left == right)[
        :, : 256 // rows_per_band * rows_per_band
    ].reshape(len(left), -1, rows_per_band)
    assert register_matches.all(axis=2).any(axis=1).all()
    assert hyperminhash.may_reach_threshold(0.8, left, right, *sizes).all()
    assert abs(hyperminhash.estimate_jaccard(left, right, *sizes).mean() - 0.8) < 0.003
    assert not hyperminhash.may_reach_threshold(0.8, *sketch_pairs(200, own, own)).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, *sizes = sketch_pairs(6000, 0, 1000)
    observed = np.count_nonzero((left == right) & (left < hyperminhash.DENSIFIED_FLAG))
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(*sizes).sum(), rel=0.2
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 600)),
        (50, 50),
    ] * 2
    components_df = connected_components(
        create_local_df(spark, edges, "a BIGINT, b BIGINT")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 600), 999], 100
    )
    assert dict(components_df.collect()) == expected


def test_groups_match_brute_force_when_large_bucket_is_tiled(spark, large_dimensions):
    rng = random.Random(5)
    base = generate_words(rng, 100)
    chain_words = generate_words(rng, 160)
    boundary_words = generate_words(rng, 54)
    # Most variants are too dissimilar to match the base text, and some match only each other.
    variants = [
        base,
        *(replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(150)),
    ]
    variants += [replace_random_words(rng, words, 1) for words in variants[::3]]
    chain = [chain_words[start : start + 100] for start in range(0, 60, 10)]
    doc_words = [
        *variants,
        *chain,
        boundary_words,
        boundary_words[:44],
        boundary_words[11:],
        *(generate_words(rng, 30) for _ in range(20)),
    ]
    texts = [
        *map(" ".join, doc_words),
        *["a copy of one text"] * 120,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "A  COPY of\none TEXT",
        "école",
        "École",
        "x x",
        "x x x x x",
        "x x x x x x",
    ]
    rng.shuffle(texts)
    texts = {i * 7 - 100: text for i, text in enumerate(texts)}

    groups_df = near_duplicates(
        create_documents_df(spark, texts), block_shingles=30_000
    )
    expected = brute_force.near_duplicate_groups(texts, 5)
    assert collect_by_id(groups_df, "n_shingles", "component_id", "kept") == expected


def test_skips_pairwise_comparison_for_texts_sharing_only_boilerplate(
    spark, monkeypatch
):
    rng, max_star_sizes = random.Random(6), []
    boilerplate = generate_words(rng, 90)
    texts = {
        doc_id: " ".join(boilerplate + generate_words(rng, 15)) for doc_id in range(400)
    }
    original_open_stars = stragglers._open_stars

    def spy_open_stars(*args):
        stars_df = original_open_stars(*args)
        max_star_sizes.append(
            max((star["count"] for star in stars_df.collect()), default=0)
        )
        return stars_df

    monkeypatch.setattr(stragglers, "_open_stars", spy_open_stars)
    groups_df = near_duplicates(
        create_documents_df(spark, texts), block_shingles=30_000
    )
    assert all(kept for (kept,) in collect_by_id(groups_df, "kept").values())
    assert max_star_sizes[0] > 300 and max_star_sizes[-1] < 60
