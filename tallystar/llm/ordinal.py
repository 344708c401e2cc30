"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

``P(label > k) = sigmoid(score - thresholds[k])``. The score is the sum of the weights of the
active features and is the same for every ``k``; only the thresholds differ, increasing with ``k``.
"""

from __future__ import annotations

import numpy as np

from tallystar.llm.words import counts_to_offsets, run_sums

_NUM_ITERATIONS = 600


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(label > k)`` for each score and each threshold ``k``."""
    return 0.5 + 0.5 * np.tanh(np.subtract.outer(scores, thresholds) / 2)


def fit_cumulative_link(
    example_indices: np.ndarray,
    feature_indices: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    sample_weight: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with per-feature L1 penalties.

    Example ``example_indices[i]`` has feature ``feature_indices[i]``, and ``labels`` start at 0.
    Weights are non-negative, so adding harmless text cannot lower a score, and the penalties
    shrink most to 0. The optimizer is resilient propagation (Rprop; Riedmiller and Braun, 1993),
    whose per-parameter step sizes suit features with very different frequencies.

    ``sample_weight`` is the number of times each example is counted.
    """
    n_features = len(penalties)
    n_thresholds = int(labels.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)
    # Parameter layout: the weights, the first threshold, then the gaps between thresholds.
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, 1e-3)]
    )
    parameters = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    step_sizes = np.full(len(parameters), 0.01)
    directions = np.zeros(len(parameters))
    row_indices = np.arange(len(labels))
    # Group examples by feature so that scoring can skip the many zero-weight features.
    examples_by_feature = example_indices[np.argsort(feature_indices, kind="stable")]
    feature_counts = np.bincount(feature_indices, minlength=n_features)
    offsets = counts_to_offsets(feature_counts)
    for _ in range(_NUM_ITERATIONS):
        weights = parameters[:n_features]
        thresholds = np.cumsum(parameters[n_features:])
        is_nonzero = weights > 0
        contributions = np.repeat(weights[is_nonzero], feature_counts[is_nonzero])
        scores = np.bincount(
            examples_by_feature[np.repeat(is_nonzero, feature_counts)],
            contributions,
            len(labels),
        )
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        exceedance = exceedance_probabilities(scores, cutpoints)
        p_at_least = exceedance[row_indices, labels]
        p_above = exceedance[row_indices, labels + 1]
        gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 50))[labels]
        weight_grad = (
            run_sums(
                (sample_weight * (p_at_least + p_above - 1))[examples_by_feature],
                offsets,
            )
            + penalties
        )
        lower_grad = np.bincount(labels, sample_weight * (1 - p_at_least + gap_term))[
            1:
        ]
        upper_grad = np.bincount(labels, sample_weight * (-p_above - gap_term))[:-1]
        gradient = np.concatenate(
            [weight_grad, np.cumsum((lower_grad + upper_grad)[::-1])[::-1]]
        )

        descent_signs = np.where(
            (parameters <= lower_bounds) & (gradient > 0), 0, -np.sign(gradient)
        )
        sign_agreement = descent_signs * directions
        step_factors = np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1
        )
        step_sizes = np.clip(step_sizes * step_factors, 1e-4, 0.5)
        directions = np.where(sign_agreement < 0, 0, descent_signs)
        parameters = np.maximum(parameters + directions * step_sizes, lower_bounds)
    return parameters[:n_features], np.cumsum(parameters[n_features:])
