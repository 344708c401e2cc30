"""Decision lists learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

A *rule* is a conjunction of threshold conditions on named statistics. Each rule is grown on two
thirds of the examples until it is pure, then pruned on the held-out third. The examples it covers
are removed, and the next rule is learned from the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test (``>`` or ``<=``) on one statistic. ``str()`` returns a SQL predicate."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, statistics: Statistics) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (statistics[self.statistic] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the SQL text of the first matching rule, or null."""
    predicates = [" AND ".join(map(str, rule)) for rule in rules]
    branches = " ".join(
        f"WHEN {predicate} THEN '{predicate}'" for predicate in predicates
    )
    return expr(f"CASE {branches} END" if rules else "CAST(NULL AS STRING)")


def learn_rules(
    statistics: Statistics,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_rules: int = 20,
) -> list[Rule]:
    """Learn an ordered list of rules that match the target examples.

    Training stops at the first rule that has fewer than ``min_support`` true positives, or a
    precision below ``min_precision``, on the remaining examples.
    """
    remaining = np.ones(len(is_target), dtype=bool)
    held_out = np.arange(len(is_target)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(statistics, is_target, remaining & ~held_out)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, statistics, is_target, remaining & held_out)
        covered = remaining & _evaluate_rule(rule, statistics)
        true_positives = np.count_nonzero(covered & is_target)
        if true_positives < max(min_support, min_precision * np.count_nonzero(covered)):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _evaluate_rule(rule: Rule, statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(statistics) for condition in rule])


def _grow_rule(
    statistics: Statistics, is_target: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add the highest-gain condition until the rule is pure or no split improves it."""
    rule: list[Condition] = []
    while 0 < np.count_nonzero(covered & is_target) < np.count_nonzero(covered):
        splits = [
            split
            for name, values in statistics.items()
            for split in _find_best_splits(name, values[covered], is_target[covered])
        ]
        if not splits:
            break
        *_, condition = max(splits, key=lambda split: split[:2])
        rule.append(condition)
        covered = covered & condition.holds(statistics)
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best condition per direction, with its information gain and relative margin."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(is_target[order])
    split_indices = np.flatnonzero(np.diff(values))
    counts_by_direction = {
        False: (cum_positives[split_indices], split_indices + 1),
        True: (
            cum_positives[-1] - cum_positives[split_indices],
            len(values) - split_indices - 1,
        ),
    }
    splits = []
    for above, (n_positives, n_examples) in counts_by_direction.items():
        gains = n_positives * np.log(
            np.maximum(n_positives, 1) / n_examples / is_target.mean()
        )
        if gains.max(initial=0) > 0:
            low, high = values[split_indices[gains.argmax()] :][:2]
            condition = Condition(name, above, _round_between(low, high))
            splits.append((gains.max(), (high - low) / values.std(), condition))
    return splits


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if abs(x - midpoint) <= tolerance and x < high), float(low)
    )


def _prune_rule(
    rule: Rule, statistics: Statistics, is_target: np.ndarray, held_out: np.ndarray
) -> Rule:
    """Return the shortest prefix of ``rule`` with the best score on the held-out examples."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = is_target[held_out & _evaluate_rule(prefix, statistics)]
        return 2 * np.count_nonzero(covered_labels) - len(covered_labels)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
