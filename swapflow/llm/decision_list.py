"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third
(incremental reduced error pruning; Fürnkranz and Widmer, 1994, with Cohen's 1995 metric).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Features = Mapping[str, np.ndarray]

# Stop training after this many consecutive grow/prune splits fail to produce an acceptable rule.
_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class Condition:
    """`feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def on(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the given feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first matching rule flags a row."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            predicate = reduce(
                and_, [condition.on(col(condition.feature)) for condition in rule]
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that cover the positive examples. The list is empty if no pattern is found.

    A rule must cover at least `min_support` positive examples and reach `min_precision` both
    overall and on the holdout set.
    """
    rules = []
    rng = np.random.default_rng(0)
    failures = 0
    uncovered = np.ones(len(labels), bool)
    while failures < _MAX_ATTEMPTS and labels[uncovered].sum() >= min_support:
        holdout = _stratified_holdout(labels, uncovered, rng)
        rule = _prune_rule(
            _grow_rule(features, labels, uncovered & ~holdout),
            features,
            labels,
            holdout,
        )
        covered = _coverage_mask(rule, features, uncovered)
        holdout_labels = labels[covered & holdout]
        if (
            rule
            and holdout_labels.size
            and labels[covered].sum() >= min_support
            and min(holdout_labels.mean(), labels[covered].mean()) >= min_precision
        ):
            rules.append(rule)
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _stratified_holdout(
    labels: np.ndarray, mask: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    holdout = np.zeros_like(mask)
    for stratum in (labels, ~labels):
        holdout[rng.permutation(np.flatnonzero(mask & stratum))[::3]] = True
    return holdout


def _coverage_mask(rule: Rule, features: Features, mask: np.ndarray) -> np.ndarray:
    return reduce(
        and_, [condition.on(features[condition.feature]) for condition in rule], mask
    )


def _grow_rule(features: Features, labels: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add the best condition until only positives remain or no split has any gain."""
    rule: Rule = ()
    while not labels[mask].all():
        candidates = [
            candidate
            for name, values in features.items()
            for above in (True, False)
            if (candidate := _best_split(name, above, values[mask], labels[mask]))
        ]
        if not candidates:
            break
        _, condition = max(candidates, key=lambda candidate: candidate[0])
        rule += (condition,)
        mask = _coverage_mask(rule, features, mask)
    return rule


def _best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return `((gain, margin), condition)` for the best split by FOIL gain, or None if no gain."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not splits.size:
        return None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    if gains.max() <= 0:
        return None
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / values.std()
    return (gains.max(), margin), Condition(
        name, above, float(last_covered + first_uncovered) / 2
    )


def _prune_rule(
    rule: Rule, features: Features, labels: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of `rule` with the best smoothed precision on the holdout set."""

    def smoothed_precision(length: int) -> float:
        covered_labels = labels[_coverage_mask(rule[:length], features, holdout)]
        return (covered_labels.sum() + 1) / (covered_labels.size + 2)

    return rule[: max(range(1, len(rule) + 1), key=smoothed_precision, default=0)]
