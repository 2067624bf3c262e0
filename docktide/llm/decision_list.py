"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning.

Follows Fuernkranz and Widmer (1994), with the growing and pruning metrics of Cohen (1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Table = Mapping[str, np.ndarray]

# Minimum log-likelihood gain per condition in a rule, to avoid overfitting to label noise.
_CONDITION_COST = 4.0


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``> threshold`` if ``above`` is true, otherwise ``<= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Table) -> np.ndarray:
        return reduce(
            and_,
            [
                condition.holds(features[condition.statistic])
                for condition in self.conditions
            ],
        )

    def column(self) -> Column:
        return reduce(
            and_,
            [
                condition.holds(F.col(condition.statistic))
                for condition in self.conditions
            ],
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules evaluated in order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` expression that returns the first matching rule as a string, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.column(), str(rule))
        return case_expr


def learn_decision_list(
    features: Table, target: np.ndarray, min_precision: float = 0.7, seed: int = 42
) -> DecisionList:
    """Learn rules that cover the positive examples in ``target`` with few false positives.

    Each rule is grown on two thirds of the uncovered examples and pruned on the held-out third. Learning stops
    at the first rule whose precision is below ``min_precision`` or that is not statistically significant. Each rule
    is then revised on all examples not covered by the other rules.
    """
    rng, rules = np.random.default_rng(seed), []
    remaining = np.ones(len(target), bool)
    while (remaining & target).any():
        holdout_mask = np.zeros_like(remaining)
        for class_mask in (target, ~target):
            holdout_mask[
                rng.permutation(np.flatnonzero(remaining & class_mask))[2::3]
            ] = True
        conditions = _grow_rule(features, target, remaining & ~holdout_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, target, holdout_mask)
        covered = remaining & rule.covers(features)
        holdout_labels = target[covered & holdout_mask]
        is_precise = (
            holdout_labels.sum() >= min_precision * len(holdout_labels)
            and target[covered].mean() >= min_precision
        )
        if not is_precise or _log_likelihood_ratio(
            target[covered], target[remaining]
        ) < _CONDITION_COST * len(rule.conditions):
            break
        rules.append(rule)
        remaining &= ~covered
    for i, rule in enumerate(rules):
        uncovered_by_others = _intersect_masks(
            [~other.covers(features) for other in rules if other is not rule],
            len(target),
        )
        rules[i] = _revise_rule(rule, features, target, uncovered_by_others)
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Table, target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no condition has positive gain."""
    conditions = []
    while not target[covered].all():
        condition = _find_best_condition(features, target, covered)
        if condition is None:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features[condition.statistic])
    return conditions


def _revise_rule(
    rule: Rule, features: Table, target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Refit each condition with the others fixed, so none is widened for examples a later rule already covers."""
    conditions = list(rule.conditions)
    for i, condition in enumerate(conditions):
        other_masks = [
            other.holds(features[other.statistic])
            for other in conditions
            if other is not condition
        ]
        conditions[i] = (
            _find_best_condition(
                features, target, mask & _intersect_masks(other_masks, len(target))
            )
            or condition
        )
    revised = Rule(tuple(conditions))
    return min(
        revised,
        rule,
        key=lambda candidate: (candidate.covers(features) != target)[mask].sum(),
    )


def _intersect_masks(masks: list[np.ndarray], length: int) -> np.ndarray:
    return reduce(and_, masks, np.ones(length, bool))


def _find_best_condition(
    features: Table, target: np.ndarray, covered: np.ndarray
) -> Condition | None:
    candidates = [
        _find_best_threshold(name, above, values[covered], target[covered])
        for name, values in features.items()
        for above in (True, False)
    ]
    (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
    return condition if gain > 0 else None


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Find the threshold with the highest FOIL gain. Its relative margin breaks ties between features."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(target[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return (0.0, 0.0), None
    gains = true_positives[splits] * np.log(
        true_positives[splits] / (splits + 1) / target.mean()
    )
    inside, outside = values[splits[gains.argmax()] :][:2]
    return (gains.max(), abs(inside - outside) / np.ptp(values)), Condition(
        name, above, float(inside + outside) / 2
    )


def _prune_rule(
    conditions: list[Condition],
    features: Table,
    target: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best score on the holdout set."""

    def score_rule(rule: Rule) -> float:
        covered_labels = target[holdout_mask & rule.covers(features)]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )


def _log_likelihood_ratio(covered: np.ndarray, population: np.ndarray) -> float:
    """Compute the log-likelihood ratio of ``covered`` labels under their own positive rate vs. the population rate."""
    class_masks = ((covered, population), (~covered, ~population))
    return sum(
        subset.sum() * np.log(subset.mean() / overall.mean())
        for subset, overall in class_masks
        if subset.any()
    )
