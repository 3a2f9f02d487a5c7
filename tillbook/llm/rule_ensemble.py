"""A sparse ensemble of interpretable rules (RuleFit) that Spark evaluates as a single column expression.

Shallow gradient-boosted trees generate one candidate rule per root-to-node path. Lasso logistic regression then selects
and weights a small subset. See Friedman and Popescu, "Predictive learning via rule ensembles" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2
_MIN_GAIN = 0.5
_NEWTON_STEPS = 12
_COORDINATE_DESCENT_SWEEPS = 25


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = dict[str, np.ndarray]


def evaluate_rule(rule: Rule, statistics: Statistics | Column) -> np.ndarray | Column:
    """Return whether each row meets all of the rule's conditions, given a dict of arrays or a struct column."""
    return reduce(
        and_,
        ((statistics[name] > threshold) == above for name, above, threshold in rule),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1, given a struct column of statistics."""
        terms = (
            F.when(evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    statistics: Statistics,
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. ``penalty`` is the L1 regularisation strength, relative to the summed log loss."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = _generate_boosted_rules(
        statistics, labels, prior, trees, depth, np.random.default_rng(seed)
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design_matrix = np.array(
        [
            np.ones(len(labels), bool),
            *(evaluate_rule(rule, statistics) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(design_matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    statistics: Statistics,
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> list[Rule]:
    """Extract candidate rules from the paths of boosted trees, each grown on a random half of the features.

    Rules that match the same rows are deduplicated.
    """
    log_odds = np.full(len(labels), prior)
    rules: dict[bytes, Rule] = {}
    for _ in range(trees):
        probs = _logistic(log_odds)
        residuals = labels - probs
        hessian = probs * (1 - probs)
        names = rng.choice(
            list(statistics), (len(statistics) + 1) // 2, replace=False
        ).tolist()
        feature_subset = {name: statistics[name] for name in names}
        for path, row_idx, is_leaf in _grow_tree(
            feature_subset, residuals, hessian, (), np.arange(len(labels)), depth
        ):
            if path:
                rules.setdefault(
                    np.packbits(evaluate_rule(path, statistics)).tobytes(), path
                )
            if is_leaf:
                log_odds[row_idx] += (
                    _LEARNING_RATE
                    * residuals[row_idx].sum()
                    / (hessian[row_idx].sum() + 1)
                )
    return sorted(rules.values(), key=len)


def _grow_tree(
    statistics: Statistics,
    residuals: np.ndarray,
    hessian: np.ndarray,
    path: Rule,
    row_idx: np.ndarray,
    depth: int,
) -> Iterator[tuple[Rule, np.ndarray, bool]]:
    """Grow a tree greedily, yielding each node's path, its row indices, and whether it is a leaf."""
    gain, threshold, name = 0.0, 0.0, ""
    if depth and len(row_idx) >= 2 * _MIN_LEAF_ROWS:
        gain, threshold, name = max(
            (
                *_find_best_split(
                    values[row_idx], residuals[row_idx], hessian[row_idx]
                ),
                name,
            )
            for name, values in statistics.items()
        )
    yield path, row_idx, gain < _MIN_GAIN
    if gain >= _MIN_GAIN:
        for above in (False, True):
            child_row_idx = row_idx[(statistics[name][row_idx] > threshold) == above]
            child_path = (*path, Condition(name, above, threshold))
            yield from _grow_tree(
                statistics, residuals, hessian, child_path, child_row_idx, depth - 1
            )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessian: np.ndarray
) -> tuple[float, float]:
    """Return the (gain, threshold) of the split with the highest second-order gain."""
    order = np.argsort(values)
    values = values[order]
    cum_residuals = np.cumsum(residuals[order])
    cum_hessian = np.cumsum(hessian[order])
    scores = cum_residuals**2 / (cum_hessian + 1) + (
        cum_residuals[-1] - cum_residuals
    ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
    split_idx = np.arange(_MIN_LEAF_ROWS - 1, len(values) - _MIN_LEAF_ROWS)
    gains = np.where(
        values[split_idx] < values[split_idx + 1], scores[split_idx] - scores[-1], 0.0
    )
    best_idx = split_idx[gains.argmax()]
    return float(gains.max()), float(values[best_idx : best_idx + 2].mean())


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit lasso logistic regression with proximal Newton steps, each solved by coordinate descent.

    The first term is the intercept and is not penalised.
    """
    _, unique_idx, inverse = np.unique(
        np.packbits(design_matrix, axis=0),
        axis=1,
        return_index=True,
        return_inverse=True,
    )
    terms = design_matrix[:, unique_idx].astype(float)
    row_counts = np.bincount(inverse)
    positive_counts = np.bincount(inverse, labels)
    weights = np.zeros(len(terms))
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(weights @ terms)
        hessian = (
            terms * (row_counts * np.maximum(probs * (1 - probs), 1e-4))
        ) @ terms.T
        neg_gradient = terms @ (positive_counts - row_counts * probs)
        for term in [*range(len(terms))] * _COORDINATE_DESCENT_SWEEPS:
            unpenalised = neg_gradient[term] + hessian[term, term] * weights[term]
            soft_thresholded = (
                unpenalised - min(penalty, max(-penalty, unpenalised))
                if term
                else unpenalised
            )
            if step := soft_thresholded / hessian[term, term] - weights[term]:
                weights[term] += step
                neg_gradient -= step * hessian[term]
    return weights
