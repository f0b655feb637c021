"""Ordered threshold rules, learnt by sequential covering and applied as one CASE expression.

Rules are grown by information gain and pruned on other examples than they were grown on, as in
Cohen's "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Rules are evaluated alike on arrays of examples and on columns.
Values = TypeVar("Values", np.ndarray, Column)

# One example in this many is set aside for pruning.
_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """A statistic is above a threshold, or is not."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Where the condition is met."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A verdict for what meets all the conditions."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, statistics: Mapping[str, Values]) -> Values:
        """Where the rule applies."""
        return reduce(
            operator.and_, (each.holds(statistics) for each in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules of which the first that applies decides, and the verdict if none does."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, statistics: Mapping[str, Column]) -> Column:
        """The verdict for each row."""
        return self._cases(
            statistics, [rule.verdict for rule in self.rules], self.default
        )

    def reason(self, statistics: Mapping[str, Column]) -> Column:
        """The deciding rule in words; null where the default decides."""
        return self._cases(statistics, list(map(str, self.rules)), None).cast("string")

    def _cases(
        self, statistics: Mapping[str, Column], values: Sequence, default
    ) -> Column:
        cases = when(lit(False), default)
        for rule, value in zip(self.rules, values):
            cases = cases.when(rule.covers(statistics), value)
        return cases.otherwise(default)

    def __str__(self) -> str:
        lines = [f"if {rule}: {rule.verdict}" for rule in self.rules]
        return "\n".join([*lines, f"otherwise: {self.default}"])


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_conditions: int = 4,
    min_precision: float = 0.75,
    min_share: float = 0.001,
) -> DecisionList:
    """Cover the rarer of the boolean `labels` with rules; the other is the default.

    Learning ends when the next rule would be right on less than `min_precision` of what it covers,
    or on fewer than two examples or `min_share` of them. Without examples the default is true.
    """
    default = bool(2 * labels.sum() >= len(labels))
    wanted = labels != default
    least = max(2, min_share * len(labels))
    rules = []
    while wanted.any():
        aside = np.zeros(len(wanted), bool)
        aside[np.argsort(wanted, kind="stable")[::_PRUNING_STRIDE]] = True
        grown = _grow_rule(_where(statistics, ~aside), wanted[~aside], max_conditions)
        if not grown:
            break
        rule = _prune_rule(
            Rule(grown, not default), _where(statistics, aside), wanted[aside]
        )
        covered = rule.covers(statistics)
        if wanted[covered].sum() < max(least, min_precision * covered.sum()):
            break
        rules.append(rule)
        statistics = _where(statistics, ~covered)
        wanted = wanted[~covered]
    return DecisionList(tuple(rules), default)


def _where(
    statistics: Mapping[str, np.ndarray], chosen: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[chosen] for name, values in statistics.items()}


def _grow_rule(
    statistics: Mapping[str, np.ndarray], wanted: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    """Add the most informative condition until only wanted examples are covered."""
    conditions = []
    while wanted.any() and not wanted.all() and len(conditions) < max_conditions:
        cuts = [
            cut
            for name, values in statistics.items()
            for above in (True, False)
            if (cut := _find_best_split(name, above, values, wanted))
        ]
        if not cuts:
            break
        _, best = max(cuts, key=operator.itemgetter(0))
        conditions.append(best)
        met = best.holds(statistics)
        statistics, wanted = _where(statistics, met), wanted[met]
    return tuple(conditions)


def _find_best_split(
    name: str, above: bool, values: np.ndarray, wanted: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """The threshold with the highest gain, if any gains, after its merit: the gain and, to settle
    ties, the width of the gap in whose middle it lies."""
    order = np.argsort(-values if above else values, kind="stable")
    ordered = values[order]
    hits = np.cumsum(wanted[order])[:-1]
    precision = np.maximum(hits, 1) / np.arange(1, len(values))
    gaps = np.abs(np.diff(ordered))
    gains = np.where(gaps > 0, hits * np.log2(precision / wanted.mean()), 0.0)
    best = int(gains.argmax())
    if gains[best] <= 0:
        return None
    threshold = float(ordered[best] + ordered[best + 1]) / 2
    return (gains[best], gaps[best] / values.std()), Condition(name, above, threshold)


def _prune_rule(
    rule: Rule, statistics: Mapping[str, np.ndarray], wanted: np.ndarray
) -> Rule:
    """The shortest beginning of the rule that does best on examples that it has not seen."""

    def merit(shorter: Rule) -> float:
        covered = wanted[shorter.covers(statistics)]
        return (covered.sum() + 1) / (len(covered) + 2)

    lengths = range(1, len(rule.conditions) + 1)
    return max(
        (Rule(rule.conditions[:length], rule.verdict) for length in lengths), key=merit
    )
