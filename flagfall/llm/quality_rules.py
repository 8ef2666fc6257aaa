"""Learn a short, interpretable decision list that rejects low-quality documents, applied as one Spark CASE expression.

Rules are learned by sequential covering (Cohen, "Fast effective rule induction", 1995): grow a conjunction of threshold
conditions on two thirds of the examples, prune it on the remaining third, remove the covered examples, and repeat.
Applying the list takes a single scan in the JVM, with no shuffle or Python UDFs.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.labels import collect_labelled_sample
from flagfall.llm.statistics import FEATURES, with_statistics


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A document is rejected by the first rule whose conditions all hold, and accepted if none match."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the text of the first rule that matches a row's statistics, or null if none match."""
        case = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            predicate = reduce(
                and_, (condition.holds(F.col(condition.feature)) for condition in rule)
            )
            case = case.when(predicate, " AND ".join(map(str, rule)))
        return case


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn a decision list from at most `max_examples` labelled documents (see `collect_labelled_sample`).

    The list is empty if the sample has no low-quality examples.
    """
    features, is_good = collect_labelled_sample(
        docs, labels, max_examples, with_statistics, FEATURES
    )
    return fit_decision_list(features, ~is_good)


def apply_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the `with_statistics` columns, plus `base_failed`, `rejected_by` and `kept`.

    `base_failed` flags texts with fewer than `min_words` words, including null and empty texts, and texts in which over
    `max_repeat_percent` of the words are repeats. `rejected_by` is the first matching learned rule, or null. `kept` is
    true if the document passes both checks. A value equal to a rule's threshold is treated as below it. Texts are never
    truncated. All rows, including duplicates, and all input columns are preserved. Existing columns with the same
    names are overwritten.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    evaluated = with_statistics(docs).withColumns(
        {"base_failed": base_failed, "rejected_by": rules.first_match()}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rejected_by"))


def fit_decision_list(
    features: np.ndarray,
    is_bad: np.ndarray,
    max_conditions: int = 4,
    min_precision: float = 0.8,
) -> DecisionList:
    """Add rules covering the low-quality examples until the next rule's precision falls below `min_precision`."""
    rules = []
    while is_bad.any():
        # Stratified split: hold out every third example of each class for pruning.
        held_out = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        unpruned_rule = _grow_rule(
            features[~held_out], is_bad[~held_out], max_conditions
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, features[held_out], is_bad[held_out])
        covered = _coverage_mask(rule, features)
        eval_sets = [is_bad[covered], is_bad[covered & held_out]]
        if covered.sum() < 2 or any(
            labels.sum() < min_precision * len(labels) for labels in eval_sets
        ):
            break
        rules.append(rule)
        features = features[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: np.ndarray, is_bad: np.ndarray, max_conditions: int) -> Rule:
    rule = ()
    while len(rule) < max_conditions and (
        condition := _find_best_condition(features, is_bad)
    ):
        rule += (condition,)
        covered = _coverage_mask((condition,), features)
        features = features[covered]
        is_bad = is_bad[covered]
    return rule


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, or None. Break ties by the widest relative gap."""
    best, best_score = None, (1e-9, 0.0)
    for name, values in zip(FEATURES, features.T):
        distinct, value_idx = np.unique(values, return_inverse=True)
        if len(distinct) < 2:
            continue
        n_below = np.cumsum(np.bincount(value_idx))[:-1]
        n_bad_below = np.cumsum(np.bincount(value_idx, is_bad))[:-1]
        for above, n_bad, n_covered in (
            (False, n_bad_below, n_below),
            (True, is_bad.sum() - n_bad_below, len(is_bad) - n_below),
        ):
            gain = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            split_idx = gain.argmax()
            low, high = distinct[split_idx : split_idx + 2].tolist()
            if (score := (gain[split_idx], (high - low) / values.std())) > best_score:
                best = Condition(name, above, _round_between(low, high))
                best_score = score
    return best


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best held-out score (true positives minus false positives).

    The rule is left unpruned if every prefix scores zero, such as when none covers a held-out example.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    scores = [
        np.where(is_bad, 1, -1)[_coverage_mask(prefix, features)].sum()
        for prefix in prefixes
    ]
    return prefixes[int(np.argmax(scores))] if any(scores) else rule


def _coverage_mask(rule: Rule, features: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (
            condition.holds(features[:, FEATURES.index(condition.feature)])
            for condition in rule
        ),
    )


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )
