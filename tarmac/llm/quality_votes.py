"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at one ratio of a text and votes *good*, *junk*, or nothing.
No rule decides alone.  Expectation-maximisation finds, without labels, how
often each rule is right when it votes and how common good texts are; a
text's quality is then the posterior probability that it is good given all
votes cast on it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.text_statistics import RATIOS, with_statistics


@dataclass(frozen=True)
class Rule:
    """Votes junk where the ratio is under ``low`` or over ``high``, good inside ``good``, else abstains."""

    ratio: str
    good: tuple[float, float]
    high: float = math.inf
    low: float = -math.inf
    least_words: int = 1

    def vote(self) -> Column:
        """1 for good, -1 for junk, 0 for no vote."""
        above, below = RATIOS[self.ratio]
        value = F.try_divide(F.col(above).cast("double"), F.col(below))
        vote = (F.when((value > self.high) | (value < self.low), -1)
                .when(value.between(*self.good), 1).otherwise(0))
        return F.when(F.col("n_words") >= self.least_words, vote).otherwise(0)


RULES = [
    Rule("symbols_per_word", good=(0, 0.02), high=0.1),
    Rule("repeated_words", good=(0, 0.1), high=0.3),
    Rule("repeated_lines", good=(0, 0.05), high=0.3),
    Rule("top_word", good=(0, 0.12), high=0.25, least_words=30),
    Rule("distinct_words", good=(0.35, 1), low=0.2, least_words=30),
    Rule("capitals", good=(0, 0.1), high=0.3),
    Rule("exclamations", good=(0, 0.05), high=0.2),
    Rule("word_length", good=(3, 9), high=12, low=2),
]


VOTES = (-1, 0, 1)


@dataclass(frozen=True)
class RuleModel:
    """The share of good texts, and how often each rule votes -1, 0 and 1 on good and on junk texts."""

    good: float
    on_good: np.ndarray
    on_junk: np.ndarray

    def log_odds(self) -> np.ndarray:
        """What each vote (column) of each rule (row) adds to the log-odds of a text being good."""
        return np.log(self.on_good / self.on_junk)

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for vote, row in zip(votes, self.log_odds().tolist(), strict=True):
            junk, none, good = row
            odds += F.when(vote < 0, junk).when(vote > 0, good).otherwise(none)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200,
             most_wrong: float = 0.01) -> RuleModel:
    """Fit a ``RuleModel`` to vote patterns (rows of -1, 0 and 1) and how many texts show each.

    A rule's accuracy is kept apart for good and for junk texts, since a rule that spots one kind
    of junk says *good* of every other kind.  The estimate starts from the belief that a text with
    a junk vote is probably junk, and each rule begins with a few imagined votes that are right
    more often than not, so unused votes stay harmless.  A rule is trusted to call at most
    ``most_wrong`` of the good texts junk; without that bound, a kind of junk that only one rule
    spots can pass for a kind of good text.
    """
    cast = np.stack([patterns == v for v in VOTES], axis=2).astype(float)
    p = np.where((patterns < 0).any(axis=1), 0.2, 0.95)
    imagined = np.array([1.0, 2.0, 3.0])
    good, chances = 0.8, []
    for _ in range(rounds):
        chances = []
        for weight, prior in ((counts * p, imagined), (counts * (1 - p), imagined[::-1])):
            seen = np.einsum("i,ijk->jk", weight, cast) + prior
            chances.append(seen / seen.sum(axis=1, keepdims=True))
        chances[0][:, 0] = np.minimum(chances[0][:, 0], most_wrong)
        good = float((counts @ p + 8) / (counts.sum() + 10))
        odds = math.log(good / (1 - good)) + np.einsum("ijk,jk->i", cast, np.log(chances[0] / chances[1]))
        before, p = p, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(p - before).max(initial=0) < 1e-7:
            break
    return RuleModel(good, *chances)


def quality_votes(docs: DataFrame, rules: list[Rule] | None = None, threshold: float = 0.5,
                  least_words: int = 50, most_repeated: float = 0.5, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its counts, ``base_failed``, the posterior ``quality`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with more than
    ``most_repeated`` of them in repeated three-word windows; these are never kept.  Others are
    kept when their posterior reaches ``threshold``.  Null and empty texts have no words and fail
    the base rules.  Repeated rows are each judged alike.  An empty table gives an empty result.

    The driver receives one row per distinct vote pattern, at most three to the power of the
    number of rules, however many documents there are.  Texts that fail the base rules are decided
    already and take no part in the estimate.
    """
    rules = RULES if rules is None else rules
    votes = [F.col(f"vote_{i}") for i in range(len(rules))]
    counted = stored(with_statistics(docs, id_column, text_column), "quality-counts")
    voted = counted.withColumns({f"vote_{i}": rule.vote() for i, rule in enumerate(rules)})
    failed = ((F.col("n_words") < least_words)
              | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    found = voted.where(~failed).groupBy(*votes).count().collect()
    patterns = np.array([row[:-1] for row in found], float).reshape(-1, len(rules))
    model = estimate(patterns, np.array([row[-1] for row in found], float))
    return (voted.withColumns({"base_failed": failed, "quality": model.posterior(votes)})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
            .drop(*(f"vote_{i}" for i in range(len(rules)))))
