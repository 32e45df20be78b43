"""Document quality scoring with weak supervision (Ratner et al., "Data Programming", 2016).

Each rule is a labelling function that votes positive, votes negative or abstains. No labels are needed:
expectation maximization estimates each rule's accuracy from the agreement between rules across the corpus.
Documents are kept based on their posterior probability of being good, so no single rule acts as a hard filter.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, when

from tallyhouse.llm.corpus import collect_at_most
from tallyhouse.llm.text_counts import text_counts
from tallyhouse.storage.scratch import materialize

MAX_VOTE_PATTERNS = 3**12

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_MAX_ROUNDS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on the `text_counts` columns. Abstains if neither holds."""

    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        return when(expr(self.against), -1).when(expr(self.in_favour), 1).otherwise(0)


# Heuristics for detecting prose in languages with space-delimited words.
PROSE_RULES = {
    "length": Rule("n_words < 20"),
    "word_length": Rule("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "symbols": Rule("n_symbols > 0.1 * n_words"),
    "capitals": Rule("n_capitals > 0.3 * n_letters"),
    "exclamations": Rule("n_exclamations > 0.2 * n_words"),
    "letters": Rule("n_letters <= 0.8 * word_chars", "n_letters > 0.92 * word_chars"),
    "plain_words": Rule(
        "n_plain_words <= 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    "function_words": Rule(
        "n_short_words <= 0.05 * n_words", "n_short_words > 0.2 * n_words"
    ),
    "sentences": Rule("n_closed_lines <= 0.2 * n_lines"),
    "repeated_lines": Rule("n_dup_lines > 0.3 * n_lines"),
    "repeated_phrases": Rule("n_repeat_words > 0.4 * n_words"),
    "vocabulary": Rule("n_distinct_words < least(0.3 * n_words, 4 * sqrt(n_words))"),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its votes, assuming independent rule errors."""
        log_likelihood_ratio = sum(
            votes[index] * float(weight)
            for index, weight in enumerate(_log_odds(self.accuracies))
        )
        return 1 / (1 + exp(-log_likelihood_ratio - float(_log_odds(self.good_share))))


def rate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row, returning its `doc_id`, text counts, `votes` in rule order, `probability` and `is_good`.

    Null or empty text has zero counts, which the prose rules vote against. Every row is used for
    fitting and is returned, including duplicates and null ids.
    """
    doc_stats = docs.select("doc_id", text_counts("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
    votes_df = materialize(doc_stats, "text-counts").withColumn(
        "votes", array(*(rule.vote() for rule in rules.values()))
    )
    scored = votes_df.withColumn(
        "probability", fit_label_model(votes_df, len(rules)).posterior(col("votes"))
    )
    return scored.withColumn("is_good", col("probability") >= min_probability)


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model on the `votes` of all rows, collecting only distinct vote patterns and their counts.

    Accuracies are clamped to at least 0.5 (chance) to prevent label switching between good and bad.
    """
    patterns = sorted(
        collect_at_most(
            votes_df.groupBy("votes").count(), MAX_VOTE_PATTERNS, "patterns of votes"
        )
    )
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, n_rules)
    counts = np.array([count for _, count in patterns])
    good_share = 0.5
    accuracies = np.full(n_rules, _PRIOR_ACCURACY)
    for _ in range(_MAX_ROUNDS):
        expected_good = counts / (
            1 + np.exp(-votes @ _log_odds(accuracies) - _log_odds(good_share))
        )
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        previous_params = np.append(accuracies, good_share)
        accuracies = np.maximum(
            (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY)
            / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
        )
        good_share = (expected_good.sum() + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        if (
            np.abs(np.append(accuracies, good_share) - previous_params).max()
            < _TOLERANCE
        ):
            break
    return LabelModel(float(good_share), accuracies)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
