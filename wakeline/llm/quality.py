"""Quality filtering by weak supervision.

Rules vote on each document or abstain. Expectation-maximisation uses their agreement, without
labels, to estimate each rule's accuracy on good and bad documents (Dawid and Skene, 1979).
Documents are filtered on their posterior probability of being good, so a single rule's negative
vote can be outweighed.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.joins import document_key, join_decisions
from wakeline.llm.quality_signals import compute_quality_signals
from wakeline.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# The model is fitted on the count of each vote pattern, of which there are at most 3 ** 10.
MAX_RULES = 10

# Priors: most documents are good, and a rule rarely flags a good one but flags half of the bad
# ones. They are weighted by a small pseudo-count of documents, which keeps the estimates stable
# when the corpus is tiny or contains only one class.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.5
PRIOR_DOCUMENTS = 10

# Cap the estimated accuracy so that no single rule can veto a document.
MAX_ACCURACY = 0.995

MAX_ITERATIONS, TOLERANCE = 200, 1e-7

# Texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

logger = logging.getLogger("wakeline")


class QualityRule(NamedTuple):
    """Two SQL predicates on ``compute_quality_signals`` output. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    QualityRule(
        "letter_words",
        "n_letter_words > 0.9 * n_words",
        "n_letter_words < 0.8 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    QualityRule(
        "stop_words",
        "n_stop_words > 0.1 * n_words",
        "n_stop_words + 1 < 0.05 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)


class RuleAccuracy(NamedTuple):
    """The accuracy of a rule's votes on good and on bad documents."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's contribution to the log odds that the document is good."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


@dataclass(frozen=True)
class VoteModel:
    """The fraction of good documents and per-rule accuracies, assuming independent rule errors."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "VoteModel":
        """Fit the model to the number of documents with each vote pattern."""
        model = cls(
            PRIOR_GOOD_SHARE, (RuleAccuracy(PRIOR_ON_GOOD, PRIOR_ON_BAD),) * n_rules
        )
        posteriors = dict.fromkeys(pattern_counts, math.inf)
        for _ in range(MAX_ITERATIONS):
            previous, posteriors = posteriors, {
                votes: model.posterior(votes) for votes in pattern_counts
            }
            if all(
                abs(posteriors[votes] - previous[votes]) < TOLERANCE
                for votes in pattern_counts
            ):
                break
            good_counts = {
                votes: n * posteriors[votes] for votes, n in pattern_counts.items()
            }
            bad_counts = {
                votes: n - good_counts[votes] for votes, n in pattern_counts.items()
            }
            model = cls(
                _smooth_accuracy(
                    sum(good_counts.values()),
                    sum(bad_counts.values()),
                    PRIOR_GOOD_SHARE,
                ),
                tuple(
                    _estimate_accuracy(rule_index, good_counts, bad_counts)
                    for rule_index in range(n_rules)
                ),
            )
        return model

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        log_likelihood_ratio = sum(map(RuleAccuracy.evidence, self.accuracies, votes))
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-log_likelihood_ratio))

    def posterior_column(self, votes: Column) -> Column:
        """Compute ``posterior`` for a column of vote arrays."""
        log_likelihood_ratio = sum(
            F.lit([accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule_index] - BAD
            ]
            for rule_index, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + (1 / self.good_share - 1) * F.exp(-log_likelihood_ratio))


def _smooth_accuracy(successes: float, failures: float, prior: float) -> float:
    estimate = (successes + PRIOR_DOCUMENTS * prior) / (
        successes + failures + PRIOR_DOCUMENTS
    )
    return min(estimate, MAX_ACCURACY)


def _estimate_accuracy(
    rule_index: int,
    good_counts: Mapping[tuple, float],
    bad_counts: Mapping[tuple, float],
) -> RuleAccuracy:
    """Estimate a rule's accuracy from the expected good and bad counts of each vote pattern."""

    def count_votes(pattern_counts: Mapping[tuple, float], vote: int) -> float:
        return sum(
            n for votes, n in pattern_counts.items() if votes[rule_index] == vote
        )

    on_good = _smooth_accuracy(
        count_votes(good_counts, GOOD), count_votes(good_counts, BAD), PRIOR_ON_GOOD
    )
    on_bad = _smooth_accuracy(
        count_votes(bad_counts, BAD), count_votes(bad_counts, GOOD), PRIOR_ON_BAD
    )
    # A rule may be uninformative, but a BAD vote must never increase the posterior.
    return RuleAccuracy(on_good, max(on_bad, 1 - on_good))


def assess_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Score the documents (``doc_id``, ``text``) with a model fitted on all of them.

    Returns, for each row, ``doc_id``, the counts from ``compute_quality_signals``, the rules'
    ``votes``, the posterior ``quality``, ``base_failed`` (whether ``BASE_FAILURE_CONDITION`` holds)
    and ``kept`` (no base failure and a quality of at least 0.5).

    The full text is used. Null or blank text has all-zero counts and fails the base check.
    Duplicate rows get identical results, and empty input yields an empty result.
    """
    return _assess(docs, rules, F.col("doc_id"))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``."""
    assessed = _assess(docs, rules, document_key().alias("key"))
    rejected = assessed.filter("NOT kept").select("key", "kept").distinct()
    return (
        join_decisions(docs, rejected, document_key())
        .filter("kept IS NULL")
        .select("doc.*")
    )


def _assess(
    docs: DataFrame, rules: Sequence[QualityRule], id_column: Column
) -> DataFrame:
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    signals = materialize(compute_quality_signals(docs, id_column))
    with_votes = signals.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    model = VoteModel.fit({tuple(votes): n for votes, n in pattern_counts}, len(rules))
    logger.info(
        "rule accuracies: %s", {r.name: a for r, a in zip(rules, model.accuracies)}
    )

    scored = with_votes.withColumns(
        {
            "quality": model.posterior_column(F.col("votes")),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    return scored.withColumn("kept", F.expr("NOT base_failed AND quality >= 0.5"))
