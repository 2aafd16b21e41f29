"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes that a document is good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy
from the votes alone (Dawid and Skene, 1979), and a document is kept if its posterior probability of being good is
high enough. This stops a single unreliable rule from rejecting a document that the other rules accept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, exp, expr, lit, when

from cardmill.llm.corpus import with_unique_ids, exclude_documents
from cardmill.llm.quality_signals import quality_signals
from cardmill.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting needs only the document count per vote pattern, and there are at most 3 ** 12 patterns.
MAX_RULES = 12
MAX_ITERATIONS = 1000
CONVERGENCE_TOLERANCE = 1e-7

# Priors: most documents are good, rules rarely reject a good one, and each rule detects only some kinds of bad text.
# The prior strength is a fraction of the corpus size, plus a few pseudo-documents for tiny corpora. This keeps the
# bad class from drifting to a harmless minority of documents when a corpus has no low-quality text.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.995
PRIOR_ACCURACY_ON_BAD = 0.3
PRIOR_CORPUS_SHARE, PRIOR_DOCUMENTS = 0.02, 20


@dataclass(frozen=True)
class QualityRule:
    """A labelling function: two SQL predicates on ``quality_signals``. Abstains if neither holds or ``n_words`` is 0."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        vote = (
            when(col("n_words") == 0, ABSTAIN)
            .when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
        )
        return vote.otherwise(ABSTAIN).cast("tinyint")


RULES = (
    QualityRule(
        "word_length",
        "word_chars / n_words BETWEEN 3 AND 9",
        "word_chars / n_words NOT BETWEEN 2 AND 15",
    ),
    QualityRule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.25 * n_words"),
    QualityRule(
        "letterless_words",
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.3 * n_words",
    ),
    QualityRule(
        "non_letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    QualityRule(
        "capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.45 * word_chars"
    ),
    QualityRule(
        "mark_runs", "n_mark_runs < 0.02 * n_words", "n_mark_runs > 0.25 * n_words"
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends / n_words BETWEEN 0.03 AND 0.25",
        "n_words > 100 * (n_sentence_ends + 1)",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words > power(n_words, 0.85)",
        "n_distinct_words < power(n_words, 0.65)",
    ),
    QualityRule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines = 0",
        "n_dup_lines > 0.6 * n_lines",
    ),
    QualityRule(
        "repeated_windows",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
)

# Documents that are too short to evaluate, or more than 20% repeated, are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents when it does not abstain."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given the document count for each vote pattern."""
        model = cls(
            PRIOR_GOOD_SHARE,
            (PRIOR_ACCURACY_ON_GOOD,) * rule_count,
            (PRIOR_ACCURACY_ON_BAD,) * rule_count,
        )
        sorted_counts = sorted(pattern_counts.items())
        for _iteration in range(MAX_ITERATIONS):
            model, previous = model._improved(sorted_counts), model
            if (
                math.dist(model._parameters(), previous._parameters())
                < CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        evidence = (
            lit(weights)[votes[rule_index] + 1]
            for rule_index, weights in enumerate(self._evidence())
        )
        return 1 / (1 + exp(-sum(evidence, lit(self._prior_odds()))))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.on_good, *self.on_bad

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[list[float]]:
        """Return each rule's log-likelihood ratios for a bad vote, an abstention and a good vote."""
        return [
            [math.log((1 - on_good) / on_bad), 0.0, math.log(on_good / (1 - on_bad))]
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> LabelModel:
        evidence = self._evidence()
        total = sum(count for _, count in pattern_counts)
        good_total = 0.0
        votes_on_good, votes_on_bad = (
            [dict.fromkeys((BAD, ABSTAIN, GOOD), 0.0) for _ in evidence]
            for _class in range(2)
        )
        for votes, count in pattern_counts:
            log_odds = self._prior_odds() + sum(
                weights[vote + 1] for weights, vote in zip(evidence, votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            good_total += expected_good
            for rule_index, vote in enumerate(votes):
                votes_on_good[rule_index][vote] += expected_good
                votes_on_bad[rule_index][vote] += count - expected_good

        def smoothed_rate(hits: float, misses: float, prior: float) -> float:
            prior_strength = PRIOR_DOCUMENTS + PRIOR_CORPUS_SHARE * total
            return (hits + prior_strength * prior) / (hits + misses + prior_strength)

        return LabelModel(
            smoothed_rate(good_total, total - good_total, PRIOR_GOOD_SHARE),
            tuple(
                smoothed_rate(votes[GOOD], votes[BAD], PRIOR_ACCURACY_ON_GOOD)
                for votes in votes_on_good
            ),
            tuple(
                smoothed_rate(votes[BAD], votes[GOOD], PRIOR_ACCURACY_ON_BAD)
                for votes in votes_on_bad
            ),
        )


def fit_label_model(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``quality_signals``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    pattern_counts = signals.groupBy(_rule_votes(rules)).count().collect()
    return LabelModel.fit(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``quality_signals``, ``base_failed``, ``kept``, ``posterior`` and ``objections`` for each row.

    A document is kept unless it fails the base checks or its posterior is below ``min_probability``.
    ``objections`` lists the rules that voted it bad. Texts are read once and never shuffled.

    Null and blank texts fail the base checks, and long texts are not truncated. Rows with null or duplicate ids are
    evaluated normally and contribute to the fit. Other columns are ignored. Empty input produces empty output.
    """
    signals = materialize(quality_signals(docs))
    posterior = fit_label_model(signals, rules).probability(col("votes"))
    base_failed = expr(BASE_FAILURE_CONDITION)
    failed_rules = array(
        *(when(col("votes")[i] == BAD, rule.name) for i, rule in enumerate(rules))
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (posterior >= min_probability),
        "posterior": posterior,
        "objections": concat_ws(",", failed_rules),
    }
    return (
        signals.withColumn("votes", _rule_votes(rules))
        .withColumns(result_columns)
        .drop("votes")
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` keeps, with all columns. ``with_unique_ids`` resolves the ids."""
    docs = with_unique_ids(docs)
    return exclude_documents(
        docs, evaluate_quality(docs, rules, min_probability).filter(~col("kept"))
    )


def _rule_votes(rules: Sequence[QualityRule]) -> Column:
    return array(*(rule.vote() for rule in rules))
