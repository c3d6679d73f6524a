"""Quality rules combined by weak supervision.

Each rule votes good or bad on a text, or abstains. Expectation-maximisation (EM) estimates each
rule's accuracy on good and bad texts without any labels (Dawid and Skene, 1979). A text is then
classified by its posterior probability of being good, so no single rule can veto it.

Signals, vote counts and posteriors are computed with built-in Spark functions. Fitting needs
only the count of each vote pattern: at most 3 ** rules values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, inline, lit, when

from carryrisk.llm.text_signals import text_signals
from carryrisk.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# The prior assumes a rule passes nearly all good texts and rejects half of the bad ones.
_PRIOR_ACCURACY = {GOOD: 0.97, BAD: 0.5}
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_TEXTS = 4


@dataclass(frozen=True)
class Rule:
    """A threshold rule on ``measure``, an SQL expression over the fields of :func:`text_signals`.

    Values at or beyond the ``good`` threshold vote GOOD, and those at or beyond ``bad`` vote BAD.
    The rule abstains between the thresholds, on a null measure, and below ``min_words`` words.
    """

    name: str
    measure: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self) -> Column:
        sign = 1 if self.good > self.bad else -1
        value = expr(self.measure) * sign
        return (
            when(col("n_words") < self.min_words, ABSTAIN)
            .when(value >= self.good * sign, GOOD)
            .when(value <= self.bad * sign, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=0.05,
        bad=0.2,
    ),
    Rule("capitals", "try_divide(n_capital_runs, n_words)", good=0.1, bad=0.4),
    Rule(
        "punctuation_runs",
        "try_divide(n_punctuation_runs, n_words)",
        good=0.02,
        bad=0.1,
    ),
    Rule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=2.5, bad=3.5
    ),
    Rule(
        "stop_words",
        "try_divide(n_stop_words, least(n_words, 200))",
        0.05,
        0.025,
        min_words=40,
    ),
    Rule(
        "vocabulary",
        "try_divide(n_distinct_words, pow(n_words, 0.8))",
        1.0,
        0.6,
        min_words=20,
    ),
    Rule(
        "closed_lines",
        "try_divide(n_closed_lines, n_lines)",
        good=0.8,
        bad=0.5,
        min_words=20,
    ),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3),
    Rule(
        "repeated_passages",
        "try_divide(n_repeat_words, n_words)",
        0.1,
        0.3,
        min_words=20,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior, and each rule's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get 0."""
        return [
            {
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for rule_idx, weights in enumerate(self.evidence()):
            log_odds += lit([weights[vote] for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule_idx] - BAD
            ]
        return 1 / (1 + exp(-log_odds))


def _em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one EM step: compute expected class counts per vote pattern, then update the model."""
    rule_weights = model.evidence()
    expected_counts = {GOOD: {}, BAD: {}}
    for votes, count in pattern_counts.items():
        log_odds = model.prior_log_odds() + sum(
            weights[vote] for weights, vote in zip(rule_weights, votes)
        )
        expected_counts[GOOD][votes] = count / (1 + math.exp(-log_odds))
        expected_counts[BAD][votes] = count - expected_counts[GOOD][votes]

    def smooth_ratio(numerator: float, denominator: float, prior: float) -> float:
        return (numerator + _PRIOR_TEXTS * prior) / (denominator + _PRIOR_TEXTS)

    def estimate_accuracy(rule_idx: int, label: int) -> float:
        correct = sum(
            count
            for votes, count in expected_counts[label].items()
            if votes[rule_idx] == label
        )
        total = sum(
            count
            for votes, count in expected_counts[label].items()
            if votes[rule_idx] != ABSTAIN
        )
        return smooth_ratio(correct, total, _PRIOR_ACCURACY[label])

    return LabelModel(
        smooth_ratio(
            sum(expected_counts[GOOD].values()),
            sum(pattern_counts.values()),
            _PRIOR_GOOD_SHARE,
        ),
        tuple(
            estimate_accuracy(rule_idx, GOOD) for rule_idx in range(len(rule_weights))
        ),
        tuple(
            estimate_accuracy(rule_idx, BAD) for rule_idx in range(len(rule_weights))
        ),
    )


def fit_label_model(
    votes_df: DataFrame, rules: int, max_steps: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` array column; ``rules`` is the rule count."""
    if not 0 < rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    count_rows = votes_df.groupBy("votes").count().collect()
    pattern_counts = dict(sorted((tuple(votes), count) for votes, count in count_rows))
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_ACCURACY[GOOD],) * rules,
        (_PRIOR_ACCURACY[BAD],) * rules,
    )
    for _ in range(max_steps):
        previous = model
        model = _em_step(model, pattern_counts)
        delta = math.dist(
            (
                previous.good_share,
                *previous.accuracy_on_good,
                *previous.accuracy_on_bad,
            ),
            (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad),
        )
        if delta < tolerance:
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``votes``, ``quality_probability`` and ``is_good``.

    Each text is read once, in full. All rules abstain on null or empty text, so it gets the prior
    probability and is never marked good. Duplicate rows and null ids are included in both the fit
    and the output. Other columns are ignored. Empty input gives empty output.
    """
    signals_df = docs.select("doc_id", inline(array(text_signals("text"))))
    votes_df = materialize(signals_df).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    probability = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    is_good = (col("quality_probability") >= min_probability) & (col("n_words") > 0)
    return votes_df.withColumn("quality_probability", probability).withColumn(
        "is_good", is_good
    )
