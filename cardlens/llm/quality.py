"""Judging text quality by weak supervision, with built-in functions only.

Each rule votes a text good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979)
learns from the votes alone how accurate each rule is on good and on bad texts. A text is then kept
by its probability of being good, so one rule's objection need not remove it. Texts are measured
where they lie; only the counts of vote patterns are shuffled.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.columns import WORD, let, extract_matches, text_or_empty

GOOD, ABSTAIN, BAD = 1, 0, -1
# There are three to the power of the rules vote patterns at most, and these are collected.
MAX_RULES = 12

_WINDOW_WORDS = 3
_MIN_WORDS_TO_VOTE = 10
# Before any vote is seen: most texts are good, a rule seldom objects to a good text, and it notices
# only some kinds of bad text. These beliefs weigh as much as this many texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.4}
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class QualityRule:
    """Votes good if a measure lies in the range ``good``, and bad if it leaves ``tolerable``."""

    name: str
    measure: Callable[[Column], Column]
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        """The vote; the rule also abstains on a null measure and on a text of under ten words."""
        value = F.when(signals["n_words"] >= _MIN_WORDS_TO_VOTE, self.measure(signals))
        is_good = value.between(*self.good)
        is_bad = ~value.between(*self.tolerable)
        return F.when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda signals: F.try_divide(signals[part], signals[whole])


def _lexical_richness(signals: Column) -> Column:
    return F.try_divide(signals["n_distinct_words"], F.sqrt(signals["n_words"]))


RULES = (
    QualityRule(
        "symbols", _ratio("n_symbols", "n_words"), good=(0, 0.02), tolerable=(0, 0.1)
    ),
    QualityRule(
        "letters", _ratio("n_letters", "word_chars"), good=(0.9, 1), tolerable=(0.75, 1)
    ),
    QualityRule(
        "capitals", _ratio("n_capitals", "n_letters"), good=(0, 0.2), tolerable=(0, 0.5)
    ),
    QualityRule(
        "plain_words",
        _ratio("n_plain_words", "n_words"),
        good=(0.9, 1),
        tolerable=(0.7, 1),
    ),
    QualityRule(
        "word_length", _ratio("word_chars", "n_words"), good=(3.5, 8), tolerable=(3, 10)
    ),
    QualityRule(
        "sentences",
        _ratio("n_sentences", "n_words"),
        good=(0.025, 0.2),
        tolerable=(0.005, 0.5),
    ),
    QualityRule(
        "vocabulary", _lexical_richness, good=(5, math.inf), tolerable=(2.5, math.inf)
    ),
    QualityRule(
        "repeated_lines",
        _ratio("n_dup_lines", "n_lines"),
        good=(0, 0.1),
        tolerable=(0, 0.3),
    ),
    QualityRule(
        "repeated_words",
        _ratio("n_repeat_words", "n_words"),
        good=(0, 0.2),
        tolerable=(0, 0.4),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and how often each rule's vote is right on good and on bad ones."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracies: Sequence[Mapping[int, float]]

    def prior_log_odds(self) -> float:
        """The log odds that a text without votes is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> list[dict[int, float]]:
        """What each vote of each rule adds to those log odds."""
        return [
            {
                BAD: math.log((1 - right[GOOD]) / right[BAD]),
                ABSTAIN: 0.0,
                GOOD: math.log(right[GOOD] / (1 - right[BAD])),
            }
            for right in self.accuracies
        ]


def compute_quality_signals(
    docs: DataFrame, text: str = "text", output: str = "quality"
) -> DataFrame:
    """Add the counts that the rules look at. All are 0 for a null or empty text.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words in any three-word window that occurs twice or more. Other odd input is treated as the
    package describes.
    """
    whole = text_or_empty(text)

    def count(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern))

    def signals(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letters": word_chars - count(r"[^\s\p{L}\p{M}]"),
            "n_capitals": count(r"\p{Lu}"),
            "n_plain_words": count(
                r"(?<!\S)\p{P}?\p{L}[\p{L}\p{M}'’-]*+\p{P}{0,2}+(?!\S)"
            ),
            "n_sentences": count(r"[.!?](?!\S)"),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    worded_lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    measured = let(
        extract_matches(whole, WORD),
        lambda words: let(worded_lines, lambda lines: signals(words, lines)),
    )
    # No filter is pushed below a generator, where it would measure the text anew for every count.
    return docs.withColumn(output, F.explode(F.array(measured)))


def fit_label_model(
    measured: DataFrame, rules: Sequence[QualityRule] = RULES, signals: str = "quality"
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of :func:`measure_texts`.

    An empty table gives the prior beliefs.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    counted = measured.groupBy(
        F.array(*[rule.vote(F.col(signals)) for rule in rules])
    ).count()
    patterns = sorted(counted.collect())
    model = LabelModel(rules, _PRIOR_GOOD_SHARE, [_PRIOR_ACCURACY] * len(rules))
    chances = _predict_good_probabilities(model, patterns)
    for _ in range(500):
        model = _maximization_step(rules, patterns, chances)
        before, chances = chances, _predict_good_probabilities(model, patterns)
        if all(abs(old - new) < 1e-9 for old, new in zip(before, chances)):
            break
    return model


def judge_quality(
    measured: DataFrame,
    model: LabelModel,
    min_words: int = 50,
    signals: str = "quality",
) -> DataFrame:
    """Extend the counts of :func:`measure_texts` by ``votes``, ``probability`` and the decision.

    A text has ``base_failed`` if it has under ``min_words`` words, as null and empty ones do, or if
    over half of them are repeats. Any other is ``kept`` if its probability is at least one half.
    """
    found = F.col(signals)
    votes = F.struct(*[rule.vote(found).alias(rule.name) for rule in model.rules])
    log_odds = model.prior_log_odds() + sum(
        F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
            found["votes"][rule.name] - BAD
        ]
        for rule, weights in zip(model.rules, model.vote_weights())
    )
    failed = (found["n_words"] < min_words) | (
        2 * found["n_repeat_words"] > found["n_words"]
    )
    decision = (
        found.withField("probability", (1 + F.tanh(log_odds / 2)) / 2)
        .withField("base_failed", failed)
        .withField("kept", ~failed & (log_odds >= 0))
    )
    voted = measured.withColumn(signals, found.withField("votes", votes))
    return voted.withColumn(signals, decision)


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side, without a shuffle or a search for each."""

    def window(first: Column, at: Column) -> Column:
        rest = [words[at + ahead] for ahead in range(1, _WINDOW_WORDS)]
        return F.struct(
            F.concat_ws(" ", first, *rest).alias("words"), at.alias("start")
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            before = F.get(windows, at - 1)
            after = F.get(windows, at + 1)
            return (own["words"] == before["words"]) | (own["words"] == after["words"])

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        up_to_next = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(up_to_next, F.lit(0), operator.add)

    firsts = F.slice(words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0)))
    return let(let(F.sort_array(F.transform(firsts, window)), repeated_starts), covered)


def _predict_good_probabilities(
    model: LabelModel, patterns: Sequence[tuple[list[int], int]]
) -> list[float]:
    prior = model.prior_log_odds()
    weights = model.vote_weights()
    log_odds = (
        prior + sum(map(operator.getitem, weights, votes)) for votes, _ in patterns
    )
    return [(1 + math.tanh(value / 2)) / 2 for value in log_odds]


def _maximization_step(
    rules: Sequence[QualityRule],
    patterns: Sequence[tuple[list[int], int]],
    chances: Sequence[float],
) -> LabelModel:
    texts = {
        GOOD: [count * chance for (_, count), chance in zip(patterns, chances)],
        BAD: [count * (1 - chance) for (_, count), chance in zip(patterns, chances)],
    }

    def smoothed(part: float, rest: float, prior: float) -> float:
        return (part + _PRIOR_TEXTS * prior) / (part + rest + _PRIOR_TEXTS)

    def accuracy(rule_no: int, truth: int) -> float:
        by_vote = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        for (votes, _), count in zip(patterns, texts[truth]):
            by_vote[votes[rule_no]] += count
        return smoothed(by_vote[truth], by_vote[-truth], _PRIOR_ACCURACY[truth])

    def accuracies(rule_no: int) -> dict[int, float]:
        # A rule may prove useless, but its objection never speaks for a text.
        on_good = accuracy(rule_no, GOOD)
        return {GOOD: on_good, BAD: max(accuracy(rule_no, BAD), 1 - on_good)}

    good_share = smoothed(sum(texts[GOOD]), sum(texts[BAD]), _PRIOR_GOOD_SHARE)
    return LabelModel(
        rules, good_share, [accuracies(rule_no) for rule_no in range(len(rules))]
    )
