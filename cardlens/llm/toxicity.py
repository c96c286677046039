"""Toxicity scoring with fuzzy, context-aware lexicon matching.

The lexicon is learned from labelled texts in Spark. Tasks match every word against it with
Levenshtein automata and weight each match by its context, so a quoted insult counts far less than
one directed at someone. A small logistic regression model converts the weights to a probability.
Scoring requires no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.abuse import FINDINGS_TYPE, SPARK_WORD, AbuseDetector, Lexicon
from cardlens.llm.columns import extract_matches, text_or_empty
from cardlens.llm.tasks import map_values
from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import write_out
from cardlens.session import run_concurrently

TOXICITY_THRESHOLD = 0.5

# Priors: the number of abusive terms, and the fraction of their occurrences in toxic texts.
_EXPECTED_TERMS = 100
_TOXIC_SHARE_OF_TERM = 0.97
_MIN_TERM_WEIGHT = 0.1
_MAX_TERM_LENGTH = 64
_FOLDS = 3
# The intercept and the evidence, burst and density coefficients used before calibration.
_DEFAULT_COEFFICIENTS = (-4.0, 2.0, 1.0, 2.5)
_REGULARIZATION_STRENGTH = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration coefficients. A manually curated lexicon needs no fitting."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 5_000,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 (toxic) or 0 (clean) in ``labels``.

    At most ``max_examples`` labels are sampled by id hash. The lexicon contains at most
    ``max_terms`` terms and ten times as many harmless words. Labels with a null id or value are
    ignored, an id with conflicting labels is toxic, and an id with several texts uses the last in
    sort order. If either class is missing, the lexicon is empty and no text is classified as toxic.
    """
    sampled_labels = (
        labels.where(F.isnotnull(id_column) & F.isnotnull(label))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(F.col(label).cast("int") == 1).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text"))
    fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold")
    labelled = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "toxic")
    examples = write_out(
        labelled.agg(F.max("text").alias("text")).select("text", "toxic", fold)
    )
    word_stats = write_out(_aggregate_word_stats(examples))

    def collect_holdout_features(fold_index: int) -> list:
        """Collect out-of-fold labels and features, since in-sample results are too optimistic."""
        is_train = F.col("fold") != fold_index
        lexicon = _learn_lexicon(word_stats.where(is_train), max_terms)
        holdout = examples.where(~is_train).select(
            "toxic", _detect_abuse("text", lexicon).alias("found")
        )
        return holdout.select("toxic", *_build_features(F.col("found"))).collect()

    lexicon, *folds = run_concurrently(
        docs.sparkSession,
        partial(_learn_lexicon, word_stats, max_terms),
        *[
            partial(collect_holdout_features, fold_index)
            for fold_index in range(_FOLDS)
        ],
    )
    if not lexicon.weights:
        return ToxicityModel(lexicon)
    rows = np.array(sorted(row for fold_rows in folds for row in fold_rows), float)
    return ToxicityModel(lexicon, _calibrate(rows[:, 1:], rows[:, 0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add a struct column with the ``Findings`` fields and the toxicity probability as ``score``.

    The score depends only on the text. Texts with no matches, including null and empty ones, get
    the minimum score. See the package documentation for other edge cases.
    """
    findings = F.col(output)
    log_odds = sum(
        weight * value
        for weight, value in zip(model.coefficients, _build_features(findings))
    )
    with_findings = docs.withColumn(output, _detect_abuse(text, model.lexicon))
    return with_findings.withColumn(
        output, findings.withField("score", 1 / (1 + F.exp(-log_odds)))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, unchanged."""
    toxicity_col = unique_column_name("toxicity", docs)
    scored = score_toxicity(docs, model, text, toxicity_col)
    return scored.where(F.col(toxicity_col)["score"] < TOXICITY_THRESHOLD).drop(
        toxicity_col
    )


def _detect_abuse(text: str, lexicon: Lexicon) -> Column:
    return map_values(
        F.make_valid_utf8(text_or_empty(text)), AbuseDetector(lexicon), FINDINGS_TYPE
    )


def _build_features(findings: Column) -> list[Column]:
    density = 100 * findings["evidence"] / (findings["n_words"] + 50)
    return [
        F.lit(1.0),
        *map(F.log1p, (findings["evidence"], findings["burst"], density)),
    ]


def _aggregate_word_stats(examples: DataFrame) -> DataFrame:
    """Compute counts and 64-bit sketches of texts and preceding words per word, label and fold."""

    def sketch_bit(column: str) -> Column:
        bit_index = F.pmod(F.hash(column), F.lit(64))
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    words = extract_matches(F.lower("text"), SPARK_WORD).alias("words")
    bigrams = F.arrays_zip("words", F.array_prepend("words", ""))
    return (
        examples.select("toxic", "fold", sketch_bit("text").alias("texts"), words)
        .select("toxic", "fold", "texts", F.inline(bigrams).alias("word", "previous"))
        .where(F.length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word", "toxic", "fold")
        .agg(
            F.count("*").alias("uses"),
            F.bit_or("texts").alias("texts"),
            F.bit_or(sketch_bit("previous")).alias("contexts"),
        )
    )


def _estimate_independent_uses(condition: Column) -> Column:
    """Estimate how many occurrences differ in both text and context, to discount duplicates."""

    def linear_count(sketch: str) -> Column:
        zero_fraction = 1 - F.bit_count(F.bit_or(F.when(condition, F.col(sketch)))) / 64
        return F.log(zero_fraction) / math.log(63 / 64)

    occurrences = F.sum(F.when(condition, F.col("uses")).otherwise(0))
    # A saturated sketch yields null, which ``least`` ignores.
    return F.least(occurrences, linear_count("texts"), linear_count("contexts"))


def _learn_lexicon(uses: DataFrame, max_terms: int) -> Lexicon:
    """Weight each word by the probability that it is abusive and not in toxic texts by chance."""
    is_toxic = F.col("toxic")
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    words = write_out(
        uses.groupBy("word").agg(
            _estimate_independent_uses(is_toxic).alias("in_toxic"),
            _estimate_independent_uses(~is_toxic).alias("in_clean"),
        )
    )
    vocab_size, base_rate = words.agg(
        F.count("*"), F.round(F.avg(toxic_count / (toxic_count + clean_count)), 6)
    ).first()
    if not vocab_size or not 0 < base_rate < _TOXIC_SHARE_OF_TERM:
        return Lexicon({})
    log_odds = (
        math.log(min(_EXPECTED_TERMS / vocab_size, 0.01))
        + toxic_count * math.log(_TOXIC_SHARE_OF_TERM / base_rate)
        + clean_count * math.log((1 - _TOXIC_SHARE_OF_TERM) / (1 - base_rate))
    )
    weight = toxic_count / (toxic_count + clean_count) / (1 + F.exp(-log_odds))
    ranked_terms = words.where(weight >= _MIN_TERM_WEIGHT).orderBy(
        F.desc(log_odds), "word"
    )
    weights = dict(ranked_terms.limit(max_terms).select("word", weight).collect())

    detector = AbuseDetector(Lexicon(weights))
    is_fuzzy_match = map_values(
        F.col("word"), lambda word: bool(detector.nearest_term(word)), "boolean"
    )
    false_positives = words.where((clean_count > toxic_count) & is_fuzzy_match).orderBy(
        F.desc(clean_count), "word"
    )
    allowlist = frozenset(
        row["word"] for row in false_positives.limit(10 * max_terms).collect()
    )
    return Lexicon(weights, allowlist)


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization toward the default coefficients.

    Feature coefficients are constrained to be non-negative, so more evidence never lowers a score.
    """
    defaults = np.array(_DEFAULT_COEFFICIENTS)
    lower_bounds = np.array([-np.inf, 0, 0, 0])
    coefs = defaults.copy()
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (probs - is_toxic) + _REGULARIZATION_STRENGTH * (
            coefs - defaults
        )
        is_free = (coefs > lower_bounds) | (gradient < 0)
        hessian = (features.T[is_free] * probs * (1 - probs)) @ features[:, is_free]
        step = np.linalg.solve(
            hessian + _REGULARIZATION_STRENGTH * np.eye(is_free.sum()),
            gradient[is_free],
        )
        coefs[is_free] -= step / max(1.0, np.abs(step).max())
        coefs = np.maximum(coefs, lower_bounds)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefs.tolist())
