"""Quality signal counts, unsupervised label model fitting and filtering decisions."""

import random
from collections import Counter
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from cardlens.llm import quality, queries
from cardlens.llm.quality import BAD, GOOD
from tests.helpers import assert_tables_equal, frame
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    make_documents,
    assert_preserves_input,
    generate_text,
    run_reference_sql,
)


def plain_counts(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    char_count = len(b"".join(words).decode())
    return (
        len(words),
        char_count,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def judged(docs):
    signals_df = quality.compute_quality_signals(docs)
    return quality.judge_quality(signals_df, quality.fit_label_model(signals_df))


def test_signal_counts_match_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "a ",
        "b ",
        "é🏠 ",
        "#",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "a b a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(500)]
    texts += [None, LONG_TEXT, "a b " * 50_000]
    results = collect_by_doc_id(
        quality.compute_quality_signals(make_documents(spark, texts)), "quality"
    )
    assert [signals[:5] for signals in results] == list(map(plain_counts, texts))


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(1)
    true_accuracies = [(0.98, 0.9), (0.95, 0.7), (0.9, 0.8), (0.7, 0.5)]

    def simulate_votes(is_good):
        correct_flags = [
            rng.random() < accuracy[not is_good] for accuracy in true_accuracies
        ]
        return tuple(
            None if rng.random() < 0.2 else int(is_correct == is_good)
            for is_correct in correct_flags
        )

    votes_df = frame(
        spark,
        "a int, b int, c int, d int",
        [simulate_votes(n % 4 > 0) for n in range(20_000)],
    )
    signals_df = votes_df.select(
        F.struct("*", F.lit(100).alias("n_words")).alias("quality")
    )
    rules = [
        quality.QualityRule(name, itemgetter(name), (1, 1), (1, 1))
        for name in votes_df.columns
    ]
    model = quality.fit_label_model(signals_df, rules)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    for learned, expected in zip(model.accuracies, true_accuracies):
        assert (learned[GOOD], learned[BAD]) == pytest.approx(expected, abs=0.03)


def test_keeps_documents_with_one_bad_vote_and_rejects_those_with_several(spark):
    good_texts = [generate_text(seed, 100) for seed in range(60)]
    bad_texts = [text.replace(" ", "### | ") for text in good_texts[:15]]
    results = collect_by_doc_id(
        judged(
            make_documents(
                spark, [good_texts[0].replace(".", ""), *good_texts, *bad_texts]
            )
        ),
        "quality",
    )
    assert results[0].votes.sentences == BAD
    assert [signals.kept for signals in results] == [True] * 61 + [False] * 15
    assert not any(signals.base_failed for signals in results)


def test_query_matches_reference_sql_and_unseen_labels(spark, medium_data):
    result = queries.judge_quality(spark, medium_data)
    expected = run_reference_sql("basic_text_counts", medium_data)
    assert_tables_equal(result.select(expected.column_names), expected)
    rows = result.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    for label in (0, 1):
        correct_flags = [
            row.kept == label
            for row in rows
            if row.quality == label and not row.base_failed
        ]
        assert sum(correct_flags) >= 0.97 * len(correct_flags) > 0


def test_rejects_short_and_null_texts(odd):
    for row in assert_preserves_input(judged, odd, "quality"):
        is_short = plain_counts(row.text)[0] < 50
        assert (row.quality.base_failed, row.quality.kept) == (is_short, not is_short)
