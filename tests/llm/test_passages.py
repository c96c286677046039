"""Tests that passage deduplication removes repeated sentence spans and keeps the first occurrence."""

import random
from itertools import combinations

import pytest

from cardlens.llm import passages, queries
from cardlens.llm.sentence_spans import SpanRule
from tests.helpers import LARGE_DATA_SETTINGS, settings
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    make_documents,
    assert_preserves_input,
    generate_text,
)


def deduplicate_passages(spark, texts, rule=SpanRule()):
    return collect_by_doc_id(
        passages.remove_repeated_passages(make_documents(spark, texts), rule),
        "passages.text",
    )


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_SETTINGS])
def test_deduplication_matches_brute_force(spark, plans):
    rng = random.Random(7)
    rule = SpanRule(sentences=3, min_words=5, long_words=9)
    sentence_pool = [
        " ".join([f"é{n}"] * (n % 5 + 1)) + end
        for n, end in enumerate([". ", "!\n"] * 4)
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(60)]
    seen, expected = set(), []
    for sentences in texts:
        removed_indices = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            words = tuple("".join(sentences[start:end]).split())
            if len(words) >= (
                rule.min_words if end - start >= rule.sentences else rule.long_words
            ):
                removed_indices |= set(range(start, end)) if words in seen else set()
                seen.add(words)
        expected.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    assert sum(map(len, expected)) < 0.9 * sum(len("".join(text)) for text in texts)
    with settings(spark, plans):
        assert deduplicate_passages(spark, map("".join, texts), rule) == expected


def test_keeps_first_occurrence_and_short_common_phrases(spark):
    passage = generate_text(99, 56)
    common_phrases = "Thank you. See you. Good bye."
    unique_parts = [
        (generate_text(seed, 16), generate_text(seed + 50, 16)) for seed in range(1, 30)
    ]
    texts = [
        f"{prefix} {passage}\n{suffix} {common_phrases}"
        for prefix, suffix in unique_parts
    ]
    texts[5] = texts[5].replace(passage, passage.replace(" ", " \t"))
    assert deduplicate_passages(spark, texts) == [
        texts[0],
        *[f"{a} {b} {common_phrases}" for a, b in unique_parts[1:]],
    ]


def test_deduplicates_long_texts_without_truncation(spark):
    unpunctuated = generate_text(1, 100_000).replace(".", "")
    repeated_words = "word " * 100_000
    texts = [
        LONG_TEXT,
        f"New start. {LONG_TEXT}",
        unpunctuated,
        unpunctuated,
        "." * 100_000,
    ]
    expected = [LONG_TEXT, "New start. ", unpunctuated, "", texts[4]]
    assert deduplicate_passages(spark, [*texts, repeated_words, repeated_words]) == [
        *expected,
        "word ",
        "",
    ]


def test_deduplicates_unpunctuated_passages_and_keeps_surrounding_text(spark):
    def generate_unpunctuated(seed, num_words):
        return generate_text(seed, num_words).replace(".", "")

    shared_passages = [generate_unpunctuated(1000 + i // 2, 50) for i in range(200)]
    unique_parts = [
        (generate_unpunctuated(i, 1 + i % 30), generate_unpunctuated(500 + i, 17))
        for i in range(200)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(shared_passages, unique_parts)
    ]
    results = deduplicate_passages(spark, texts)
    assert results[::2] == texts[::2]
    for text, deduplicated, (prefix, suffix) in list(zip(texts, results, unique_parts))[
        1::2
    ]:
        assert deduplicated.startswith(prefix) and deduplicated.endswith(suffix)
        assert len(text.split()) - len(deduplicated.split()) >= 25


def test_deduplicates_cjk_passages_and_keeps_short_common_phrases(spark):
    # These sentences are synthetic test data.
    chinese = "今天早上下了大雨。我们留在家里看书。下午太阳又出来了。"
    japanese = "きのうは雨でした。ねこはソファでねた。きょうは晴れです。"
    common_phrases = "谢谢。你好。再见。"
    originals = [chinese, japanese, common_phrases]
    duplicates = [f"开头不同。{chinese}结尾也不同。", japanese, common_phrases]
    assert deduplicate_passages(spark, originals + duplicates) == [
        *originals,
        "开头不同。结尾也不同。",
        "",
        common_phrases,
    ]


def test_deduplicates_passages_without_spaces_or_punctuation(spark):
    ideographs = "".join(map(chr, range(0x5000, 0x5000 + 180)))
    prefix = ideographs[:60]
    passage = ideographs[60:120]
    suffix = ideographs[120:]
    texts = [passage, f"{prefix}ab 12{passage}{suffix}"]
    first, second = deduplicate_passages(spark, texts)
    assert (
        first == passage
        and second.startswith(f"{prefix}ab 12")
        and second.endswith(suffix)
    )
    assert len(texts[1]) - len(second) >= 25


def test_query_returns_empty_text_for_duplicate_documents(spark, medium_data):
    texts = collect_by_doc_id(
        queries.read_table(spark, medium_data, "documents"), "text"
    )
    rows = sorted(queries.remove_repeated_passages(spark, medium_data).collect())
    assert [row.n_removed_chars for row in rows] == [
        len(text) - len(row.text) for text, row in zip(texts, rows, strict=True)
    ]
    duplicate_indices = [
        i
        for i, text in enumerate(texts)
        if text in texts[:i] and len(text.split()) > 25
    ]
    assert duplicate_indices and all(rows[i].text == "" for i in duplicate_indices)
    assert sum(row.n_removed_spans == 0 for row in rows) > 0.75 * len(rows)


def test_treats_duplicate_rows_as_one_document(odd):
    for row in assert_preserves_input(
        passages.remove_repeated_passages, odd, "passages"
    ):
        assert row.passages.text == ("" if row.doc_id == 7 else row.text)
