"""Tests that the automaton finds every benchmark n-gram occurrence, with no false positives."""

import random
import re

import pytest

from cardlens.llm import decontamination, queries
from tests.helpers import assert_tables_equal, frame
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    make_documents,
    assert_preserves_input,
    run_reference_sql,
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_benchmark_windows(spark, items, **options):
    benchmark = frame(spark, "item_id bigint, text string", items)
    return decontamination.build_benchmark_ngrams(benchmark, **options)


@pytest.mark.parametrize("windows_at_once", [1000, 15])
def test_contamination_matches_brute_force_search(spark, windows_at_once):
    rng = random.Random(9)

    def generate_random_text(min_fragments, max_fragments):
        fragments = ["a ", "A,", "ab_", "é\n", "É ", "1-", "\xa0"]
        return "".join(
            rng.choices(fragments, k=rng.randint(min_fragments, max_fragments))
        )

    items = [(i % 12, generate_random_text(3, 8)) for i in range(20)]
    items += [(None, "1 1"), (3, None), (4, "?")]
    texts = [generate_random_text(0, 60) for _ in range(200)]
    ngrams = make_benchmark_windows(spark, items, words=4)
    result_df = decontamination.find_contamination(
        make_documents(spark, texts), ngrams, windows_at_once
    )
    for words, result in zip(
        map(words_of, texts), collect_by_doc_id(result_df, "contamination"), strict=True
    ):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item_words in [
            (item_id, words_of(text)) for item_id, text in items if words_of(text)
        ]:
            for ngram in [
                item_words[i : i + 4] for i in range(max(len(item_words) - 3, 1))
            ]:
                for i in range(len(words)):
                    if words[i : i + len(ngram)] == ngram:
                        matched_positions |= set(range(i, i + len(ngram)))
                        matched_item_ids.add(item_id)
        assert result[:3] == (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
        )
        assert words_of(result.text) == [
            word for i, word in enumerate(words) if i not in matched_positions
        ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [(1, "Which is the largest moon?", "Ganymede, by far")]
    benchmark = frame(spark, "item_id int, question string, answer string", items)
    ngrams = decontamination.build_benchmark_ngrams(benchmark, ["question", "answer"])
    text = "🏠 Quiz: WHICH is -- the\nlargest moon? Not ganymede by farmers, but (Ganymede by far)."
    docs = make_documents(spark, [text])
    (spans,) = collect_by_doc_id(
        decontamination.find_contamination(docs, ngrams), "contamination.spans"
    )
    matched_texts = [text[span.start : span.end] for span in spans]
    assert matched_texts == ["WHICH is -- the\nlargest moon", "Ganymede by far"]


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql("benchmark_passages", medium_data)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.find_benchmark_passages(spark, medium_data), expected)


def test_scans_edge_case_documents_without_truncation(spark, odd):
    ngrams = make_benchmark_windows(spark, [(1, " ".join(LONG_TEXT.split()[-12:]))])
    rows = assert_preserves_input(
        lambda docs: decontamination.find_contamination(docs, ngrams),
        odd,
        "contamination",
    )
    assert all(row.contamination.n_hit == 12 * (row.doc_id == 4) for row in rows)
    assert decontamination.drop_contaminated(odd, ngrams).count() == len(rows) - 1
    assert decontamination.drop_contaminated(
        odd, make_benchmark_windows(spark, [])
    ).count() == len(rows)
