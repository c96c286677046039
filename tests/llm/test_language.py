"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardlens.llm import context_tree, language, queries
from tests.helpers import frame
from tests.llm.corpora import collect_by_doc_id, make_documents, assert_preserves_input

EXAMPLES = [
    ("en", "The weather is rather nice, and the other three think so."),
    ("en", "That is the thing with them."),
    ("de", "Die Straße ist schön, und ich möchte nicht nach Hause."),
    (None, "zzz qqq"),
    ("de", None),
]


def fit_example_model(spark, **options):
    return language.fit_language_model(
        frame(spark, "lang string, text string", EXAMPLES), **options
    )


def context_byte_pairs(text, order):
    data = b" " * order + context_tree.normalize_text((text or "").encode())
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_code_length(lang, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""
    counts_by_context = defaultdict(Counter)
    for example in [
        example for example_lang, example in EXAMPLES if example_lang == lang
    ]:
        for context, byte in context_byte_pairs(example, order):
            for start in range(order + 1):
                counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in context_byte_pairs(text, order):
        excluded = set()
        for counts in filter(
            None, [counts_by_context[context[start:]] for start in range(order + 1)]
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    texts = ["the other thing", "ich möchte schöne Straßen", "Ж quiz 12!", "e"]
    scored_df = language.identify_language(
        make_documents(spark, texts), fit_example_model(spark, order=order)
    )
    for text, result in zip(texts, collect_by_doc_id(scored_df, "language")):
        bits = {lang: reference_code_length(lang, text, order) for lang in ("de", "en")}
        assert result.name == min(bits, key=bits.get)
        assert result.bits == pytest.approx(bits[result.name])
        assert result.score == pytest.approx(
            1 / (1 + 2 ** -abs(bits["de"] - bits["en"]))
        )


def test_trees_exceeding_max_nodes_are_scored_exactly_in_multiple_passes(spark):
    texts = ["the other thing", "schöne Straßen", "e", "n"]
    model = fit_example_model(spark, max_nodes=80)
    scored_df = language.identify_language(make_documents(spark, [*texts, None]), model)
    *results, null_text_result = collect_by_doc_id(scored_df, "language")
    for text, result in zip(texts, results, strict=True):
        bits = {lang: reference_code_length(lang, text, 3) for lang in ("de", "en")}
        assert result.name == min(bits, key=bits.get)
        assert result.bits == pytest.approx(bits[result.name])
        assert result.score == pytest.approx(
            1 / (1 + 2 ** -abs(bits["de"] - bits["en"]))
        )
    assert null_text_result == ("und", 0.0, None) and model.groups == [["de"], ["en"]]


def test_breaks_ties_alphabetically_across_passes(spark):
    identical_docs = frame(
        spark, "lang string, text string", [(lang, "same") for lang in "cba"]
    )
    model = language.fit_language_model(identical_docs, max_nodes=40)
    for row in language.identify_language(identical_docs, model).collect():
        assert row.language[:2] == ("a", pytest.approx(1 / 3))
    assert model.groups == [["a", "b"], ["c"]]


def test_tree_exceeding_max_nodes_is_unpruned_and_probabilities_sum_to_one(spark):
    tree = fit_example_model(spark, max_nodes=80).trees(["en"])["en"]
    assert (
        len(tree.grams) == len(fit_example_model(spark).trees(["en"])["en"].grams) > 80
    )
    for context in (b" th", b"xhe", b"xyz"):
        ngrams = int.from_bytes(b"\x01" + context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_preserves_context_across_chunk_boundaries(monkeypatch):
    texts = [b"one two three", b"", b"4", b"five six"]
    expected = np.hstack(list(context_tree.iter_ngrams(texts, 3)))
    monkeypatch.setattr(context_tree, "_BYTES_AT_ONCE", 4)
    assert np.array_equal(np.hstack(list(context_tree.iter_ngrams(texts, 3))), expected)


def test_query_accuracy_on_held_out_documents(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    rows = queries.identify_languages(spark, medium_data).join(docs, "doc_id").collect()
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(is_correct) > 250 and sum(is_correct) >= 0.98 * len(is_correct)


def test_texts_without_letters_are_undetermined(odd):
    def fit_and_predict(docs):
        return language.identify_language(docs, language.fit_language_model(docs))

    for row in assert_preserves_input(fit_and_predict, odd, "language"):
        if (row.text or "").strip():
            assert (
                row.language.name in ("de", "en", "fr") and 0 < row.language.score <= 1
            )
        else:
            assert row.language == ("und", 0.0, None)


def test_breaks_ties_alphabetically(spark):
    identical_docs = frame(
        spark, "lang string, text string", [("b", "same"), ("a", "same")]
    )
    scored_df = language.identify_language(
        identical_docs, language.fit_language_model(identical_docs)
    )
    assert {row.language[:2] for row in scored_df.collect()} == {("a", 0.5)}
