"""Fuzzy matching, quote handling and toxicity model training. All insults are synthetic."""

import random
import zlib

from pyspark.sql import functions as F

from cardlens.llm import queries, toxicity
from cardlens.llm.abuse import AbuseDetector, Lexicon
from cardlens.llm.fuzzy_lexicon import FuzzyLexicon
from tests.helpers import frame
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    make_documents,
    assert_preserves_input,
    generate_text,
)

TERMS = ("nitwit", "blockhead", "dolt", "dunce")
MODEL = toxicity.ToxicityModel(Lexicon(dict.fromkeys(TERMS, 1.0), frozenset({"dance"})))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_fuzzy_lookup_matches_brute_force_edit_distance():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé", k=rng.randint(0, 8))) for _ in range(1500)]
    max_edits = {term: rng.randint(0, 2) for term in words[:40] if len(term) > 1}
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        distances = [(edit_distance(word, term), term) for term in max_edits]
        candidates = [
            (edits, term) for edits, term in distances if edits <= max_edits[term]
        ]
        assert lexicon.nearest(word) == min(candidates, default=None)


def test_longer_terms_allow_more_edits():
    text = "É n1twit, NITW*T, blokhed, bolt, dance, nitwhat!"
    hits = AbuseDetector(MODEL.lexicon)(text).hits
    assert [(text[hit.start : hit.end], hit.term, hit.edits) for hit in hits] == [
        ("n1twit", "nitwit", 1),
        ("NITW*T", "nitwit", 1),
        ("blokhed", "blockhead", 2),
    ]


def test_flags_direct_abuse_but_not_quoted_abuse(spark):
    cases = {
        "You are a nitwit and a dolt.": True,
        "You n1twit, you blokhead!": True,
        f"{LONG_TEXT} What a nitwit you are, you dolt, you dunce.": True,
        'The witness said "you are a nitwit and a dolt" and left.': False,
        "> You are a nitwit and a dolt.\nPlease stay polite.": False,
        "The word dunce comes from the name of a philosopher.": False,
        "You dance well.": False,
    }
    scores = collect_by_doc_id(
        toxicity.score_toxicity(make_documents(spark, cases), MODEL), "toxicity.score"
    )
    assert {text: score >= 0.5 for text, score in zip(cases, scores)} == cases


def test_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 40).split()
        for i, term in enumerate(
            TERMS[doc_id % 3 :][:2] if doc_id % 10 == 0 else ["dance"]
        ):
            words.insert(5 + 9 * i, term)
        return " ".join(words)

    near_duplicates = [f"on a sunny morning dolt {i}" for i in range(100)]
    docs = make_documents(spark, [*map(make_text, range(600)), *near_duplicates])
    label_rows = [
        (doc_id, int(doc_id % 10 == 0 or doc_id >= 600)) for doc_id in range(700)
    ]
    labels = frame(
        spark, "doc_id bigint, toxic int", [*label_rows, (None, 1), (1, None), (10, 0)]
    )
    model = toxicity.fit_toxicity(docs, labels)
    assert {term for term, weight in model.lexicon.weights.items() if weight > 0.5} == {
        *TERMS
    }
    assert "dance" in model.lexicon.harmless
    unseen_docs = make_documents(
        spark, [make_text(1000), make_text(1001), "on a sunny morning"]
    )
    assert sorted(
        row.doc_id for row in toxicity.drop_toxic(unseen_docs, model).collect()
    ) == [1, 2]


def test_query_meets_recall_thresholds_on_held_out_labels(spark, large_data):
    labels = queries.read_table(spark, large_data, "labels")
    rows = queries.score_toxicity(spark, large_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in [(1, 0.9), (0, 0.99)]:
        correct_flags = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert sum(correct_flags) >= min_recall * len(correct_flags)


def test_scores_edge_case_rows_and_drops_nothing_without_labels(odd):
    rows = assert_preserves_input(
        lambda docs: toxicity.score_toxicity(docs, MODEL), odd, "toxicity"
    )
    min_score = min(row.toxicity.score for row in rows)
    assert {row.toxicity.score for row in rows if not row.text} == {
        min_score
    } and 0 < min_score < 0.1
    empty_labels = odd.select("doc_id", F.lit(1).alias("toxic")).limit(0)
    assert toxicity.drop_toxic(
        odd, toxicity.fit_toxicity(odd, empty_labels)
    ).count() == len(rows)
