"""PII detection and redaction of correlated terms. All names and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from cardlens.llm import personal_data, queries
from tests.helpers import LARGE_DATA_SETTINGS, settings
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    make_documents,
    assert_preserves_input,
    generate_text,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitise_texts(spark, texts, **policy_options):
    result = personal_data.sanitise(
        make_documents(spark, texts), personal_data.RedactionPolicy(**policy_options)
    )
    return collect_by_doc_id(result, "personal_data")


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(8)
    numbers = [
        "4111 1111",
        "11111111",
        "+1 (555) ",
        "010-0199",
        "10.0.",
        "0255.",
        "256",
        "1",
    ]
    fragments = [*numbers, *"@.-+_ é🏠", "a@b.example", "ann", "\N{BYTE ORDER MARK}"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    expected = list(map(plain_spans, texts))
    assert {
        kind for spans in expected for kind, _, _ in spans
    } == REFERENCE_RULES.keys()
    for text, spans, result in zip(
        texts, expected, sanitise_texts(spark, texts, min_texts=10_000)
    ):
        assert [span[:3] for span in result.spans] == spans
        redacted_offsets = {i for _, start, end in spans for i in range(start, end)}
        remaining_text = "".join(
            character for i, character in enumerate(text) if i not in redacted_offsets
        )
        assert re.sub(r"\[\w+\]", "", result.text) == remaining_text


def test_handles_long_runs_and_many_identifiers_without_truncation(spark):
    long_runs = f"{'a' * 200_000} @ {'1' * 200_000} x{'.1' * 50_000}"
    many_emails = " ".join(f"user{i}@host.example" for i in range(20_000))
    results = sanitise_texts(
        spark, [f"{LONG_TEXT} a@b.example", long_runs, many_emails]
    )
    assert results[0].text == f"{LONG_TEXT} [EMAIL]"
    assert {span.kind for span in results[1].spans} == {"ip"}
    assert results[2].text == " ".join(["[EMAIL]"] * 20_000)


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_SETTINGS])
def test_redacts_terms_by_disclosure_score(spark, plans):
    # The email appears in 4 of 64 texts, so it carries 4 bits of information. Bits disclosed:
    # "Quillfeather" and "Zyx" 4, "bakery" (8 texts) 3, "qui*" (32 texts) 1, "the" 0,
    # and "b" (1 text) 3.4 after smoothing.
    pii_texts = [f"{n}: the bakery Zyx Quillfeather, ZQ@host.example" for n in "abcd"]
    pii_texts[0] += f" {'far ' * 30}QUILLFEATHER"
    clean_texts = [*["the bakery"] * 4, *["the quiet"] * 28, *["the end"] * 28]
    with settings(spark, plans):
        redacted_texts = [
            result.text for result in sanitise_texts(spark, pii_texts + clean_texts)
        ]
        strict_results = sanitise_texts(
            spark, pii_texts + clean_texts, max_disclosure=0.74
        )
    assert redacted_texts[1] == "b: the bakery [REMOVED] Qui*, [EMAIL]"
    assert redacted_texts[0].endswith("far far QUI*")
    assert redacted_texts[4:] == clean_texts
    assert strict_results[1].text == "[REMOVED]: the [REMOVED] [REMOVED] Qui*, [EMAIL]"


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_SETTINGS])
def test_redacts_correlated_term_at_any_distance_from_identifier(spark, plans):
    # The name is close to the email address in only one text.
    bodies = ["the quiet end " * 30 * i for i in range(10)]
    pii_texts = [f"Quillfeather {body}zq@host.example" for body in bodies]
    clean_texts = ["the quiet end"] * 90
    with settings(spark, plans):
        redacted_texts = [
            result.text for result in sanitise_texts(spark, pii_texts + clean_texts)
        ]
    assert redacted_texts == [f"Qui* {body}[EMAIL]" for body in bodies] + clean_texts


@pytest.mark.parametrize(
    ("copies", "others", "name"),
    [(5, 20, "[REMOVED]"), (1, 99, "[REMOVED]"), (1, 20, "Quillfeather")],
)
def test_smooths_disclosure_for_identifier_in_one_distinct_text(
    spark, copies, others, name
):
    # The name's smoothed disclosure scores for the three cases are 0.94, 0.91 and 0.87.
    texts = ["Quillfeather zq@host.example"] * copies + [
        generate_text(seed, 5) for seed in range(others)
    ]
    assert sanitise_texts(spark, texts)[0].text == f"{name} [EMAIL]"


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_SETTINGS])
def test_redacted_terms_match_brute_force_scoring(spark, plans):
    rng, rows = random.Random(3), []
    for _ in range(200):
        person_ids = rng.sample(range(60), rng.choice([0, 0, 1, 3]))
        terms = [f"w{int(100 * rng.random() ** 3)}" for _ in range(3)]
        terms += [f"n{person_id}" for person_id in person_ids if rng.random() < 0.8]
        rows += [(*terms, *[f"user{n}@host.example" for n in person_ids])] * rng.choice(
            [1, 1, 3]
        )

    def discloses_email(term, email):
        term_rows, email_rows = (
            [row for row in rows if token in row] for token in (term, email)
        )
        joint_rows = [row for row in term_rows if email in row]
        probability = len(joint_rows) / (len(term_rows) + (len({*joint_rows}) == 1) / 2)
        return 1 + math.log(probability) / math.log(len(rows) / len(email_rows)) >= 0.9

    def redact_word(word, row):
        if "@" in word:
            return "[EMAIL]"
        return (
            "[REMOVED]"
            if any(discloses_email(word, token) for token in row if "@" in token)
            else word
        )

    expected = [" ".join(redact_word(word, row) for word in row) for row in rows]
    assert sum("[REMOVED]" in text for text in expected) > 50
    with settings(spark, plans):
        assert [
            result.text for result in sanitise_texts(spark, map(" ".join, rows))
        ] == expected


def test_query_span_hashes_and_counts_match_reference(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    rows = queries.find_personal_data(spark, medium_data).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any(row.n_card for row in rows)
    for row in rows:
        expected_spans = [":".join(map(str, span)) for span in plain_spans(row.text)]
        serialised_spans = ",".join(expected_spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind) for kind in REFERENCE_RULES
        )
        assert {*expected_spans} <= {*row.spans.split(",")}


def test_edge_case_rows_are_unchanged(odd):
    rows = assert_preserves_input(personal_data.sanitise, odd, "personal_data")
    assert all(row.personal_data == ([], row.text) for row in rows)
