"""Secret scanning automata, checked against Python's re module. All credentials are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest

from cardlens.llm import queries, secrets
from cardlens.llm.automaton import compile_anchored
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    make_documents,
    assert_preserves_input,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "pattern",
    [
        "(a|b)*abb",
        "a{2,3}(b|)B?",
        "(?i:b)[^a]+",
        "(a*b*)*1",
        "(ab+)?a*",
        r"\d\D.",
        "(a|ab)(1|b1)",
    ],
)
def test_automaton_longest_match_agrees_with_regex(pattern):
    automaton = compile_anchored(pattern)
    for chars in product("abB1", repeat=6):
        text = "".join(chars)
        match_ends = [end for end in range(7) if re.fullmatch(pattern, text[:end])]
        assert automaton.longest_match(text.encode(), 0) == max(match_ends, default=0)


def test_automata_are_minimal():
    assert len(compile_anchored("(a|b)*abb").table) == 5
    assert compile_anchored("(aa|a)*b|b") == compile_anchored("a*b")


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "^a", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        secrets.compile_rules([secrets.SecretRule("odd", "", pattern)])


def test_single_pass_scan_matches_per_rule_regex_search():
    rng = random.Random(6)
    keywords = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "ſecret",
        "token=",
        "AKIA",
    ]
    fragments = [*keywords, *"=: \"'\né🏠", " = ", "abc", "0123456789ab", "ABCDEF12"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(20_000)
    ]
    texts.append(f"token{' ' * 2000}={' ' * 2000}{'x' * 2000}")
    expected = list(map(plain_spans, texts))
    assert {
        kind for spans in expected for kind, _, _ in spans
    } == REFERENCE_RULES.keys()
    scan = secrets.compile_rules(secrets.BASE_RULES)
    assert list(scan([text.encode() for text in texts])) == expected


def test_secrets_are_masked(spark):
    cases = {
        "🏠 token: 'hunter22', token=token: too_late": "🏠 [ASSIGN]', token=token: too_late",
        f"secret={'0f' * 12} é": "[ASSIGN][HEX] é",
        f"ghp_{'Z' * 36} and Bearer {'Z' * 20}": "[GITHUB] and [BEARER]",
        "ftp://nobody:nothing@host.example": "ftp[URL_LOGIN]host.example",
        f"{LONG_TEXT} {'0' * 300_000}": f"{LONG_TEXT} [HEX]",
    }
    assert collect_by_doc_id(
        secrets.scan_secrets(make_documents(spark, cases)), "secrets.text"
    ) == [*cases.values()]


def test_query_spans_hashes_and_counts_match_reference(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    rows = queries.scan_secrets(spark, medium_data).join(docs, "doc_id").collect()
    assert any(row.n_assign for row in rows)
    for row in rows:
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in plain_spans(row.text)
        )
        assert (row.spans, row.base_sha256) == (
            serialised_spans,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind) for kind in REFERENCE_RULES
        )


def test_edge_case_rows_are_unchanged(odd):
    rows = assert_preserves_input(secrets.scan_secrets, odd, "secrets")
    assert all(row.secrets == ([], row.text) for row in rows)
