"""Credential detection and masking with a combined deterministic finite automaton (DFA).

All rules are compiled into a single minimal DFA, so each byte costs one table lookup regardless of
the number of rules. One reverse pass over each text finds the match start offsets. Per-rule DFAs
then scan forward from those offsets only, to find where each match ends. Documents are scanned
map-side, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.automaton import (
    RESTART,
    Automaton,
    compile_anchored,
    compile_start_finder,
)
from cardlens.llm.columns import to_utf8_bytes
from cardlens.llm.spans import kind_tag, replace_spans
from cardlens.llm.tasks import map_slices


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix ``lead`` followed by a ``secret`` of at least ``min_bytes``."""

    kind: str
    lead: str
    secret: str
    min_bytes: int = 1

    @property
    def pattern(self) -> str:
        """The regular expression for the full match."""
        return f"(?:{self.lead})(?:{self.secret})"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        min_bytes=6,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", min_bytes=16),
    SecretRule("hex", "", "[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\r\n]+",
        min_bytes=32,
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.", r"[\w-]+", min_bytes=16),
    SecretRule("bearer", "Bearer +", r"[\w.~+/-]+=*", min_bytes=20),
    SecretRule("url_login", r"://[\w.%-]+:", r"[\w.%!$*+~-]+@", min_bytes=4),
    SecretRule("github", "gh[opsur]_", "[A-Za-z0-9]+", min_bytes=36),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", min_bytes=10),
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Scanner:
    """Compiled rules: the ``combined`` DFA, plus a full-match DFA and a prefix DFA per rule."""

    rules: Sequence[SecretRule]
    combined: Automaton
    wholes: Sequence[Automaton]
    leads: Sequence[Automaton]

    def __call__(self, texts: list[bytes]) -> Iterator[list[tuple[str, int, int]]]:
        """Yield each UTF-8 text's secret spans ``(kind, start, end)``, sorted by start and rule."""
        bounds = np.cumsum([0, *[len(data) + 1 for data in texts]])
        symbols = np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(np.uint16)
        symbols[bounds[1:] - 1] = RESTART
        states = self.combined.states_after(symbols[::-1])[::-1]
        starts = np.flatnonzero(np.array([*map(bool, self.combined.accepts)])[states])
        starts_by_text = np.split(starts, np.searchsorted(starts, bounds[1:]))
        for data, offset, text_starts in zip(texts, bounds, starts_by_text):
            yield (
                self._spans(data, text_starts - offset, states[text_starts])
                if len(text_starts)
                else []
            )

    def _spans(
        self, data: bytes, starts: np.ndarray, states: np.ndarray
    ) -> list[tuple]:
        starts_by_rule = defaultdict(list)
        for start, state in zip(starts.tolist(), states.tolist()):
            for rule_id in self.combined.accepts[state]:
                starts_by_rule[rule_id].append(start)
        matches = sorted(
            (start, rule_id, end)
            for rule_id, rule_starts in starts_by_rule.items()
            for start, end in self._matches(rule_id, data, rule_starts)
        )
        byte_offsets = sorted(
            {0, *(offset for start, _, end in matches for offset in (start, end))}
        )
        char_counts = (
            len(data[a:b].translate(None, _CONTINUATION_BYTES))
            for a, b in pairwise(byte_offsets)
        )
        char_offsets = dict(zip(byte_offsets, accumulate(char_counts, initial=0)))
        return [
            (self.rules[rule_id].kind, char_offsets[start], char_offsets[end])
            for start, rule_id, end in matches
        ]

    def _matches(
        self, rule_id: int, data: bytes, starts: list[int]
    ) -> Iterator[tuple[int, int]]:
        end = 0
        for start in starts:
            if start >= end:
                end = self.wholes[rule_id].longest_match(data, start)
                secret_bytes = end - self.leads[rule_id].longest_match(data, start)
                if secret_bytes >= self.rules[rule_id].min_bytes:
                    yield start, end


def compile_rules(rules: Sequence[SecretRule]) -> Scanner:
    """Compile the rules into a :class:`Scanner`."""
    combined = compile_start_finder([rule.pattern for rule in rules])
    if combined.accepts[0]:
        raise ValueError("a rule must not match the empty text")
    full_match_dfas = [compile_anchored(rule.pattern) for rule in rules]
    return Scanner(
        rules,
        combined,
        full_match_dfas,
        [compile_anchored(rule.lead) for rule in rules],
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add the secret ``spans`` ``(kind, start, end)`` and the masked ``text``.

    Each rule finds non-overlapping, leftmost-longest matches. A match whose secret is too short is
    discarded and not rescanned. Spans from different rules may overlap; they are sorted by start,
    with ties broken by rule order. Null and empty texts have no spans and are unchanged. See the
    package docstring for other edge cases.
    """
    span_type = "array<struct<kind: string, start: int, end: int>>"
    scanned = docs.withColumn(
        output, map_slices(to_utf8_bytes(text), compile_rules(rules), span_type)
    )
    spans = F.col(output)
    masked = replace_spans(F.col(text), spans, kind_tag)
    return scanned.withColumn(
        output, F.struct(spans.alias("spans"), masked.alias("text"))
    )
