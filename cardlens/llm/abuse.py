"""Match abusive lexicon terms in a document and weight each match by its context."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate
from typing import NamedTuple

from cardlens.llm.fuzzy_lexicon import FuzzyLexicon

# Alphanumeric tokens, allowing inner symbols that obfuscate a letter, in Python and Spark syntax.
_WORD = re.compile(r"[^\W_]++(?:[!$*@]++[^\W_]++)*+")
SPARK_WORD = r"[\p{L}\p{N}]++(?:[!$*@]++[\p{L}\p{N}]++)*+"
# Single-line quotations, and reply-style quoted lines starting with ">".
_QUOTATION = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)

# Reported-speech and second-person cue words in English, French, German and Spanish.
_REPORTING_CUES = frozenset(
    "said wrote called quoted word term insult slur "
    "dit écrit traité mot terme insulte "
    "sagte schrieb nannte wort begriff beleidigung "
    "dijo escribió llamó palabra término insulto".split()
)
_SECOND_PERSON_CUES = frozenset(
    "you your yourself tu toi vous bist dich dein deine tú eres usted".split()
)

_CUE_WINDOW_WORDS = 4
_BURST_WINDOW_WORDS = 50
_QUOTED_FACTOR = 0.15
_REPORTED_FACTOR = 0.4
_ADDRESSED_FACTOR = 2.0
_FACTOR_PER_EDIT = 0.6
_WORD_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class Lexicon:
    """Lowercase abusive terms with weights up to 1, and an allowlist of similar benign words."""

    weights: Mapping[str, float]
    harmless: frozenset[str] = frozenset()

    def allowed_edits(self, term: str) -> int:
        """Return the maximum edit distance: 1 for 5+ letters, 2 for 9+, but 0 if weight < 0.5."""
        return (len(term) >= 5) + (len(term) >= 9) if self.weights[term] >= 0.5 else 0


class TermMatch(NamedTuple):
    """An exact or fuzzy match of a lexicon term, with its context-adjusted weight."""

    start: int
    end: int
    term: str
    edits: int
    quoted: bool
    weight: float


class Findings(NamedTuple):
    """``evidence`` is the total match weight; ``burst`` is the maximum over any 50-word window."""

    n_words: int
    evidence: float
    burst: float
    hits: list[TermMatch]


FINDINGS_TYPE = """struct<n_words: bigint, evidence: double, burst: double, hits: array<
    struct<start: int, end: int, term: string, edits: int, quoted: boolean, weight: double>>>"""


class AbuseDetector:
    """Matches text against a lexicon. The automaton is built lazily, inside the Spark task."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon

    @cached_property
    def nearest_term(self) -> Callable[[str], tuple[int, str] | None]:
        """Return a cached lookup from a word to ``(edit distance, nearest term)``, or None."""
        lexicon = self._lexicon
        matcher = FuzzyLexicon(
            {term: lexicon.allowed_edits(term) for term in lexicon.weights}
        )

        @lru_cache(_WORD_CACHE_SIZE)
        def find_nearest(word: str) -> tuple[int, str] | None:
            lowered = word.lower()
            return None if lowered in lexicon.harmless else matcher.nearest(lowered)

        return find_nearest

    def __call__(self, text: str) -> Findings:
        words = _WORD.findall(text)
        nearest_terms = list(map(self.nearest_term, words))
        if not any(nearest_terms):
            return Findings(len(words), 0.0, 0.0, [])
        quote_bounds = [
            bound for quote in _QUOTATION.finditer(text) for bound in quote.span()
        ]
        hits: dict[int, TermMatch] = {}
        term_counts: Counter[tuple[str, bool]] = Counter()
        for index, word_match in enumerate(_WORD.finditer(text)):
            if nearest_terms[index]:
                edit_distance, term = nearest_terms[index]
                quoted = bisect_right(quote_bounds, word_match.start()) % 2 == 1
                weight = self._lexicon.weights[term] * _FACTOR_PER_EDIT**edit_distance
                # Down-weight repeats so one false-positive term cannot flag a long document.
                term_counts[term, quoted] += 1
                weight *= (
                    _context_factor(words, index, quoted) / term_counts[term, quoted]
                )
                hits[index] = TermMatch(
                    *word_match.span(), term, edit_distance, quoted, weight
                )
        hit_indices = list(hits)
        prefix_sums = list(
            accumulate((hit.weight for hit in hits.values()), initial=0.0)
        )
        burst = max(
            prefix_sums[bisect_left(hit_indices, index + _BURST_WINDOW_WORDS)]
            - preceding_sum
            for index, preceding_sum in zip(hit_indices, prefix_sums)
        )
        return Findings(len(words), prefix_sums[-1], burst, list(hits.values()))


def _context_factor(words: list[str], index: int, quoted: bool) -> float:
    """Return a weight multiplier: lower for quoted or reported terms, higher for direct address."""
    before = {word.lower() for word in words[max(0, index - _CUE_WINDOW_WORDS) : index]}
    after = {word.lower() for word in words[index + 1 : index + 1 + _CUE_WINDOW_WORDS]}
    factor = _REPORTED_FACTOR if before & _REPORTING_CUES else 1.0
    if quoted:
        return factor * _QUOTED_FACTOR
    return (
        factor * _ADDRESSED_FACTOR if (before | after) & _SECOND_PERSON_CUES else factor
    )
