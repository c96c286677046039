"""Sentence segmentation and hashing of sentence windows within a single text."""

import re
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# A sentence ends at a line break, or at terminal punctuation followed by whitespace.
_SENTENCE = re.compile(
    r"""(?=\S)(?:[^.!?。！？\n]++|[.!?]++["'”’»)\]]*+(?=\S))*+"""
    r"""[.!?。！？]*+["'”’»)\]]*+\s*+"""
)
# Scripts written without spaces between words.
_UNSPACED = (
    r"\u0E00-\u109F\u1780-\u17FF"  # Thai, Lao, Tibetan, Myanmar, Khmer
    r"\u1950-\u19DF\u1A00-\u1AAF\u1B00-\u1B7F"  # Tai scripts, Buginese, Balinese
    r"\uA000-\uA4CF\uA980-\uA9FF\uAA60-\uAADF"  # Yi, Javanese, more Myanmar, Tai Viet
    r"\u3040-\u312F\u31A0-\u31FF\uFF66-\uFF9F\U0001AFF0-\U0001B16F"  # Kana, Bopomofo
    r"\u2E80-\u2FDF\u3005-\u3007\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"  # Han
)
_UNSPACED_CHARACTER = re.compile(f"[{_UNSPACED}]")
# In these scripts, a token is one character plus any trailing marks and punctuation.
_WORD = re.compile(rf"[^\s{_UNSPACED}]++|[{_UNSPACED}][^\w\s]*+")
_SPACED_WORD = re.compile(rf"(?:{_WORD.pattern})\s*+")

SPANS_TYPE = """array<struct<
    hash: bigint, check: int, start: int, end: int, repeats_own_text: boolean>>"""


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a window of consecutive sentences as a passage.

    A window needs at least ``sentences`` sentences and ``min_words`` words, which excludes short
    stock phrases. A window of ``long_words`` words qualifies regardless of sentence count, so a
    passage is detected even if its sentences are very long or its first and last sentences are
    joined to other text.

    Sentences longer than ``run_on_words`` words, common in transcripts, are split into clauses of
    up to ``clause_words`` words, each treated as a sentence. In such text, detection is guaranteed
    for passages of at least ``long_words + 2 * clause_words - 1`` words.

    In a script without spaces, such as Chinese, Japanese or Thai, each character counts as a word.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25
    run_on_words: int = 40
    clause_words: int = 13

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs a sentence and a word")
        if not 1 <= self.clause_words <= self.run_on_words:
            raise ValueError(
                "a clause needs a word, and cannot be longer than a sentence"
            )

    def spans(self, text: str) -> list[tuple[int, int, int, int, bool]]:
        """Return the shortest qualifying windows that start or end at each sentence.

        Together these cover every longer window. Each span has a 96-bit hash of its words, its
        offsets including trailing whitespace, and a flag for whether it occurred earlier in the
        same text. Such duplicates need no join, so their hash is 0 and overlapping ones are merged.
        """
        sentences = list(self._sentences(text))
        if not sentences:
            return []
        lengths, words = zip(*sentences)
        offsets = list(accumulate(lengths, initial=len(text) - len(text.lstrip())))
        normalised = [" ".join(sentence_words).encode() for sentence_words in words]
        word_offsets = list(accumulate(map(len, words), initial=0))
        windows = {
            (start, self._end(word_offsets, start)) for start in range(len(sentences))
        }
        windows |= {
            (self._first(word_offsets, end), end) for end in range(1, len(word_offsets))
        }
        spans, duplicates, seen = [], [], set()
        for start, end in sorted(windows):
            if start < 0 or end > len(sentences):
                continue
            digest = xxhash.xxh3_128_digest(b" ".join(normalised[start:end]))
            if digest not in seen:
                seen.add(digest)
                hashes = struct.unpack_from(">qi", digest)
                spans.append((*hashes, offsets[start], offsets[end], False))
            elif duplicates and start <= duplicates[-1][1]:
                duplicates[-1][1] = max(duplicates[-1][1], end)
            else:
                duplicates.append([start, end])
        return spans + [
            (0, 0, offsets[start], offsets[end], True) for start, end in duplicates
        ]

    def _sentences(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Yield the length and words of each sentence, splitting run-on sentences into clauses."""
        tokenise = _WORD.findall if _UNSPACED_CHARACTER.search(text) else str.split
        for sentence in _SENTENCE.findall(text):
            words = tokenise(sentence)
            if len(words) <= self.run_on_words:
                yield len(sentence), words
            else:
                offsets = list(
                    accumulate(map(len, _SPACED_WORD.findall(sentence)), initial=0)
                )
                for start, end in pairwise(self._clause_bounds(words)):
                    yield offsets[end] - offsets[start], words[start:end]

    def _clause_bounds(self, words: list[str]) -> list[int]:
        """Split after the minimum-hash word in each window (winnowing; Schleimer et al., 2003).

        Boundaries are content-defined, so a passage is split the same way wherever it appears.
        """
        hashes = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32)
        min_indices = sliding_window_view(hashes, self.clause_words).argmin(axis=1)
        return np.union1d(
            np.arange(len(min_indices)) + min_indices + 1, [0, len(words)]
        ).tolist()

    def _end(self, word_offsets: list[int], start: int) -> int:
        default_end = max(
            start + self.sentences,
            bisect_left(word_offsets, word_offsets[start] + self.min_words),
        )
        return min(
            default_end,
            bisect_left(word_offsets, word_offsets[start] + self.long_words),
        )

    def _first(self, word_offsets: list[int], end: int) -> int:
        default_start = min(
            end - self.sentences,
            bisect_right(word_offsets, word_offsets[end] - self.min_words) - 1,
        )
        return max(
            default_start,
            bisect_right(word_offsets, word_offsets[end] - self.long_words) - 1,
        )
