"""Byte-level context trees with escapes, as in prediction by partial matching (PPM, method C).

An n-gram is up to seven bytes packed into an integer after a leading 1 bit, oldest byte first.
``ngram >> 8`` is therefore its context, and the empty context is 1.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_ORDER = 6
_BYTES_AT_ONCE = 1 << 20
# ASCII digits, punctuation and case carry little signal for language identification.
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


def normalize_text(data: bytes) -> bytes:
    """Return the words of a UTF-8 text, ASCII-lowercased and each followed by a space."""
    return b" ".join([*data.translate(_LETTERS_ONLY).split(), b""])


def iter_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield packed n-grams and the indices of their source texts in bounded chunks.

    Each n-gram is a normalized byte plus the ``order`` preceding bytes. Texts are left-padded with
    spaces to provide the initial context.
    """
    padded = [b" " * order + normalize_text(data) for data in texts]
    offsets = np.cumsum([0, *map(len, padded)])
    buffer = np.frombuffer(b"".join(padded), np.uint8)
    is_text = np.ones(len(buffer), bool)
    is_text[offsets[:-1, None] + np.arange(order)] = False
    for start in range(order, len(buffer), _BYTES_AT_ONCE):
        end = min(start + _BYTES_AT_ONCE, len(buffer))
        ngrams = np.ones(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= buffer[start - lag : end - lag]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, end))
        )
        yield ngrams[is_text[start:end]], text_indices[is_text[start:end]]


class ContextTree(NamedTuple):
    """Static PPM model with code lengths, in bits, for observed n-grams and context escapes.

    After an escape, bytes seen in that context are excluded from the next shorter one. The bits
    saved by this exclusion depend only on the context, so they are included in ``escape_bits``.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from counts. ``ngrams`` must be sorted and include all their suffixes."""
        contexts, context_indices, escape_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts) + escape_counts
        probs = counts / totals[context_indices]
        backoff_probs = probs[np.searchsorted(ngrams, _drop_oldest_byte(ngrams))]
        excluded = np.bincount(
            context_indices, np.where(ngrams >> 8 == 1, 1 / 256, backoff_probs)
        )
        escape_bits = np.log2(totals / escape_counts) + np.log2(1 - excluded)
        return cls(ngrams, -np.log2(probs), contexts, escape_bits)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            seen, seen_bits = _look_up(self.grams, self.gram_bits, ngrams)
            bits[pending] += seen_bits
            pending, ngrams = pending[~seen], ngrams[~seen]
            bits[pending] += _look_up(self.contexts, self.escape_bits, ngrams >> 8)[1]
            is_unseen_byte = ngrams >> 8 == 1
            bits[pending[is_unseen_byte]] += 8
            pending = pending[~is_unseen_byte]
            ngrams = _drop_oldest_byte(ngrams[~is_unseen_byte])
        return bits


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams with their oldest byte removed."""
    markers = 1 << 8 * np.arange(MAX_ORDER + 1)
    marker = markers[np.searchsorted(markers, ngrams >> 8, side="right") - 1]
    return ngrams & (marker - 1) | marker


def _look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    found = keys[indices] == wanted
    return found, np.where(found, values[indices], 0.0)
