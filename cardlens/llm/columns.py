"""String and array column expressions that scale near-linearly with document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(text).cast("binary")


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches, or an empty array for null text."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return F.size(extract_matches(text, WORD)).cast("bigint")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes texts with duplicate or null ids.

    Keys sort by id, with null ids last.
    """
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst inlines a named column into the lambdas and filters that reference it, which would
    re-tokenize a document once per word. Binding it to a lambda variable prevents inlining.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan. ``combine`` must be associative with identity 0.

    Each pass doubles the stride, so the cost is O(n log n); repeated appends would cost O(n^2).
    """

    def apply_scan_pass(totals: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(total, F.zeroifnull(F.get(totals, i - stride))),
        )

    def scan(array: Column) -> Column:
        last_pass = F.floor(F.log2(F.greatest(F.size(array) - 1, F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_pass), array, apply_scan_pass)

    return let(values, scan)
