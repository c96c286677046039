"""Finding, listing and replacing stretches of a text with built-in functions.

A span is a struct with at least ``start`` and ``end``. Arrays of spans are sorted by start, and
their spans may overlap.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.llm.columns import let, extract_matches, prefix_scan

# Put before each piece to decode, so that a piece may itself begin with U+FEFF.
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def find_match_spans(text: Column, pattern: str) -> Column:
    """The matches of a pattern that never matches nothing, as ``(start, end, value)``."""

    def locate(found: Column) -> Column:
        between = F.slice(F.split(text, pattern), 1, F.size(found))
        steps = F.zip_with(
            between, found, lambda gap, value: F.length(gap) + F.length(value)
        )
        located = F.zip_with(
            prefix_scan(steps, operator.add),
            found,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(found) > 0, located).otherwise(F.array())

    return let(extract_matches(text, pattern), locate)


def extract_gaps(text: Column, spans: Column) -> Column:
    """The uncovered text before each span, and then that after the last."""

    def cut(wide: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            chosen = F.substring(
                wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chosen), "UTF-32")

        starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        return F.zip_with(starts, F.array_append(spans["start"], F.length(text)), piece)

    # With four bytes to each code point, a piece is found without walking the text up to it.
    return let(F.encode(text, "UTF-32"), cut)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with ``replacement(span)`` in place of each span. Null stays null."""
    pieces = F.zip_with(
        extract_gaps(text, spans),
        F.transform(spans, lambda span: replacement(span)),
        lambda gap, inserted: F.concat_ws("", gap, inserted),
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without its spans. Null stays null."""
    return replace_spans(text, spans, lambda _: F.lit(""))


def kind_tag(span: Column) -> Column:
    """A placeholder such as ``[EMAIL]`` for a span that has a ``kind``."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
