"""Finding e-mail and IP addresses, card numbers and phone numbers with built-in functions."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.llm.spans import find_match_spans


class IdentifierRule(NamedTuple):
    """How a kind is found and checked, and the form in which equal ones compare equal.

    ``hint`` is a pattern that is quick to search for and occurs in every valid match.
    """

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        scaled = digit.cast("int") * (1 + place % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), operator.add) % 10 == 0
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# The look-behinds and possessive repeats change no match. They keep a very long run of letters or
# digits from taking quadratic time or overflowing the stack of Java's matcher.
IDENTIFIERS = {
    "email": IdentifierRule(
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    "ip": IdentifierRule(
        r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, F.lower
    ),
    "card": IdentifierRule(
        "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    "phone": IdentifierRule(
        r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}


def may_contain_identifier(text: Column) -> Column:
    """False for most texts without an identifier, and never for one with."""
    return text.rlike("[0-9@]")


def find_identifiers(text: Column) -> Column:
    """The ``(start, kind_no, end, kind, value)`` of each identifier, sorted.

    Each kind takes its leftmost matches without overlap. One that fails its check is dropped, and
    not searched for a shorter one. Spans of different kinds may overlap.
    """

    def of_kind(kind_no: int, kind: str) -> Column:
        rule = IDENTIFIERS[kind]

        def described(found: Column) -> Column:
            return F.struct(
                found["start"].alias("start"),
                F.lit(kind_no).alias("kind_no"),
                found["end"].alias("end"),
                F.lit(kind).alias("kind"),
                rule.canonical(found["value"]).alias("value"),
            )

        matched = find_match_spans(text, rule.pattern)
        valid = F.filter(matched, lambda found: rule.is_valid(found["value"]))
        return F.when(text.rlike(rule.hint), F.transform(valid, described)).otherwise(
            F.array()
        )

    return F.sort_array(
        F.concat(*[of_kind(*numbered) for numbered in enumerate(IDENTIFIERS)])
    )
