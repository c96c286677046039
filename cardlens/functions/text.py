"""Parsing and formatting of names, addresses, phone numbers and numeric strings.

Only ASCII characters count as digits or whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and line breaks that ``trim`` leaves."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def title_name(name: Column) -> Column:
    """Capitalize each space-separated word: ``mary ANNE-marie`` becomes ``Mary Anne-marie``."""
    return F.initcap(F.lower(name))


def capitalized(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest: ``mary ANN`` becomes ``Mary ann``."""
    lowered = F.lower(text)
    return F.concat(F.upper(F.substring(lowered, 1, 1)), F.substr(lowered, F.lit(2)))


def display_name(
    first: Column, middle: Column, last: Column, separator: str = "\n"
) -> Column:
    """Concatenate first, middle and last names into a chart label; null if any part is null."""
    return F.concat(first, F.lit(separator), middle, F.lit(separator), last)


def street_address(apartment: Column, street: Column) -> Column:
    """Concatenate apartment and street with a comma, omitting a null part and the comma."""
    return F.concat_ws(",", apartment, street)


def format_phone(phone: Column, area_code: Column | None = None) -> Column:
    """Format a phone and optional area code as ``(ddd)ddd-dddd``; null unless ten digits in all."""
    full_number = (
        phone if area_code is None else F.concat(area_code.cast("string"), phone)
    )
    digits = F.regexp_replace(full_number, "[^0-9]+", "")
    return F.when(
        F.length(digits) == 10, F.regexp_replace(digits, "^(...)(...)", "($1)$2-")
    )


def spelled_integer(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring surrounding whitespace; return null if invalid."""
    return F.when(text.rlike(r"\A\s*+[+-]?[0-9]++\s*+\z"), text).try_cast("int")


def open_ended_count(text: Column) -> Column:
    """Parse a count whose top bucket has a trailing plus sign: ``3+`` becomes 3."""
    return spelled_integer(F.regexp_replace(text, r"\A([0-9]*+)\+", "$1"))
