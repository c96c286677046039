"""Column expressions for dates, timestamps, ``yyyyMMdd`` day keys and ``yyyyMM`` month keys.

Keys have four-digit years, so they sort and compare chronologically.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_COMPLETE = _ISO_DATE + r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_ISO_INSTANT = _ISO_DATE + r"(T\d\d(:\d\d(:\d\d([.,]\d+)?)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
# Insert the date and time separators that the ISO 8601 basic format omits.
_ISO_SEPARATORS = {
    r"\A(\d{4})(\d\d)(\d\d)(?=T|\z)": "$1-$2-$3",
    r"(T\d\d)(\d\d)": "$1:$2",
    r"(T\d\d:\d\d)(\d\d)": "$1:$2",
}

# Year, month and day as entered at the service desk. Two-digit months are tried first.
_INPUT_DATE = r"\A([0-9]{4})(1[0-2]|0?[1-9])(3[01]|[12][0-9]|0?[1-9])\z"


def day_key_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a day key from integers; null unless they form a valid date in years 1000 to 9999."""
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        F.when(month == 2, is_leap.cast("int") + 28)
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = (
        year.between(1000, 9999) & month.between(1, 12) & day.between(1, days_in_month)
    )
    return F.when(is_valid, (year * 10000 + month * 100 + day).cast("string"))


def typed_day_key(text: Column) -> Column:
    """Parse user-entered digits into a day key, allowing one- or two-digit months and days.

    The ambiguous ``2024111`` resolves to 1 November, while ``2024110`` can only be 10 January.
    """
    date_str = F.when(
        text.rlike(_INPUT_DATE), F.regexp_replace(text, _INPUT_DATE, "$1-$2-$3")
    )
    return F.when(~text.startswith("0"), day_key(date_str.try_cast("date")))


def day_key(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(date.cast("string"), F.lit("-"), F.lit(""))


def parse_day_key(key: Column) -> Column:
    """Parse a day key into a date."""
    parts = [
        F.substring(key, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    ]
    return F.when(F.length(key) == 8, F.concat_ws("-", *parts)).try_cast("date")


def day_key_to_month_key(key: Column) -> Column:
    """Truncate a day key to its month key."""
    return F.substring(key, 1, 6)


def month_key(year: Column, month: Column) -> Column:
    """Build a ``yyyyMM`` key from a year and a one- or two-digit month."""
    return F.concat(year.cast("string"), F.lpad(month.cast("string"), 2, "0"))


def month_of_year(key: Column) -> Column:
    """Extract the month number (1 to 12) from a day key or month key."""
    return F.substring(key, 5, 2).try_cast("int")


def month_index(key: Column) -> Column:
    """Convert a day or month key to months since year 0, for arithmetic across year boundaries."""
    return F.substring(key, 1, 4).try_cast("int") * 12 + month_of_year(key) - 1


def month_index_to_key(index: Column) -> Column:
    """Convert a :func:`month_index` value back to a month key."""
    return month_key(F.floor(index / 12), index % 12 + 1)


def month_name(month: Column) -> Column:
    """Return the full English name for a month number (1 to 12)."""
    first_day = F.make_date(F.lit(2000), F.when(month.between(1, 12), month), F.lit(1))
    return F.date_format(first_day, "MMMM")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time into a timestamp, assuming UTC without an offset.

    A plain cast would use the session time zone and would also accept partial values such as
    ``2024`` or ``10:30``, so the string is validated and normalized first.
    """
    iso = F.translate(text, " ,", "T.")
    for pattern, replacement in _ISO_SEPARATORS.items():
        iso = F.regexp_replace(iso, pattern, replacement)
    with_hour = F.regexp_replace(
        F.when(iso.rlike(_ISO_INSTANT), iso), r"\A.{10}\z", "$0T00"
    )
    with_minutes = F.regexp_replace(with_hour, r"T\d\d(?!:)", "$0:00")
    with_seconds = F.regexp_replace(with_minutes, r"T\d\d:\d\d(?!:)", "$0:00")
    with_offset = F.regexp_replace(with_seconds, r"T[0-9:.]++\z", "$0Z")
    return (
        F.when(text.rlike(_ISO_COMPLETE), text)
        .otherwise(with_offset)
        .try_cast("timestamp")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
