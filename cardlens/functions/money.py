"""Column expressions for aggregating and formatting monetary amounts.

Amounts are summed as a *cents struct*: ``whole`` cents plus a remainder in ``millionths`` of a
cent, both integers stored as doubles. Addition is exact up to 2**53, so totals of up to 90 trillion
dollars are independent of partitioning and can be rounded without an epsilon. Unlike wide decimals
this uses primitive addition, and unlike longs it cannot overflow on an extreme amount.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

CENT_PARTS = ("whole", "millionths")
_MILLION = 1_000_000


def cents_from_parts(whole: Column, millionths: Column) -> Column:
    """Build a cents struct from whole cents and millionths of a cent."""
    return F.struct(whole.alias("whole"), millionths.alias("millionths"))


def to_cents(dollars: Column) -> Column:
    """Convert dollars to a cents struct, keeping fractional cents but not floating-point error."""
    return cents_from_parts(*_split_cents(dollars))


def _split_cents(dollars: Column) -> tuple[Column, Column]:
    whole = F.rint(dollars * 100)
    remainder = dollars.try_cast("decimal(22,8)") * 100 - whole.try_cast(
        "decimal(16,0)"
    )
    millionths = F.coalesce((remainder * _MILLION).cast("double"), F.lit(0.0))
    return whole, F.when(whole / 100 != dollars, millionths).otherwise(0.0)


def sum_cents(cents: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum non-null cents structs exactly, as an aggregate or over ``window`` if given."""
    cents_col = F.col(cents) if isinstance(cents, str) else cents
    sums = [F.sum(cents_col[part]) for part in CENT_PARTS]
    return cents_from_parts(
        *[total if window is None else total.over(window) for total in sums]
    )


def to_whole_cents(dollars: Column) -> Column:
    """Convert dollars to whole cents, rounding half away from zero."""
    whole = F.rint(dollars * 100)
    return F.when(whole / 100 == dollars, whole).otherwise(
        F.rint(F.round(dollars, 2) * 100)
    )


def to_dollars(cents: Column) -> Column:
    """Convert a cents struct to dollars, rounding half away from zero to the nearest cent."""
    return _rounded_dollars(*[cents[part] for part in CENT_PARTS])


def _rounded_dollars(whole: Column, millionths: Column) -> Column:
    sign = F.signum(whole * _MILLION + millionths)
    return (
        whole + sign * F.floor((sign * millionths + _MILLION / 2) / _MILLION) + 0.0
    ) / 100


def sum_dollars(dollars: Column) -> Column:
    """Sum a group's non-null amounts and round to the cent; return null if there are none."""
    return _rounded_dollars(*map(F.sum, _split_cents(dollars)))


def format_money(dollars: Column) -> Column:
    """Format an amount like ``-1,234.50``."""
    return F.format_number(dollars, 2)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is zero."""
    return F.try_divide(part * 100.0, whole)


def format_percent(share: Column) -> Column:
    """Format a percentage like ``7.50%``, rounding half up."""
    return F.when(share.isNotNull(), F.format_string("%.2f%%", share))
