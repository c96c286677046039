"""Sort keys for selecting one full row per group with ``min``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_struct(*column_names: str) -> Column:
    """Build a struct that sorts by the given columns in order, ascending with nulls last.

    Unlike a ranking window, ``min`` over this struct is partially aggregated before the shuffle,
    so hot keys do not cause skew.
    """
    fields = []
    for name in column_names:
        fields += [F.isnull(name).alias(f"_{name}_is_null"), name]
    return F.struct(*fields)
