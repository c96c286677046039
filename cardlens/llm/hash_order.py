"""Compute per-group running totals in seeded hash order, for groups of any size.

Rows are ordered by a 64-bit hash whose leading bits partition each group into roughly equal ranges.
The first pass sums each range. The second computes running totals within each range and adds the
sum of the preceding ranges. This avoids a global sort and shuffles the rows only once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import measure
from cardlens.operators.skew import balanced_join
from cardlens.session import get_shuffle_partitions

_RANGES_PER_TASK = 4


class HashOrder:
    """Running totals of ``amount`` per ``group`` of ``frame``, ordered by the hash ``rank``.

    Null is treated as a regular group. The order of rows with equal rank is unspecified.
    """

    def __init__(self, frame: DataFrame, group: Column, rank: Column, amount: Column):
        self._range, self._rank, self._amount, self._before = (
            unique_column_name(prefix, frame)
            for prefix in ("range", "rank", "amount", "before")
        )
        num_bits = (
            _RANGES_PER_TASK * get_shuffle_partitions(frame.sparkSession)
        ).bit_length()
        leading_bits = F.shiftright(self._rank, 64 - num_bits).alias("bits")
        self._rows = frame.withColumns(
            {self._rank: rank, self._amount: amount}
        ).withColumn(self._range, F.struct(group.alias("group"), leading_bits))
        window = Window.partitionBy(f"{self._range}.group").orderBy(
            f"{self._range}.bits"
        )
        range_totals = self._rows.groupBy(self._range).agg(
            F.sum(self._amount).alias(self._amount)
        )
        self._ranges = measure(
            range_totals.withColumn(self._before, self._total_before(window))
        )

    def totals(self) -> DataFrame:
        """Return one row per ``group`` with the ``total`` of its amounts."""
        groups = self._ranges.frame.groupBy(F.col(self._range)["group"].alias("group"))
        return groups.agg(F.sum(self._amount).alias("total"))

    def with_place(self, output: str) -> DataFrame:
        """Add a struct of each row's ``amount`` and ``offset`` (its exclusive running total)."""
        local_offset = self._total_before(
            Window.partitionBy(self._range).orderBy(self._rank)
        )
        range_offsets = self._ranges.select(self._range, self._before)
        joined = balanced_join(
            self._rows.withColumn(output, local_offset),
            range_offsets,
            [self._range],
            "left",
            probe=False,
        )
        offset = F.col(self._before) + F.col(output)
        position = F.struct(F.col(self._amount).alias("amount"), offset.alias("offset"))
        temp_columns = (self._range, self._rank, self._amount, self._before)
        return joined.withColumn(output, position).drop(*temp_columns)

    def _total_before(self, window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(self._amount).over(cumulative_window) - F.col(self._amount)
