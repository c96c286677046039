"""Skew-tolerant ranking, running totals and lag/lead over ordered groups of any size.

A window function sends each group to one task. Here only non-skewed groups are processed that way.
Groups with hot keys are range-partitioned into consecutive slices, each slice is windowed
independently, and a table with one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardlens.operators.sizing import (
    Measured,
    checkpoint,
    as_dataframe,
    get_hot_key_threshold,
    measure,
    repartition_by_keys,
    estimate_num_partitions,
)
from cardlens.operators.skew import find_hot_keys

_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``within`` evaluates it inside one slice, ``summary`` aggregates a slice, ``carried`` derives
    each slice's carry-over from the summaries, and ``combined`` merges that with the local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` from the start of the group through the current row, treating nulls as zero."""
    value_or_zero = F.coalesce(value, F.lit(0))
    return SlicedWindowFunction(
        within=lambda window: F.sum(value_or_zero).over(_cumulative_window(window, 0)),
        summary=lambda: F.sum(value_or_zero),
        carried=lambda total, summary_window: F.sum(total).over(
            _cumulative_window(summary_window, -1)
        ),
        combined=_add_carry,
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group as a 64-bit integer."""
    return running_sum(F.lit(1))


def dense_rank(*order_columns: str) -> SlicedWindowFunction:
    """Compute the dense rank within each group. ``order_columns`` must be the sort columns."""
    sort_key = F.struct(*order_columns)

    def summarize_slice() -> Column:
        return F.struct(
            F.count_distinct(sort_key).alias("size"),
            F.min_by(sort_key, _POSITION).alias("first"),
            F.max_by(sort_key, _POSITION).alias("last"),
        )

    def compute_rank_offset(own: Column, summary_window: WindowSpec) -> Column:
        continues_tie = own["first"].eqNullSafe(F.lag(own["last"]).over(summary_window))
        boundary_ties = F.sum(continues_tie.cast("int")).over(
            _cumulative_window(summary_window, 0)
        )
        return (
            F.sum(own["size"]).over(_cumulative_window(summary_window, -1))
            - boundary_ties
        )

    return SlicedWindowFunction(
        within=lambda window: F.dense_rank().over(window).cast("bigint"),
        summary=summarize_slice,
        carried=compute_rank_offset,
        combined=_add_carry,
    )


def previous(value: Column) -> SlicedWindowFunction:
    """Get the last non-null ``value`` before the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        summary=lambda: F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION))),
        carried=lambda last, summary_window: F.last(last, ignorenulls=True).over(
            _cumulative_window(summary_window, -1)
        ),
        combined=F.coalesce,
    )


def following(value: Column) -> SlicedWindowFunction:
    """Get the next row's ``value``, or null for a group's last row. ``value`` must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda: F.min_by(value, _POSITION),
        carried=lambda first, summary_window: F.lead(first).over(summary_window),
        combined=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ordered groups: ``whole`` holds the non-skewed groups and ``sliced`` the skewed ones.

    If the task count ``tasks`` is set, each slice is windowed in a separate task.
    """

    whole: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[Column | str]
    tasks: int | None = None

    def add(self, **columns: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        window = Window.partitionBy(*(self.keys or [_SLICE])).orderBy(*self.order)
        whole = self.whole.withColumns(
            {name: fn.within(window) for name, fn in columns.items()}
        )
        sliced = None if self.sliced is None else self._add_to_slices(columns)
        return replace(self, whole=whole, sliced=sliced)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving their order."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        whole = self.whole.drop(_SLICE)
        if self.sliced is None:
            return whole
        return whole.unionByName(self.sliced.drop(_SLICE, _POSITION))

    def _add_to_slices(self, columns: dict[str, SlicedWindowFunction]) -> DataFrame:
        join_key = F.struct(_SLICE, *self.keys).alias("_part")
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        # Only a slice's first and last group can cross a boundary, so it has at most two rows here.
        carry_df = (
            self.sliced.groupBy(_SLICE, *self.keys)
            .agg(*[fn.summary().alias(name) for name, fn in columns.items()])
            .withColumns(
                {
                    name: fn.carried(F.col(name), summary_window)
                    for name, fn in columns.items()
                }
            )
            .withColumn(
                "_is_cut", F.count("*").over(Window.partitionBy(*self.keys)) > 1
            )
            .where("_is_cut")
            .select(join_key, F.struct(*columns).alias("_carried"))
        )
        window = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)
        expressions = {
            name: fn.combined(fn.within(window), F.col("_carried")[name])
            for name, fn in columns.items()
        }
        sliced = self.sliced
        if self.tasks is not None:
            sliced = sliced.repartitionById(self.tasks, _SLICE)
        joined = sliced.select("*", join_key).join(
            F.broadcast(carry_df), "_part", "left"
        )
        return joined.withColumns(expressions).drop("_part", "_carried")


def ordered_groups(
    source: DataFrame | Measured, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Group rows by ``keys`` and order each group.

    The source is read more than once, so :func:`measure` it first unless it is a plain scan.
    """
    df = as_dataframe(source)
    num_partitions = estimate_num_partitions(source)
    hot_keys = find_hot_keys(source, keys)
    if hot_keys is None:
        return OrderedGroups(
            repartition_by_keys(df, keys, num_partitions), None, keys, order
        )
    sliced = _partition_into_slices(
        hot_keys.hot_rows(df), [*keys, *order], num_partitions
    )
    return OrderedGroups(
        repartition_by_keys(hot_keys.other_rows(df), keys, num_partitions),
        sliced,
        keys,
        order,
        num_partitions,
    )


def ordered_table(
    source: DataFrame | Measured, order: Sequence[Column | str]
) -> OrderedGroups:
    """Order an entire table as one group, using a single partition only if it is small enough."""
    table = source if isinstance(source, Measured) else measure(source)
    single_partition = table.frame.coalesce(1).withColumn(
        _SLICE, F.spark_partition_id()
    )
    if table.rows <= get_hot_key_threshold(table.frame.sparkSession):
        return OrderedGroups(single_partition, None, [], order)
    num_partitions = estimate_num_partitions(table)
    sliced = _partition_into_slices(table.frame, order, num_partitions)
    return OrderedGroups(single_partition.limit(0), sliced, [], order, num_partitions)


def with_place(
    source: DataFrame | Measured, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number as a 32-bit ``place`` column."""
    numbered = ordered_table(source, order).add(place=row_number()).rows()
    return numbered.withColumn("place", F.col("place").cast("int"))


def _partition_into_slices(
    df: DataFrame, order: Sequence[Column | str], num_slices: int | None
) -> DataFrame:
    range_args = order if num_slices is None else [num_slices, *order]
    # Break ties by input partition id so that long runs of equal rows are also split. Range bounds
    # are sampled, so checkpoint to ensure that every later read sees the same slices.
    return checkpoint(
        df.withColumn(_SLICE, F.spark_partition_id())
        .repartitionByRange(*range_args, _SLICE)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
