"""Point-in-interval range join that avoids a Cartesian product per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.ordered import ordered_groups, running_sum
from cardlens.operators.sizing import measure, write_out
from cardlens.operators.skew import fan_out

# Periods join to points in blocks of this size, so each period reads fewer than twice this many
# non-matching points.
_POINTS_PER_BLOCK = 32


def join_periods(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Inner join on equal ``keys`` and ``start <= at < end``. A null bound means unbounded.

    Points and bounds are sorted together and assigned a running count of points per key. Each
    period then covers a contiguous range of row numbers, which is fetched with an equi-join. The
    cost therefore scales with input and output size, even when a key is skewed on both sides.

    Rows with a null key or ``at`` never match, and duplicate rows produce duplicate matches. Apart
    from the join keys, the two sides must not share a column name.
    """
    point_events = points.dropna(subset=[*keys, at]).select(
        *keys,
        _bound_sort_key(at).alias("_moment"),
        F.struct(*_non_key_columns(points, keys)).alias("_point"),
    )
    is_empty = F.coalesce(F.col(start) >= F.col(end), F.lit(False))
    bound_events = periods.where(~is_empty).select(
        *keys,
        F.explode(F.array(_bound_sort_key(start, -1), _bound_sort_key(end, 1))).alias(
            "_moment"
        ),
        F.struct(*_non_key_columns(periods, keys)).alias("_period"),
    )
    is_point = F.isnotnull("_point")
    point_number = F.col("_number")
    events = measure(
        point_events.unionByName(bound_events, allowMissingColumns=True), write_out
    )
    sorted_events = ordered_groups(events, keys, ["_moment", is_point])
    # Materialize, since points with the same timestamp may be numbered differently on a task retry.
    numbered = write_out(
        sorted_events.add(_number=running_sum(is_point.cast("int"))).rows()
    )

    period_blocks = (
        numbered.where(~is_point)
        .groupBy(*keys, "_period")
        .agg(
            (F.min(point_number) + 1).alias("_low"),
            F.max(point_number).alias("_high"),
            (F.count("*") / 2).cast("bigint").alias("_copies"),
        )
        .where(F.col("_low") <= F.col("_high"))
        .withColumn(
            "_block", F.explode(F.sequence(_block_index("_low"), _block_index("_high")))
        )
    )
    point_blocks = numbered.where(is_point).select(
        *keys, "_point", point_number, _block_index("_number").alias("_block")
    )
    return (
        fan_out(point_blocks, period_blocks, [*keys, "_block"], probe=False)
        .where(point_number.between(F.col("_low"), F.col("_high")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*keys, "_point.*", "_period.*")
    )


def _bound_sort_key(column: str, null_order: int = 0) -> Column:
    """Build a sort key that orders a null bound before (-1) or after (1) all other values."""
    side = F.when(F.isnull(column), null_order).otherwise(0)
    return F.struct(side.alias("side"), F.col(column).alias("instant"))


def _non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def _block_index(column: str) -> Column:
    return F.floor(F.col(column) / _POINTS_PER_BLOCK)
