"""Equal-width histograms and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.skew import balanced_join

_EXACT_IN_DOUBLES = 2.0**52


def histogram(
    df: DataFrame,
    value: Column,
    bins: int,
    by: Sequence[str] = (),
    padding: float = 0.5,
) -> DataFrame:
    """Compute an equal-width histogram of integer values for each ``by`` group.

    Returns ``by``, ``bin_no``, ``low_edge``, ``high_edge`` and ``row_count``, including empty bins.
    The bins cover the group's range, extended by ``padding`` on each side if all values are equal.
    Bins include their lower edge, and only the last includes its upper edge. Nulls are ignored.

    The input is read twice, for the ranges and for the counts, and only counts are shuffled.
    """
    # Wrap the group keys in a struct to make the join null-safe.
    group = F.struct(*by) if by else F.struct(F.lit(0))
    values = df.select(
        group.alias("group"), value.cast("double").alias("value")
    ).dropna()
    margin = F.when(F.min("value") == F.max("value"), padding).otherwise(0.0)
    extent = F.struct(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    ).alias("extent")
    if by:
        with_extent = balanced_join(
            values, values.groupBy("group").agg(extent), ["group"]
        )
    else:
        with_extent = values.withColumn("extent", values.agg(extent).scalar())

    low = F.col("extent.low")
    high = F.col("extent.high")
    bin_no = F.col("bin_no")
    counts = (
        with_extent.withColumn("bin_no", _bin_number(F.col("value"), low, high, bins))
        .groupBy("group", "extent", "bin_no")
        .count()
        .groupBy("group", "extent")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    return counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *[F.col("group")[name].alias(name) for name in by],
        "bin_no",
        (low + (high - low) * (bin_no - 1) / bins).alias("low_edge"),
        (low + (high - low) * bin_no / bins).alias("high_edge"),
        F.coalesce(F.col("counts")[bin_no], F.lit(0)).alias("row_count"),
    )


def _bin_number(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the 1-based bin of an integer, using decimals where doubles could lose precision."""

    def decimal_offset(number: Column) -> Column:
        return number.try_cast("decimal(33,0)") - low.try_cast("decimal(33,0)")

    decimal_index = F.call_function(
        "div", decimal_offset(value) * bins, decimal_offset(high)
    )
    double_index = F.floor(F.try_divide((value - low) * bins, high - low))
    needs_decimal = (high - low) * bins > _EXACT_IN_DOUBLES
    # Fall back to the middle bin when all values are equal and the padding is lost to rounding.
    index = F.coalesce(
        F.when(needs_decimal, decimal_index), double_index, F.lit(bins // 2)
    )
    return F.least(index + 1, F.lit(bins)).cast("int")


def equal_width_bucket(df: DataFrame, column: str, labels: Sequence[str]) -> Column:
    """Bucket an integer column into equal-width ranges, with ``labels`` in ascending order.

    Inner boundaries are rounded down and belong to the higher bucket.
    """
    extent = df.agg(
        F.struct(F.min(column).alias("low"), F.max(column).alias("high"))
    ).scalar()
    low = extent["low"]
    span = extent["high"] - extent["low"]
    lower_buckets = [
        F.when(F.col(column) < low + F.floor(span * i / len(labels)), label)
        for i, label in enumerate(labels[:-1], start=1)
    ]
    return F.coalesce(*lower_buckets, F.lit(labels[-1]))
