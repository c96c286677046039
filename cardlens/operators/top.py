"""Top-N selection, over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``place``. Each task emits only its top N."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``n`` rows per partition before the shuffle, so a hot group is never
    shuffled in full. If ``n`` is too large for that optimisation, a separate pass applies the limit.
    """

    def limit_per_group(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = limit_per_group(with_partition_id, [*keys, "_task"]).drop(
            "_task", rank_col
        )
    return limit_per_group(df, keys)
