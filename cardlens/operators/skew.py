"""Hot key detection, and skew-aware joins and aggregations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import (
    Measured,
    fits_broadcast,
    as_dataframe,
    get_hot_key_threshold,
    measure,
    repartition_by_keys,
    estimate_num_partitions,
)
from cardlens.session import get_shuffle_partitions

_BUCKETS = 1 << 20
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Salted keys are hash-partitioned, so it takes several salts per task to balance the load.
_PARTS_PER_TASK = 8

FrameLike = DataFrame | Measured
Probe = FrameLike | bool


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task, as a ``table`` of hash ``bucket`` and salt count (``parts``).

    The number of buckets is fixed, so the table can be broadcast however many keys are hot. A key
    that shares a bucket with a hotter one gets the same salt count, which never changes a result.
    """

    keys: Sequence[str]
    table: DataFrame

    def with_parts(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add a column with the salt count of each row's key, or 1 if the key is not hot."""
        return self._join(df, "left", col_name).withColumn(
            col_name, F.coalesce(col_name, F.lit(1))
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in a hot bucket."""
        return self._join(df, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in a hot bucket."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str, parts: str | None = None) -> DataFrame:
        bucket = unique_column_name("bucket", df)
        table = self.table.toDF(bucket, parts or unique_column_name("parts", df))
        return df.join(
            F.broadcast(table), _hash_bucket(self.keys) == F.col(bucket), how
        ).drop(bucket)


def find_hot_keys(source: FrameLike, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that are too large for one task, or ``None`` if there are none.

    Counts are estimated from a sample. Misclassifying a key only changes how it is processed, never
    the result. Null is treated like any other key.
    """
    df = as_dataframe(source)
    threshold = get_hot_key_threshold(df.sparkSession)
    if isinstance(source, Measured) and source.rows <= threshold:
        return None
    hot_counts = _estimate_key_counts(df, keys).where(F.col("rows") > threshold)
    salt_counts = _max_salts_by_bucket(hot_counts, parts=_num_salts(F.col("rows"), df))
    return None if salt_counts is None else HotKeys(keys, salt_counts)


def balanced_join(
    facts: FrameLike,
    lookup: FrameLike,
    keys: Sequence[str],
    how: str = "inner",
    probe: Probe = True,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a smaller ``lookup`` on shared key columns, handling skewed keys.

    The lookup is broadcast if it is small enough. If Spark's estimate does not confirm that, the
    lookup is checkpointed and measured. If it is too large, a shuffle join is used: hot keys are
    salted, and only their matching rows on the other side are replicated for each salt.

    Hot keys are found by sampling. If the facts are costly to compute, ``probe`` can be a cheaper
    DataFrame with the same keys, or ``False`` if the facts cannot be skewed. ``tasks`` optionally
    sets the number of shuffle partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup rows of hot keys")
    lookup, can_broadcast = _check_lookup_size(lookup)
    left = as_dataframe(facts)
    right = as_dataframe(lookup)
    if can_broadcast:
        return left.join(F.broadcast(right), list(keys), how)
    hot_left = (
        None
        if probe is False
        else find_hot_keys(facts if probe is True else probe, keys)
    )
    hot_right = find_hot_keys(lookup, keys) if how == "inner" else None
    return _salted_join(
        left, _disable_broadcast(right), keys, how, hot_left, hot_right, tasks
    )


def fan_out(
    answers: DataFrame,
    askers: FrameLike,
    keys: Sequence[str],
    probe: Probe,
    tasks: int | None = None,
) -> DataFrame:
    """Inner-join ``answers`` to ``askers``, as a many-to-many variant of :func:`balanced_join`.

    The output can far exceed both inputs, so a key is salted by the product of its two row counts.
    """
    askers, can_broadcast = _check_lookup_size(askers)
    right = as_dataframe(askers)
    probe_df = answers if isinstance(probe, bool) else as_dataframe(probe)
    left_counts = _estimate_key_counts(
        probe_df.limit(0) if probe is False else probe_df, keys
    )
    # A key missing from the sample may still have as many rows as one sampled row represents.
    left_rows = F.coalesce("rows", F.lit(1 / _sample_fraction(right)))
    right_rows = F.col("count")
    hot_counts = (
        _count_by_key(right, keys)
        .where(right_rows > int(can_broadcast))
        .join(left_counts, ["bucket", "key"], "left")
        .where(left_rows * right_rows > get_hot_key_threshold(right.sparkSession))
    )
    # Salting both sides in proportion to their sizes minimizes row replication.
    num_salts = _num_salts(left_rows * right_rows, right)
    right_salts = F.least(
        right_rows, num_salts, F.ceil(F.sqrt(num_salts * right_rows / left_rows))
    )
    salt_counts = _max_salts_by_bucket(
        hot_counts, answers=F.ceil(num_salts / right_salts), askers=right_salts
    )
    if can_broadcast and salt_counts is None:
        return answers.join(F.broadcast(right), list(keys))
    if can_broadcast:
        answers = answers.join(F.broadcast(right), list(keys), "left_semi")
    else:
        right = _disable_broadcast(right)
    hot_keys_per_side = [
        (
            None
            if salt_counts is None
            else HotKeys(keys, salt_counts.select("bucket", side))
        )
        for side in ("answers", "askers")
    ]
    return _salted_join(answers, right, keys, "inner", *hot_keys_per_side, tasks)


def semi_join(facts: DataFrame, lookup: FrameLike, probe: Probe = True) -> DataFrame:
    """Return the facts that match a row of ``lookup`` on all of its columns."""
    keys = lookup if fits_broadcast(lookup) else as_dataframe(lookup).distinct()
    return balanced_join(facts, keys, as_dataframe(lookup).columns, "left_semi", probe)


def flag_matches(
    facts: DataFrame, lookup: DataFrame, flag_col: str, probe: Probe = True
) -> DataFrame:
    """Add a boolean column marking the facts that match a row of ``lookup`` on all of its columns.

    Nulls never match, and duplicates in ``lookup`` never multiply rows.
    """
    flags = lookup.distinct().withColumn(flag_col, F.lit(True))
    flagged = balanced_join(facts, flags, lookup.columns, "left", probe)
    return flagged.withColumn(flag_col, F.isnotnull(flag_col))


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a potentially high-cardinality ``aggregate`` whose groupings all include ``keys``.

    Partial aggregation of such groups saves little and fills the scanning task's memory. So non-hot
    keys are first repartitioned according to the row count, then aggregated with no further
    shuffle. Hot keys are aggregated without repartitioning. ``aggregate`` should expand rows with
    a generator, since Spark loses the output partitioning after a rollup or grouping sets.
    """
    num_partitions = estimate_num_partitions(df)
    hot_keys = None if num_partitions is None else find_hot_keys(df, keys)
    if hot_keys is None:
        return aggregate(repartition_by_keys(df, keys, num_partitions))
    non_hot_result = aggregate(
        repartition_by_keys(hot_keys.other_rows(df), keys, num_partitions)
    )
    return non_hot_result.unionByName(aggregate(hot_keys.hot_rows(df)))


def _check_lookup_size(lookup: FrameLike) -> tuple[FrameLike, bool]:
    """Return the lookup and whether it can be broadcast, measuring it unless its estimate fits."""
    can_broadcast = fits_broadcast(lookup)
    if can_broadcast or isinstance(lookup, Measured):
        return lookup, can_broadcast
    return _check_lookup_size(measure(lookup))


def _disable_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as a checkpoint keeps an estimate that could trigger a broadcast."""
    return lookup.hint("merge")


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(
        _hash_bucket(keys).alias("bucket"), F.xxhash64(*keys).alias("key")
    ).count()


def _sample_fraction(df: DataFrame) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(df.sparkSession))


def _estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = _sample_fraction(df)
    sample_counts = _count_by_key(df.select(*keys).sample(fraction, seed=0), keys)
    return sample_counts.select(
        "bucket", "key", (F.col("count") / fraction).alias("rows")
    )


def _num_salts(row_count: Column, df: DataFrame) -> Column:
    spark = df.sparkSession
    tasks = F.least(
        row_count / get_hot_key_threshold(spark), F.lit(get_shuffle_partitions(spark))
    )
    return F.ceil(tasks * _PARTS_PER_TASK)


def _max_salts_by_bucket(hot_counts: DataFrame, **parts: Column) -> DataFrame | None:
    """Return the maximum salt counts per bucket, or ``None`` if no key is hot."""
    max_exprs = [F.max(expr).cast("int").alias(name) for name, expr in parts.items()]
    salt_counts = measure(hot_counts.groupBy("bucket").agg(*max_exprs))
    return salt_counts.frame if salt_counts.rows else None


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: HotKeys | None,
    hot_right: HotKeys | None,
    tasks: int | None,
) -> DataFrame:
    if not hot_left and not hot_right:
        return repartition_by_keys(left, keys, tasks).join(
            repartition_by_keys(right, keys, tasks), list(keys), how
        )
    if any(
        left.schema[key].simpleString() != right.schema[key].simpleString()
        for key in keys
    ):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    salt_cols = []
    if hot_left:
        salt_cols.append(salt_col := unique_column_name("left_part", left, right))
        left, right = _add_salt(left, hot_left, salt_col), _explode_salts(
            right, hot_left, salt_col
        )
    if hot_right:
        salt_cols.append(salt_col := unique_column_name("right_part", left, right))
        left, right = _explode_salts(left, hot_right, salt_col), _add_salt(
            right, hot_right, salt_col
        )
    # Prevent constant folding: Catalyst would drop a constant join key, causing an extra shuffle.
    opaque_keys = {key: F.when(F.col(salt_col) >= 0, F.col(key)) for key in keys}
    # An explicit partition count stops AQE from coalescing small inputs that have large outputs.
    tasks, join_keys = tasks or get_shuffle_partitions(left.sparkSession), [
        *keys,
        *salt_cols,
    ]
    left, right = (
        side.withColumns(opaque_keys).repartition(tasks, *join_keys)
        for side in (left, right)
    )
    return left.join(right, join_keys, how).drop(*salt_cols)


def _add_salt(df: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    """Assign each row one of its key's salt values.

    Hashing the row spreads rows from the same partition, and the partition ID spreads exact
    duplicates. Unlike a random number, both are stable across task retries.
    """
    hashable_cols = [
        "`" + name.replace("`", "``") + "`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salt = F.when(F.col(salt_col) > 1, F.pmod(row_hash, F.col(salt_col))).otherwise(0)
    return hot_keys.with_parts(df, salt_col).withColumn(salt_col, salt.cast("int"))


def _explode_salts(df: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    """Replicate each row for every salt value its key has on the other side of the join."""
    all_salts = F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    return hot_keys.with_parts(df, salt_col).withColumn(salt_col, all_salts)
