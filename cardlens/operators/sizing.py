"""Checkpointing, and the size checks that drive join strategy and partitioning."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cardlens.session import new_scratch_path, get_shared_folder, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.cardlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
TASK_ROWS_SETTING = "spark.cardlens.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Spark compares its broadcast threshold with compressed file sizes; uncompressed rows are larger.
_COMPRESSION_RATIO = 4


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with upper bounds on its row count and uncompressed size."""

    frame: DataFrame
    rows: int
    plain_bytes: int

    def select(self, *columns: Column | str) -> "Measured":
        """Rename or drop columns, keeping the size bounds."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter rows, keeping the size bounds."""
        return replace(self, frame=self.frame.where(condition))

    def distinct(self) -> "Measured":
        """Deduplicate rows, keeping the size bounds."""
        return replace(self, frame=self.frame.distinct())

    def subset(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply ``transform``, which may only drop rows and columns so the size bounds hold."""
        return replace(self, frame=transform(self.frame))

    def reduced(self, keys: Sequence[str], **aggregates: Column) -> "Measured":
        """Aggregate to one row per key. Each aggregate must pick a value from a separate column."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return replace(self, frame=self.frame.groupBy(*keys).agg(*agg_exprs))


def as_dataframe(source: DataFrame | Measured) -> DataFrame:
    """Return ``source`` as a DataFrame, unwrapping it if it is :class:`Measured`."""
    return source.frame if isinstance(source, Measured) else source


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_out(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but materialize as Parquet, for use in iterative algorithms.

    A checkpoint keeps Spark's size estimate, which every further join multiplies. After a few
    iterations the number is so large that planning stalls. Parquet resets it to the actual size.
    """
    path = new_scratch_path(frame.sparkSession, "pass")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def measure(
    frame: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> Measured:
    """Materialize the DataFrame in the shared folder, counting rows and bytes in the same pass."""
    row_bytes = sum((_field_bytes(field) for field in frame.schema), F.lit(8))
    metrics = Observation()
    observed = frame.observe(
        metrics, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    return Measured(store(observed), metrics.get["rows"], metrics.get["bytes"] or 0)


def _field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return (
            F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0)) + 8
        )
    return 8


def fits_broadcast(source: DataFrame | Measured) -> bool:
    """Check whether the measured size, or else Spark's estimate, is within the broadcast threshold.

    Spark's estimate assumes one element per array or map, so it is not trusted for such schemas.
    """
    frame = as_dataframe(source)
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if isinstance(source, Measured):
        return source.plain_bytes <= threshold * _COMPRESSION_RATIO
    if any("array<" in dtype or "map<" in dtype for _, dtype in frame.dtypes):
        return False
    return (
        int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_num_partitions(source: DataFrame | Measured) -> int | None:
    """Return the partition count for sorting or grouping ``source``, or ``None`` if one is enough.

    By default Spark caps the partition count and coalesces by compressed size, so one task can get
    millions of highly compressible rows. An unmeasured DataFrame triggers a count.
    """
    spark = as_dataframe(source).sparkSession
    row_count = source.rows if isinstance(source, Measured) else source.count()
    required = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(required, get_shuffle_partitions(spark)) if required > 1 else None


def repartition_by_keys(
    frame: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Hash-partition by ``keys``, or return ``frame`` unchanged if ``partitions`` is ``None``."""
    return frame if partitions is None else frame.repartition(partitions, *keys)
