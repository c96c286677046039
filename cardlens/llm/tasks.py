"""Apply Python functions to text columns using Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BYTES_AT_ONCE = 1 << 20


def split_batches(batches: Iterable[pa.Array | pa.RecordBatch]) -> Iterator:
    """Recursively halve batches until each is at most 1 MiB or a single row, preserving order."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _BYTES_AT_ONCE:
            middle = len(batch) // 2
            yield from split_batches([batch[:middle], batch[middle:]])
        elif len(batch):
            yield batch


def map_slices(
    values: Column, function: Callable[[list], Iterable], result_type: str
) -> Column:
    """Apply a batch function that takes a list of values and returns one result per value.

    Only this column leaves the JVM, and only one small slice is converted to Python objects at a
    time. Structs are returned as tuples.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield pa.array(list(function(batch.to_pylist())), arrow_type)

    return apply_to_slices(values)


def map_values(
    values: Column, function: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply a scalar function to each value using :func:`map_slices`."""
    return map_slices(values, lambda batch: map(function, batch), result_type)
