"""Exactly-once micro-batch writes to warehouse tables.

After a restart, Spark replays the unfinished batch. Each table commits its last batch ID atomically
with the data, so a replayed batch is skipped for any table that has already committed it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardlens.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a named stream."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def mark(self) -> dict[str, int]:
        """The commit metadata that records this batch's ID in a table."""
        return {f"stream:{self.stream}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        last_batch_id = table.notes().get(f"stream:{self.stream}", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of {self.stream}, whose progress was lost"
            )
        return last_batch_id == self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows derived from this batch, unless the table has already committed it."""
        if not self.is_in(table):
            table.append(df, self.mark)


@dataclass(frozen=True)
class IncrementalAggregate:
    """Per-key aggregates, stored in a table to which each batch appends its partial aggregates.

    The table is the only state, so none accumulates on executors and old keys can still be updated.
    Partial aggregates are merged with ``combine`` on read and during periodic compaction.
    """

    table: str
    keys: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]]

    def add(
        self, warehouse: Warehouse, batch: MicroBatch, partials_df: DataFrame
    ) -> None:
        """Idempotently append a batch's partial aggregates, then compact the table if needed."""
        batch.append(warehouse[self.table], partials_df)
        warehouse[self.table].compact(combine=self.combined)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current aggregates, one row per key."""
        return self.combined(warehouse[self.table].read())

    def combined(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self.combine.items()
        ]
        return partials_df.groupBy(*self.keys).agg(*agg_exprs)


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, resuming from the named stream's checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the stream runs until it is stopped. Without
    one, it processes all available data and terminates. The checkpoint is stored in the warehouse,
    alongside the target tables.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.path}/_streams/{name}"
        )
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(MicroBatch(name, batch_id, batch_df))
        )
        .trigger(**trigger)
        .start()
    )
