"""Streaming ingestion of new rows and edits into the curated tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.operators.sizing import checkpoint, measure
from cardlens.operators.skew import balanced_join
from cardlens.plans.edits.applying import store_edits
from cardlens.plans.loading import extracts
from cardlens.plans.loading.cleaning import TRANSACTION_COLUMNS, clean_transactions
from cardlens.session import run_concurrently
from cardlens.sources.schemas import TRANSACTION_FEED
from cardlens.sources.warehouse import Table, Warehouse, in_months, get_distinct_months
from cardlens.streaming.batches import MicroBatch, start_stream


def load_transaction_lines(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming JSON Lines to ``transactions``, or to ``quarantined_lines`` if invalid."""

    def write_batch(batch: MicroBatch) -> None:
        parsed_df = checkpoint(batch.rows)
        valid_df = clean_transactions(
            extracts.get_valid_rows(parsed_df, TRANSACTION_FEED), ["line_id"]
        )
        invalid_df = parsed_df.where(F.isnotnull("reason")).select(
            *lines.columns, "reason"
        )
        run_concurrently(
            parsed_df.sparkSession,
            lambda: batch.append(warehouse["transactions"], valid_df),
            lambda: batch.append(warehouse["quarantined_lines"], invalid_df),
        )

    # Only quarantined lines need the raw text, so null it out for valid lines after parsing.
    text_if_invalid = F.when(F.isnotnull("reason"), F.col("line_text"))
    stream_df = extracts.parse_feed(lines, TRANSACTION_FEED).withColumn(
        "line_text", text_if_invalid
    )
    return start_stream(
        "load_transaction_lines", stream_df, warehouse, write_batch, interval
    )


def deduplicate_transaction_stream(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming rows to ``transactions``, dropping duplicates however late they arrive.

    Deduplicates against the table itself, since no watermark could ever evict that state.
    Duplicates have the same date as the original, so only the batch's month partitions are scanned.
    """
    table = warehouse["transactions"]

    def write_batch(batch: MicroBatch) -> None:
        batch.append(table, _filter_new_transactions(table, batch.rows.distinct()))

    return start_stream(
        "drop_resent", clean_transactions(raw_df), warehouse, write_batch, interval
    )


def _filter_new_transactions(table: Table, transactions: DataFrame) -> DataFrame:
    if not table.exists():
        return transactions
    incoming = measure(transactions)
    pruned_df = table.read_with_keys().where(
        in_months(get_distinct_months(incoming.frame))
    )
    ids = incoming.select("transaction_id").distinct()
    matched_df = balanced_join(pruned_df, ids, ["transaction_id"], "left_semi")
    # Compare rows as structs for null-safe equality.
    row_struct = F.struct(*TRANSACTION_COLUMNS).alias("row")
    existing_df = matched_df.select(row_struct).distinct()
    return (
        incoming.frame.select("*", row_struct)
        .join(existing_df, "row", "left_anti")
        .drop("row")
    )


def apply_edits(
    edits: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge incoming edits into ``customers``, regardless of arrival order.

    Micro-batches use the same write path as batch edits, so a late edit cannot overwrite a newer one
    from the stream or the desk, and ``accepted_edits`` and ``refused_edits`` record each edit once.
    """
    tables = [
        warehouse[name] for name in ("customers", "accepted_edits", "refused_edits")
    ]

    def write_batch(batch: MicroBatch) -> None:
        if not all([batch.is_in(table) for table in tables]):
            store_edits(warehouse, batch.rows, batch.mark)

    return start_stream("apply_edits", edits, warehouse, write_batch, interval)
