"""Maintain the once-per-day redemption index from the invoice and invoice item streams."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartquote.functions.columns import with_columns, named_columns
from cartquote.operators.pruning import (
    get_billed_discounts,
    explode_by_holder,
    filter_valid_invoices,
)
from cartquote.session import with_settings
from cartquote.sources.inputs import Source, read_inputs
from cartquote.sources.schemas import COUNT, DAY, ID, TEXT, schema_of
from cartquote.sources.stores import BatchLog
from cartquote.streaming.base import StreamJob

# Late data is always accepted, so state grows without bound. RocksDB keeps it off the heap, and
# changelog checkpointing persists only the changes from each micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RedemptionIndexStream(StreamJob):
    """Counts the invoices that redeemed each once-per-day discount, by date and holder.

    An item can arrive at any time before or after its invoice, so both are buffered in
    stream-stream join state. Only valid invoices and deduplicated once-per-day items are buffered.
    """

    streamed_tables = ("invoices", "invoice_items")

    def __init__(self, spark: SparkSession, source: Source, path: str) -> None:
        super().__init__(spark, path)
        self.discounts = read_inputs(spark, source, "discounts").discounts
        schema = schema_of(
            issued_date=DAY,
            discount_id=ID,
            holder_type=TEXT,
            holder_id=ID,
            invoice_count=COUNT,
            first_invoice_id=ID,
        )
        self.store = BatchLog(
            spark, f"{path}/index", schema, "issued_date", _aggregate_invoice_counts
        )

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        # The query copies the session config on start, so it is safe to restore it immediately.
        with with_settings(self.spark, _STATE_SETTINGS):
            return super().start(*streams, **trigger)

    def changes(self, invoices: DataFrame, invoice_items: DataFrame) -> DataFrame:
        items = get_billed_discounts(
            invoice_items, self.discounts, "once_per_day"
        ).dropDuplicates()
        return explode_by_holder(
            items.join(filter_valid_invoices(invoices), "invoice_id")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        new_entries = with_columns(
            batch, invoice_count="1L", first_invoice_id="invoice_id"
        )
        self.store.append(batch_id, _aggregate_invoice_counts(new_entries))


def _aggregate_invoice_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(
        "issued_date", "discount_id", "holder_type", "holder_id"
    ).agg(
        *named_columns(
            invoice_count="sum(invoice_count)", first_invoice_id="min(first_invoice_id)"
        )
    )
