"""Maintain a table of the latest quote for each household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.operators.quote import find_overflowed_carts
from cartquote.plans.joins import make_key_filter
from cartquote.plans.lookups import Lookups
from cartquote.plans.pricing import Pricing, get_normalized_carts, filter_inputs_by_cart
from cartquote.plans.scratch import materialize, scratch_scope
from cartquote.sources.inputs import Inputs
from cartquote.sources.schemas import CHECKED_QUOTE_SCHEMA, ID, TIME, schema_of
from cartquote.sources.stores import BatchLog

_SCHEMA = StructType([*schema_of(household_id=ID, as_of=TIME), *CHECKED_QUOTE_SCHEMA])
_CART_COLUMNS = ("household_id", "as_of", "cart_id")


class CurrentQuotes:
    """Store the quote for each household's latest cart, by timestamp then ID, excluding guests.

    Each current cart also has a marker row with a null ``product_id``, so a late-arriving older
    cart cannot replace it even if its quote is empty. A merge appends only the new quotes.
    Superseded rows are filtered out on read and physically removed during compaction.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchLog(
            spark, path, _SCHEMA, "household_id", _drop_superseded_carts
        )

    def read(self) -> DataFrame:
        """Return the current quote rows with each cart's household and timestamp."""
        return self.table.read().where("product_id IS NOT NULL").drop("is_overflow")

    def overflowed_carts(self) -> DataFrame:
        """Return the current carts whose quotes are incorrect due to numeric overflow."""
        return find_overflowed_carts(self.table.read())

    def merge(self, inputs: Inputs, lookups: Lookups | None = None) -> None:
        """Upsert the carts in ``inputs``, pricing only those that become current.

        Merges are atomic and idempotent, and batches may arrive out of order. Pass materialized
        ``lookups`` to reuse them across merges.
        """
        with scratch_scope():
            newer_carts_df = materialize(self._newer_carts(inputs))
            if not newer_carts_df.isEmpty():
                quotes_df = Pricing(
                    filter_inputs_by_cart(inputs, newer_carts_df), lookups
                ).checked_quotes
                updates_df = union_all(
                    [newer_carts_df, quotes_df.join(newer_carts_df, "cart_id")]
                )
                self.table.append(self.table.next_batch(), updates_df)

    def _newer_carts(self, inputs: Inputs) -> DataFrame:
        incoming_df = (
            get_normalized_carts(inputs)
            .where("household_id IS NOT NULL")
            .select(*_CART_COLUMNS)
        )
        household_filter = make_key_filter(incoming_df, "household_id")
        stored_df = self.table.read(
            lambda rows: household_filter(rows.where("product_id IS NULL"))
        )
        return (
            union_all(
                [
                    with_columns(incoming_df, is_stored="false"),
                    with_columns(stored_df, is_stored="true"),
                ]
            )
            .groupBy("household_id")
            .agg(*named_columns(latest="max(struct(as_of, cart_id, is_stored))"))
            .where("NOT latest.is_stored")
            .selectExpr("household_id", "latest.as_of", "latest.cart_id")
        )


def _drop_superseded_carts(rows: DataFrame) -> DataFrame:
    markers_by_household = rows.where("product_id IS NULL").groupBy("household_id")
    latest_carts_df = markers_by_household.agg(
        *named_columns(cart_id="max(struct(as_of, cart_id)).cart_id")
    )
    return rows.join(latest_carts_df, "cart_id", "left_semi").select(_SCHEMA.names)
