"""Determine each cart's booking outcome from the cart and invoice streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.plans.joins import make_key_filter
from cartquote.plans.scratch import materialize
from cartquote.sources.inputs import Source, read_inputs
from cartquote.sources.schemas import COUNT, FLAG, ID, RANK, schema_of
from cartquote.sources.stores import BatchLog
from cartquote.streaming.base import StreamJob

# Dates are stored as days since the Unix epoch. These sentinels sort before and after any date.
_NEVER, _FOREVER = -(10**9), 10**9

# Each row is either a cart (null ``invoice_id``) or an invoice with its linked ``cart_id``.
_ROW_SCHEMA = schema_of(cart_id=ID, invoice_id=ID, day=RANK, batch=COUNT)

_CART_SCHEMA = schema_of(cart_id=ID, cart_day=RANK, is_late=FLAG)
_FIRST_INVOICE_SCHEMA = schema_of(lag_days=RANK, invoice_id=ID)
_OUTCOME_SCHEMA = StructType(
    [
        *_CART_SCHEMA,
        *schema_of(invoice_count=COUNT, first=_FIRST_INVOICE_SCHEMA, settled_late=FLAG),
    ]
)


class CartBookingStream(StreamJob):
    """Tracks the booking invoice count and first invoice for each cart that has a timestamp.

    An invoice books the cart that ``invoice_carts`` links it to if it is not voided and is dated
    0 to ``window_days`` days after the cart. The watermark trails the latest event date of the
    slower stream by ``lateness_days``. Rows are buffered until the watermark passes the end of
    their window. The cart's outcome is then stored and the row is evicted.

    Spark's built-in watermarking would silently drop late rows. This job records them in
    :meth:`late_rows` and merges them into the stored outcomes, which it flags as ``settled_late``.
    Invoices whose cart did not arrive on time are also retained for late matching. Only that flag
    depends on batch boundaries, restarts or the allowed lateness.
    """

    streamed_tables = ("carts", "invoices")

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        path: str,
        window_days: int = 7,
        lateness_days: int = 3,
    ) -> None:
        super().__init__(spark, path)
        self.links = read_inputs(spark, source, "invoice_carts").invoice_carts.dropna()
        self.window_days = window_days
        self.lateness_days = lateness_days
        self.waiting = BatchLog(
            spark, f"{path}/waiting", _ROW_SCHEMA, "day", self._still_waiting
        )
        self.late = BatchLog(spark, f"{path}/late", _ROW_SCHEMA, "cart_id")
        self.unmatched = BatchLog(spark, f"{path}/unmatched", _ROW_SCHEMA, "cart_id")
        self.store = BatchLog(
            spark, f"{path}/outcomes", _OUTCOME_SCHEMA, "cart_id", _aggregate_outcomes
        )

    def changes(self, carts: DataFrame, invoices: DataFrame) -> DataFrame:
        cart_events = carts.selectExpr(
            "cart_id", "unix_date(CAST(as_of AS DATE)) AS day"
        )
        invoice_events = invoices.selectExpr(
            "invoice_id", "voided_id", "unix_date(issued_date) AS day"
        )
        return union_all([cart_events, invoice_events]).where("day IS NOT NULL")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        prev_max_days = self.marks()
        max_day_exprs = {
            stream: f"greatest(max(IF({key} IS NULL, NULL, day)), {prev_max_days.get(stream, _NEVER)})"
            for stream, key in zip(self.streamed_tables, ("cart_id", "invoice_id"))
        }
        max_days = batch.agg(*named_columns(**max_day_exprs)).first().asDict()
        events = materialize(with_columns(self._linked(batch), batch=f"{batch_id}L"))
        is_late = events.day < self._watermark(prev_max_days)
        self.late.append_once(batch_id, events.where(is_late))
        self.waiting.append_once(batch_id, events.where(~is_late))

        outcomes, unmatched = self._close(
            self._watermark(max_days) - self.window_days, batch_id
        )
        self.unmatched.append_once(
            batch_id, with_columns(unmatched, batch=f"{batch_id}L")
        )
        self.set_marks(batch_id, **max_days)
        self.store.append(batch_id, _aggregate_outcomes(outcomes))

    def result(self) -> DataFrame:
        """Return outcomes for all carts, evaluating buffered carts as if no more data will arrive."""
        pending_outcomes, _ = self._close(_FOREVER, self.store.next_batch() - 1)
        return _format_outcomes(
            self.store.read(lambda stored: union_all([stored, pending_outcomes]))
        )

    def closed_carts(self) -> DataFrame:
        """Return the stored outcomes, which only late data can still change."""
        return _format_outcomes(self.store.read())

    def waiting_rows(self) -> DataFrame:
        """Return the carts and cart-linked invoices that are buffered for matching."""
        return _decode_dates(self.waiting.read())

    def late_rows(self) -> DataFrame:
        """Return the carts and cart-linked invoices that arrived behind the watermark."""
        return _decode_dates(self.late.read())

    def _watermark(self, max_days: dict[str, int]) -> int:
        return min(max_days.values(), default=_NEVER) - self.lateness_days

    def _still_waiting(self, events: DataFrame) -> DataFrame:
        return events.where(
            events.day >= self._watermark(self.marks()) - self.window_days
        )

    def _linked(self, batch: DataFrame) -> DataFrame:
        valid_invoices = (
            _filter_invoices(batch)
            .where("voided_id IS NULL")
            .select("invoice_id", "day")
        )
        linked = valid_invoices.join(
            make_key_filter(valid_invoices, "invoice_id")(self.links), "invoice_id"
        )
        return union_all(
            [batch.where("invoice_id IS NULL").select("cart_id", "day"), linked]
        )

    def _close(self, cutoff_day: int, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Finalize rows before ``cutoff_day`` and return the outcome deltas and unmatched invoices.

        A cart and an invoice that were never buffered together are joined when the later one is
        evicted or arrives late, so each such pair is counted exactly once.
        """
        is_ingested = f"batch <= {batch_id}"
        is_new = f"batch >= {self.store.next_batch()}"
        buffered, late = (
            log.read().where(is_ingested) for log in (self.waiting, self.late)
        )
        expired = buffered.where(f"day < {cutoff_day}")
        new_late_events = late.where(is_new)
        expired_carts = _select_carts(expired, is_late=False)
        new_carts = materialize(
            expired_carts.union(_select_carts(new_late_events, is_late=True))
        )

        cart_filter = make_key_filter(
            _filter_invoices(expired.union(new_late_events)), "cart_id"
        )
        stored_carts = materialize(
            self.store.read(cart_filter).select(_CART_SCHEMA.names)
        )
        on_time_carts = expired_carts.union(stored_carts.where("NOT is_late"))
        unmatched = materialize(
            _filter_invoices(expired).join(on_time_carts, "cart_id", "left_anti")
        )
        new_invoices = unmatched.union(_filter_invoices(new_late_events))
        stored_invoices = (
            _filter_invoices(late).union(self.unmatched.read()).where(f"NOT {is_new}")
        )
        deferred_invoices = make_key_filter(new_carts, "cart_id")(
            stored_invoices
        ).union(new_invoices)
        outcome_deltas = [
            with_columns(new_carts, invoice_count="0L", settled_late="is_late"),
            self._bookings(
                expired_carts, _filter_invoices(buffered), settled_late=False
            ),
            self._bookings(new_carts, deferred_invoices, settled_late=True),
            self._bookings(stored_carts, new_invoices, settled_late=True),
        ]
        return union_all(outcome_deltas), unmatched

    def _bookings(
        self, carts: DataFrame, invoices: DataFrame, settled_late: bool
    ) -> DataFrame:
        pairs = with_columns(carts.join(invoices, "cart_id"), lag_days="day - cart_day")
        return pairs.where(f"lag_days BETWEEN 0 AND {self.window_days}").selectExpr(
            *_CART_SCHEMA.names,
            "1L AS invoice_count",
            "struct(lag_days, invoice_id) AS first",
            f"{settled_late} AS settled_late",
        )


def _select_carts(events: DataFrame, is_late: bool) -> DataFrame:
    carts = events.where("invoice_id IS NULL")
    return carts.selectExpr("cart_id", "day AS cart_day", f"{is_late} AS is_late")


def _filter_invoices(events: DataFrame) -> DataFrame:
    return events.where("invoice_id IS NOT NULL")


def _aggregate_outcomes(gains: DataFrame) -> DataFrame:
    return gains.groupBy(_CART_SCHEMA.names).agg(
        *named_columns(
            invoice_count="sum(invoice_count)",
            first="min(first)",
            settled_late="max(settled_late)",
        )
    )


def _decode_dates(events: DataFrame) -> DataFrame:
    return events.selectExpr("cart_id", "invoice_id", "date_from_unix_date(day) AS day")


def _format_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(
        "cart_id",
        "invoice_count",
        "first.invoice_id AS first_invoice_id",
        "first.lag_days",
        "settled_late",
    )
