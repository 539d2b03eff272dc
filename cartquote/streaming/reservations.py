"""Streaming reservations that hold a discount code for the quoted household until a timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from cartquote.functions.clock import from_micros, interval_literal, to_micros
from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.plans.joins import broadcast_if_small, make_key_filter
from cartquote.plans.leases import with_leases
from cartquote.plans.scratch import materialize
from cartquote.plans.sweeps import get_max_rows_per_task
from cartquote.sources import files
from cartquote.sources.inputs import Source
from cartquote.sources.schemas import COUNT, TEXT, schema_of
from cartquote.sources.stores import BatchLog
from cartquote.streaming import claims
from cartquote.streaming.quotes import PricingStream

# Pickle the claims module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(claims)

_CODE_KEY = ("discount_id", "code")
_CLAIM_SCHEMA = schema_of(**dict.fromkeys(claims.Claim._fields, COUNT) | {"code": TEXT})
_DUE_SCHEMA = StructType([*_CLAIM_SCHEMA, *schema_of(watermark=COUNT)])
_ENDED_SCHEMA = StructType([*_CLAIM_SCHEMA, *schema_of(turn=COUNT)])

# In microseconds: a sentinel earlier than any timestamp, and the maximum pandas timestamp.
_NEVER = -(1 << 62)
_LAST_TIMER = (1 << 63) // 1000


class CodeReservationStream(PricingStream):
    """Maintains the reservations for each discount code.

    A cart with a household and a timestamp requests every code that grants it a discount. A request
    for an available code reserves it. Further requests from the holder are accepted, and the code
    is released ``timeout`` after the last one. Until then, requests from other households are
    refused. A refusal neither extends the reservation nor changes any quote.

    Requests must be processed in event-time order, so they are buffered in a table until the
    watermark (the latest cart time minus ``lateness``) passes them. They are then applied to
    Spark's keyed state, which holds one row and one timer per active reservation regardless of
    request volume. Requests that arrive behind the watermark are excluded and reported by
    :meth:`late_requests`.

    To handle skew, a code whose due requests exceed the per-task row limit is first pre-aggregated
    into reservations across the cluster. Its task then receives at most one row per elapsed
    ``timeout`` interval.
    """

    streamed_tables = ("carts",)

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        path: str,
        timeout: timedelta = timedelta(minutes=30),
        lateness: timedelta = timedelta(days=30),
    ) -> None:
        if timeout <= timedelta(0):
            raise ValueError("the timeout must be positive")
        super().__init__(spark, source, path)
        self.timeout, self.lateness = timeout, lateness
        self.store = BatchLog(
            spark, f"{path}/waiting", _CLAIM_SCHEMA, "reserved_at", self._not_yet_due
        )
        self.late = BatchLog(spark, f"{path}/late", _CLAIM_SCHEMA)
        self.ended = BatchLog(
            spark, f"{path}/reservations", _ENDED_SCHEMA, "reserved_at"
        )

    def changes(self, carts: DataFrame) -> DataFrame:
        return carts.dropna(subset=["household_id", "as_of"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        prev_watermark = self._watermark()
        batch_watermark_expr = to_micros(
            f"max(as_of) - {interval_literal(self.lateness)}"
        )
        (watermark,) = batch.selectExpr(
            f"greatest({batch_watermark_expr}, {prev_watermark}L)"
        ).first()
        requests = materialize(self._requests(batch))
        self.late.append_once(
            batch_id, requests.where(f"reserved_at < {prev_watermark}")
        )
        on_time = self._not_yet_due(requests)
        if watermark > prev_watermark:
            self._hand_over(self.store.read().unionByName(on_time), watermark, batch_id)
            self._advance_state()
        self.set_marks(batch_id, watermark=watermark, turns=self.ended.next_batch())
        self.store.append(batch_id, on_time.where(f"reserved_at >= {watermark}"))

    def result(self) -> DataFrame:
        """Return all reservations, computing unfinished ones as if no more carts will arrive."""
        pending = self._running().unionByName(self._condensed(self.store.read()))
        ordered = pending.repartition(*_CODE_KEY).sortWithinPartitions(
            _CLAIM_SCHEMA.names
        )
        return _format_reservations(
            self._ended().union(ordered.mapInPandas(claims.replay, _CLAIM_SCHEMA))
        )

    def ended_reservations(self) -> DataFrame:
        """Return reservations that expired before the watermark. Each is written once and is final."""
        return _format_reservations(self._ended())

    def running_reservations(self) -> DataFrame:
        """Return the reservations active at the watermark, which make up the entire keyed state."""
        return _format_reservations(self._running())

    def late_requests(self) -> DataFrame:
        """Return the requests excluded for arriving behind the watermark."""
        late = with_columns(
            self.late.read(), cart_id="first_cart_id", as_of=from_micros("reserved_at")
        )
        return late.select(*_CODE_KEY, "cart_id", "household_id", "as_of")

    def _requests(self, carts: DataFrame) -> DataFrame:
        ids_with_codes = (
            make_key_filter(carts, "cart_id")(self.inputs.cart_codes)
            .select("cart_id")
            .distinct()
        )
        granted = self.price(
            materialize(carts.join(ids_with_codes, "cart_id"))
        ).granted.where("code != ''")
        return granted.select(
            *_CODE_KEY,
            *named_columns(reserved_at=to_micros("as_of"), first_cart_id="cart_id"),
            "household_id",
            *named_columns(
                released_at=to_micros(f"as_of + {interval_literal(self.timeout)}"),
                accepted_count="1L",
                refused_count="0L",
            ),
        ).distinct()

    def _watermark(self) -> int:
        return self.marks().get("watermark", _NEVER)

    def _not_yet_due(self, requests: DataFrame) -> DataFrame:
        return requests.where(f"reserved_at >= {self._watermark()}")

    def _hand_over(self, buffered: DataFrame, watermark: int, batch_id: int) -> None:
        """Publish the due requests, plus a heartbeat row with an empty code to advance the timers."""
        if not files.exists(self.spark, f"{self.path}/due/{batch_id}"):
            zero_row = self.spark.range(1).select(
                named_columns(**dict.fromkeys(_CLAIM_SCHEMA.names, "0L"))
            )
            heartbeat = with_columns(
                zero_row, code="''", watermark=f"{min(max(watermark, 0), _LAST_TIMER)}L"
            )
            due = self._condensed(buffered.where(f"reserved_at < {watermark}"))
            files.publish_table(
                union_all([due, heartbeat]), f"{self.path}/due", batch_id
            )

    def _condensed(self, requests: DataFrame) -> DataFrame:
        """Pre-aggregate requests for hot keys into one claim per reservation, leaving others as is.

        The claim for an active reservation contains only the delta from these requests.
        """
        key_counts = requests.groupBy(*_CODE_KEY).count()
        hot_keys = key_counts.where(
            f"count > {get_max_rows_per_task(self.spark)}"
        ).drop("count")
        if hot_keys.isEmpty():
            return requests
        hot_keys = broadcast_if_small(materialize(hot_keys))
        join_cols = list(_CODE_KEY)
        running = with_columns(self._running(), accepted_count="0L", refused_count="0L")
        hot_claims = materialize(
            requests.unionByName(running).join(hot_keys, join_cols, "left_semi")
        )
        return requests.join(hot_keys, join_cols, "left_anti").unionByName(
            _build_reservations(hot_claims)
        )

    def _advance_state(self) -> None:
        """Process the published requests and fire the timers that the watermark has passed."""

        def write_batch(ended: DataFrame, state_batch_id: int) -> None:
            if self.ended.has_batch(state_batch_id):
                # Spark only updates the state when the batch output is consumed.
                ended.write.format("noop").mode("overwrite").save()
            else:
                self.ended.append(
                    state_batch_id, with_columns(ended, turn=f"{state_batch_id}L")
                )

        due = self.spark.readStream.schema(_DUE_SCHEMA).parquet(f"{self.path}/due/*")
        ended = (
            with_columns(due, watermark="timestamp_micros(watermark)")
            .withWatermark("watermark", "0 seconds")
            .groupBy(*_CODE_KEY)
            .applyInPandasWithState(
                claims.advance,
                _CLAIM_SCHEMA,
                _CLAIM_SCHEMA[2:],
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        writer = ended.writeStream.option("checkpointLocation", f"{self.path}/state")
        writer.foreachBatch(write_batch).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _ended(self) -> DataFrame:
        return (
            self.ended.read()
            .where(f"turn < {self.marks().get('turns', 0)}")
            .drop("turn")
        )

    def _running(self) -> DataFrame:
        if not (num_state_batches := self.marks().get("turns")):
            return files.create_empty_df(self.spark, _CLAIM_SCHEMA)
        state = self.spark.read.load(
            f"{self.path}/state", "statestore", batchId=num_state_batches - 1
        )
        return state.select("key.*", "value.groupState.*")


def _build_reservations(requests: DataFrame) -> DataFrame:
    interval_cols = ("reserved_at", "released_at")
    is_accepted = "household_id = lease.owner"
    return (
        with_leases(requests, _CODE_KEY, "household_id", interval_cols, "first_cart_id")
        .groupBy(*_CODE_KEY, "lease.start", "lease.label", "lease.owner", "lease.end")
        .agg(
            *named_columns(
                accepted_count=f"sum(IF({is_accepted}, accepted_count, 0))",
                refused_count=f"count_if(NOT {is_accepted})",
            )
        )
        .toDF(*_CLAIM_SCHEMA.names)
    )


def _format_reservations(reservations: DataFrame) -> DataFrame:
    return reservations.select(
        *_CODE_KEY,
        "first_cart_id",
        "household_id",
        *named_columns(
            reserved_at=from_micros("reserved_at"),
            released_at=from_micros("released_at"),
        ),
        "accepted_count",
        "refused_count",
    )
