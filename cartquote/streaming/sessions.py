"""Sessionization of each household's price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.clock import slot_start
from cartquote.functions.columns import with_columns, named_columns
from cartquote.sources.schemas import COUNT, ID, TIME, schema_of
from cartquote.sources.stores import BatchLog
from cartquote.streaming.base import StreamJob

SESSION_GAP_MINUTES = 30


class ShoppingSessionStream(StreamJob):
    """Maintains each household's sessions: sequences of carts at most 30 minutes apart.

    A late cart can extend a stored session or merge two. Spark's built-in session windows would
    either need a watermark for this or rewrite every session in every batch. Instead, each batch
    appends its own sessions, and the store merges them with existing ones on read and during
    compaction.
    """

    streamed_tables = ("carts",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = schema_of(
            household_id=ID,
            session_start=TIME,
            session_end=TIME,
            first_cart_id=ID,
            last_cart_id=ID,
            cart_count=COUNT,
        )
        self.store = BatchLog(
            spark, f"{path}/sessions", schema, "household_id", join_sessions
        )

    def changes(self, carts: DataFrame) -> DataFrame:
        return to_single_cart_sessions(carts, cart_count="1L")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.store.append(batch_id, join_sessions(batch))


def to_single_cart_sessions(carts: DataFrame, **count_exprs: str) -> DataFrame:
    """Create one session per cart with a household and timestamp, adding ``<name>_count`` columns."""
    return carts.dropna(subset=["household_id", "as_of"]).select(
        "household_id",
        *named_columns(session_start="as_of", session_end="as_of"),
        *named_columns(first_cart_id="cart_id", last_cart_id="cart_id", **count_exprs),
    )


def join_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a household's sessions that overlap or fall within the session gap, summing their counts.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This bounds the window's row count by the number of buckets, however active the household is.
    """
    buckets = _merge_sessions(
        with_columns(
            sessions, together=slot_start("session_start", SESSION_GAP_MINUTES)
        )
    )
    window_spec = "PARTITION BY household_id ORDER BY session_start"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prev_max_end = f"max(session_end) OVER ({window_spec} {preceding_frame})"
    flagged = with_columns(
        buckets,
        is_new=f"session_start > {prev_max_end} + INTERVAL {SESSION_GAP_MINUTES} MINUTES",
    )
    return _merge_sessions(
        with_columns(flagged, together=f"count_if(is_new) OVER ({window_spec})")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})" for name in sessions.columns if name.endswith("_count")
    }
    return (
        sessions.groupBy("household_id", "together")
        .agg(
            *named_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                first_cart_id="min(struct(session_start, first_cart_id)).first_cart_id",
                last_cart_id="max(struct(session_end, last_cart_id)).last_cart_id",
                **sum_exprs,
            )
        )
        .drop("together")
    )
