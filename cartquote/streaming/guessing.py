"""Raise alerts for households that enter many nonexistent discount codes."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartquote.functions.columns import named_columns
from cartquote.functions.text import normalize_text
from cartquote.plans.joins import make_key_filter
from cartquote.plans.scratch import materialize
from cartquote.sources.inputs import Source, read_inputs
from cartquote.sources.schemas import COUNT, ID, TEXT, TIME, schema_of
from cartquote.sources.stores import BatchLog
from cartquote.streaming.base import StreamJob

_WINDOW = "window(as_of, '60 minutes', '15 minutes')"
_ALERT_KEY = ["household_id", "window_start"]


class CodeGuessingStream(StreamJob):
    """Alerts when a household guesses ``min_codes`` or more distinct codes in a sliding window.

    Counts are stored per code and one-hour window, so late data can still trigger an alert.
    """

    streamed_tables = ("cart_codes",)

    def __init__(
        self, spark: SparkSession, source: Source, path: str, min_codes: int = 5
    ) -> None:
        super().__init__(spark, path)
        self.inputs = read_inputs(spark, source, "carts", "discount_codes")
        self.min_codes = min_codes
        self.listed: DataFrame | None = None
        key_fields = {"household_id": ID, "window_start": TIME}
        count_schema = schema_of(**key_fields, plain_code=TEXT, guesses=COUNT)
        alert_schema = schema_of(**key_fields, distinct_codes=COUNT, guess_count=COUNT)
        self.tallies = BatchLog(
            spark, f"{path}/tallies", count_schema, "household_id", _sum_guesses
        )
        self.store = BatchLog(
            spark, f"{path}/alerts", alert_schema, "household_id", _get_latest_alerts
        )

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        codes = self.inputs.discount_codes.selectExpr(
            f"{normalize_text('code')} AS plain_code"
        )
        self.listed = self.listed or materialize(codes.distinct())
        return super().start(*streams, **trigger)

    def changes(self, cart_codes: DataFrame) -> DataFrame:
        entered_codes = cart_codes.selectExpr(
            "cart_id", f"{normalize_text('code')} AS plain_code"
        )
        return entered_codes.where("plain_code != ''")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        guesses = materialize(self._guesses(batch))
        if not self.tallies.has_batch(batch_id):
            self.tallies.append(batch_id, guesses)
        household_filter = make_key_filter(guesses, "household_id")
        updated_keys = guesses.select(_ALERT_KEY).distinct()
        alerts = (
            self.tallies.read(
                lambda df: household_filter(df).join(
                    updated_keys, _ALERT_KEY, "left_semi"
                )
            )
            .groupBy(_ALERT_KEY)
            .agg(*named_columns(distinct_codes="count(*)", guess_count="sum(guesses)"))
            .where(f"distinct_codes >= {self.min_codes}")
        )
        self.store.append(batch_id, alerts)

    def _guesses(self, entered_codes: DataFrame) -> DataFrame:
        carts = make_key_filter(entered_codes, "cart_id")(self.inputs.carts)
        return _sum_guesses(
            entered_codes.groupBy("cart_id", "plain_code")
            .agg(*named_columns(guesses="count(*)"))
            .join(self.listed, "plain_code", "left_anti")
            .join(carts.dropna(subset=["household_id", "as_of"]), "cart_id")
            .selectExpr(
                "household_id",
                f"{_WINDOW}.start AS window_start",
                "plain_code",
                "guesses",
            )
        )


def _sum_guesses(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_ALERT_KEY, "plain_code").agg(
        *named_columns(guesses="sum(guesses)")
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert per key. Counts never decrease, so the maximum is the latest."""
    return alerts.groupBy(_ALERT_KEY).agg(
        *named_columns(
            distinct_codes="max(distinct_codes)", guess_count="max(guess_count)"
        )
    )
