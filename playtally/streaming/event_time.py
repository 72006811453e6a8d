"""Event-time aggregations over one-minute tumbling windows, one-hour sliding windows and session windows.

An event is included only if its event time is within a tolerance of its arrival time, in either direction. This is
checked per message, so results don't depend on triggers and client clock skew can't advance the watermark.
"""

from abc import abstractmethod
from dataclasses import dataclass, field
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.analytics.metrics import revenue_or_zero
from playtally.analytics.sessions import SESSION_GAP, session_aggregates
from playtally.functions import money
from playtally.functions.events import (
    EVENT_TYPES,
    MATCH,
    PURCHASE,
    actor_id,
    is_event_type,
)
from playtally.operators.attribution import (
    activity_aggs,
    activity_rollup_aggs,
    country_or_unknown,
)
from playtally.operators.decoding import decode, may_be_type
from playtally.schemas import MESSAGE_SCHEMA
from playtally.session import temporary_settings, get_unset_defaults
from playtally.sources.folders import OwnedFolder, cached, create_empty_df
from playtally.streaming.job import ClockedJob, state_settings


def _interval(duration: timedelta) -> str:
    return f"{duration // timedelta(seconds=1)} seconds"


@dataclass(kw_only=True)
class EventTimeJob(ClockedJob):
    """Processes events that arrive within `allowance` of their event time and writes to the `output` directory."""

    output: str
    allowance: timedelta = timedelta(minutes=10)

    _event_types: ClassVar[tuple[str, ...]] = EVENT_TYPES
    _columns: ClassVar[tuple[str, ...]] = ("user_id", "user_a", "purchase_value")

    def _untimeliness(self) -> Column:
        """Return the reason an event is excluded ('untimed', 'late' or 'early'), or null if it is on time."""
        lag_micros = F.unix_micros("arrived_at") - F.unix_micros("event_time")
        limit = self.allowance // timedelta(microseconds=1)
        return (
            F.when(lag_micros.isNull(), "untimed")
            .when(lag_micros > limit, "late")
            .when(lag_micros < -limit, "early")
        )

    def _decoded(self, messages: DataFrame) -> DataFrame:
        return decode(
            messages, ["event_type", "event_time", *self._columns]
        ).withColumn("reason", self._untimeliness())

    def _timely(self, decoded_df: DataFrame) -> DataFrame:
        on_time_df = decoded_df.filter(
            F.isnull("seq") | (is_event_type(*self._event_types) & F.isnull("reason"))
        )
        event_time = F.coalesce("event_time", "arrived_at").alias("event_time")
        return on_time_df.select("seq", "event_type", event_time, *self._columns)

    def _counted(self, messages: DataFrame) -> DataFrame:
        """Return on-time events of this job's types, plus heartbeat rows as events with a null type."""
        return self._timely(
            self._decoded(
                messages.filter(F.isnull("seq") | may_be_type(*self._event_types))
            )
        )


@dataclass(kw_only=True)
class _WindowJob(EventTimeJob):
    """Writes each window once, when the watermark closes it; Spark then evicts the window's state.

    A watermark drops late rows without reporting which ones. The aggregation therefore runs as a separate query
    that receives only events guaranteed to be included, one batch at a time, through a staging directory.
    """

    _aggregation: StreamingQuery | None = field(default=None, init=False)
    _last_handed: OwnedFolder | None = field(default=None, init=False)

    @abstractmethod
    def _windows(self) -> DataFrame: ...

    def _watermarked(self) -> DataFrame:
        reader = self.spark.readStream.schema(
            self._counted(create_empty_df(self.spark, MESSAGE_SCHEMA)).schema
        )
        # An already aggregated batch may be deleted while the directory is being listed.
        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        # In the worst case, the latest event is early and the next one is late, each by the full allowance.
        delay = 2 * self.allowance + self.disorder + timedelta(seconds=1)
        return reader.parquet(self._own_folder("counted").create().path).withWatermark(
            "event_time", _interval(delay)
        )

    def _settings(self) -> dict[str, str]:
        return state_settings(self.spark) | {
            "spark.sql.streaming.pollingDelay": "200ms"
        }

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {"intake": self._in_order()}

    def start(self, until_caught_up: bool = False) -> list[StreamingQuery]:
        writer = self._windows().writeStream.option(
            "checkpointLocation", self._own_folder("windows").path
        )
        with temporary_settings(
            self.spark, get_unset_defaults(self.spark, self._settings())
        ):
            self._aggregation = writer.start(self.output, "parquet")
        try:
            return [self._aggregation, *super().start(until_caught_up)]
        except Exception:
            self._aggregation.stop()
            raise

    def _aggregate(self, events: DataFrame, batch_key: str) -> None:
        if self._last_handed and not self._last_handed.path.endswith(batch_key):
            self._last_handed.remove()
        self._last_handed = (self._own_folder("counted") / batch_key).publish(events)
        self._aggregation.processAllAvailable()
        if not self._aggregation.isActive:
            raise InterruptedError(
                "The aggregation was stopped before it had taken in the batch."
            )

    def _process(self, messages: DataFrame, batch_key: str, watermark: Column) -> None:
        self._aggregate(self._counted(messages), batch_key)

    def results(self) -> DataFrame:
        return self.spark.read.schema(self._windows().schema).parquet(self.output)


@dataclass(kw_only=True)
class MinuteTotals(_WindowJob):
    """Computes purchases, revenue and an exact active user count per minute.

    Messages that are late, early or missing an event time are also written to the side output.
    """

    def _windows(self) -> DataFrame:
        # Pre-aggregate by user to spread a busy minute across tasks and turn the distinct count into a plain count.
        return (
            self._watermarked()
            .groupBy(F.window("event_time", "1 minute"), actor_id().alias("user_id"))
            .agg(F.count("event_type").alias("events"), *activity_aggs())
            .filter("events > 0")
            .groupBy("window")
            .agg(*activity_rollup_aggs(), F.count("user_id").alias("distinct_users"))
            .select(
                F.col("window.start").alias("event_minute"),
                "purchase_count",
                revenue_or_zero(F.col("purchase_count"), F.col("revenue")).alias(
                    "total_revenue"
                ),
                "distinct_users",
            )
        )

    def _process(self, messages: DataFrame, batch_key: str, watermark: Column) -> None:
        decoded = self._decoded(messages.withColumn("text", F.col("payload")))
        with cached(
            decoded.withColumn(
                "payload", F.when(F.isnotnull("reason"), F.col("text"))
            ).drop("text")
        ) as events:
            self._set_aside(
                events.filter("seq IS NOT NULL AND reason IS NOT NULL"),
                f"{batch_key}-untimely",
            )
            self._aggregate(self._timely(events), batch_key)


@dataclass(kw_only=True)
class MinuteCountries(_WindowJob):
    """Computes purchases, revenue and matches per minute and country. The `countries` lookup has one row per user."""

    countries: DataFrame

    _event_types = (MATCH, PURCHASE)

    def _windows(self) -> DataFrame:
        # Pre-aggregate before the join to avoid skew: even the busiest account contributes one row per minute.
        return (
            self._watermarked()
            .groupBy(F.window("event_time", "1 minute"), actor_id().alias("user_id"))
            .agg(*activity_aggs())
            .filter("purchase_count + match_count > 0")
            .join(self.countries.select("user_id", "country"), "user_id", "left")
            .groupBy("window", country_or_unknown())
            .agg(*activity_rollup_aggs())
            .select(
                F.col("window.start").alias("event_minute"),
                "country",
                "purchase_count",
                "revenue",
                "match_count",
            )
        )


@dataclass(kw_only=True)
class SlidingRevenue(_WindowJob):
    """Computes purchases and revenue per product over windows of duration `length` that slide by `step`."""

    length: timedelta = timedelta(hours=1)
    step: timedelta = timedelta(minutes=15)

    _event_types = (PURCHASE,)
    _columns = ("product_id", "purchase_value")

    def _windows(self) -> DataFrame:
        return (
            self._watermarked()
            .groupBy(
                F.window("event_time", _interval(self.length), _interval(self.step)),
                "product_id",
            )
            .agg(
                F.count("event_type").alias("purchase_count"),
                money.total("purchase_value").alias("revenue"),
            )
            .filter("purchase_count > 0")
            .select(
                F.col("window.start").alias("window_start"),
                "product_id",
                "purchase_count",
                "revenue",
            )
        )


@dataclass(kw_only=True)
class Sessions(_WindowJob):
    """Groups each actor's events into play sessions, with at most `gap` between consecutive events."""

    gap: timedelta = SESSION_GAP

    def _settings(self) -> dict[str, str]:
        # Merge sessions within each partition first, so a shared account shuffles only a few rows.
        return {
            **super()._settings(),
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }

    def _windows(self) -> DataFrame:
        return (
            self._watermarked()
            .groupBy(
                actor_id().alias("user_id"),
                F.session_window("event_time", _interval(self.gap)),
            )
            .agg(*session_aggregates())
            # Heartbeats have no actor. Filtering on an aggregate blocks pushdown, so they still advance the watermark.
            .filter(F.when(F.col("user_id").isNotNull(), F.col("events")) > 0)
            .drop("session_window")
        )
