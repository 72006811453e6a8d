"""Sessionization: group each actor's events into play sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import money, utc
from playtally.functions.events import (
    MATCH,
    PURCHASE,
    actor_id,
    amount_paid,
    is_event_type,
)

SESSION_GAP = timedelta(minutes=30)
_COUNT_COLUMNS = ("events", "match_count", "purchase_count")


def session_aggregates() -> list[Column]:
    """Return aggregate expressions for a session's start and end times, event counts and revenue."""
    return [
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(is_event_type(MATCH)).alias("match_count"),
        F.count_if(is_event_type(PURCHASE)).alias("purchase_count"),
        money.total_or_zero(amount_paid()).alias("revenue"),
    ]


def play_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per actor (user_id) and session. Inactivity longer than `gap` starts a new session.

    An actor's events within a time bucket of width `gap` always share a session, so events are pre-aggregated per
    actor and bucket. Only those rows are sorted: at most 48 per account per day with the default gap.
    """
    gap_seconds = gap // timedelta(seconds=1)
    buckets = (
        events.filter(actor_id().isNotNull() & F.col("event_time").isNotNull())
        .groupBy(
            actor_id().alias("user_id"),
            utc.period_number("event_time", gap_seconds).alias("slot"),
        )
        .agg(*session_aggregates())
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    return (
        buckets.withColumn(
            "pause",
            utc.seconds_between(
                F.lag("session_end").over(user_window), "session_start"
            ),
        )
        .withColumn(
            "session", F.count_if(F.col("pause") > gap_seconds).over(user_window)
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            money.total("revenue").alias("revenue"),
        )
        .drop("session")
    )
