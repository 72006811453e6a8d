"""Link each purchase to the buyer's most recent preceding match.

A stream-stream join would pair every purchase of a shared account with every one of its recent matches, in a
single task. Instead, pending purchases and recent matches are kept in state and linked with an as-of join.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.analytics.engagement import explode_participants
from playtally.functions import utc
from playtally.functions.events import MATCH, PURCHASE, is_event_type
from playtally.operators.asof import asof_join
from playtally.sources.folders import Folder, cached
from playtally.streaming.event_time import EventTimeJob
from playtally.streaming.state import CarryoverState

LINK_SCHEMA = "seq bigint, user_id string, purchase_value double, match_seq bigint, seconds_after bigint, won boolean"
_TIMELINE_SCHEMA = (
    "user_id string, event_time timestamp, seq bigint, purchase_value double, "
    "match struct<seq: bigint, won: boolean>"
)


def build_timeline(events: DataFrame) -> DataFrame:
    """Return all purchases, plus the last `match` to end in each second for each player."""
    match_result = F.struct("seq", (F.col("winner") == F.col("player")).alias("won"))
    matches = explode_participants(events.filter(is_event_type(MATCH))).groupBy(
        F.col("player").alias("user_id"), "event_time"
    )
    purchases = events.filter(is_event_type(PURCHASE)).select(
        "user_id", "event_time", "seq", "purchase_value"
    )
    return purchases.unionByName(
        matches.agg(F.max(match_result).alias("match")), allowMissingColumns=True
    )


def link_purchases(timeline: DataFrame, tolerance: timedelta) -> DataFrame:
    """Join each purchase from `build_timeline` to the buyer's latest match that ended at most `tolerance` before it."""
    purchases = timeline.filter("match IS NULL").drop("match")
    matches = timeline.filter("match IS NOT NULL").select(
        "user_id", "event_time", "match"
    )
    return asof_join(
        purchases, matches, "user_id", "event_time", tolerance, "last"
    ).select(
        "seq",
        "user_id",
        "purchase_value",
        F.col("last.match.seq").alias("match_seq"),
        utc.seconds_between("last.event_time", "event_time")
        .cast("bigint")
        .alias("seconds_after"),
        "last.match.won",
    )


@dataclass(kw_only=True)
class PurchaseLinks(EventTimeJob):
    """Writes each on-time purchase exactly once, as soon as no earlier match can still arrive."""

    within: timedelta = timedelta(minutes=5)

    _event_types = (MATCH, PURCHASE)
    _columns = ("user_id", "user_a", "user_b", "winner", "purchase_value")

    @cached_property
    def _waiting(self) -> CarryoverState:
        return CarryoverState(self._own_folder("waiting"), _TIMELINE_SCHEMA)

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {"link": self._in_order()}

    def _process(
        self, messages: DataFrame, label: str, arrival_watermark: Column
    ) -> None:
        event_time = F.col("event_time")
        event_watermark = utc.subtract_interval(arrival_watermark, self.allowance)
        pending = self._waiting.read(label)
        with cached(self._counted(messages)) as events, cached(
            build_timeline(events).unionByName(pending)
        ) as timeline:
            finalized = timeline.filter(event_time < event_watermark)
            (Folder(self.spark, self.output) / label).publish(
                link_purchases(finalized, self.within)
            )
            retention_cutoff = F.nvl2(
                "match",
                utc.subtract_interval(event_watermark, self.within),
                event_watermark,
            )
            self._waiting.replace(
                label,
                timeline.filter(
                    retention_cutoff.isNull() | (event_time >= retention_cutoff)
                ),
            )

    def results(self) -> DataFrame:
        return Folder(self.spark, self.output).create().read(LINK_SCHEMA)
