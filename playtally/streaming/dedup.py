"""Deduplicate messages from a topic with at-least-once delivery."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.functions import utc
from playtally.sources.folders import cached
from playtally.sources.topics import Topic
from playtally.streaming.job import OrderedJob
from playtally.streaming.state import CarryoverState


@dataclass(kw_only=True)
class Deduplicator(OrderedJob):
    """Forwards each message to `sink` immediately, unless the same payload arrived within the TTL, `memory`.

    Unlike `dropDuplicatesWithinWatermark`, every occurrence refreshes the TTL, including dropped duplicates.
    State is keyed by the SHA-256 of the full payload and evicted once it can no longer match.
    """

    sink: Topic
    memory: timedelta = timedelta(minutes=10)

    @cached_property
    def _recent(self) -> CarryoverState:
        return CarryoverState(
            self._own_folder("recent"), "digest binary, arrived_at timestamp"
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {"dedup": self._in_order()}

    def _bursts(self, messages: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return each payload's first and last arrival per `memory`-sized time bucket. Only the first can be kept."""
        # Null payloads are never duplicates, so fall back to the unique seq as the deduplication key.
        digest = F.coalesce(
            F.unhex(F.sha2("payload", 256)), F.col("seq").cast("string").cast("binary")
        )
        return (
            messages.select(digest.alias("digest"), "arrived_at", "seq")
            .unionByName(state_df, allowMissingColumns=True)
            .groupBy(
                "digest",
                utc.period_number(
                    "arrived_at", self.memory // timedelta(seconds=1)
                ).alias("span"),
            )
            .agg(
                F.min(F.struct("arrived_at", "seq")).alias("first"),
                F.max("arrived_at").alias("arrived_at"),
            )
        )

    def _process(self, messages: DataFrame, batch_key: str, watermark: Column) -> None:
        with cached(self._bursts(messages, self._recent.read(batch_key))) as buckets:
            previous_arrival = F.lag("arrived_at").over(
                Window.partitionBy("digest").orderBy("span")
            )
            is_duplicate = previous_arrival >= utc.subtract_interval(
                "first.arrived_at", self.memory
            )
            deduplicated_df = buckets.select(
                "first.seq", is_duplicate.alias("repeats")
            ).filter("repeats IS NOT TRUE")
            self.sink.send(
                messages.join(deduplicated_df, "seq", "left_semi"), batch_key
            )

            unexpired_df = buckets.filter(
                F.col("arrived_at") >= utc.subtract_interval(watermark, self.memory)
            )
            self._recent.replace(batch_key, unexpired_df.select("digest", "arrived_at"))

    def results(self) -> DataFrame:
        return self.sink.read()
