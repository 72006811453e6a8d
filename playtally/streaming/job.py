"""Shared streaming job logic: startup, backlog processing, batch keys, arrival ordering and result finalization."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.functions import utc
from playtally.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from playtally.session import temporary_settings, get_unset_defaults
from playtally.sources.folders import Folder, cached
from playtally.sources.topics import FolderTopic, Topic
from playtally.streaming.state import CarryoverState

_log = logging.getLogger(__name__)


def _log_progress(query: StreamingQuery, last_logged: dict[str, str]) -> None:
    """Log non-empty batches that started after the query's timestamp in `last_logged`, and update that timestamp."""
    logged_until = last_logged.get(query.id, "")
    last_progress = query.lastProgress
    if last_progress is None or last_progress.timestamp == logged_until:
        return
    for progress in query.recentProgress:
        last_logged[query.id] = progress.timestamp
        if progress.timestamp > logged_until and progress.numInputRows:
            prefix = f"Query {query.id}, batch {progress.batchId}"
            _log.info(
                "%s: %d messages in %.1f s",
                prefix,
                progress.numInputRows,
                progress.batchDuration / 1000,
            )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Log progress until any query terminates, then stop the rest. If that query failed, raise its error."""
    last_logged: dict[str, str] = {}
    terminated = False
    try:
        while not terminated:
            terminated = any(query.awaitTermination(0.5) for query in reversed(queries))
            for query in queries:
                _log_progress(query, last_logged)
    finally:
        for query in reversed(queries):
            query.stop()


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its batch key.

    A retried batch has the same rows and the same key. Keys are unique, even across checkpoints, so sinks can
    use them for idempotent writes.
    """

    def process_with_key(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id:010d}")

    return df.writeStream.foreachBatch(process_with_key)


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one state store partition per core. The count is fixed when a query first starts."""
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


@dataclass(kw_only=True)
class StreamJob(ABC):
    """A job that reads a topic from its earliest message and records its progress under `checkpoint`."""

    source: Topic
    checkpoint: str
    interval: str = "1 minute"

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @abstractmethod
    def _writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, fully configured except for the trigger and checkpoint."""

    def _own_folder(self, name: str) -> Folder:
        """Return a subdirectory for data that must be retained or deleted together with the checkpoint."""
        return Folder(self.spark, self.checkpoint) / name

    def _settings(self) -> dict[str, str]:
        """Return this job's default Spark settings. Values set on the session take precedence."""
        return {}

    def start(self, until_caught_up: bool = False) -> list[StreamingQuery]:
        """Trigger a micro-batch every `interval`, or process only the current backlog if `until_caught_up` is set."""
        trigger = (
            {"availableNow": True}
            if until_caught_up
            else {"processingTime": self.interval}
        )
        with temporary_settings(
            self.spark, get_unset_defaults(self.spark, self._settings())
        ):
            return [
                self._launch(
                    writer.trigger(**trigger).option(
                        "checkpointLocation", self._own_folder(name).path
                    )
                )
                for name, writer in self._writers().items()
            ]

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start()

    def catch_up(self) -> None:
        """Process the messages that have arrived since the last run, then stop."""
        await_queries(self.start(until_caught_up=True))


@dataclass(kw_only=True)
class OrderedJob(StreamJob):
    """A job that requires messages in arrival order, tolerating up to `disorder` of lag between topic partitions.

    Messages that lag further would affect results that are already final. They are excluded and written to the
    `side_output` directory, which defaults to a subdirectory of the checkpoint.
    """

    disorder: timedelta = timedelta(minutes=1)
    side_output: str | None = None

    @cached_property
    def _frontier(self) -> CarryoverState:
        return CarryoverState(self._own_folder("frontier"), "complete_before timestamp")

    def _side_folder(self) -> Folder:
        return (
            Folder(self.spark, self.side_output)
            if self.side_output
            else self._own_folder("side_output")
        )

    def set_aside(self) -> DataFrame:
        """Read the excluded messages from the side output, each with its `reason`."""
        return self._side_folder().create().read(f"{MESSAGE_SCHEMA}, reason string")

    def _set_aside(self, messages: DataFrame, name: str) -> None:
        (self._side_folder() / name).publish(
            messages.select(*MESSAGE_COLUMNS, "reason")
        )

    def _stream(self) -> DataFrame:
        return self.source.stream()

    @abstractmethod
    def _process(self, messages: DataFrame, batch_key: str, watermark: Column) -> None:
        """Process a micro-batch. `watermark` is a lower bound on arrival times in later batches, initially null."""

    def _in_order(self) -> DataStreamWriter:
        """Return a writer that passes each micro-batch to `_process`, excluding out-of-order messages."""
        return foreach_batch_writer(self._stream(), self._admit)

    def _admit(self, batch_df: DataFrame, batch_key: str) -> None:
        arrived_at = F.col("arrived_at")
        is_message = F.isnotnull("seq")
        row_watermark = F.when(
            is_message, utc.subtract_interval(arrived_at, self.disorder)
        ).otherwise(arrived_at)
        saved_watermark = F.max("complete_before")
        aggs = (
            F.min(F.when(is_message, arrived_at)),
            saved_watermark,
            F.greatest(saved_watermark, F.max(row_watermark)),
        )
        with cached(batch_df) as messages:
            combined_df = messages.unionByName(
                self._frontier.read(before=batch_key), allowMissingColumns=True
            )
            min_arrival_micros, *watermark_micros = combined_df.agg(
                *map(F.unix_micros, aggs)
            ).first()
            previous_watermark, watermark = map(utc.from_micros, watermark_micros)
            if (
                None not in (min_arrival_micros, watermark_micros[0])
                and min_arrival_micros < watermark_micros[0]
            ):
                late_df = messages.filter(
                    is_message & (arrived_at < previous_watermark)
                )
                self._set_aside(
                    late_df.withColumn("reason", F.lit("out_of_order")),
                    f"{batch_key}-out-of-order",
                )
                _log.warning(
                    "Batch %s: messages came out of order and were set aside; allow more disorder.",
                    batch_key,
                )
                messages = messages.filter(arrived_at >= previous_watermark)
            self._process(messages, batch_key, watermark)
        self._frontier.replace(
            batch_key,
            self.spark.range(1, numPartitions=1).select(
                watermark.alias("complete_before")
            ),
        )


@dataclass(kw_only=True)
class ClockedJob(OrderedJob):
    """A job that emits results only once later arrivals advance the watermark past them.

    When a topic ends or goes idle, use `mark_complete` to advance the watermark instead.
    """

    def mark_complete(self, until: datetime) -> None:
        """Publish a heartbeat declaring that no message beyond the next batch arrived before `until`.

        With a rate limit, the next batch may not cover the whole backlog; see `finish`.
        """
        heartbeat = self.spark.range(1, numPartitions=1).select(
            utc.timestamp_literal(until).alias("arrived_at")
        )
        (self._own_folder("clock") / uuid.uuid4().hex).publish(heartbeat)

    def _stream(self) -> DataFrame:
        """Union the topic's messages with heartbeat rows, in which only `arrived_at` is set."""
        return self.source.stream().union(
            FolderTopic(self.spark, self._own_folder("clock").create().path).stream()
        )


@dataclass
class JobPipeline:
    """A sequence of jobs in which each stage reads the previous stage's output and has its own checkpoint."""

    stages: Sequence[StreamJob]

    @property
    def source(self) -> Topic:
        return self.stages[0].source

    def start(self) -> list[StreamingQuery]:
        return [query for stage in self.stages for query in stage.start()]

    def catch_up(self) -> None:
        for stage in self.stages:
            stage.catch_up()

    def mark_complete(self, until: datetime) -> None:
        for stage in self.stages:
            if isinstance(stage, ClockedJob):
                stage.mark_complete(until)


def finish(job: ClockedJob | JobPipeline, until: datetime) -> None:
    """Process the entire backlog, in multiple batches if rate limited, then finalize results up to `until`."""
    job.catch_up()
    job.mark_complete(until)
    job.catch_up()
