"""Temporary topics, folders and tables that let a plan run the same jobs as production."""

from datetime import datetime, timedelta
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.sources.event_table import ParquetEventTable
from playtally.sources.folders import create_scratch_folder
from playtally.sources.tables import create_namespace
from playtally.sources.topics import FolderTopic
from playtally.streaming.job import ClockedJob, JobPipeline, StreamJob

_WATERMARK_FLUSH_DELAY = timedelta(days=7)


class Workspace:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = create_scratch_folder(spark, "workspace")

    def path(self, name: str) -> str:
        return (self._folder / name).path

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, (self._folder / name).create().path)

    @cached_property
    def namespace(self) -> str:
        name = self._folder.path.rpartition("/")[2].replace("-", "_")
        create_namespace(self.spark, name, self.path("tables"))
        return name

    def table_name(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def event_table(self, initial_events: DataFrame | None = None) -> ParquetEventTable:
        """Create the game_events table if needed and append `initial_events`, if given."""
        table = ParquetEventTable(self.spark, self.table_name("game_events"))
        table.create()
        if initial_events is not None:
            table.add_events(initial_events)
        return table


def split_by_arrival_time(
    messages: DataFrame, num_batches: int
) -> tuple[list[DataFrame], datetime]:
    """Return batches that span equal arrival-time intervals, and a timestamp late enough to finalize all results."""
    arrival_micros = F.unix_micros("arrived_at")
    first, last = (
        micros or 0
        for micros in messages.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    bounds = [
        utc.from_micros(first + (last + 1 - first) * i // num_batches)
        for i in range(num_batches + 1)
    ]
    arrived_at = F.col("arrived_at")
    batches = [
        messages.filter((arrived_at >= start) & (arrived_at < end))
        for start, end in pairwise(bounds)
    ]
    return batches, utc.EPOCH + timedelta(microseconds=last) + _WATERMARK_FLUSH_DELAY


def replay(
    messages: DataFrame, job: StreamJob | JobPipeline, num_runs: int = 2
) -> None:
    """Replay recorded messages to a job in arrival order, stopping and restarting it between batches.

    The job needs a dedicated source topic, which is marked complete after the last batch.
    """
    batches, flush_time = split_by_arrival_time(messages, num_runs)
    for run, batch in enumerate(batches, start=1):
        job.source.send(batch, f"stretch-{run}")
        if run == num_runs and isinstance(job, ClockedJob | JobPipeline):
            if job.source.options:
                job.catch_up()  # Drain the rate-limited backlog so the completion marker isn't processed before it
            job.mark_complete(flush_time)
        job.catch_up()


def replay_live(messages: DataFrame, job: StreamJob, num_triggers: int) -> None:
    """Replay recorded messages to a job running on its processing-time trigger, one batch per trigger.

    The first batch is sent as a backlog before the job starts. Each later batch has to wait for the next trigger.
    """
    batches = [
        batch
        for batch in split_by_arrival_time(messages, num_triggers)[0]
        if not batch.isEmpty()
    ]
    query = None
    try:
        for batch_id, batch in enumerate(batches or [messages]):
            job.source.send(batch, f"stretch-{batch_id}")
            query = query or job.start()[-1]
            while not any(
                p.batchId == batch_id and "addBatch" in p.durationMs
                for p in query.recentProgress
            ):
                if query.awaitTermination(0.2):
                    raise InterruptedError(
                        "The job was stopped before it had read all messages."
                    )
    finally:
        if query:
            query.stop()
