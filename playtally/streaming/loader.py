"""Streaming jobs that load a topic into the event table, the post-match report table or another topic."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.analytics.postmatch import PostmatchTable
from playtally.operators.decoding import decode, match_sides
from playtally.operators.maintenance import merge_missing
from playtally.sources.event_table import EventTable, IcebergEventTable
from playtally.sources.folders import OwnedFolder
from playtally.sources.topics import Topic
from playtally.streaming.job import StreamJob, foreach_batch_writer


@dataclass(kw_only=True)
class TableLoader(StreamJob):
    """Appends exactly one row per message to an event table, which is created if missing and may already hold data.

    Iceberg appends are already atomic and idempotent. For Parquet, Spark's file sink gives those guarantees only
    by hiding all files that it didn't write. Parquet rows are therefore tagged with their batch label, and a
    retried batch appends only the missing rows.
    """

    table: EventTable
    interval: str = "30 seconds"
    _last_attempt: OwnedFolder | None = field(default=None, init=False)

    def _writers(self) -> dict[str, DataStreamWriter]:
        self.table.create()
        fields = self.table.wire_fields()
        events = decode(self.source.stream().select("payload"), list(fields), fields)
        if isinstance(self.table, IcebergEventTable):
            return {
                "load": events.writeStream.format("iceberg").option(
                    "fanout-enabled", True
                )
            }
        return {"load": foreach_batch_writer(events, self._append)}

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return (
            writer.toTable(self.table.name)
            if isinstance(self.table, IcebergEventTable)
            else writer.start()
        )

    def _append(self, events: DataFrame, label: str) -> None:
        if self._last_attempt and not self._last_attempt.path.endswith(label):
            self._last_attempt.remove()
        self._last_attempt = (self._own_folder("attempts") / label).claim()
        if self._last_attempt:
            self.table.add_events(events, label)
        else:
            merge_missing(self.table, events, label)


@dataclass(kw_only=True)
class PostmatchLoader(StreamJob):
    """Stores both players' post-match reports, which the event table omits, once per match.

    Stored messages can only be replayed at the start of a run, after a crash or with a new checkpoint. Batches are
    therefore deduplicated against the table until one contains new rows, and appended directly after that.
    """

    sides: PostmatchTable
    _is_past_stored: bool = field(default=False, init=False)

    def _writers(self) -> dict[str, DataStreamWriter]:
        self.sides.create()
        self._is_past_stored = False
        return {
            "load": foreach_batch_writer(
                match_sides(self.source.stream()), self._append
            )
        }

    def _append(self, sides: DataFrame, label: str) -> None:
        if self._is_past_stored:
            self.sides.add_sides(sides)
        else:
            self._is_past_stored = self.sides.load(sides)


@dataclass(kw_only=True)
class TopicCopier(StreamJob):
    """Copies messages unchanged, to archive a Kafka topic in a folder or to replay a folder into Kafka."""

    sink: Topic

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {"copy": foreach_batch_writer(self.source.stream(), self.sink.send)}
