"""Pipelines from the raw topic to the event table and to the live report, each started as a single unit."""

from collections.abc import Sequence

from playtally.operators.rules import Rule, standard_rules
from playtally.sources.event_table import EventTable
from playtally.sources.topics import FolderTopic, Topic, with_file_limit
from playtally.streaming.cleaner import Cleaner
from playtally.streaming.job import JobPipeline, StreamJob
from playtally.streaming.live_metrics import MinuteBatchMetrics
from playtally.streaming.loader import TableLoader


def _build_cleaning_pipeline(
    consumer: StreamJob,
    source: Topic,
    quarantine: str,
    checkpoint: str,
    rules: Sequence[Rule] | None,
) -> JobPipeline:
    """Chain a cleaner and its consumer. Writes to a folder topic are throttled to the consumer's trigger interval."""
    cleaner = Cleaner(
        source=source,
        sink=consumer.source,
        quarantine=quarantine,
        rules=standard_rules() if rules is None else rules,
        interval=(
            consumer.interval if isinstance(consumer.source, FolderTopic) else None
        ),
        checkpoint=f"{checkpoint}/cleaner",
    )
    return JobPipeline([cleaner, consumer])


def raw_to_table(
    *,
    source: Topic,
    clean: Topic,
    quarantine: str,
    checkpoint: str,
    table: EventTable,
    rules: Sequence[Rule] | None = None,
    interval: str = TableLoader.interval,
    files_per_trigger: int | None = None,
) -> JobPipeline:
    """Build a pipeline that cleans the raw topic into the clean topic and loads the result into the event table."""
    source, clean = (
        with_file_limit(topic, files_per_trigger) for topic in (source, clean)
    )
    loader = TableLoader(
        source=clean, table=table, interval=interval, checkpoint=f"{checkpoint}/loader"
    )
    return _build_cleaning_pipeline(loader, source, quarantine, checkpoint, rules)


def raw_to_metrics(
    *,
    source: Topic,
    clean: Topic,
    quarantine: str,
    checkpoint: str,
    output: str,
    rules: Sequence[Rule] | None = None,
    interval: str = MinuteBatchMetrics.interval,
    files_per_trigger: int | None = None,
    printing: bool = True,
) -> JobPipeline:
    """Build a pipeline that cleans the raw topic into the clean topic and reports per-minute metrics on the result."""
    source, clean = (
        with_file_limit(topic, files_per_trigger) for topic in (source, clean)
    )
    metrics = MinuteBatchMetrics(
        source=clean,
        output=output,
        interval=interval,
        printing=printing,
        checkpoint=f"{checkpoint}/metrics",
    )
    return _build_cleaning_pipeline(metrics, source, quarantine, checkpoint, rules)
