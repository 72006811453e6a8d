"""Streaming jobs that clean the raw topic and reprocess quarantined messages into the clean topic."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.operators.cleaning import try_clean
from playtally.operators.decoding import with_members
from playtally.operators.rules import Rule, standard_rules
from playtally.operators.validation import (
    VIOLATIONS_TYPE,
    Contracts,
    malformed,
    no_violations,
    read_contracts,
    validate,
)
from playtally.schemas import MESSAGE_SCHEMA
from playtally.sources.folders import Folder, cached
from playtally.sources.topics import FolderTopic, Topic, repartition_if_needed
from playtally.streaming.job import StreamJob, foreach_batch_writer


@dataclass(kw_only=True)
class Cleaner(StreamJob):
    """Applies cleaning rules to a topic and quarantines invalid messages.

    Each message is either cleaned and written to `sink`, or written unchanged to the `quarantine` directory along
    with its violations. Malformed messages are always quarantined. If `contracts` is set, so are messages that fail
    validation before cleaning. The checkpoint is committed only after both outputs are written.

    The default trigger `interval` is one second for a Kafka sink. For a directory sink it is one minute, since
    each delivery adds a subdirectory that every reader has to list.
    """

    sink: Topic
    quarantine: str
    rules: Sequence[Rule] = field(default_factory=standard_rules)
    contracts: Contracts | None = None
    interval: str | None = None

    def __post_init__(self) -> None:
        self.interval = self.interval or (
            "1 minute" if isinstance(self.sink, FolderTopic) else "1 second"
        )

    def quarantined(self) -> DataFrame:
        return Folder(self.spark, self.quarantine).read(
            f"{MESSAGE_SCHEMA}, violations {VIOLATIONS_TYPE}"
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        Folder(self.spark, self.quarantine).create()
        return {"clean": foreach_batch_writer(self.source.stream(), self._deliver)}

    def _judge(self, messages: DataFrame) -> DataFrame:
        """Add a `cleaned` payload column and a `violations` column listing any reasons for rejection."""
        if self.contracts:
            return try_clean(
                validate(with_members(messages), self.contracts), self.rules
            )
        violations = F.when(F.col("readable"), no_violations()).otherwise(malformed())
        return try_clean(messages, self.rules).withColumn("violations", violations)

    def _deliver(self, messages: DataFrame, batch_key: str) -> None:
        # A directory sink preserves seq. Kafka relies on write order alone, so its input must not be shuffled.
        if isinstance(self.sink, FolderTopic):
            messages = repartition_if_needed(messages)
        is_valid = F.size("violations") == 0
        output_payload = (
            F.when(is_valid, F.col("cleaned"))
            .otherwise(F.col("payload"))
            .alias("payload")
        )
        with cached(
            self._judge(messages).select(
                "seq", "arrived_at", output_payload, "violations"
            )
        ) as validated_df:
            self.sink.send(validated_df.filter(is_valid), batch_key)
            invalid_df = validated_df.filter(~is_valid)
            if not invalid_df.isEmpty():
                (Folder(self.spark, self.quarantine) / batch_key).publish(invalid_df)


@dataclass(kw_only=True)
class QuarantineRepairer(Cleaner):
    """Reprocesses quarantined messages with rules that fix their violations.

    `source` is a cleaner's quarantine directory. Rules are applied before validation, so they should include that
    cleaner's rules. Messages that still fail are written unchanged to this job's own `quarantine`.
    """

    contracts: Contracts = field(default_factory=read_contracts)
    interval: str = "1 minute"

    def _judge(self, messages: DataFrame) -> DataFrame:
        fixed_df = try_clean(messages, self.rules).withColumns(
            {"sent": F.col("payload"), "payload": F.col("cleaned")}
        )
        return validate(fixed_df, self.contracts).withColumn("payload", F.col("sent"))
