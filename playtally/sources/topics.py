"""JSON message topics backed by Kafka or a directory. Both return rows with `MESSAGE_SCHEMA`."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from playtally.sources.folders import Folder, OwnedFolder

KAFKA_PARTITION_BITS = 16
# Read from the earliest offset, and split a large backlog or a hot Kafka partition across multiple tasks.
KAFKA_READER_DEFAULTS = {
    "startingOffsets": "earliest",
    "maxRecordsPerPartition": "500000",
}
# The only options FolderTopic supports. Spark's other file source options would reorder, skip or delete files.
FOLDER_RATE_LIMITS = ("maxFilesPerTrigger", "maxBytesPerTrigger")

_ORDERED_FILE_PREFIX = "arrivals-"
_ORDERED_PER_PARTITION_KEY = "rises_per_partition"


def repartition_if_needed(messages: DataFrame) -> DataFrame:
    """Repartition freshly read messages if more than half of the cores would otherwise be idle.

    Payloads are highly compressible, so even a small file can take one task a long time to parse. Large inputs
    already have enough partitions and aren't shuffled. Spark coalesces small shuffle partitions, so low-volume
    input doesn't produce many tasks and files.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition("seq")
        if 2 * messages.rdd.getNumPartitions() < cores
        else messages
    )


class Topic(Protocol):
    """A message log that supports batch reads, streaming reads and appends."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def send(self, messages: DataFrame, delivery_id: str) -> None:
        """Append messages, raising an error on failure. Retries must reuse the same `delivery_id`."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory or a single file. Payloads may be stored as strings or binary.

    Each delivery is published atomically as one subdirectory, exactly once. Spark reads files in modification time
    order, so a delivery's files hold consecutive arrival time ranges and have increasing modification times. This
    preserves arrival order however a rate limit in `options` splits the topic into micro-batches.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if invalid := [
            option
            for option in self.options
            if option.lower() not in map(str.lower, FOLDER_RATE_LIMITS)
        ]:
            raise ValueError(
                f"A folder takes {' or '.join(FOLDER_RATE_LIMITS)}, not {', '.join(invalid)}."
            )

    def _has_unordered_files(self) -> bool:
        """Check whether Spark could read externally written files out of arrival order."""
        folder = Folder(self.spark, self.path)
        if not folder.exists():
            return False
        file_ranges = (
            folder.read(MESSAGE_SCHEMA)
            .filter(~F.col("_metadata.file_name").startswith(_ORDERED_FILE_PREFIX))
            .groupBy("_metadata.file_path", "_metadata.file_modification_time")
            .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        )
        window = Window.orderBy(
            "file_modification_time", F.desc("first"), F.desc("last")
        )
        return (
            not file_ranges.withColumn("before", F.lag("last").over(window))
            .filter("before > first")
            .isEmpty()
        )

    def read(self) -> DataFrame:
        return repartition_if_needed(Folder(self.spark, self.path).read(MESSAGE_SCHEMA))

    def stream(self) -> DataFrame:
        if self.options and self._has_unordered_files():
            raise ValueError(
                f"A rate limit would take the messages in {self.path} out of arrival order. "
                "Read the folder without one, or first put it in order with the copy command."
            )
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, **self.options
        )
        # Using a glob allows the path to be a single file or a directory that doesn't exist yet.
        return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", self.path))

    def send(self, messages: DataFrame, delivery_id: str) -> None:
        def order_files(staging: OwnedFolder) -> None:
            staging.line_up(
                sorted(staging.names(), key=lambda name: int(name.split("-")[1])),
                _ORDERED_FILE_PREFIX,
            )

        sort_keys = ("arrived_at", "seq")
        sorted_df = (
            messages.select(*MESSAGE_COLUMNS)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        (Folder(self.spark, self.path) / delivery_id).publish(
            sorted_df, finish=order_files
        )


def with_file_limit(topic: Topic, files_per_trigger: int | None) -> Topic:
    """Apply a rate limit if the topic is a `FolderTopic`. For Kafka, set maxOffsetsPerTrigger in the address."""
    if files_per_trigger is None or not isinstance(topic, FolderTopic):
        return topic
    return replace(topic, options={"maxFilesPerTrigger": str(files_per_trigger)})


def topic_sort_key(messages: DataFrame) -> Column:
    """Return the sort key: `seq`, or `(arrived_at, seq)` if `seq` is only ordered within a partition."""
    return (
        F.struct("arrived_at", "seq")
        if messages.schema["seq"].metadata.get(_ORDERED_PER_PARTITION_KEY)
        else F.col("seq")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `seq` is unique across the topic but only monotonic within a partition."""
    seq = F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")
    return records.select(
        seq.alias("seq", metadata={_ORDERED_PER_PARTITION_KEY: True}),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records without a key."""
    return messages.select(F.col("payload").alias("value"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Writes are at-least-once, so retries may create duplicates."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        subscription = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        return {**subscription, **KAFKA_READER_DEFAULTS, **self.options}

    def writer_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **client_options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.reader_options())
        )

    def send(self, messages: DataFrame, delivery_id: str) -> None:
        to_kafka_records(messages).write.save(format="kafka", **self.writer_options())


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at `kafka://host:port/name` or a directory path. Connector options go in the query string."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location, options)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"Expected kafka://host:port/topic, not {location}.")
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), options)
