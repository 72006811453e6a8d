"""A folder of exported game data, one Parquet file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from playtally.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "stored_events": EVENT_SCHEMA,
    "raw_messages": MESSAGE_SCHEMA,
    "clean_messages": MESSAGE_SCHEMA,
    "known_users": "user_id string, country string",
    "account_names": "user_id string, account_name string",
    "erasure_requests": "user_id string, requested_at timestamp",
    "cleaning_rules": "rule_no bigint, rule_type string, field_name string, event_types array<string>",
    "rule_mappings": "rule_no bigint, old_text string, new_text string",
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in `TABLE_SCHEMAS` by name, e.g. `Dataset(spark, folder)["stored_events"]`."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def topic(self, name: str) -> FolderTopic:
        """Expose a message table as a topic without copying its files."""
        return FolderTopic(self.spark, self._path(name))

    def messages(self, name: str) -> DataFrame:
        """Read a message table through the topic reader, as a job does before parsing the payloads."""
        return self.topic(name).read()
