"""The daily users report, as a full-topic batch job and as incrementally refreshed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.analytics.metrics import (
    DAILY_GROUP_COLUMNS,
    INIT_COLUMNS,
    daily_users,
    select_init_events,
)
from playtally.functions.events import INIT
from playtally.operators.decoding import decode_by_type
from playtally.sources.folders import cached, materialize
from playtally.sources.outputs import export_csv, show
from playtally.sources.tables import ParquetTable
from playtally.sources.topics import Topic

EXPORT_FILE = "daily_users.csv"


def report_daily_users(source: Topic, output: str | None = None) -> DataFrame:
    """Compute and display daily users for a whole topic, exporting a CSV to the `output` directory if given.

    The topic is read once, so the display, export and returned DataFrame are consistent even as messages arrive.
    """
    report = materialize(
        daily_users(decode_by_type(source.read(), [INIT], INIT_COLUMNS))
    )
    sorted_report = report.orderBy(*DAILY_GROUP_COLUMNS)
    show("Daily users by country and platform", sorted_report)
    if output:
        export_csv(report, DAILY_GROUP_COLUMNS, output, EXPORT_FILE)
    return sorted_report


class DailyUsersBatchStore:
    """Two date-partitioned tables: the report, and the users counted in each of its groups.

    Distinct counts are not additive, so the users table lets late-arriving init events update a past day
    without rereading that day's events.
    """

    def __init__(self, spark: SparkSession, name: str):
        group_ddl = "country string, platform string"
        self.report_table = ParquetTable(
            spark, name, f"{group_ddl}, distinct_users bigint, date date", ["date"]
        )
        self.users_table = ParquetTable(
            spark, f"{name}_seen", f"{group_ddl}, user_id string, date date", ["date"]
        )

    def create(self) -> None:
        self.report_table.create()
        self.users_table.create()

    def report(self) -> DataFrame:
        return self.report_table.read().select(*DAILY_GROUP_COLUMNS, "distinct_users")

    def refresh(self, events: DataFrame) -> None:
        """Idempotently merge new init events into the report, overwriting only the affected date partitions."""
        with cached(select_init_events(events).distinct()) as users:
            partitions = self.users_table.partitions_of(users)
            if not partitions:
                return
            self.users_table.append(
                users.subtract(
                    self.users_table.read_partitions(partitions).select(*users.columns)
                )
            )
        # Use a distinct count, since an interrupted append and its retry may both have written the same user.
        grouped = self.users_table.read_partitions(partitions).groupBy(
            *DAILY_GROUP_COLUMNS
        )
        self.report_table.replace(
            grouped.agg(F.count_distinct("user_id").alias("distinct_users"))
        )


class LiveDailyUsers(ParquetTable):
    """Date-partitioned report table for a streaming query that already deduplicates users within each group."""

    def __init__(self, spark: SparkSession, name: str):
        schema = "country string, platform string, distinct_users bigint, counted_by string, date date"
        super().__init__(spark, name, schema, ["date"])

    def report(self) -> DataFrame:
        return self.read().select(*DAILY_GROUP_COLUMNS, "distinct_users")

    def add(self, increments: DataFrame, batch_label: str) -> None:
        """Add a micro-batch's `new_users` to each group's count exactly once, even if the batch is retried.

        A query with a new checkpoint reprocesses the topic from the beginning, so it resets each group's count.
        """
        stored_count = F.max("distinct_users")
        new_users = F.max("new_users")
        counted_by = F.max("counted_by")
        updated_count = (
            F.when(new_users.isNull() | (counted_by == batch_label), stored_count)
            .when(
                counted_by.startswith(batch_label.rpartition("-")[0]),
                stored_count + new_users,
            )
            .otherwise(new_users)
        )
        # Readers have had one trigger interval to finish with the versions that the previous batch replaced.
        self.retire_versions()
        with cached(increments):
            if partitions := self.partitions_of(increments):
                grouped = (
                    self.read_partitions(partitions)
                    .unionByName(increments, allowMissingColumns=True)
                    .groupBy(*DAILY_GROUP_COLUMNS)
                )
                last_batch = F.nvl2(new_users, F.lit(batch_label), counted_by).alias(
                    "counted_by"
                )
                self.replace(
                    grouped.agg(updated_count.alias("distinct_users"), last_batch)
                )
