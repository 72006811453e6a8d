"""Deletion jobs for a Parquet event table: player erasure requests and data retention.

Both jobs touch only the affected partitions and are safe to rerun after an interruption. Stop the table's loader
first. Deleted rows are no longer visible in the table; `ParquetTable.free_superseded` cleans up their old files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import money
from playtally.operators.lookup import LookupJoin, stack_columns
from playtally.sources.event_table import ParquetEventTable
from playtally.sources.folders import materialize
from playtally.sources.tables import ParquetTable

ID_COLUMNS = ("user_id", "user_a", "user_b", "winner")


def erase_players(table: ParquetEventTable, requests_df: DataFrame) -> int:
    """Delete rows that have a requested `user_id` in any ID column. Return the number of partitions rewritten."""
    table.recover()
    erasure_ids_df = materialize(
        requests_df.select("user_id")
        .dropna()
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    users_df = (
        table.read()
        .select(*table.partition_by, F.explode(F.array(*ID_COLUMNS)).alias("user_id"))
        .distinct()
    )
    partitions = table.partitions_of(
        users_df.join(erasure_ids_df, "user_id", "left_semi")
    )
    if partitions:
        df = table.read_partitions(partitions)
        strategy = LookupJoin.choose(stack_columns(df, ID_COLUMNS), erasure_ids_df)
        for col in ID_COLUMNS:
            df = (
                strategy.join(df, erasure_ids_df.toDF(col, "_listed"), col)
                .filter("_listed IS NULL")
                .drop("_listed")
            )
        table.replace(df, even_if_empty=partitions)
    return len(partitions)


class ExpiredTotals(ParquetTable):
    """Aggregated totals of expired events, with one row per data file and event type to prevent double counting."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        schema = "event_type string, event_date date, events bigint, revenue double, file string, expired_by date"
        super().__init__(spark, name, schema, ["expired_by"], location)

    def add(self, file_totals_df: DataFrame, cutoff: date) -> None:
        """Atomically insert the totals for files that are not yet recorded."""
        new_df = file_totals_df.join(self.read(), "file", "left_anti").withColumn(
            "expired_by", F.lit(cutoff)
        )
        existing_df = self.read_partitions([(cutoff,)])
        self.replace(existing_df.union(new_df.select(*existing_df.columns)))

    def daily(self) -> DataFrame:
        """Return event counts and revenue by event_type, event_date and retention cutoff (`expired_by`)."""
        by_day = self.read().groupBy("event_type", "event_date", "expired_by")
        return by_day.agg(
            F.sum("events").alias("events"), money.total("revenue").alias("revenue")
        )


def expire_days(
    table: ParquetEventTable, totals_table: ExpiredTotals, cutoff: date
) -> int:
    """Save totals for UTC dates before `cutoff`, then truncate their partitions. Return the number of partitions.

    Events with a null timestamp never expire. Complete an interrupted run before any job rewrites the table's files.
    """
    table.recover()
    totals_table.create()
    expired_df = table.read().filter(F.col("event_date") < cutoff)
    by_file = expired_df.groupBy(
        *table.partition_by, "event_type", F.col("_metadata.file_path").alias("file")
    )
    totals_df = materialize(
        by_file.agg(
            F.count("*").alias("events"), money.total("purchase_value").alias("revenue")
        )
    )
    partitions = table.partitions_of(totals_df)
    if partitions:
        totals_table.add(totals_df, cutoff)
        table.replace(expired_df.limit(0), even_if_empty=partitions)
    return len(partitions)
