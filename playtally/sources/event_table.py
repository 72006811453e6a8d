"""The event table: one row per message, partitioned by event type and UTC day, stored as Parquet or Iceberg."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.functions.events import EVENT_TYPES, event_date
from playtally.schemas import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    MESSAGE_COLUMNS,
    WIRE_TYPES,
    WireField,
)
from playtally.sources.tables import ParquetTable, create_namespace, quoted_name

ICEBERG_CATALOG_CLASS = "org.apache.iceberg.spark.SparkCatalog"
ICEBERG_EXTENSIONS_CLASS = (
    "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"
)
ICEBERG_S3_CLASS = "org.apache.iceberg.aws.s3.S3FileIO"

_OTHER_TYPES = "other"
_STORAGE_COLUMNS = ("load_id", "type_partition", "event_date")
_ADDED_COLUMN_SCHEMA = (
    "position int, name string, type string, key string, parent string"
)


def type_partition(event_type: Column) -> Column:
    """Return the partition value for an event type: the type itself if known, otherwise a shared fallback.

    Not every string is a safe partition value: an empty type would be read back as null, and a long one would fail
    the write. So `event_type` stays in the data files, and a faulty client can't flood the catalog with partitions.
    """
    return F.when(event_type.isin(*EVENT_TYPES), event_type).otherwise(_OTHER_TYPES)


def with_partition_columns(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "type_partition": type_partition(F.col("event_type")),
            "event_date": event_date(),
        }
    )


def _range_filter(
    event_type: str | None, start: datetime | None, end: datetime | None
) -> Column:
    predicate = F.lit(True) if event_type is None else F.col("event_type") == event_type
    if start:
        predicate &= F.col("event_time") >= utc.timestamp_literal(start)
    if end:
        predicate &= F.col("event_time") < utc.timestamp_literal(end)
    return predicate


def _partition_filter(
    event_type: str | None, start: datetime | None, end: datetime | None
) -> Column:
    predicate = (
        F.lit(True)
        if event_type is None
        else F.col("type_partition") == type_partition(F.lit(event_type))
    )
    if start:
        predicate &= F.col("event_date") >= utc.day(utc.timestamp_literal(start))
    if end:
        predicate &= F.col("event_date") <= utc.day(
            utc.timestamp_literal(end - timedelta(microseconds=1))
        )
    return predicate


def _fields_conflict(left: WireField, right: WireField) -> bool:
    """Return True if two fields can't be decoded together, given that Spark resolves keys case-insensitively."""
    left_path, right_path = (
        [key for key in (field.parent, field.key) if key is not None]
        for field in (left, right)
    )
    if left_path[0].lower() != right_path[0].lower():
        return False
    return left_path[0] != right_path[0] or all(
        a.lower() == b.lower() for a, b in zip(left_path, right_path)
    )


class ParquetEventTable(ParquetTable):
    """A Parquet event table, exposed to SQL under `name` as a view with only the event columns.

    Filtering the view on event_type prunes the partitions of the other known types. The backing table, in
    `<namespace>_storage`, also has the two partition columns and `load_id`, the ID of the write that added the row.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        schema = (
            f"{EVENT_SCHEMA}, load_id string, type_partition string, event_date date"
        )
        super().__init__(
            spark, name, schema, ("type_partition", "event_date"), location
        )

    @property
    def stored_as(self) -> str:
        return f"{self.namespace}_storage.{self.name.rpartition('.')[2]}"

    def create(self) -> None:
        """Create the namespaces, the backing table, its added columns and the view if they don't exist."""
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "VIEW"
        ):
            raise ValueError(
                f"{self.name} is a plain table. If it is external, drop it and its files are taken in."
            )
        create_namespace(self.spark, self.namespace)
        location = f"{catalog.getDatabase(self.namespace).locationUri}/_storage"
        create_namespace(self.spark, self.stored_as.rpartition(".")[0], location)
        super().create()

        table = quoted_name(self.stored_as)
        existing_columns = self._event_columns()
        for name, field in self.wire_fields().items():
            if name not in existing_columns:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMN {quoted_name(name)} {field.wire_type.simpleString()}"
                )
        if (
            not catalog.tableExists(self.name)
            or self.spark.table(self.name).columns != self._event_columns()
        ):
            columns = ", ".join(map(quoted_name, self._event_columns()[1:]))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted_name(self.name)} AS "
                f"SELECT type_partition AS event_type, {columns} FROM {table} WHERE type_partition <> '{_OTHER_TYPES}' "
                f"UNION ALL SELECT event_type, {columns} FROM {table} WHERE type_partition = '{_OTHER_TYPES}'"
            )

    def wire_fields(self) -> dict[str, WireField]:
        """Map each event column to its wire field. Mappings for added columns are stored next to the data files."""
        folder = self._home / "_columns"
        added_columns = (
            sorted(folder.read(_ADDED_COLUMN_SCHEMA).collect())
            if folder.exists()
            else []
        )
        return EVENT_FIELDS | {
            row.name: WireField(row.key, WIRE_TYPES[row.type], row.parent)
            for row in added_columns
        }

    def add_columns(self, columns: Mapping[str, WireField]) -> None:
        """Add columns for more wire fields. Only loaders started afterwards populate them.

        No files are rewritten; older rows read as null. Columns that already exist with the same field are skipped.
        """
        fields, new_definitions = self.wire_fields(), []
        for name, field in columns.items():
            if fields.get(name) == field:
                continue
            if name.lower() in (
                *fields,
                *_STORAGE_COLUMNS,
                *MESSAGE_COLUMNS,
                "readable",
            ):
                raise ValueError(f"The name {name} is taken.")
            if any(_fields_conflict(field, existing) for existing in fields.values()):
                raise ValueError(
                    f"The field of {name} clashes with that of another column."
                )
            definition = (
                len(fields),
                name,
                field.wire_type.simpleString(),
                field.key,
                field.parent,
            )
            new_definitions.append(
                F.struct(*map(F.lit, definition)).cast(
                    f"struct<{_ADDED_COLUMN_SCHEMA}>"
                )
            )
            fields[name] = field
        if new_definitions:
            definitions_df = self.spark.range(1, numPartitions=1).select(
                F.inline(F.array(*new_definitions))
            )
            (self._home / "_columns" / f"{len(fields):04d}").publish(definitions_df)
        self.create()

    def _event_columns(self) -> list[str]:
        return [
            column for column in self.read().columns if column not in _STORAGE_COLUMNS
        ]

    def events(self) -> DataFrame:
        return self.read().drop(*_STORAGE_COLUMNS)

    def events_between(
        self,
        event_type: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return events of a type from `start` (inclusive) to `end` (exclusive), using partition pruning.

        All three filters are optional.
        """
        pruned_df = self.read().filter(_partition_filter(event_type, start, end))
        return pruned_df.filter(_range_filter(event_type, start, end)).drop(
            *_STORAGE_COLUMNS
        )

    def conformed(self, events: DataFrame) -> DataFrame:
        """Select exactly the table's event columns from `events`, filling any missing added columns with null."""
        added_fields = self.events().schema.fields[len(EVENT_COLUMNS) :]
        missing_columns = {
            f.name: F.lit(None).cast(f.dataType)
            for f in added_fields
            if f.name not in events.columns
        }
        return events.withColumns(missing_columns).select(*self._event_columns())

    def add_events(self, events: DataFrame, load_id: str | None = None) -> None:
        self.append(
            with_partition_columns(
                self.conformed(events).withColumn("load_id", F.lit(load_id))
            )
        )

    def commits(self) -> DataFrame:
        """Return one row per streaming write, with commit_id, added_rows and changed_partitions."""
        return (
            self.read()
            .filter(F.col("load_id").isNotNull())
            .groupBy(F.col("load_id").alias("commit_id"))
            .agg(
                F.count("*").alias("added_rows"),
                F.count_distinct(F.struct(*self.partition_by)).alias(
                    "changed_partitions"
                ),
            )
        )


@dataclass(frozen=True)
class IcebergEventTable:
    """An event table named `catalog.namespace.table` that other SQL engines can use. Requires Iceberg's Spark runtime.

    Iceberg provides hidden partitioning and atomic commits, so the table has only the event columns.
    """

    spark: SparkSession
    name: str

    def definition(self) -> str:
        return (
            f"CREATE TABLE IF NOT EXISTS {quoted_name(self.name)} ({EVENT_SCHEMA}) USING iceberg "
            "PARTITIONED BY (event_type, days(event_time)) "
            "TBLPROPERTIES ('format-version' = '2', 'write.distribution-mode' = 'hash')"
        )

    def create(self) -> None:
        create_namespace(self.spark, self.name.rpartition(".")[0])
        self.spark.sql(self.definition())

    def wire_fields(self) -> dict[str, WireField]:
        return EVENT_FIELDS

    def events(self) -> DataFrame:
        return self.spark.table(self.name)

    def events_between(
        self,
        event_type: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        return self.events().filter(_range_filter(event_type, start, end))

    def commits(self) -> DataFrame:
        return self.spark.table(f"{self.name}.snapshots").select(
            F.col("snapshot_id").cast("string").alias("commit_id"),
            F.col("summary")["added-records"].cast("bigint").alias("added_rows"),
            F.col("summary")["changed-partition-count"]
            .cast("bigint")
            .alias("changed_partitions"),
        )


EventTable = ParquetEventTable | IcebergEventTable


def open_event_table(
    spark: SparkSession, name: str, location: str | None = None
) -> EventTable:
    """Return the named event table: Iceberg if it is in an Iceberg catalog, otherwise Parquet."""
    parts = name.split(".")
    catalog = parts[0] if len(parts) > 2 else spark.catalog.currentCatalog()
    if spark.conf.get(f"spark.sql.catalog.{catalog}", None) == ICEBERG_CATALOG_CLASS:
        return IcebergEventTable(spark, name)
    return ParquetEventTable(spark, name, location)


def iceberg_catalog_settings(
    catalog: str, uri: str, warehouse: str, s3_endpoint: str | None = None
) -> dict[str, str]:
    """Build session settings for an Iceberg REST catalog. Credentials come from the storage client's environment.

    Set `s3_endpoint` to use a self-hosted, S3-compatible object store.
    """
    options = {"type": "rest", "uri": uri, "warehouse": warehouse}
    if s3_endpoint or warehouse.startswith(("s3://", "s3a://")):
        options["io-impl"] = ICEBERG_S3_CLASS
    if s3_endpoint:
        options |= {"s3.endpoint": s3_endpoint, "s3.path-style-access": "true"}
    prefix = f"spark.sql.catalog.{catalog}"
    class_settings = {
        "spark.sql.extensions": ICEBERG_EXTENSIONS_CLASS,
        prefix: ICEBERG_CATALOG_CLASS,
    }
    return class_settings | {f"{prefix}.{key}": value for key, value in options.items()}
