"""Parquet tables in the Spark catalog with atomic overwrites of a partition or an unpartitioned table.

INSERT OVERWRITE deletes a partition before its new files are in place. This module instead writes new data to a
new directory under `_versions`, then updates the catalog location, so readers see either the old or the new rows.
Superseded files are retained so that running queries can finish. A run can delete the superseded files that it
wrote; any others are only listed.
"""

import secrets
from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from playtally.session import temporary_settings
from playtally.sources.folders import Folder, OwnedFolder

PartitionValue = str | date | None
Partition = tuple[PartitionValue, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CATALOG_CONNECTIONS = 8
# Each table partition gets its own file anyway, so coalescing small ones into one task only reduces parallelism.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def quoted_name(name: str) -> str:
    """Quote each part of a dotted catalog identifier for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_literal(value: PartitionValue) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_predicate(column: str, values: Collection[PartitionValue]) -> str:
    """Build a null-aware IN predicate that supports metastore partition pruning."""
    literals = ", ".join(_sql_literal(value) for value in values if value is not None)
    conditions = [f"{column} IN ({literals})"] if literals else []
    if None in values:
        conditions.append(f"{column} IS NULL")
    return f"({' OR '.join(conditions)})"


def _partition_clause(path: str) -> str:
    """Convert a partition path to a SQL clause: `a=1/b=2` becomes `PARTITION (a = '1', b = '2')`."""
    assignments = []
    for segment in path.split("/"):
        column, value = segment.split("=", 1)
        assignments.append(
            f"{column} = {_sql_literal(None if value == _NULL_PARTITION else unquote(value))}"
        )
    return f"PARTITION ({', '.join(assignments)})"


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    location_clause = (
        f"LOCATION {_sql_literal(Folder(spark, location).qualified_path())}"
        if location
        else ""
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted_name(name)} {location_clause}")


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted names of a namespace's permanent tables and views."""
    return sorted(
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    )


@dataclass(frozen=True)
class ParquetTable:
    """A catalog table named `namespace.table`. Concurrent writers are not supported.

    Partition columns must be strings or dates and must come last in `schema`.
    """

    spark: SparkSession
    name: str
    schema: str
    partition_by: Sequence[str] = ()
    location: str | None = None
    # Directories created by this instance and, for each version it wrote, the partitions it has not yet overwritten.
    _made: list[OwnedFolder] = field(default_factory=list, init=False, compare=False)
    _in_use: dict[OwnedFolder, set[str]] = field(
        default_factory=dict, init=False, compare=False
    )

    @property
    def stored_as(self) -> str:
        """The name of the underlying catalog table."""
        return self.name

    @property
    def namespace(self) -> str:
        return self.name.rpartition(".")[0] or self.spark.catalog.currentDatabase()

    def create(self) -> None:
        """Create the namespace and table if they don't exist, registering any existing data files."""
        if self.spark.catalog.tableExists(self.stored_as):
            return
        create_namespace(self.spark, self.namespace)
        created_root = self._home.claim()
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted_name(self.stored_as)} ({self.schema}) USING parquet "
            f"{partitioning} LOCATION {_sql_literal(self._home.qualified_path())}"
        )
        if created_root:
            self._made.append(created_root)
        else:
            if self.partition_by:
                self.spark.catalog.recoverPartitions(self.stored_as)
            for version in self._versions():
                self._point_at(version)

    def read(self) -> DataFrame:
        return self.spark.table(self.stored_as)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in `df`. The result is comparable in size to the catalog metadata."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def read_partitions(self, partitions: Sequence[Partition]) -> DataFrame:
        """Read the given partitions without listing or scanning any others."""
        *leading_columns, last_column = self.partition_by
        values_by_prefix = defaultdict(list)
        for partition in partitions:
            values_by_prefix[partition[:-1]].append(partition[-1])
        predicates = []
        for prefix, values in values_by_prefix.items():
            conditions = [
                _in_predicate(column, [value])
                for column, value in zip(leading_columns, prefix)
            ]
            predicates.append(
                " AND ".join([*conditions, _in_predicate(last_column, values)])
            )
        return self.read().filter(" OR ".join(predicates) or "false")

    def append(self, df: DataFrame) -> None:
        """Append rows. An interrupted append may leave a partial write, which `recover` makes fully visible."""
        # Reusing an attempt ID would also commit completed task output left behind by an interrupted write.
        attempt_settings = {
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
        }
        with temporary_settings(
            df.sparkSession, self._write_settings | attempt_settings
        ):
            self._clustered(self._in_table_order(df)).write.insertInto(self.stored_as)
        # Streaming writes run in a cloned session, which would leave this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.stored_as)

    def recover(self) -> None:
        """Register partitions that an interrupted append wrote but did not add to the catalog."""
        self._add_new_partitions(self._home)

    def replace(
        self,
        df: DataFrame,
        *,
        cluster: bool = True,
        even_if_empty: Sequence[Partition] = (),
    ) -> None:
        """Overwrite the partitions in `df` and `even_if_empty`, or the whole table if it is unpartitioned.

        `df` may be derived from this table. If `cluster` is false, rows are written without rebalancing.
        """

        def create_empty_partitions(staging_dir: OwnedFolder) -> None:
            for partition in even_if_empty:
                (staging_dir / self._path_of(partition)).create()

        df = self._in_table_order(df)
        versions_dir = self._home / "_versions"
        version = (
            versions_dir / f"{max(map(int, versions_dir.names()), default=0) + 1:09d}"
        )
        with temporary_settings(df.sparkSession, self._write_settings):
            published = version.publish(
                self._clustered(df) if cluster else df,
                self.partition_by,
                create_empty_partitions,
            )
        if not published:
            raise OSError(f"Another job is replacing rows of {self.name}.")
        self._point_at(version)
        replaced_partitions = set(self._partitions_in(version))
        for partitions in self._in_use.values():
            partitions -= replaced_partitions
        self._in_use[published] = replaced_partitions

    def retire_versions(self) -> None:
        """Delete versions that this instance wrote and has since fully overwritten. Requires no file listing."""
        for version in [
            version for version, partitions in self._in_use.items() if not partitions
        ]:
            version.remove()
            del self._in_use[version]

    def superseded_folders(self) -> list[str]:
        """List obsolete directories. They are safe to delete once no query is reading them and no job is writing."""
        parent_paths = {
            unquote(file).rsplit("/", 1)[0] for file in self.read().inputFiles()
        }
        active_paths = {
            Folder(self.spark, path).qualified_path() for path in parent_paths
        }
        roots = (
            [self._home, *self._versions()] if self.partition_by else self._versions()
        )
        folders = [
            (path, (root / path).qualified_path())
            for root in roots
            for path in self._partitions_in(root)
        ]
        # Retain each partition's latest directory even if it has no files, since it marks the partition as empty.
        retained_paths = active_paths | set(dict(folders).values())
        append_temp_dir = self._home / "_temporary"
        orphaned_paths = (
            [append_temp_dir.qualified_path()] if append_temp_dir.exists() else []
        )
        return [
            folder for _, folder in folders if folder not in retained_paths
        ] + orphaned_paths

    def free_superseded(self) -> list[str]:
        """Delete superseded directories created by this instance and return the rest for their owner to delete."""
        unowned_paths = []
        for path in self.superseded_folders():
            if owned_dir := next(
                filter(
                    None, (folder.part(path) for folder in [*self._made, *self._in_use])
                ),
                None,
            ):
                owned_dir.remove()
            else:
                unowned_paths.append(path)
        return unowned_paths

    @cached_property
    def _home(self) -> Folder:
        """The table's root directory, where it was originally created."""
        if self.spark.catalog.tableExists(self.stored_as):
            details = self.spark.sql(
                f"DESCRIBE EXTENDED {quoted_name(self.stored_as)}"
            ).collect()
            location = next(
                row.data_type for row in reversed(details) if row.col_name == "Location"
            )
            return Folder(self.spark, location.split("/_versions/")[0])
        default_location = f"{self.spark.catalog.getDatabase(self.namespace).locationUri}/{self.name.split('.')[-1]}"
        return Folder(self.spark, self.location or default_location)

    @property
    def _write_settings(self) -> dict[str, str]:
        return _SMALL_TASK_SETTINGS if self.partition_by else {}

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Spark splits large partitions across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        column_types = {
            quoted_name(name): data_type for name, data_type in self.read().dtypes
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in column_types.items()
            )
        )

    def _versions(self) -> list[Folder]:
        versions_dir = self._home / "_versions"
        return [versions_dir / name for name in versions_dir.names()]

    def _path_of(self, partition: Partition) -> str:
        to_segment = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        )
        return "/".join(
            to_segment(column, str(value or ""))
            for column, value in zip(self.partition_by, partition)
        )

    def _partitions_in(self, folder: Folder) -> list[str]:
        """List the partition directories under `folder` as relative paths like `a=1/b=2`."""
        paths = [""]
        for _ in self.partition_by:
            paths = [
                f"{parent}/{name}".lstrip("/")
                for parent in paths
                for name in (folder / parent).names()
            ]
        return paths

    def _add_new_partitions(self, folder: Folder) -> list[str]:
        """Register new partitions under `folder` in the catalog and return the paths of those already registered."""
        table = quoted_name(self.stored_as)
        root = folder.qualified_path()
        paths = set(self._partitions_in(folder))
        registered = {
            path for (path,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        clauses = [
            f"{_partition_clause(path)} LOCATION {_sql_literal(f'{root}/{path}')}"
            for path in paths - registered
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")
        return sorted(paths & registered)

    def _point_at(self, version: Folder) -> None:
        """Point the catalog at `version` for each partition it contains, or for the whole table if unpartitioned."""
        table = quoted_name(self.stored_as)
        root = version.qualified_path()
        if not self.partition_by:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_literal(root)}")
            return

        def set_partition_location(path: str) -> None:
            self.spark.sql(
                f"ALTER TABLE {table} {_partition_clause(path)} SET LOCATION {_sql_literal(f'{root}/{path}')}"
            )

        # Run in parallel, since each partition needs its own ALTER TABLE statement and catalog round trip.
        with ThreadPoolExecutor(_CATALOG_CONNECTIONS) as pool:
            list(pool.map(set_partition_location, self._add_new_partitions(version)))


def save_table(df: DataFrame, name: str, location: str | None = None) -> ParquetTable:
    """Create or overwrite a table with `df`. The previous version stays readable until the write completes."""
    schema = ", ".join(
        f"{quoted_name(column)} {data_type}" for column, data_type in df.dtypes
    )
    table = ParquetTable(df.sparkSession, name, schema, (), location)
    table.create()
    table.replace(df)
    return table
