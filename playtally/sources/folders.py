"""Folders on the cluster's shared file system, and scratch space for intermediate results."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.session import temporary_settings


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def create(self) -> Folder:
        self._fs.mkdirs(self._hadoop_path)
        return self

    def qualified_path(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark's readers treat as hidden."""
        entries = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read(self, schema: StructType | str) -> DataFrame:
        """Recursively read all published Parquet files in this folder."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def claim(self) -> OwnedFolder | None:
        """Create the folder and take ownership of it, or return None if it already exists."""
        return None if self.exists() else OwnedFolder(self.spark, self.create().path)

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def publish(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        finish: Callable[[OwnedFolder], None] | None = None,
    ) -> OwnedFolder | None:
        """Write `rows` as Parquet to a staging folder, then commit it to this path with a single rename.

        `finish` is called with the staging folder just before the rename.
        If this folder exists, an earlier attempt succeeded: nothing is written and None is returned.
        """
        if self.exists():
            return None
        staging = Folder(
            self.spark, self._hadoop_path.getParent().toString()
        ).new_subfolder("_draft")
        try:
            rows.write.partitionBy(*partition_by).parquet(staging.path)
            if finish:
                finish(staging)
            if self.exists() or not self._fs.rename(
                staging._hadoop_path, self._hadoop_path
            ):
                raise OSError(
                    f"Could not publish {self.path}; is another job writing there?"
                )
        finally:
            staging.remove()
        return OwnedFolder(self.spark, self.path)


class OwnedFolder(Folder):
    """A folder created by the current run. Only owned folders can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def part(self, qualified_path: str) -> OwnedFolder | None:
        """Return the subfolder at `qualified_path`, or None if the path is not inside this folder."""
        return (
            OwnedFolder(self.spark, qualified_path)
            if qualified_path.startswith(f"{self.qualified_path()}/")
            else None
        )

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)

    def line_up(self, file_names: Sequence[str], prefix: str) -> None:
        """Rename Parquet files to `prefix` plus a sequence number, and set increasing modification times to match."""
        start_ms = time.time_ns() // 10**6
        for index, name in enumerate(file_names):
            target_path = (self / f"{prefix}{index:06d}.parquet")._hadoop_path
            self._fs.rename((self / name)._hadoop_path, target_path)
            self._fs.setTimes(target_path, start_ms + index, -1)
        # Wait until no modification time is in the future, or the next file written could sort before these.
        time.sleep(max(0.0, (start_ms + len(file_names)) / 1000 - time.time()))

    def move_file(self, name: str, destination: Folder, new_name: str) -> None:
        """Move a file from this folder to `destination`, overwriting any existing file named `new_name`."""
        jvm, sc = self.spark._jvm, self.spark.sparkContext
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = sc._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), sc._jsc.hadoopConfiguration()
        )
        file_context.rename(
            (self / name)._hadoop_path, (destination / new_name)._hadoop_path, options
        )


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = Folder(spark, _shared_root(spark)).new_subfolder(purpose)
    folder.create()
    folder.remove_on_exit()
    return folder


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(StructType.fromDDL(schema)).limit(0)


def _store(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    output_df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to shared scratch space and read them back. Filters on `partition_by` then prune partitions.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "rows"), partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce small partitions first, each of which would otherwise become a task and a file.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationState:
    """Holds the current DataFrame of an iterative computation. Only the latest version is kept in scratch space."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: OwnedFolder | None = None

    def advance(self, rows: DataFrame) -> None:
        """Materialize the next version. DataFrames built on the previous one become unreadable."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "iterate"
        )
        self.rows = _store(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
