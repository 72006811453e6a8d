"""State tables that streaming jobs persist between batches, stored as versions in a shared folder.

Each version is published atomically and named after the batch that wrote it. A replayed batch therefore
reads the same state as its first attempt, and its second commit is a no-op.

A run deletes only the versions that it wrote itself, once they are superseded. Versions left by earlier runs
are kept small, and `find_superseded_versions` lists them.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.sources.folders import Folder, OwnedFolder, create_empty_df

PUSHDOWN_KEY_LIMIT = (
    2000  # with more keys than this, a lookup reads most Parquet pages anyway
)
_VERSION_NAME = re.compile(r"\d+_(snapshot|changes)_")


class _Version(NamedTuple):
    number: str
    kind: str  # "snapshot" or "changes"
    label: str

    @property
    def name(self) -> str:
        return "_".join(self)


def _list_versions(folder: Folder) -> list[_Version]:
    return [
        _Version(*name.split("_", 2))
        for name in folder.names()
        if _VERSION_NAME.match(name)
    ]


def _versions_from_last_snapshot(versions: list[_Version]) -> list[_Version]:
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.kind == "snapshot"
    ]
    return versions[max(snapshot_indices, default=0) :]


def find_superseded_versions(folder: Folder) -> list[str]:
    """Return the paths of state versions that will never be read again, even if the last batch is replayed."""
    earlier = _list_versions(folder)[:-1]
    return [
        (folder / version.name).path
        for version in earlier[
            : len(earlier) - len(_versions_from_last_snapshot(earlier))
        ]
    ]


@dataclass
class CarryoverState:
    """State that each batch overwrites, such as rows buffered until later events arrive."""

    folder: Folder
    schema: str
    _written: dict[_Version, OwnedFolder] = field(default_factory=dict, init=False)

    def _versions(self, before: str | None = None) -> list[_Version]:
        """Return the latest snapshot and subsequent changes, as of the start of the batch labeled `before`."""
        return _versions_from_last_snapshot(
            list(
                takewhile(
                    lambda version: version.label != before, _list_versions(self.folder)
                )
            )
        )

    def _rows(self, versions: list[_Version]) -> DataFrame:
        paths = [f"{self.folder.path}/{version.name}" for version in versions]
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def _publish(self, label: str, kind: str, df: DataFrame) -> None:
        base_versions = self._versions(before=label)
        version = _Version(
            f"{int(base_versions[-1].number) + 1 if base_versions else 0:010d}",
            kind,
            label,
        )
        if published_folder := (self.folder / version.name).publish(df):
            self._written[version] = published_folder
        # Only this batch can still be replayed, so nothing older than its base versions is needed.
        for superseded in set(self._written) - {version, *base_versions}:
            self._written.pop(superseded).remove()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current state, or the state as of the start of the batch labeled `before`."""
        return self._rows(self._versions(before))

    def replace(self, label: str, df: DataFrame) -> None:
        self._publish(label, "snapshot", df)


@dataclass
class KeyedTable(CarryoverState):
    """A table uniquely keyed by its first column. `merge` reduces any rows to one per key, regardless of order.

    A small table is rewritten by each batch. A large table only appends the batch's changes, which are merged on
    read and periodically compacted into a new snapshot, so writes are proportional to batch size. The same applies
    when an earlier run wrote the snapshot, since every restart would otherwise leave a full copy behind.
    Large snapshots are sorted by key, so that looking up a few keys skips most of the data.
    """

    merge: Callable[[DataFrame], DataFrame]
    rewrite_below_bytes: int = 256 * 1024 * 1024
    max_changes: int = 30

    def read(
        self, before: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering to the keys in `only` before merging."""
        versions = self._versions(before)
        df = self._rows(versions)
        if only is not None:
            if (
                self._is_large(versions)
                and len(keys := only.distinct().take(PUSHDOWN_KEY_LIMIT + 1))
                <= PUSHDOWN_KEY_LIMIT
            ):
                df = df.filter(
                    F.col(only.columns[0]).isin(
                        [key[0] for key in keys if key[0] is not None]
                    )
                )
            df = df.join(only, only.columns, "left_semi")
        return self.merge(df) if len(versions) > 1 else df

    def _is_large(self, versions: list[_Version]) -> bool:
        return (
            bool(versions)
            and (self.folder / versions[0].name).size_in_bytes()
            >= self.rewrite_below_bytes
        )

    def upsert(self, label: str, changes: DataFrame) -> None:
        versions = self._versions()
        if any(version.label == label for version in versions):
            return
        is_large = self._is_large(versions)
        if 0 < len(versions) <= self.max_changes and (
            is_large or versions[0] not in self._written
        ):
            self._publish(label, "changes", self.merge(changes))
        else:
            merged = self.merge(changes.unionByName(self._rows(versions)))
            self.replace(
                label, merged.orderBy(merged.columns[0]) if is_large else merged
            )
