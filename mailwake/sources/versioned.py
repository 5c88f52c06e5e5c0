"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory it is reading from, and a partially completed overwrite loses data. Each change is
therefore written to a hidden staging directory and committed by a single rename to ``version=<n>``. There is no
transaction log and no automatic cleanup. Jobs compute the contents of each change themselves, using ordinary joins.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import suppress
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.operators.columns import conform_to_schema
from mailwake.scratch import temporary_folder
from mailwake.session import create_empty_df
from mailwake.sources.locations import Location

T = TypeVar("T")
Transform = Callable[[DataFrame], DataFrame]
Check = Callable[[], object]

_MAX_ATTEMPTS = 5
_RENAME_LOCK = Lock()


class ConcurrentChange(Exception):
    """Raised when another job commits a version first. Nothing was changed, so the operation can be retried."""


def retry_on_conflict(operation: Callable[[], T]) -> T:
    """Run ``operation``, retrying on write conflicts for up to ``_MAX_ATTEMPTS`` attempts in total."""
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(ConcurrentChange):
            return operation()
    return operation()


class VersionStore:
    """Manages the ``version=<n>`` directories under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        names = self.location.names()
        if unexpected_names := [
            name for name in names if not name.startswith("version=")
        ]:
            raise ValueError(
                f"{self.location.path} is not a folder of versions; it holds {unexpected_names[0]!r}"
            )
        return max(map(number_of, names), default=0)

    def note(self, version: int) -> dict:
        """Return the commit metadata stored with a version, or an empty dict for version 0."""
        return (
            json.loads((self.location / f"version={version}/_note.json").read_text())
            if version
            else {}
        )

    def publish(
        self,
        write_fn: Callable[[Location], None],
        expected_version: int | None = None,
        note: Mapping | None = None,
        before_publishing: Check = lambda: None,
    ) -> int:
        """Stage a new version with ``write_fn``, commit it unless ``before_publishing`` raises, and return its number.

        Uses optimistic concurrency: the commit is rejected if ``expected_version`` is set and is no longer the latest.
        """
        with temporary_folder(
            self.location.spark, "_staging", parent=self.location.path
        ) as staging_root:
            staged_dir = staging_root / staging_root.name
            write_fn(staged_dir)
            if note:
                (staged_dir / "_note.json").write_text(json.dumps(note))
            before_publishing()
            with _RENAME_LOCK:
                new_version = self.latest() + 1
                if expected_version in (None, new_version - 1):
                    version_dir = self.location / f"version={new_version}"
                    staged_dir.rename(version_dir)
                    # If the target already exists, the rename nests the staged directory in it, where it stays hidden.
                    if not (version_dir / staged_dir.name).exists():
                        return new_version
        raise ConcurrentChange(f"{self.location.path} was changed by another job")

    def unused(
        self, pattern: str, active_dirs: Iterable[str], latest_version: int
    ) -> list[str]:
        """Return the unreferenced directories in versions before ``latest_version``.

        A version with nothing in ``active_dirs`` is returned whole; otherwise only its unreferenced partitions are.
        """
        active_dirs = set(active_dirs)
        active_versions = set(map(number_of, active_dirs))
        stale_versions = (
            name
            for name in self.location.names()
            if number_of(name) not in active_versions
        )
        stale_partitions = (
            folder
            for folder in self.location.glob(pattern)
            if folder not in active_dirs and number_of(folder) in active_versions
        )
        return [
            f"{self.location.path}/{folder}"
            for folder in sorted((*stale_versions, *stale_partitions))
            if number_of(folder) < latest_version
        ]


class VersionedTable:
    """A table that reads each partition from the latest version containing it, or ``initial`` before the first commit.

    Partitions are named by their Hive-style path, ``column=value/...``. A table without ``partitions`` is treated as a
    single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: DataFrame | None = None,
        partitions: StructType = StructType(),
    ):
        self.spark = spark
        self.schema = StructType(schema.fields + partitions.fields)
        self.initial = initial
        self.versions = VersionStore(spark, path)
        self._levels = partitions.names
        self._pattern = "/".join(f"{column}=*" for column in ("version", *self._levels))

    def version(self) -> int:
        """Return the current version, which increases with every commit."""
        return self.versions.latest()

    def read(
        self, version: int | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table as of ``version`` (the latest by default). Later commits do not affect it.

        If ``only`` is given, all other stored partitions are pruned.
        """
        version = self.version() if version is None else version
        if not version and self.initial is not None:
            return conform_to_schema(self.initial, self.schema)
        root = self.versions.location.path
        paths = [
            f"{root}/{folder}"
            for name, folder in self._folders(version).items()
            if only is None or name in only
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            schemas.extend_schema(self.schema, version=schemas.LONG)
        )
        return reader.option("basePath", root).parquet(*paths).drop("version")

    def rewrite(self, transform: Transform) -> int:
        """Overwrite the whole table with ``transform`` applied to its current data, and return the new version."""
        version = self.version()
        return self.replace_partitions(
            transform(self.read(version)), version, emptied=self._folders(version)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        expected_version: int,
        emptied: Iterable[str] = (),
        note: Mapping | None = None,
        before_publishing: Check = lambda: None,
    ) -> int:
        """Overwrite the partitions that appear in ``df`` or are listed in ``emptied``, leaving the others unchanged."""

        def write_version(folder: Location) -> None:
            output_df = conform_to_schema(df, self.schema)
            if self._levels:
                output_df = output_df.hint("rebalance", *self._levels)
            output_df.write.partitionBy(*self._levels).parquet(folder.path)
            for partition in emptied:
                (folder / partition).make_folder()

        return self.versions.publish(
            write_version, expected_version, note, before_publishing
        )

    def partitions(self, version: int) -> set[str]:
        return set(self._folders(version))

    def current_folders(self) -> list[str]:
        """Return the directories of the current snapshot, sorted by partition name."""
        return [
            f"{self.versions.location.path}/{path}"
            for _, path in sorted(self._folders(self.version()).items())
        ]

    def leftovers(self) -> list[str]:
        """Return the superseded directories, which can be deleted once no reader is using an older version."""
        version = self.version()
        return self.versions.unused(
            self._pattern, self._folders(version).values(), version
        )

    def _folders(self, version: int) -> dict[str, str]:
        if not (version and self._levels):
            return {"": f"version={version}"} if version else {}
        sorted_dirs = sorted(self.versions.location.glob(self._pattern), key=number_of)
        return {
            folder.partition("/")[2]: folder
            for folder in sorted_dirs
            if number_of(folder) <= version
        }


def number_of(folder: str) -> int:
    """Parse the version number from a ``version=<n>/...`` path."""
    return int(folder.partition("/")[0].removeprefix("version="))
