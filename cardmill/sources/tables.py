"""Parquet tables at fixed paths, where any Parquet reader sees exactly the current rows.

Spark's overwrite mode deletes the old files before writing the new ones. To avoid that, every write is staged in a
sibling directory and renamed into place once it is complete::

    <table>/part-*.parquet                      current data
    <table>/_loads/3.2023-06-15                 commit marker (number and label) for each write in the table
    <table>_history/2.written/part-*.parquet    staged data left by a failed write
    <table>_history/3.replaced/part-*.parquet   backup of the data that write 3 overwrote

This module never deletes data; ``superseded_folders`` lists what a retention job may expire. Concurrent writers are
not supported. A read that races with an overwrite fails rather than returning a mix of old and new rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardmill.errors import CardmillError
from cardmill.operators.shaping import (
    conform_to_schema,
    empty_dataframe,
    require_columns,
)
from cardmill.sources.folders import Folder

COMMIT_MARKERS_DIR = "_loads"
HISTORY_SUFFIX = "_history"


class Target(Protocol):
    """A job's output table. Labels identify writes, so a restarted job can skip those already committed."""

    def read(self) -> DataFrame: ...

    def labels(self) -> list[str]: ...

    def highest(self, column: str) -> int | None: ...

    def append(self, df: DataFrame, label: str = "") -> None: ...

    def replace(self, df: DataFrame, label: str = "") -> None: ...


class Load(NamedTuple):
    """The sequence number and label of a single write."""

    number: int
    label: str


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a declared schema. Input columns are resolved by name.

    ``history`` is a directory on the same file system for staged and overwritten data. It defaults to a sibling
    of the table directory.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    compression: str = "snappy"
    history: str | None = None

    def loads(self) -> list[Load]:
        """Return the committed writes, oldest first, rolling forward any interrupted commit."""
        if not (marker_names := self._live(COMMIT_MARKERS_DIR).names()):
            self._finish_replacement()
            marker_names = self._live(COMMIT_MARKERS_DIR).names()
        marker_parts = (name.partition(".") for name in marker_names)
        loads = sorted(
            Load(int(number), unquote(label)) for number, _, label in marker_parts
        )
        if loads:
            self._move_in(loads[-1])
        return loads

    def labels(self) -> list[str]:
        """Return the labels of the committed writes, oldest first."""
        return [load.label for load in self.loads()]

    def superseded_folders(self) -> list[str]:
        """Return the directories of overwritten data and of failed writes superseded by a later commit."""
        latest_number = max((load.number for load in self.loads()), default=0)
        return [
            f"{self._history.path}/{name}"
            for number, name in self._set_aside()
            if number <= latest_number
        ]

    def verify(self) -> None:
        """Raise if the stored files are missing a declared column, which would otherwise be read as nulls."""
        require_columns(
            self.spark.read.parquet(self.path), self.schema.names, self.path
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that excludes later appends. It is empty before the first write."""
        if not self.loads():
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(*self.schema.names) if self.partition_by else df

    def highest(self, column: str) -> int | None:
        """Return the maximum value of an integer column."""
        return self.read().agg(F.max(column)).first()[0] if self.loads() else None

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to an unpartitioned table without rewriting existing data."""
        if self.partition_by:
            raise ValueError(
                "a partitioned table is written a whole partition at a time"
            )
        if not self.loads():
            return self.replace(df, label)
        load = self._write(df, label)
        self._mark(load, self._live())
        self._move_in(load)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        load = self._write(df, label)
        staging_dir = self._aside(load, "written")
        self._mark(load, staging_dir)
        self._swap(load, staging_dir, self._live())

    def replace_partition(self, df: DataFrame, value: object) -> None:
        """Overwrite one partition with the matching rows of ``df``, leaving it empty if none match."""
        partition = f"{self.partition_by}={value}"
        if quote(partition, safe="=") != partition:
            raise ValueError(f"{value!r} can't name a folder as it stands")
        load = self._write(df.filter(col(self.partition_by) == value), str(value))
        staging_dir = self._aside(load, f"written/{partition}")
        staging_dir.create()
        self._mark(load, self._live())
        self._swap(load, staging_dir, self._live(partition))

    def _write(self, df: DataFrame, label: str) -> Load:
        if (names := self._live().names()) and COMMIT_MARKERS_DIR not in names:
            raise CardmillError(f"{self.path} holds files that aren't a table's")
        writer = conform_to_schema(df, self.schema).write
        used_numbers = [number for number, _ in (*self.loads(), *self._set_aside())]
        load = Load(max(used_numbers, default=0) + 1, label)
        writer.parquet(
            self._aside(load, "written").path,
            partitionBy=self.partition_by,
            compression=self.compression,
        )
        return load

    def _mark(self, load: Load, table_dir: Folder) -> None:
        table_dir.mark(
            f"{COMMIT_MARKERS_DIR}/{load.number}"
            + (load.label and f".{quote(load.label, safe='')}")
        )

    def _swap(self, load: Load, staging_dir: Folder, live_dir: Folder) -> None:
        backup_dir = self._aside(load, "replaced")
        if live_dir.exists():
            live_dir.rename(backup_dir)
        try:
            _publish_staged_write(staging_dir, live_dir)
        except BaseException:
            if backup_dir.exists() and not live_dir.exists():
                backup_dir.rename(live_dir)
            raise

    def _finish_replacement(self) -> None:
        """Complete an overwrite interrupted between its two renames, so the missing table isn't read as empty."""
        latest_load = Load(
            max((number for number, _ in self._set_aside()), default=0), ""
        )
        if (
            self._aside(latest_load, "replaced").exists()
            and self._aside(latest_load, f"written/{COMMIT_MARKERS_DIR}").exists()
        ):
            _publish_staged_write(self._aside(latest_load, "written"), self._live())

    def _move_in(self, load: Load) -> None:
        """Publish a committed write's remaining staged data: appended files, or a partition already backed up."""
        staging_dir = self._aside(load, "written")
        for name in staging_dir.names():
            if "=" in name:
                if self._aside(load, "replaced").exists():
                    _publish_staged_write(
                        self._aside(load, f"written/{name}"), self._live(name)
                    )
            elif name.endswith(".parquet"):
                staging_dir.move_file(name, self._live())

    def _live(self, name: str = "") -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def _history(self) -> Folder:
        return Folder(
            self.spark, self.history or self.path.rstrip("/") + HISTORY_SUFFIX
        )

    def _aside(self, load: Load, suffix: str) -> Folder:
        return Folder(self.spark, f"{self._history.path}/{load.number}.{suffix}")

    def _set_aside(self) -> list[tuple[int, str]]:
        return sorted(
            (int(name.partition(".")[0]), name)
            for name in self._history.names()
            if name[0].isdigit()
        )


def _publish_staged_write(staging_dir: Folder, live_dir: Folder) -> None:
    """Rename a completed write into place, tolerating a concurrent reader or writer having already done so."""
    try:
        staging_dir.rename(live_dir)
    except (OSError, Py4JJavaError):
        if staging_dir.exists() or not live_dir.exists():
            raise


def open_target(
    spark: SparkSession, target: Target | str, schema: StructType
) -> Target:
    """Return ``target`` unchanged, or open it as a Parquet table if it is a path."""
    return ParquetTable(spark, target, schema) if isinstance(target, str) else target


def append_unless_empty(df: DataFrame, target: Target, label: str = "") -> bool:
    """Append a materialized DataFrame and return whether it had rows. Empty input leaves the target untouched."""
    if df.isEmpty():
        return False
    target.append(df, label)
    return True
