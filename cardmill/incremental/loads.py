"""Append-only tables stored as a few sorted runs of Parquet files, so that batch reads can skip most data.

Each write creates a new folder, which is committed once a numbered version manifest references it::

    <table>/3-5f0c/part-*.parquet     one run, sorted across files, with small pages
    <table>/_versions/3               manifest: the label and the active runs, with min/max statistics per file

Files are immutable and never deleted, so writes don't affect concurrent readers. Only one writer at a time is
supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from cardmill.functions.columns import to_ordinal
from cardmill.incremental.ranges import RangeSet
from cardmill.operators.shaping import conform_to_schema, empty_dataframe
from cardmill.operators.skew import Transform
from cardmill.sources.folders import Folder
from cardmill.sources.schemas import INT, extend_schema

# Records the table version in which a row was appended.
VERSION_COLUMN = "_version"

MAX_LOADS = 16
ROWS_PER_PAGE = 1_000


class DataFile(NamedTuple):
    """File metadata: path relative to the table, row count, and statistics for the leading sort column."""

    name: str
    rows: int
    low: int | None
    high: int | None
    has_null: bool


class TableVersion(NamedTuple):
    number: int
    label: str
    loads: list[list[DataFile]]


@dataclass(frozen=True)
class SortedRunTable:
    """A table of runs sorted by the ``order`` columns, the first of which must be an integer or a date.

    The optional ``reduce`` transform is applied during compaction and may drop rows superseded by newer ones.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str]
    reduce: Transform | None = None

    def current(self) -> TableVersion:
        """Return the latest version. Version numbers are contiguous, so a binary search avoids a directory listing."""
        versions, upper_bound = self._versions, 1
        while versions.has_file(str(upper_bound)):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not versions.has_file(str(n)),
        )
        label, runs = (
            json.loads(versions.read_text(str(number))) if number else ("", [])
        )
        return TableVersion(
            number, label, [[DataFile(*file) for file in run] for run in runs]
        )

    def read(self, key_ranges: RangeSet | None = None, after: int = 0) -> DataFrame:
        """Read rows with their ``VERSION_COLUMN``, optionally filtered to key ranges and versions above ``after``."""
        files = [
            file
            for run in self.current().loads
            for file in run
            if _parse_version_number(file.name) > after
        ]
        if key_ranges is None:
            df = self._rows(files)
        else:
            matching_files = [
                file
                for file in files
                if key_ranges.overlap(file.low, file.high, file.has_null)
            ]
            df = key_ranges.narrow(self._rows(matching_files), self.order[0])
        return df.filter(col(VERSION_COLUMN) > after) if after else df

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows atomically. If the run count has reached ``MAX_LOADS``, compact the newest small runs first."""
        version = self.current()
        if len(version.loads) >= MAX_LOADS:
            version = self._compact(version)
        versioned_df = conform_to_schema(df, self.schema).withColumn(
            VERSION_COLUMN, lit(version.number + 1)
        )
        self._write(
            versioned_df, TableVersion(version.number + 1, label, version.loads)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders left by compacted runs and failed writes, which new readers will never open."""
        version = self.current()
        active = {file.name.partition("/")[0] for run in version.loads for file in run}
        run_folders = (
            name for name in Folder(self.spark, self.path).names() if name[0].isdigit()
        )
        return [
            f"{self.path}/{name}"
            for name in run_folders
            if _parse_version_number(name) <= version.number and name not in active
        ]

    def _compact(self, version: TableVersion) -> TableVersion:
        """Merge the newest runs, including an older run only if the newer ones total at least half its row count."""
        sizes = [sum(file.rows for file in run) for run in version.loads]
        merge_start = len(sizes) - 2
        while merge_start and sizes[merge_start - 1] <= 2 * sum(sizes[merge_start:]):
            merge_start -= 1
        df = self._rows([file for run in version.loads[merge_start:] for file in run])
        next_version = TableVersion(
            version.number + 1, version.label, version.loads[:merge_start]
        )
        return self._write(self.reduce(df) if self.reduce else df, next_version)

    def _write(self, df: DataFrame, version: TableVersion) -> TableVersion:
        run_name = f"{version.number}-{uuid.uuid4().hex[:12]}"
        folder = Folder(self.spark, f"{self.path}/{run_name}")
        df.orderBy(*self.order).write.option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        ).parquet(folder.path)
        sort_key = to_ordinal(df, self.order[0])
        by_file = (
            self.spark.read.schema(df.schema)
            .parquet(folder.path)
            .groupBy("_metadata.file_name")
        )
        file_stats = by_file.agg(
            count("*"), F.min(sort_key), F.max(sort_key), F.max(sort_key.isNull())
        ).collect()
        if files := [
            DataFile(f"{run_name}/{file_name}", *stats)
            for file_name, *stats in file_stats
        ]:
            version = version._replace(loads=[*version.loads, files])
        self._mark(version, folder)
        return version

    def _mark(self, version: TableVersion, folder: Folder) -> None:
        folder.mark(str(version.number), json.dumps([version.label, version.loads]))
        self._versions.create()
        folder.move_file(str(version.number), self._versions)

    def _rows(self, files: Sequence[DataFile]) -> DataFrame:
        schema = extend_schema(self.schema, **{VERSION_COLUMN: INT})
        if not files:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{file.name}" for file in files)
        )

    @property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])
