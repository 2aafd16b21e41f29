"""State tables used by every incremental job: a deduplicated append-only log and an upsert table.

Both store their state in sorted Parquet files alongside the results. Rows can be duplicated or arrive arbitrarily
late, so no watermark could ever evict that state, and file and page skipping is far cheaper than a state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by
from pyspark.sql.types import StructType

from cardmill.incremental.loads import VERSION_COLUMN, SortedRunTable
from cardmill.incremental.ranges import RangeSet
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import (
    is_broadcastable,
    join_on,
    filter_new_rows,
    build_prefilter,
)
from cardmill.operators.shaping import union_by_name
from cardmill.operators.skew import Transform
from cardmill.scratch import materialize
from cardmill.sources.schemas import BOOLEAN, extend_schema

TOMBSTONE_COLUMN = "deleted"


class DeduplicatedLog:
    """An append-only table that deduplicates redelivered rows by key.

    ``day`` is a date column whose value is the same in every delivery of a key. The log is sorted by it, so a batch
    is deduplicated only against its own dates and the cost doesn't grow with the size of the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        day: str,
    ) -> None:
        self.loads = SortedRunTable(
            spark, path, schema, list(dict.fromkeys([day, *keys, *schema.names]))
        )
        self._keys = keys
        self._day = day

    def add(self, batch: DataFrame, complete: Transform = lambda df: df) -> None:
        """Append the batch's distinct rows with new keys, including any columns that ``complete`` adds to them."""
        new_df = batch.distinct()
        if self.loads.current().loads:
            # Materialize the batch because deduplication scans it several times and its source may be costly to open.
            batch = materialize(new_df)
            existing_df = self.read(RangeSet.covering(batch, self._day)).transform(
                build_prefilter(batch.select(*self._keys))
            )
            new_df = filter_new_rows(batch, existing_df, self._keys)
        self.loads.append(complete(new_df))

    def read(self, date_ranges: RangeSet | None = None) -> DataFrame:
        """Return the stored rows, optionally restricted to ``date_ranges``."""
        return self.loads.read(date_ranges).drop(VERSION_COLUMN)


class UpsertTable:
    """A merge-on-read table with one row per key. Merges append only changed rows; reads take the latest per key.

    The table is sorted by its key columns, the first of which must be an integer or a date.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.loads = SortedRunTable(
            spark,
            path,
            extend_schema(schema, **{TOMBSTONE_COLUMN: BOOLEAN}),
            keys,
            self._newest,
        )
        self._schema = schema
        self._keys = keys

    def read(self, sharing_keys_with: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally semi-joined to ``sharing_keys_with`` on the key columns it contains.

        That DataFrame must include the first key column, which the scan uses for file and page skipping.
        """
        load_count = len(self.loads.current().loads)
        if load_count and sharing_keys_with is not None:
            keys_df = sharing_keys_with.select(
                *(key for key in self._keys if key in sharing_keys_with.columns)
            )
            lookup_df = (
                broadcast(keys_df) if is_broadcastable(keys_df) else keys_df.distinct()
            )
            pruned_df = self.loads.read(RangeSet.covering(keys_df, self._keys[0]))
            df = join_on(
                pruned_df, lookup_df, keys_df.columns, "semi", nulls_match=True
            )
        else:
            df = self.loads.read()
        return (
            (self._newest(df) if load_count > 1 else df)
            .filter(~col(TOMBSTONE_COLUMN))
            .select(*self._schema.names)
        )

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Atomically upsert one row per key. A row whose ``deleted`` column is true deletes its key."""
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        self.loads.append(changes, label)

    def combined_with(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """For each key in ``df``, aggregate the incoming rows together with the stored row."""
        return aggregate_by(
            union_by_name([self.read(sharing_keys_with=df), df]),
            *self._keys,
            **aggregates,
        )

    def catch_up(
        self, log: DeduplicatedLog, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge the changes computed from rows appended to the log since the last call.

        Each merge is labelled with the log version it covers, so every logged row is applied exactly once,
        even if the job was interrupted between writing the log and writing this table.
        """
        applied_version = int(self.loads.current().label or 0)
        log_version = log.loads.current().number
        if log_version > applied_version:
            self.merge(
                compute_changes(
                    log.loads.read(after=applied_version).drop(VERSION_COLUMN)
                ),
                str(log_version),
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        return aggregate_by(
            df,
            *self._keys,
            **{name: max_by(name, VERSION_COLUMN) for name in value_columns},
        )
