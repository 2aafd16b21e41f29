"""Scalable row numbers, running totals and lag/lead over a global ordering.

A standard window shuffles all rows of a key to one task, or the whole table if there is no partition key.
Here rows are range-partitioned on all sort columns into blocks of similar size, so a hot key spans many blocks.
Each block is processed independently and then adjusted by a carry value derived from the other blocks'
summaries, which takes only one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from cardmill.functions.columns import ColumnOrName
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_dimension, join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import (
    HotKeys,
    find_hot_keys,
    estimate_partitions,
    transform_by_key,
)
from cardmill.scratch import materialize

BLOCK_COLUMN = "_block"
ROW_COLUMN = "_row"

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class BlockWindow:
    """A window function decomposed into three parts so that it can be computed block by block."""

    summary: Column
    """Partial aggregate of a key's rows within one block."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry value from the summaries of the key's other blocks."""
    within: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from its block's carry value and a window over the key's rows in the block."""


class WindowApplier(Protocol):
    """Callable that adds a column for each window function, partitioned by key."""

    def __call__(self, rows: DataFrame, /, **functions: BlockWindow) -> DataFrame: ...


def running_total(value: ColumnOrName) -> BlockWindow:
    """Return the cumulative sum per key, including the current row. Nulls count as 0."""

    def within(carry: Column, rows: WindowSpec) -> Column:
        local_sum = F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return coalesce(carry, lit(0)) + coalesce(local_sum, lit(0))

    def across(summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return BlockWindow(F.sum(value), across, within)


def last_non_null_value(value: str) -> BlockWindow:
    """Forward-fill the key's last non-null value, including the current row. This is the core of an as-of join."""

    def within(carry: Column, rows: WindowSpec) -> Column:
        running_window = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return coalesce(last(value, ignorenulls=True).over(running_window), carry)

    def across(summary: Column, block_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return BlockWindow(
        max_by(value, when(isnotnull(value), col(ROW_COLUMN))), across, within
    )


def previous_value(value: ColumnOrName) -> BlockWindow:
    """Return the value from the key's previous row (``lag``), or null for its first row."""
    return _offset_window(value, max_by, lag)


def next_value(value: ColumnOrName) -> BlockWindow:
    """Return the value from the key's next row (``lead``), or null for its last row."""
    return _offset_window(value, min_by, lead)


def _offset_window(
    value: ColumnOrName,
    boundary_agg: Callable[..., Column],
    shift: Callable[..., Column],
) -> BlockWindow:
    def within(carry: Column, rows: WindowSpec) -> Column:
        return when(shift(lit(True)).over(rows).isNull(), carry).otherwise(
            shift(value).over(rows)
        )

    return BlockWindow(
        boundary_agg(value, ROW_COLUMN),
        lambda summary, block_window: shift(summary).over(block_window),
        within,
    )


def _range_partition(
    rows: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None
) -> DataFrame:
    return (
        rows.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else rows.repartitionByRange(*order_by)
    )


def _deduplicate_hot_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate only rows with too many duplicates to fit in one block. Other rows aren't shuffled here."""
    if not (hot_keys := find_hot_keys(rows, *rows.columns)):
        return rows
    is_hot = xxhash64(*rows.columns).isin(*hot_keys)
    return rows.filter(~is_hot).union(rows.filter(is_hot).distinct())


class OrderedRows:
    """Rows sorted into blocks and materialized, so that later passes and task retries see the same partitioning.

    With ``distinct``, deduplication reuses the sort's shuffle, unless a row has too many duplicates for one block.
    Larger inputs get more blocks rather than larger ones; ``size`` is passed to ``estimate_partitions``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        distinct: bool = False,
        size: int | None = None,
    ) -> None:
        num_partitions = estimate_partitions(rows, size)
        if distinct:
            sorted_df = (
                _range_partition(_deduplicate_hot_rows(rows), order_by, num_partitions)
                .distinct()
                .orderBy(*order_by)
            )
        else:
            # Break ties by input partition id so that even exact duplicates can span blocks.
            salted = rows.withColumn("_origin", spark_partition_id())
            sorted_df = (
                _range_partition(salted, [*order_by, "_origin"], num_partitions)
                .drop("_origin")
                .sortWithinPartitions(*order_by)
            )
        id_cols = {
            BLOCK_COLUMN: spark_partition_id(),
            ROW_COLUMN: monotonically_increasing_id(),
        }
        self._blocks = materialize(sorted_df.withColumns(id_cols))

    def count(self) -> int:
        return sum(self._sizes)

    def numbered(self, name: str, start: int = 0) -> DataFrame:
        """Return the rows with consecutive row numbers from ``start``. Requires no additional shuffle."""
        return self._blocks.withColumn(name, self._position(start)).drop(
            BLOCK_COLUMN, ROW_COLUMN
        )

    def windowed(
        self, key: str, position: str | None = None, **functions: BlockWindow
    ) -> DataFrame:
        """Apply window functions partitioned by ``key``, adding a global row number column if ``position`` names one.

        The sort order must begin with ``key``, and null is treated as a regular key. The result stays sorted,
        both within and across partitions.
        """
        blocks = (
            self._blocks.withColumn(position, self._position(0))
            if position
            else self._blocks
        )
        with_carry = join_on(
            blocks,
            broadcast(self._received(key, functions)),
            [BLOCK_COLUMN, key],
            "left",
            nulls_match=True,
        )
        row_window = Window.partitionBy(BLOCK_COLUMN, key).orderBy(ROW_COLUMN)
        window_cols = {
            name: function.within(col(f"_{name}"), row_window)
            for name, function in functions.items()
        }
        return (
            with_carry.repartitionById(len(self._sizes), BLOCK_COLUMN)
            .withColumns(window_cols)
            .sortWithinPartitions(ROW_COLUMN)
            .drop(BLOCK_COLUMN, ROW_COLUMN, *(f"_{name}" for name in functions))
        )

    def _received(self, key: str, functions: dict[str, BlockWindow]) -> DataFrame:
        """Compute each block's carry values: at most two rows per block, which bounds both broadcasts.

        Only a key that is last in some block can span blocks.
        """
        last_keys = aggregate_by(
            self._blocks, BLOCK_COLUMN, **{key: max_by(key, ROW_COLUMN)}
        ).select(key)
        spanning_rows = join_on(
            self._blocks, broadcast(last_keys), key, "semi", nulls_match=True
        )
        summaries = {
            f"_{name}": function.summary for name, function in functions.items()
        }
        block_window = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
        return aggregate_by(spanning_rows, BLOCK_COLUMN, key, **summaries).withColumns(
            {
                f"_{name}": function.across(col(f"_{name}"), block_window)
                for name, function in functions.items()
            }
        )

    @cached_property
    def _sizes(self) -> list[int]:
        """Row count of each block, in order. Scans one column that is constant per file, so only a few bytes per page."""
        counts = dict(self._blocks.groupBy(BLOCK_COLUMN).count().collect())
        return [counts.get(block, 0) for block in range(max(counts, default=0) + 1)]

    def _position(self, start: int) -> Column:
        offsets = ", ".join(
            f"{block_start}L" for block_start in accumulate(self._sizes, initial=start)
        )
        return get(expr(f"array({offsets})"), col(BLOCK_COLUMN)) + col(
            ROW_COLUMN
        ).bitwiseAND((1 << ROW_OFFSET_BITS) - 1)


def per_key_ordered(
    rows: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    transform: Callable[[DataFrame, WindowApplier], DataFrame],
    hot_keys: HotKeys | None = None,
    size: int | None = None,
) -> DataFrame:
    """Like ``transform_by_key``, but ``transform`` also receives a ``WindowApplier`` for adding ordered windows.

    The applier uses a standard window for regular keys and processes hot keys block by block.
    """

    def apply_standard(df: DataFrame, **functions: BlockWindow) -> DataFrame:
        window = Window.partitionBy(key).orderBy(*order_by)
        return df.withColumns(
            {
                name: function.within(lit(None), window)
                for name, function in functions.items()
            }
        )

    def apply_blockwise(df: DataFrame, **functions: BlockWindow) -> DataFrame:
        return OrderedRows(df, [key, *order_by], size=size).windowed(key, **functions)

    return transform_by_key(
        rows,
        key,
        lambda df: transform(df, apply_standard),
        lambda df: transform(df, apply_blockwise),
        hot_keys,
        size,
    )


def exact_order_statistics(
    rows: DataFrame,
    key: str,
    value: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return exact order statistics: the values at given zero-based ranks in each key's ascending order.

    ``ranks_fn`` maps a key's row count to the requested ranks. The result has one ``(key, value)`` row per
    rank, so a rank requested twice is returned twice.
    """
    numbered = OrderedRows(rows.select(key, value), [key, value]).numbered("_position")
    key_ranges = aggregate_by(
        numbered, key, first=F.min("_position"), size=F.count("*")
    )
    positions = array(*(col("first") + rank for rank in ranks_fn(col("size"))))
    return join_dimension(
        numbered, project(key_ranges, _position=explode(positions)), "_position"
    ).drop("_position")


def preview_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows in sort order. Each task keeps only its local top ``n``, avoiding a full sort."""
    return rows.orderBy(*order_by).limit(n)


def slice_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], low: int, high: int
) -> DataFrame:
    """Return the rows with ``low < row_position < high`` (zero-based). Scales to arbitrarily large offsets."""
    position = col("row_position")
    return (
        OrderedRows(rows, order_by)
        .numbered("row_position")
        .filter((position > low) & (position < high))
    )
