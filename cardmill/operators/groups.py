"""Skew-safe ranking and aggregation within groups, without shuffling a whole hot group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    row_number,
    struct,
    when,
)

from cardmill.functions.columns import ColumnOrName, all_not_null
from cardmill.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot_key,
    transform_by_key,
    require_matching_key_types,
)


def aggregate_by(
    rows: DataFrame, /, *keys: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute the ``name=expression`` aggregates. Without keys, aggregate globally."""
    return rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def aggregate_details(
    parents: DataFrame,
    details: DataFrame,
    key: str,
    hot_keys: HotKeys | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return each parent row with aggregates over its detail rows. ``parents`` must be unique on ``key``.

    Aggregates can reference columns of both sides; a parent without details aggregates over one row of nulls. The
    join and the aggregation share a shuffle. Details of a hot key aren't shuffled: the parent row is broadcast
    to them, and the aggregated row is broadcast back. Hot keys are detected in ``details`` unless ``hot_keys``
    is given, which may include keys that have no details.
    """
    details = details.filter(all_not_null(key))
    hot_keys = find_hot_keys(details, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return aggregate_by(
            parents.join(details, key, "left"), *parents.columns, **aggregates
        )

    require_matching_key_types(parents, details, [key])
    is_hot = is_hot_key(key, hot_keys)
    agg_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    regular_df = aggregate_by(
        parents.join(details.filter(~is_hot), key, "left"),
        *parents.columns,
        _ordinary=agg_struct,
    )
    hot_df = aggregate_by(
        details.filter(is_hot).join(broadcast(parents.filter(is_hot)), key),
        *parents.columns,
        _hot=agg_struct,
    )
    joined = regular_df.join(broadcast(hot_df.select(key, "_hot")), key, "left")
    return joined.select(
        *parents.columns,
        *(coalesce("_hot", "_ordinary")[name].alias(name) for name in aggregates),
    )


def with_group_aggregates(
    rows: DataFrame, key: str, hot_keys: HotKeys | None = None, /, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Rows with a null key belong to no group and get nulls.

    Rows of a hot key aren't shuffled; their aggregates are joined back with a broadcast join.
    """
    window = Window.partitionBy(key)
    window_cols = {
        name: when(all_not_null(key), aggregate.over(window))
        for name, aggregate in aggregates.items()
    }
    return transform_by_key(
        rows,
        key,
        lambda regular_df: regular_df.withColumns(window_cols),
        lambda hot_df: hot_df.join(
            broadcast(aggregate_by(hot_df, key, **aggregates)), key, "left"
        ),
        hot_keys,
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``rank_col``.

    For limits of up to 1,000, Spark applies the limit in each input partition before the shuffle, so few
    rows are shuffled regardless of group size.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def nth_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the n-th row (1-based) of each group with at least ``n`` rows."""
    return (
        top_n_per_group(rows, keys, order_by, n, "_place")
        .filter(col("_place") == n)
        .drop("_place")
    )


def pivot_top_values(rows: DataFrame, key: str, column: str, n: int) -> DataFrame:
    """Pivot each key's ``n`` largest values into ``<column>_1`` onwards. Nulls sort last; duplicates are kept."""
    top_rows = top_n_per_group(
        rows.select(key, column), [key], [desc_nulls_last(column)], n, "_place"
    )
    pivot_cols = {
        f"{column}_{rank}": F.max(when(col("_place") == rank, col(column)))
        for rank in range(1, n + 1)
    }
    return aggregate_by(top_rows, key, **pivot_cols)
