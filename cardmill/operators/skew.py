"""Detect hot keys that are too large for one task, so that aggregations and joins can handle them separately.

Adaptive query execution (AQE) never splits a window partition, and splits a skewed join only when both sides come
directly from a shuffle. It can't when one side was just aggregated on the join key, which is the common case here.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cardmill.errors import ColumnMismatchError
from cardmill.operators.shaping import union_by_name
from cardmill.scratch import materialize
from cardmill.session import get_shuffle_partitions

# Maps each hot key's hash to its number of salt buckets. Hashing handles null and composite keys and
# keeps tax ids out of query plans; a collision only salts one extra key.
HotKeys = Mapping[int, int]

# ``xxhash64`` returns its seed for null input.
NULL_KEY_HASH = 42

Transform = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 500_000
MIN_HOT_ROWS = 500
COUNTED_SHARE = 0.02
SALT_BUCKETS_PER_PARTITION = 4
HOT_KEY_CACHE_SIZE = 64

_searches: OrderedDict[tuple, HotKeys] = OrderedDict()


def estimate_partitions(rows: DataFrame, size: int | None = None) -> int | None:
    """Return the partition count needed for ``ROWS_PER_TASK`` rows each, or None if all rows fit in one task.

    The count is never below the session's shuffle partitions. AQE never adds partitions, and coalesces them by
    compressed size, which greatly underestimates the memory narrow rows need once hashed and sorted. It does respect
    an explicit count. This counts the rows eagerly unless ``size`` gives an upper bound.
    """
    required_partitions = math.ceil(
        (rows.count() if size is None else size) / ROWS_PER_TASK
    )
    return (
        max(required_partitions, get_shuffle_partitions(rows.sparkSession))
        if required_partitions > 1
        else None
    )


def find_hot_keys(rows: DataFrame, *keys: str) -> HotKeys:
    """Find the keys with more rows than an average shuffle partition or ``ROWS_PER_TASK``.

    There are fewer such keys than partitions. This eagerly scans the key columns and counts a small sample. Hot keys
    only affect how work is distributed, never the output, so they can come from any table with a similar distribution.
    """
    sampled = rows.select(*keys).sample(fraction=COUNTED_SHARE, seed=0)
    key_counts = sampled.groupBy(xxhash64(*keys).alias("key")).count()
    row_count = col("count")
    avg_partition_size = key_counts.agg(
        F.sum(row_count) / get_shuffle_partitions(rows.sparkSession)
    ).scalar()
    threshold = least(avg_partition_size, lit(ROWS_PER_TASK * COUNTED_SHARE))
    hot_key_counts = key_counts.filter(
        (row_count > threshold) & (row_count >= MIN_HOT_ROWS * COUNTED_SHARE)
    )
    return dict(
        hot_key_counts.select(
            "key", ceil(SALT_BUCKETS_PER_PARTITION * row_count / avg_partition_size)
        ).collect()
    )


def get_table_hot_keys(key: str, *tables: DataFrame, nulls: bool = True) -> HotKeys:
    """Return the keys that are hot in any of the stored tables, cached across all plans in the application.

    Each table's key column is scanned once, and again when its file list or the shuffle partition count changes.
    Tables without input files are never cached. Pass tables unfiltered unless the plan reads only a small subset.
    Set ``nulls=False`` if the plan drops rows with a null key.
    """
    hot_keys: dict[int, int] = {}
    for table in tables:
        for key_hash, num_buckets in _find_hot_keys_cached(
            table.select(key), key
        ).items():
            if nulls or key_hash != NULL_KEY_HASH:
                hot_keys[key_hash] = max(num_buckets, hot_keys.get(key_hash, 0))
    return hot_keys


def clear_hot_key_cache() -> None:
    """Clear the cached hot keys, for example after files were overwritten in place."""
    _searches.clear()


def _find_hot_keys_cached(rows: DataFrame, key: str) -> HotKeys:
    if not (files := frozenset(rows.inputFiles())):
        return find_hot_keys(rows, key)
    cache_key = (
        key,
        rows.semanticHash(),
        hash(files),
        get_shuffle_partitions(rows.sparkSession),
    )
    if (hot_keys := _searches.get(cache_key)) is None:
        hot_keys = _searches[cache_key] = find_hot_keys(rows, key)
        if len(_searches) > HOT_KEY_CACHE_SIZE:
            _searches.popitem(last=False)
    return hot_keys


class JoinSkew(NamedTuple):
    """Salt bucket counts for tables that are joined in sequence on the same key."""

    tables: list[HotKeys]
    """The hot keys of each individual table."""
    joins: list[tuple[HotKeys, HotKeys]]
    """The salt bucket counts for the left and right side of each join."""


def detect_join_skew(key: str, *tables: DataFrame) -> JoinSkew:
    """Find the hot keys of several tables and of their join in a single pass over the key columns.

    A key of moderate size in each table can still be hot in the join output. Sampling would miss that, so the counts
    are exact. In each table and in the join, the number of keys above the average partition size is less than the
    partition count. A null key can be hot in a table, but never matches in a join.
    """
    tagged = union_by_name(
        rows.select(xxhash64(key).alias("key"), lit(n).alias("table"))
        for n, rows in enumerate(tables)
    )
    counts = [
        greatest(count_if(col("table") == n), lit(1)).cast("double")
        for n in range(len(tables))
    ]
    join_size = when(col("key") == NULL_KEY_HASH, 0.0).otherwise(math.prod(counts))
    sizes = tagged.groupBy("key").agg(array(*counts, join_size).alias("sizes"))
    num_partitions = get_shuffle_partitions(tagged.sparkSession)
    averages = (
        greatest(F.sum(sizes["sizes"][n]) / num_partitions, lit(MIN_HOT_ROWS))
        for n in range(len(tables) + 1)
    )
    key_stats = sizes.withColumn("limits", sizes.agg(array(*averages)).scalar())
    skew = JoinSkew([{} for _ in tables], [({}, {}) for _ in tables[1:]])
    for key_hash, key_sizes, thresholds in key_stats.filter(
        array_max(zip_with("sizes", "limits", lambda a, b: a > b))
    ).collect():
        for hot_keys, size, threshold in zip(skew.tables, key_sizes, thresholds):
            if size > threshold:
                hot_keys[key_hash] = math.ceil(
                    SALT_BUCKETS_PER_PARTITION * size / threshold
                )
        for step, sides in enumerate(skew.joins, 1):
            left_size = math.prod(key_sizes[:step])
            right_size = key_sizes[step]
            skew_ratios = (
                left_size * right_size / thresholds[-1],
                *(
                    size / threshold
                    for size, threshold in zip(key_sizes[: step + 1], thresholds)
                ),
            )
            for hot_keys, num_buckets in zip(
                sides,
                _salt_grid_shape(
                    left_size, right_size, SALT_BUCKETS_PER_PARTITION * max(skew_ratios)
                ),
            ):
                if max(skew_ratios) > 1 and num_buckets > 1:
                    hot_keys[key_hash] = num_buckets
    return skew


def _salt_grid_shape(
    left_size: float, right_size: float, num_cells: float
) -> tuple[int, int]:
    """Return left and right salt bucket counts for about ``num_cells`` near-square cells, to minimize replication."""
    left_buckets = round(
        min(max(math.sqrt(num_cells * left_size / right_size), 1), max(num_cells, 1))
    )
    return left_buckets, round(num_cells / left_buckets)


def is_hot_key(key: str, hot_keys: HotKeys) -> Column:
    """Return a predicate for whether a row's key is hot. It is never null, even for a null key."""
    return xxhash64(key).isin(*hot_keys)


def repartition_unless_skewed(
    rows: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Repartition by a key, so that downstream aggregations and joins on it share a single shuffle.

    If any key is hot, the input is returned unchanged and each step pre-aggregates before its own shuffle.
    """
    return rows if hot_keys else rows.repartition(key)


def transform_by_key(
    rows: DataFrame,
    key: str,
    transform: Transform,
    hot_transform: Transform,
    hot_keys: HotKeys | None = None,
    size: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to rows with regular keys and ``hot_transform`` to rows with hot keys.

    ``transform`` receives rows partitioned by the key, so grouping by it needs no further shuffle. ``hot_transform``
    must produce the same result without moving all of a key's rows to one task. Hot keys are detected from ``rows``
    unless provided. The partition count scales with the row count; see ``estimate_partitions`` for ``size``.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    num_partitions = estimate_partitions(rows, size)

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return (
            df.repartition(num_partitions, key)
            if num_partitions
            else df.repartition(key)
        )

    if not hot_keys:
        return transform(repartition_by_key(rows))
    regular_result = transform(
        repartition_by_key(rows.filter(~is_hot_key(key, hot_keys)))
    )
    return regular_result.unionByName(
        hot_transform(rows.filter(is_hot_key(key, hot_keys)))
    )


def add_duplicate_salt(rows: DataFrame, name: str) -> DataFrame:
    """Add a salt column for distributing duplicate rows that must all be kept.

    The salt is constant unless some row has enough duplicates to be hot. In that case it depends on read order, so
    the result is materialized before use.
    """
    if find_hot_keys(rows, *rows.columns):
        return materialize(rows.withColumn(name, monotonically_increasing_id()))
    return rows.withColumn(name, lit(0))


def salt_join_inputs(
    large: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column as an extra join key, distributing each hot key's rows in ``large`` across its buckets.

    That key's rows in ``other`` are replicated to every bucket, so each pair of rows still joins exactly once.
    The salt is a hash of the row, so it is deterministic across task retries. This also means that duplicates
    share a bucket, so deduplicate them or make them distinct first.
    """
    require_matching_key_types(large, other, keys)
    num_buckets = salt_bucket_count(keys, hot_keys)
    return (
        large.withColumn(name, pmod(F.hash(*large.columns), num_buckets)),
        other.withColumn(name, explode(sequence(lit(0), num_buckets - 1))),
    )


def require_matching_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if the join key types differ: equal values could hash differently and be treated as hot on one side only."""
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise ColumnMismatchError(
                f"{key} must have the same type on both sides of a join with hot keys"
            )


def salt_bucket_count(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
    if not hot_keys:
        return lit(1)
    bucket_counts = create_map(
        *(lit(number).cast("bigint") for entry in hot_keys.items() for number in entry)
    )
    return coalesce(try_element_at(bucket_counts, xxhash64(*keys)).cast("int"), lit(1))
