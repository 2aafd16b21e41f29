"""Fixed-size, mergeable sketches for approximate counts that avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from cardmill.functions.columns import ColumnOrName, as_column, all_not_null

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# With this many counters, the error in a frequency estimate is at most 0.04% of the total row count.
FREQUENCY_COUNTERS = 10_000


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate function: build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch supports only a few data types and ignores empty strings.
    """
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), REGISTER_BITS)


def estimate_distinct_count(sketches: ColumnOrName) -> Column:
    """Aggregate function: merge ``distinct_sketch`` results and return the approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def frequency_sketch(column: ColumnOrName) -> Column:
    """Aggregate function: build a sketch of a column's most frequent values, including null."""
    return call_function(
        "approx_top_k_accumulate", as_column(column), lit(FREQUENCY_COUNTERS)
    )


def estimate_top_k(sketches: ColumnOrName, k: int) -> Column:
    """Aggregate function: merge ``frequency_sketch`` results and return the top ``k`` ``(item, count)`` entries."""
    merged = call_function(
        "approx_top_k_combine", as_column(sketches), lit(FREQUENCY_COUNTERS)
    )
    return call_function("approx_top_k_estimate", merged, lit(k))
