import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc, floor, lit
from cardmill.operators.ordering import (
    OrderedRows,
    next_value,
    per_key_ordered,
    preview_rows,
    previous_value,
    running_total,
    slice_rows,
    exact_order_statistics,
)
from tests.support import assert_same_rows, make_df, largest_partition_share

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    "keys",
    [[1], [None, None, 1, 2], [5] * 20 + list(range(40))],
    ids=["one", "null", "hot"],
)
def test_block_windows_match_standard_windows(spark, keys):
    rng = random.Random(5)
    rows = [
        (rng.choice(keys), step, rng.choice([None, -3, 1, 8])) for step in range(400)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] is not None, row[:2])),
        key=lambda row: row[0],
    ):
        group = list(group)
        values = [value for _, _, value in group]
        window_rows = zip(
            accumulate(value or 0 for value in values),
            [None, *values],
            [*values[1:], None],
        )
        expected += [(*row, *window_row) for row, window_row in zip(group, window_rows)]

    df = make_df(spark, rows, "k int, step int, v int")
    window_functions = {
        "so_far": running_total("v"),
        "before": previous_value("v"),
        "after": next_value("v"),
    }
    block_result = OrderedRows(df, ["k", "step"]).windowed("k", **window_functions)
    assert [tuple(row) for row in block_result.collect()] == expected
    per_key_result = per_key_ordered(
        df, "k", ["step"], lambda subset, windowed: windowed(subset, **window_functions)
    )
    assert_same_rows(per_key_result, expected)


def test_duplicate_rows_are_spread_across_blocks(spark):
    duplicates = spark.range(8_000, numPartitions=16).select(lit(1).alias("k"))
    ranked = OrderedRows(duplicates, ["k"]).windowed(
        "k", position="position", rank=running_total(lit(1))
    )
    assert largest_partition_share(ranked) < 0.2
    assert_same_rows(ranked, [(1, n, n + 1) for n in range(8_000)])


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_rows_than_blocks(spark, size):
    ordered = OrderedRows(spark.range(size), ["id"])
    assert ordered.count() == size
    assert_same_rows(ordered.numbered("n"), [(value, value) for value in range(size)])


def test_order_statistics_are_exact(spark):
    df = make_df(spark, [*((1, n * n) for n in range(101)), (None, 4)], "k int, v int")
    result = exact_order_statistics(
        df, "k", "v", lambda size: [floor(size / 2), size - 1]
    )
    assert_same_rows(result, [(1, 2500), (1, 10_000), (None, 4), (None, 4)])


def test_preview_and_slice(spark):
    assert_same_rows(preview_rows(spark.range(100), [desc("id")], 2), [(99,), (98,)])
    assert_same_rows(
        slice_rows(spark.range(100), [desc("id")], 50, 53), [(48, 51), (47, 52)]
    )
