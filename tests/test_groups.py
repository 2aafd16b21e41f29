import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last

from cardmill.operators.groups import (
    nth_per_group,
    pivot_top_values,
    aggregate_details,
    top_n_per_group,
    with_group_aggregates,
)
from tests.support import assert_same_rows, make_df, get_query_plan

ROWS = [
    (1, "21"),
    (1, "999"),
    (1, "11"),
    (2, "5"),
    (2, "5"),
    (3, None),
    (3, "7"),
    (None, "1"),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "k int, v string")


def test_pivot_ranks_lexicographically_and_keeps_duplicates(rows):
    expected = [(1, "999", "21"), (2, "5", "5"), (3, "7", None), (None, "1", None)]
    assert_same_rows(pivot_top_values(rows, "k", "v", 2), expected)


def test_nth_skips_groups_that_are_too_small(rows):
    assert_same_rows(
        nth_per_group(rows, ["k"], [desc_nulls_last("v")], 2),
        [(1, "21"), (2, "5"), (3, None)],
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 2, Partial" in get_query_plan(
        top_n_per_group(rows, ["k"], ["v"], 2)
    )


@pytest.mark.usefixtures("as_if_large")
def test_group_aggregates_are_null_for_null_key(rows):
    expected_by_key = {1: (3, "999"), 2: (2, "5"), 3: (2, "7"), None: (None, None)}
    result = with_group_aggregates(rows, "k", size=count("*"), top=F.max("v"))
    assert_same_rows(result, [(k, v, *expected_by_key[k]) for k, v in ROWS])


@pytest.mark.usefixtures("as_if_large")
def test_aggregate_details_uses_broadcast_join_for_hot_keys(spark):
    parents = make_df(spark, [(1, 10), (2, 0), (3, 0), (None, 0)], "k int, floor int")
    details = make_df(
        spark,
        [*((1, n) for n in range(40)), (2, 5), *[(None, 1)] * 20, *[(9, 1)] * 20],
        "k int, v int",
    )
    result = aggregate_details(
        parents, details, "k", above=count_if(col("v") > col("floor"))
    )
    assert "BroadcastHashJoin" in get_query_plan(result)
    assert_same_rows(result, [(1, 10, 29), (2, 0, 1), (3, 0, 0), (None, 0, 0)])
