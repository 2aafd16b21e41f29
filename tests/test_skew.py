import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from cardmill.operators import skew
from cardmill.operators.groups import aggregate_by, aggregate_details
from cardmill.operators.skew import (
    find_hot_keys,
    is_hot_key,
    repartition_unless_skewed,
    transform_by_key,
    get_table_hot_keys,
    add_duplicate_salt,
)
from cardmill.session import overridden
from tests.support import assert_same_rows, make_df, get_query_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7, a third a null key, and the rest unique keys."""
    remainder = col("id") % 3
    # Spark knows that a range is partitioned by id; recomputing the column discards that partitioning metadata.
    df = spark.range(30_000).withColumn("id", col("id") + 1)
    return df.withColumn("k", when(remainder == 0, 7).when(remainder == 1, -col("id")))


def test_only_keys_larger_than_a_partition_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, "k")
    assert_same_rows(
        skewed.filter(is_hot_key("k", hot_keys)).select("k").distinct(), [(7,), (None,)]
    )
    assert not find_hot_keys(skewed, "k", "id")
    assert not find_hot_keys(skewed.filter("id < 90"), "k")
    assert not find_hot_keys(skewed.limit(0), "k")


def test_hot_key_detection_is_deterministic_at_threshold(spark):
    df = spark.range(40_000).withColumn("k", col("id") % 8)
    assert find_hot_keys(df, "k") == find_hot_keys(df, "k")


@pytest.fixture
def searched(monkeypatch):
    """Record the key column of every ``find_hot_keys`` call, i.e. every lookup not served from the cache."""
    scanned_keys = []
    monkeypatch.setattr(
        skew,
        "find_hot_keys",
        lambda df, key: scanned_keys.append(key) or find_hot_keys(df, key),
    )
    return scanned_keys


def test_table_hot_keys_are_cached_per_key_column(spark, skewed, searched, tmp_path):
    skewed.write.parquet(path := f"{tmp_path}/rows")
    results = [
        get_table_hot_keys(key, spark.read.parquet(path))
        for key in ("k", "id", "k", "id")
    ]
    assert list(map(len, results)) == [2, 0, 2, 0]
    non_null_hot_keys = get_table_hot_keys("k", spark.read.parquet(path), nulls=False)
    assert_same_rows(
        skewed.filter(is_hot_key("k", non_null_hot_keys)).select("k").distinct(), [(7,)]
    )
    assert searched == ["k", "id"]


def test_hot_keys_are_recomputed_when_data_or_partition_count_changes(
    spark, skewed, tmp_path
):
    skewed.write.parquet(path := f"{tmp_path}/rows")
    assert len(get_table_hot_keys("k", spark.read.parquet(path))) == 2
    assert len(get_table_hot_keys("k", spark.read.parquet(path).dropna())) == 1
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert not get_table_hot_keys("k", spark.read.parquet(path))
    skewed.withColumn("k", lit(8).cast("bigint")).write.parquet(path, mode="append")
    assert len(get_table_hot_keys("k", spark.read.parquet(path))) == 3


def test_hot_keys_of_in_memory_tables_are_unioned_and_not_cached(skewed, searched):
    dfs = skewed.filter("k = 7"), skewed.filter("k IS NULL")
    assert len(get_table_hot_keys("k", *dfs)) == len(get_table_hot_keys("k", *dfs)) == 2
    assert len(searched) == 4


@pytest.mark.parametrize(
    ("wanted", "count"),
    [("true", 10_000), ("k < 0", 0)],
    ids=["still hot", "no details left"],
)
def test_aggregate_details_keeps_hot_key_parent_with_or_without_details(
    spark, skewed, wanted, count
):
    parents = make_df(
        spark,
        [("hot", 7), ("single", -1), ("none", 5), ("keyless", None)],
        "name string, k bigint",
    )
    result = aggregate_details(
        parents,
        skewed.filter(wanted),
        "k",
        find_hot_keys(skewed, "k"),
        ids=F.count("id"),
    )
    assert_same_rows(
        result,
        [("hot", 7, count), ("single", -1, 1), ("none", 5, 0), ("keyless", None, 0)],
    )


def test_transform_by_key_routes_each_row_to_exactly_one_branch(skewed):
    def tag_branch(branch):
        return lambda df: df.withColumn("way", lit(branch))

    routed = transform_by_key(skewed, "k", tag_branch("ordinary"), tag_branch("hot"))
    branch_counts = aggregate_by(
        routed,
        "way",
        rows=F.count("*"),
        ids=count_distinct("id"),
        keys=count_distinct("k"),
    )
    assert_same_rows(
        branch_counts,
        [("ordinary", 10_000, 10_000, 10_000), ("hot", 20_000, 20_000, 1)],
    )


@pytest.mark.parametrize(("key", "shuffles"), [("id", 1), ("k", 2)])
def test_shuffle_is_shared_only_without_hot_keys(skewed, key, shuffles):
    df = repartition_unless_skewed(skewed, key, find_hot_keys(skewed, key))
    assert (
        get_query_plan(aggregate_by(df.distinct(), key, rows=F.count("*"))).count(
            ") Exchange"
        )
        == shuffles
    )


def test_rows_are_salted_only_when_heavily_duplicated(skewed):
    assert add_duplicate_salt(skewed.select("k"), "copy").distinct().count() == 30_000
    assert_same_rows(
        add_duplicate_salt(skewed, "copy").select("copy").distinct(), [(0,)]
    )
