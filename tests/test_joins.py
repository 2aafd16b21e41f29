import random

import pytest
from pyspark.sql.functions import col, lit, when

from cardmill.errors import ColumnMismatchError
from cardmill.operators import joins
from cardmill.operators.joins import (
    flag_exists_by_category,
    join_dimension,
    join_on,
    filter_new_rows,
    build_prefilter,
)
from cardmill.operators.ranges import join_ranges
from cardmill.operators.skew import find_hot_keys
from cardmill.plans.insurance import insurance_holders_from_forms
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    get_query_plan,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

LEFT_ROWS = [
    *((1, n) for n in range(20)),
    *((None, n) for n in range(20)),
    (2, 0),
    (2, 0),
    (3, 0),
    (5, 0),
]
RIGHT_ROWS = [
    *((1, n) for n in range(9)),
    *((2, n) for n in range(9)),
    *[(None, 7)] * 9,
    (4, 0),
    (5, None),
]


def reference_join(how, nulls_match):
    for key, a in LEFT_ROWS:
        matches = [
            b
            for right_key, b in RIGHT_ROWS
            if right_key == key and (nulls_match or key is not None)
        ]
        if how in ("inner", "left"):
            yield from ((key, a, b) for b in matches or [None] * (how == "left"))
        elif bool(matches) == (how == "semi"):
            yield key, a


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salting_preserves_join_results(spark, how, nulls_match):
    left = make_df(spark, LEFT_ROWS, "k long, a int")
    right = make_df(spark, RIGHT_ROWS, "k long, b int")
    left_hot_keys = find_hot_keys(left, "k")
    right_hot_keys = find_hot_keys(right, "k")
    assert (len(left_hot_keys), len(right_hot_keys)) == (2, 3)
    for hot_left, hot_right in [
        ({}, {}),
        (left_hot_keys, {}),
        ({}, right_hot_keys),
        (left_hot_keys, right_hot_keys),
    ]:
        joined = join_on(
            left,
            right,
            "k",
            how,
            nulls_match=nulls_match,
            hot_left=hot_left,
            hot_right=hot_right,
        )
        assert_same_rows(joined, reference_join(how, nulls_match))


@pytest.mark.parametrize("hot_key", [7, None])
def test_salting_spreads_hot_key_across_partitions(spark, hot_key):
    facts = spark.range(30_000).withColumn(
        "k", when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    )
    lookup = spark.range(30_000).toDF("k").withColumn("v", col("k") * 2)
    assert largest_partition_share(join_on(facts, lookup, "k", "left")) > 0.5
    assert (
        largest_partition_share(
            join_on(facts, lookup, "k", "left", hot_left=find_hot_keys(facts, "k"))
        )
        < 0.25
    )


def test_salting_rejects_mismatched_key_types(spark):
    left = make_df(spark, LEFT_ROWS, "k long, a int")
    right = make_df(spark, RIGHT_ROWS, "k int, b int")
    with pytest.raises(ColumnMismatchError):
        join_on(left, right, "k", hot_left=find_hot_keys(left, "k"))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_dimension_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    left = make_df(spark, LEFT_ROWS, "k long, a int")
    right = make_df(spark, RIGHT_ROWS, "k long, b int")
    joined = join_dimension(left, right, "k", "left", nulls_match=True)
    assert ("BroadcastHashJoin" in get_query_plan(joined)) == is_broadcast
    assert_same_rows(joined, reference_join("left", nulls_match=True))


@pytest.mark.parametrize(
    ("limit", "words", "kept_keys"),
    [
        (3, 0, {None, 2}),
        (2, 1, {None, 2}),
        (1, 1, {None, 2}),
        (1, 0, {None, 1, 2, 3, 5}),
    ],
)
def test_prefilter_drops_rows_only_if_keys_fit_in_broadcast(
    spark, monkeypatch, limit, words, kept_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(joins, "MAX_BLOOM_WORDS", words)
    filtered = make_df(spark, LEFT_ROWS, "k long, a int").transform(
        build_prefilter(make_df(spark, zip([2, 2, None]), "k long"))
    )
    assert ") Exchange" not in get_query_plan(filtered)
    assert_same_rows(filtered, [row for row in LEFT_ROWS if row[0] in kept_keys])


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered = spark.range(200_000).transform(
        build_prefilter(spark.range(0, 200_000, 10).selectExpr("int(id) AS id"))
    )
    assert filtered.filter("id % 10 = 0").count() == 20_000
    assert filtered.count() < 23_000


def test_exists_flags_preserve_row_count_and_do_not_match_null_keys(spark):
    persons = make_df(spark, [("a",), ("b",), ("c",), (None,)], "k string")
    holdings = make_df(
        spark,
        [("a", 1), ("a", 3), ("a", 3), ("b", None), (None, 3)],
        "k string, product int",
    )
    flagged = flag_exists_by_category(
        persons, holdings, "k", {"any": lit(True), "third": col("product") == 3}
    )
    assert_same_rows(flagged, [("a", 1, 1), ("b", 1, 0), ("c", 0, 0), (None, 0, 0)])


def test_filter_new_rows_is_null_safe_and_keeps_duplicates_within_batch(spark):
    batch = make_df(
        spark, [(None, 1), ("a", 1), ("a", 2), ("a", 2)], "k string, day int"
    )
    existing = make_df(spark, [(None, 1), ("a", 1)], "k string, day int")
    assert_same_rows(
        filter_new_rows(batch, existing, ["k", "day"]), [("a", 2), ("a", 2)]
    )


@pytest.mark.parametrize("limit", [10**6, 0])
def test_range_join_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(3)
    ranges = [(n, rng.randint(-20, 120), rng.randint(-20, 80)) for n in range(30)] + [
        (30, None, 50)
    ]
    points = [*range(100), None]
    points_df = make_df(spark, zip(points), "p int")
    ranges_df = make_df(spark, ranges, "n int, lo int, hi int")
    joined = join_ranges(points_df, ranges_df, "p", "lo", "hi", range(0, 100, 7))
    ranges_by_point = {
        p: [n for n, lo, hi in ranges if None not in (p, lo) and lo <= p <= hi]
        for p in points
    }
    assert_same_rows(
        joined.select("p", "n"),
        [(p, n) for p in points for n in ranges_by_point[p] or [None]],
    )


def test_insurance_holders_from_normalized_form_tables(spark):
    enrolments = [
        (1, 3, "ATIVA"),
        (2, 3, "CANCELADA"),
        (3, 6, "ATIVA"),
        (None, 1, "ATIVA"),
    ]
    answers = [
        (1, 10, "111"),
        (1, 10, "111"),
        (1, 12, "999"),
        (2, 10, "222"),
        (3, 10, "333"),
        (None, 10, "444"),
    ]
    fields = [
        (10, "contratante.dadosPessoais.cpf"),
        (12, "beneficiario.dadosPessoais.cpf"),
    ]
    holders = insurance_holders_from_forms(
        make_df(spark, enrolments, "id_adesao long, id_produto int, ds_status string"),
        make_df(spark, answers, "id_adesao long, id_campo int, vl_resposta string"),
        make_df(spark, fields, "id_campo int, ds_codigo string"),
    )
    assert_same_rows(holders, [("111", 3), ("111", 3)])
