import random
import re
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from cardmill.identity.matching import similar_customers
from cardmill.operators import similarity
from cardmill.operators.similarity import find_near_duplicates
from tests.support import assert_same_rows, make_df, connect_duckdb


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "crowded", [2, 10_000], ids=["five segments", "three segments"]
)
def test_near_duplicates_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(similarity, "CROWDED_BLOCK", crowded)
    rng, alphabet = random.Random(4), "abcé😀 "
    texts = set()
    for length in [0, 1, 2, 3, 4, 5, 6, 7, 9, 11, 14, 23, 60]:
        original = rng.choices(alphabet, k=length)
        for _ in range(35):
            edited = list(original)
            for _ in range(rng.randrange(3)):
                pos = rng.randint(0, len(edited))
                edited[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add("".join(edited))
    candidate_pairs = (
        (a, b)
        for a, b in combinations(sorted(texts, key=lambda t: (len(t), t)), 2)
        if len(b) - len(a) <= 2
    )
    expected = [
        (1, a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]

    df = make_df(
        spark,
        [*((1, text) for text in texts), (2, "a"), (None, "a"), (1, None)],
        "block int, text string",
    )
    assert len(expected) > 1_000
    assert_same_rows(find_near_duplicates(df, "block", "text"), expected)


def all_similar_pairs(source):
    customers_by_birth_date = defaultdict(set)
    query = "SELECT id_conta, nm_cliente, dt_nascimento FROM customer_master WHERE id_conta IS NOT NULL"
    for account_id, name, birth_date in connect_duckdb(source).sql(query).fetchall():
        date_match = re.fullmatch(
            r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", birth_date or ""
        )
        name = re.sub(" +", " ", (name or "").strip(" ").lower())
        try:
            if date_match and name:
                customers_by_birth_date[date(*map(int, date_match.groups()))].add(
                    (account_id, name)
                )
        except ValueError:
            continue
    customers_by_birth_date.pop(date(1900, 1, 1), None)
    min_distances = defaultdict(lambda: 3)
    for customers in customers_by_birth_date.values():
        for (a, name_a), (b, name_b) in combinations(sorted(customers), 2):
            min_distances[a, b] = min(
                min_distances[a, b], edit_distance(name_a, name_b)
            )
    return [
        (a, b, distance)
        for (a, b), distance in min_distances.items()
        if a != b and distance <= 2
    ]


def test_similar_customers_on_sample_tables(spark, samples):
    source = str(samples / "sf0.1")
    assert_same_rows(similar_customers(spark, source), all_similar_pairs(source))


@pytest.mark.usefixtures("as_if_large")
def test_similar_customers_on_edge_case_rows(spark, odd_source):
    expected = all_similar_pairs(odd_source)
    assert {distance for _, _, distance in expected} == {0, 1, 2}
    assert_same_rows(similar_customers(spark, odd_source), expected)
