from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from cardmill.llm import mixing
from cardmill.llm.mixing import SourceMix
from cardmill.llm.queries import default_mix_targets
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import assert_same_rows, make_df

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def make_sized_documents(spark, sizes_by_source):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENT_SCHEMA
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order, the weights are B=5, a=2, é=1, null=5. Of 1,500 words, B is capped at 20, then a at 360.
    mix = SourceMix(
        make_sized_documents(spark, {"a": [180], None: [500], "é": [310], "B": [10]})
    )
    targets = {row.source: row.target for row in default_mix_targets(mix).collect()}
    assert targets == pytest.approx({"B": 20, "a": 360, "é": 1120 / 6, None: 5600 / 6})


def test_handles_budget_above_all_caps_and_unweighted_or_empty_sources(spark):
    mix = SourceMix(make_sized_documents(spark, {"a": [3, 4], "b": [5], "c": [0]}))
    weights = make_df(
        spark,
        [("a", 1.0), ("c", 1.0), ("unknown", 9.0)],
        "source string, weight double",
    )
    plan = mix.plan(mix.targets(weights, budget=10, max_epochs=3))
    assert collect_by_id(plan, "target", "copies") == {
        0: (21, 3),
        1: (21, 3),
        2: (0, 0),
        3: (0, 0),
    }


def test_threshold_sampling_matches_sort_by_hash_and_is_monotonic_in_budget(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    docs = make_sized_documents(
        spark,
        {
            source: draw.choices(range(40), k=count)
            for source, count in (("hot", 900), (None, 50))
        },
    )
    mix, previous_copies = SourceMix(docs), Counter()
    hashes = collect_by_id(
        docs.withColumn("draw", shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)),
        "draw",
    )
    for budget in (0.3, 1.4):
        plan = mix.plan(mix.targets(mix.cycling_weights(20, 1), budget, 2)).collect()
        remaining_by_source = {}
        for row in sorted(plan, key=lambda row: hashes[row.doc_id]):
            epochs, remainder = divmod(row.target, row.source_size)
            remaining_budget = remaining_by_source.setdefault(row.source, remainder)
            remaining_by_source[row.source] -= row.size
            assert row.size == 0 or row.copies == epochs + (
                2 * remaining_budget >= row.size
            )
            assert row.copies >= previous_copies[row.doc_id]
            previous_copies[row.doc_id] = row.copies


def test_mix_replicates_full_rows_as_planned_regardless_of_partitioning(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *("w " * size for size in (*range(60), 100_000))]
        ),
        (None, "a"),
        (3, "one"),
    ]
    mix = SourceMix(documents(spark, rows))
    reordered_mix = SourceMix(documents(spark, rows[::-1], partitions=1))
    mixed_df = mix.documents(default_mix_targets(mix))
    assert mixed_df.columns == documents(spark, rows).columns
    planned_copies = Counter(
        collect_by_id(reordered_mix.plan(default_mix_targets(reordered_mix)), "copies")
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert_same_rows(
        mixed_df.select("size", "draw", "copies").distinct(),
        [("size", "draw", "copies")],
    )


def test_empty_input(spark):
    mix = SourceMix(documents(spark, {}))
    assert mix.documents(default_mix_targets(mix)).collect() == []
