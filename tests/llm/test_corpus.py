import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmill.llm import shared_keys
from cardmill.llm.arrays import TextBuffer, common_prefix, single_spaced, sliding_min
from cardmill.llm.corpus import FIRST_DERIVED_ID, with_unique_ids, exclude_documents
from cardmill.llm.spans import merge_spans
from tests.llm.corpora import collect_by_id, documents
from tests.support import assert_same_rows, make_df, large_data_paths, get_query_plan

FRAGMENTS = [b" ", b"\n", b"\x00", b"a", b"abcdefgh", "é".encode()]


def test_with_unique_ids_is_noop_when_ids_are_unique(spark):
    docs = documents(spark, {1: "a", 2: "a"})
    assert with_unique_ids(docs) is docs


def test_with_unique_ids_deduplicates_rows_and_replaces_null_or_conflicting_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
        (None, None),
        (3, None),
    ]
    docs = documents(spark, rows)
    unique_docs = with_unique_ids(docs)
    texts = collect_by_id(unique_docs, "text")
    assert unique_docs.columns == docs.columns
    assert sorted(texts.values(), key=str) == [None, None, "a", "b", "c", "d"]
    assert {doc_id for doc_id in texts if doc_id < FIRST_DERIVED_ID} == {1, 2, 3}
    assert (
        collect_by_id(
            with_unique_ids(documents(spark, rows[::-1], partitions=1)), "text"
        )
        == texts
    )


def test_exclude_documents_broadcasts_only_small_id_sets(spark):
    docs = documents(spark, {1: "a", 2: "b"})
    excluded_ids = make_df(spark, [(2,), (9,)], "doc_id bigint")
    assert "BroadcastHashJoin" in get_query_plan(exclude_documents(docs, excluded_ids))
    with large_data_paths(spark):
        remaining_docs = exclude_documents(docs, excluded_ids)
        assert "Broadcast" not in get_query_plan(remaining_docs)
        assert_same_rows(remaining_docs, docs.filter("doc_id = 1"))


@pytest.mark.parametrize(
    ("group", "receivers"), [(1_000, 1_000), (8, 4)], ids=["direct", "two relays"]
)
def test_duplicate_keys_include_count_and_first_occurrence(
    spark, monkeypatch, draw, group, receivers
):
    monkeypatch.setattr(shared_keys, "RECORDS_PER_GROUP", group)
    monkeypatch.setattr(shared_keys, "MAX_RECEIVERS", receivers)
    keys_by_id = {
        doc_id: [0, *draw.choices(range(-150, 150), k=5)] for doc_id in range(-20, 40)
    }

    def extract_keys(batch):
        batch_keys = np.array(
            [text.split() for text in batch["text"].to_pylist()], np.int64
        )
        positions = np.tile(np.arange(6, dtype=np.int32), len(batch))
        return {
            "key": batch_keys.ravel(),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), 6),
            "place": positions,
        }

    actual = shared_keys.process_duplicate_keys(
        documents(
            spark,
            {doc_id: " ".join(map(str, keys)) for doc_id, keys in keys_by_id.items()},
            partitions=5,
        ),
        extract_keys,
        pa.table,
        "key bigint, doc_id bigint, place int, count bigint, first_doc_id bigint, first_place int",
        fields=["place"],
        from_first=["doc_id", "place"],
        expected_records=360,
    )
    records = [
        (key, doc_id, position)
        for doc_id, keys in keys_by_id.items()
        for position, key in enumerate(keys)
    ]
    occurrences = {
        key: [record[1:] for record in records if record[0] == key]
        for key, *_ in records
    }
    assert_same_rows(
        actual,
        [
            (*row, len(matches), *min(matches))
            for row in records
            if len(matches := occurrences[row[0]]) > 1
        ],
    )


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    buffer = TextBuffer(texts)
    words = [word for text in texts for word in text.split()]
    starts, ends, counts = buffer.words()
    hashes = buffer.hashes(starts, ends).tolist()
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.binary() | st.text("ab \t\n\v\f\r\x1c\x85\xa0").map(str.encode))
def test_single_spaced_normalizes_whitespace(text):
    assert single_spaced(text) == b" ".join(text.split())


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values), width).tolist() == expected


@given(st.binary(), st.binary(), st.binary())
def test_common_prefix(prefix, left, right):
    extra_length = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    assert (
        common_prefix(prefix + left, prefix + right, len(prefix) // 2)
        == len(prefix) + extra_length
    )


def test_merges_overlapping_and_adjacent_spans_per_document():
    spans = np.array([(5, 8, 9), (5, 0, 4), (5, 1, 2), (5, 4, 7), (-1, 3, 20)])
    assert np.column_stack(merge_spans(*spans.T)).tolist() == [
        [-1, 3, 20],
        [5, 0, 7],
        [5, 8, 9],
    ]
