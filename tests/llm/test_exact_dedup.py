import re
from hashlib import sha256

import numpy as np
import pytest

from cardmill.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from cardmill.llm.hash_directory import HashDirectory
from cardmill.sources.folders import Folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    generate_clean_text,
)
from tests.support import assert_same_rows


def brute_force(texts):
    normalized_texts = {
        doc_id: re.sub(r"[\x20\x09-\x0D]", "", text or "")
        for doc_id, text in texts.items()
    }
    for doc_id, normalized in normalized_texts.items():
        group = [
            other_id for other_id in texts if normalized_texts[other_id] == normalized
        ]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            normalized.encode()
        ).hexdigest()


@pytest.mark.parametrize("key_bits", [63, 2])
def test_matches_brute_force_regardless_of_hash_collisions(
    spark, tmp_path, draw, key_bits
):
    originals = [generate_clean_text(draw, 20) for _ in range(60)]
    long_text = generate_clean_text(draw, 300_000)
    whitespace_variants = [
        text.replace(" ", draw.choice(["", "\t", " \n"])) for text in originals[:20] * 2
    ]
    texts = numbered(
        draw,
        [
            *originals,
            *whitespace_variants,
            *[originals[0]] * 60,
            *EDGE_CASE_TEXTS,
            long_text,
            long_text + "\n",
            long_text + ".",
        ],
    )
    index = TextIndex(spark, str(tmp_path), bucket_bytes=200_000, key_bits=key_bits)
    assert_same_rows(index.add(documents(spark, texts)), brute_force(texts))


def test_incremental_add_splits_buckets_and_rewrites_only_affected_ones(
    spark, tmp_path, draw
):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=2_000)
    texts = [generate_clean_text(draw, 20) for _ in range(100)]
    index.add(documents(spark, dict(enumerate(texts[:5]))))
    assert list(index.buckets()) == [1]

    second_batch = collect_by_id(
        index.add(documents(spark, dict(enumerate(texts, 100)))),
        "keep_id",
        "group_size",
    )
    assert second_batch == {
        100 + n: (n, 2) if n < 5 else (100 + n, 1) for n in range(100)
    }
    assert len(buckets_before := index.buckets()) > 4

    assert collect_by_id(
        index.add(documents(spark, {-1: texts[50] + "  "})), "keep_id", "kept"
    ) == {-1: (150, False)}
    assert len(index.buckets().items() - buckets_before.items()) == 1


def test_failed_batch_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = TextIndex(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "mark", lambda *_: 1 / 0)
        index.add(documents(spark, {1: "a"}))
    assert collect_by_id(
        index.add(documents(spark, {2: "a"})), "keep_id", "group_size"
    ) == {2: (2, 1)}


def test_hash_directory_grows_only_to_required_depth():
    directory = HashDirectory.of([]).split(
        np.array([3, 3, 4, 0, 1, 0, 0, 1] + [0] * 8), capacity=6
    )
    assert directory.slots.tolist() == [8, 9, 5, 5, 3, 3, 3, 3]
    assert (
        HashDirectory.of(directory.buckets()[::-1]).slots.tolist()
        == directory.slots.tolist()
    )


def test_bucket_splitting_terminates_for_oversized_text():
    assert HashDirectory.of([]).split(
        np.array([0, 99, 0, 0]), capacity=1
    ).buckets() == [4, 5, 3]


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(
        spark, [(3, "a b"), (3, "a b"), (1, "ab"), (None, "a\tb"), (7, None), (8, "")]
    )
    assert_same_rows(
        drop_exact_duplicates(docs), docs.filter("doc_id IN (3, 7)").distinct()
    )


def test_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, {})).collect() == []
