from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmill.llm import suffix_dedup, suffix_runs
from cardmill.llm.queries import byte_removals
from cardmill.llm.suffix_dedup import remove_repeated_bytes
from cardmill.llm.suffix_runs import (
    Suffix,
    decode_run,
    encode_run,
    mark_repeats,
    merge_runs,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    numbered,
    generate_overlapping_texts,
    generate_clean_text,
)

BYTE_STRINGS = st.text("ab", max_size=6).map(str.encode)


def brute_force(texts, length):
    texts, result = {
        doc_id: (text or "").encode() for doc_id, text in texts.items()
    }, {}
    counts = Counter(
        text[start : start + length]
        for text in texts.values()
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts.items():
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remainder = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(text),
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            remainder,
        )
    return result


def collect_removals(spark, texts, length=400):
    deduplicated_df = remove_repeated_bytes(documents(spark, texts), length).selectExpr(
        "*", "size(spans) AS n_spans"
    )
    return collect_by_id(
        deduplicated_df, "n_bytes", "n_removed", "n_spans", "remainder"
    )


def encode_and_merge_runs(runs):
    return merge_runs([decode_run(encode_run(run)) for run in runs])


def test_matches_brute_force_on_periodic_and_very_long_texts(spark, draw):
    long_text = generate_clean_text(draw, 40_000)
    edge_cases = [f"<{long_text[1000:1000 + size]}>" for size in (300, 380)] + [
        f"[{'q' * size}]" for size in (399, 400)
    ]
    texts = numbered(
        draw,
        [
            *generate_overlapping_texts(draw, 80, 1_200),
            long_text,
            replace_random_words(draw, long_text[:20_000], 40),
            "z" * 401,
            *edge_cases,
        ],
    )
    assert collect_removals(spark, texts) == brute_force(texts, 400)


@pytest.mark.parametrize("length", [8, 15])
def test_matches_brute_force_on_binary_alphabet(spark, draw, length):
    texts = numbered(
        draw,
        (
            "".join(draw.choices("ab", k=draw.randrange(length * length // 2)))
            for _ in range(60)
        ),
    )
    assert collect_removals(spark, texts, length) == brute_force(texts, length)


def test_repartitioning_skewed_prefixes_preserves_results(spark, draw, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MIN_CROWD", 2)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_GROUP", 5)
    find_skewed_prefixes = suffix_dedup._crowded_prefixes
    skewed_prefixes = []
    monkeypatch.setattr(
        suffix_dedup,
        "_crowded_prefixes",
        lambda *args: skewed_prefixes.append(find_skewed_prefixes(*args))
        or skewed_prefixes[-1],
    )
    template = generate_clean_text(draw, 40)
    texts = numbered(
        draw, (replace_random_words(draw, template, 3) for _ in range(120))
    )
    assert collect_removals(spark, texts, 120) == brute_force(texts, 120)
    assert skewed_prefixes[0]


@given(st.lists(st.lists(BYTE_STRINGS), min_size=1, max_size=9))
def test_loser_tree_yields_sorted_suffixes_with_lcp_lengths(runs):
    sorted_texts = sorted(text for run in runs for text in run)
    expected = [
        (len(commonprefix([previous, text])), text)
        for previous, text in zip([b"", *sorted_texts], sorted_texts)
    ]
    merged = encode_and_merge_runs(
        [Suffix(text, b"", 0, 0) for text in run] for run in runs
    )
    assert [(lcp_length, suffix.ahead) for lcp_length, suffix in merged] == expected


def test_common_prefix_is_not_encoded_or_compared_repeatedly(monkeypatch, draw):
    prefix = draw.randbytes(2_000)
    runs = [
        encode_run([Suffix(prefix + draw.randbytes(4), b"", 0, 0) for _ in range(50)])
        for _ in range(8)
    ]
    original_common_prefix = suffix_runs.common_prefix
    known_lengths = []
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda *args: known_lengths.append(args[2]) or original_common_prefix(*args),
    )
    assert len(list(merge_runs([decode_run(run) for run in runs]))) == 400
    assert sum(length < len(prefix) for length in known_lengths) == len(runs) - 1
    assert max(map(len, runs)) < 2 * len(prefix)


@given(st.lists(st.tuples(BYTE_STRINGS, BYTE_STRINGS), min_size=1, max_size=25))
def test_finds_longest_match_among_non_adjacent_suffixes(contexts):
    suffixes = [
        Suffix(ahead, behind, doc_id, 0)
        for doc_id, (ahead, behind) in enumerate(contexts)
    ]
    for suffix in mark_repeats(encode_and_merge_runs([suffixes]), 4, 1):
        others = [other for other in suffixes if other.doc_id != suffix.doc_id]
        matches = [
            (
                len(commonprefix([suffix.behind, other.behind])),
                len(commonprefix([suffix.ahead, other.ahead])),
            )
            for other in others
        ]
        valid_matches = [
            (0, 0),
            *(
                (behind, ahead)
                for behind, ahead in matches
                if ahead and behind + ahead >= 4
            ),
        ]
        assert [suffix.repeated_behind, suffix.repeated_ahead] == [
            max(lengths) for lengths in zip(*valid_matches)
        ]


def test_removes_shared_passages_of_at_least_400_bytes_regardless_of_word_count(
    spark, tmp_path
):
    short, long = (
        " ".join(f"{letter}{n:03}" for n in range(80)) + end
        for letter, end in (("a", ""), ("b", "."))
    )
    passages = [(short, 399, short), (long, 400, ""), ("é" * 200, 400, "")]
    texts, expected = {}, {}
    for doc_id, ((passage, size, remainder), delimiter) in enumerate(
        zip(2 * passages, "!#$%&*")
    ):
        texts[doc_id] = delimiter + passage + delimiter
        expected[doc_id] = (
            size + 2,
            size - len(remainder),
            int(not remainder),
            sha256((delimiter + remainder + delimiter).encode()).hexdigest(),
        )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_by_id(
            byte_removals(spark, str(tmp_path)),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_splitting_a_multibyte_character_leaves_valid_utf8(spark):
    deduplicated_df = remove_repeated_bytes(
        documents(spark, {1: "12345678é", 2: "12345678è"}), 8
    )
    assert collect_by_id(deduplicated_df, "remainder", "text") == {
        1: (b"\xa9", "�"),
        2: (b"\xa8", "�"),
    }


def test_duplicate_row_does_not_match_itself(spark, draw):
    text = generate_clean_text(draw, 200)
    other_text = generate_clean_text(draw, 200)
    assert [
        n_removed
        for _, n_removed, *_ in collect_removals(
            spark, [(5, text), (5, text), (None, other_text)]
        ).values()
    ] == [0, 0]


def test_empty_input(spark):
    assert collect_removals(spark, {}) == {}
