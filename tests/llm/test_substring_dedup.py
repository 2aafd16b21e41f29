import pytest

from cardmill.llm.substring_dedup import (
    ParseConfig,
    ReferenceBlock,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    numbered,
    generate_overlapping_texts,
    generate_clean_text,
)
from tests.support import assert_same_rows


def brute_force(texts, window_size):
    first_doc_by_ngram, result = {}, {}
    for doc_id in sorted(texts):
        words, removed_positions = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        remaining_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id] = len(words), len(removed_positions), remaining_text.decode()
    return result


def collect_removals(spark, texts, config=ParseConfig()):
    return collect_by_id(
        remove_repeated_passages(documents(spark, texts), config),
        "n_words",
        "n_removed",
        "text",
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_skewed_passage_and_very_long_texts(spark, draw):
    template = generate_clean_text(draw, 60)
    long_text = generate_clean_text(draw, 200_000)
    near_duplicates = [replace_random_words(draw, template, 2) for _ in range(100)]
    texts = numbered(
        draw,
        [
            *generate_overlapping_texts(draw, 150, 600),
            *near_duplicates,
            long_text,
            replace_random_words(draw, long_text, 500),
        ],
    )
    assert collect_removals(spark, texts) == brute_force(texts, 13)


@pytest.mark.parametrize(
    "parsing", [ParseConfig(7, 1, 3), ParseConfig(7, 4, 50), ParseConfig(7, 7, 1)]
)
def test_matches_brute_force_with_many_false_positive_anchors(spark, draw, parsing):
    texts = numbered(
        draw, (" ".join(draw.choices("abc", k=draw.randrange(40))) for _ in range(80))
    )
    assert collect_removals(spark, texts, parsing) == brute_force(texts, 7)


def test_finds_repeat_spanning_greedy_factor_boundary():
    block = ReferenceBlock(b"a b c d x c d e y ")
    assert list(block.parse(b"a b c d e f ", 3)) == [
        (0, 4, None),
        (2, 5, None),
        (3, 6, b"d e f "),
    ]


def test_match_ends_at_word_boundary():
    assert list(ReferenceBlock(b"a b cd ").parse(b"a b c ", 3)) == [(0, 3, b"a b c ")]


def test_long_repeat_yields_single_factor_with_source_doc_id(spark, draw):
    passage = generate_clean_text(draw, 100)
    actual = find_repeated_passages(
        documents(spark, {4: passage, 9: f"x y {passage} z"})
    )
    assert_same_rows(actual, [(9, 2, 102, 4)])


def test_duplicate_row_keeps_its_text_and_null_id_sorts_last(spark, draw):
    text = generate_clean_text(draw, 20)
    actual = collect_removals(spark, [(5, text), (5, text), (None, text)])
    assert [actual[doc_id][1] for doc_id in sorted(actual)] == [0, 20]


def test_empty_input(spark):
    assert collect_removals(spark, {}) == {}


def test_rejects_window_smaller_than_anchor():
    with pytest.raises(ValueError):
        ParseConfig(window=5)
