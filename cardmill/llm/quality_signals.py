"""Input signals for the quality rules: counts over each document's full text, using built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cardmill.llm.corpus import WORD_PATTERN, select_id_and_text
from cardmill.operators.shaping import project

REPEAT_WINDOW = 5

# Space-delimited lowercase words. They make up most text and match no other pattern here, so they are stripped first.
PLAIN_WORDS_PATTERN = r"(?: \p{Ll}++(?= ))++"


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for each row. All counts are 0 for null text.

    ==================  ==========================================================================================
    n_words             runs of characters other than ASCII whitespace
    word_chars          code points in words
    n_symbols           characters among ``#*$%&|<>``
    n_dup_lines         non-blank lines that duplicate an earlier line
    n_repeat_words      words covered by a five-word window that occurs more than once, first occurrence included
    n_lines             non-blank lines
    n_distinct_words    distinct words
    n_non_letters       non-letter code points in words
    n_capitals          uppercase letters
    n_letterless_words  words without a letter
    n_mark_runs         runs of the same punctuation mark or symbol other than the full stop, such as ``!!``
    n_sentence_ends     words that end in a full stop, question mark or exclamation mark
    ==================  ==========================================================================================
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_matches(pattern: str) -> Column:
        return regexp_count("rest", lit(pattern))

    # A generator keeps the optimizer from inlining these into every expression that uses them.
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        concat(lit(" "), regexp_replace(text, PLAIN_WORDS_PATTERN, "")).alias("rest"),
    )
    tokenized = select_id_and_text(docs).select("doc_id", inline(array(parts)))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_non_letters": count_matches(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"\s[^\s\p{L}]++(?!\S)"),
        "n_mark_runs": count_matches(r"([!-\-/:-@\[-`{-~])\1++"),
        "n_sentence_ends": count_matches(r"[.!?。！？](?!\S)"),
    }
    return project(
        tokenized,
        "doc_id",
        **{name: count.cast("bigint") for name, count in counts.items()},
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, sorting to find duplicates. The sort is skipped if all hashes are distinct."""

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    # Avoid ``slice``, which would copy the entire word array for every window.
    def window_at(start: Column) -> Column:
        window_text = concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return struct(window_text.alias("words"), start.alias("start"))

    num_windows = size(words) - REPEAT_WINDOW + 1
    sorted_windows = sort_array(transform(sequence(lit(0), num_windows - 1), window_at))
    all_distinct = (
        size(array_distinct(F.slice(_window_hashes(words), 1, num_windows)))
        == num_windows
    )
    return (
        when(num_windows < 2, 0)
        .when(all_distinct, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sorted_windows, find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word, building longer n-gram hashes by combining shorter ones."""

    def extend_by(step: int) -> Callable[[Column], Column]:
        return lambda ngrams: zip_with(
            ngrams, F.slice(ngrams, step + 1, size(ngrams)), lambda a, b: xxhash64(a, b)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    width = 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes = _evaluate_once(hashes, extend_by(step))
        width = width + step
    return hashes


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated for every element."""
    return transform(array(value), func)[0]
