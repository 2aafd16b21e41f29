"""Find all pairs of strings within an edit distance of two, without comparing every pair.

The shorter string of a pair is split into segments. Two edits can affect at most two segments, so the others occur
in the longer string at nearly the same offsets. Each choice of two edited segments yields a signature over the
rest, and only strings that share a signature are compared. There are no false negatives.

With three segments this is the partition scheme of Li, Deng, Wang and Feng ("Pass-Join", 2011). In a large
block, a common first name alone would produce too many candidates, so its strings are split into five segments,
at the cost of four times as many signatures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from cardmill.operators.groups import with_group_aggregates
from cardmill.operators.joins import join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import find_hot_keys
from cardmill.scratch import materialize

MAX_EDITS = 2
FEW_SEGMENTS, MANY_SEGMENTS = 3, 5

# Approximate block size above which the extra signatures cost less than the comparisons they save.
CROWDED_BLOCK = 1_000


class Alignment(NamedTuple):
    """A possible alignment of a string against another of equal or shorter length."""

    segments: int
    first: int
    """Index of the first of the two segments that may contain edits."""
    second: int
    growth: int
    """Length of this string minus the length of the other."""
    shift: int
    """Offset of the segments between the two edited ones."""


def find_near_duplicates(rows: DataFrame, block: str, text: str) -> DataFrame:
    """Return ``(block, text_a, text_b, distance)`` for each pair of strings in a block at edit distance one or two.

    ``rows`` must be unique on the two columns. An edit inserts, deletes or replaces one code point.
    """
    texts = materialize(
        with_group_aggregates(rows.select(block, text), block, _block_size=count("*"))
    )
    shorter = _signatures(
        texts.withColumnRenamed(text, "text_a"), "text_a", _unshifted_alignments
    )
    longer = _signatures(
        texts.withColumnRenamed(text, "text_b"), "text_b", _generate_alignments
    )
    join_keys = ["_signature", block]
    is_ordered_pair = (F.length("text_a") < F.length("text_b")) | (
        col("text_a") < col("text_b")
    )
    # Force a sort-merge join: Spark's size estimates ignore the many signatures per string and could cause a broadcast.
    candidates = join_on(
        longer,
        shorter.hint("merge"),
        join_keys,
        condition=is_ordered_pair,
        hot_left=find_hot_keys(shorter, *join_keys),
    )
    distances = project(
        candidates,
        block,
        "text_a",
        "text_b",
        distance=levenshtein("text_a", "text_b", MAX_EDITS),
    )
    return distances.filter(col("distance") > 0).distinct()


def _generate_alignments(segments: int) -> Iterable[Alignment]:
    for first, second in combinations(range(segments), 2):
        for length_diff in range(MAX_EDITS + 1):
            # Non-adjacent segments have one edit each; adjacent ones have nothing between them to shift.
            shifts = (
                [0]
                if second == first + 1
                else [shift for shift in (-1, 0, 1) if length_diff - shift <= 1]
            )
            yield from (
                Alignment(segments, first, second, length_diff, shift)
                for shift in shifts
            )


def _unshifted_alignments(segments: int) -> Iterable[Alignment]:
    return (
        alignment
        for alignment in _generate_alignments(segments)
        if alignment.growth == alignment.shift == 0
    )


def _signatures(
    rows: DataFrame, text: str, alignments: Callable[[int], Iterable[Alignment]]
) -> DataFrame:
    segments, first, second, length_diff, shift = (
        col(name) for name in Alignment._fields
    )
    length = F.length(text) - length_diff

    def build_alignment_array(num_segments: int) -> Column:
        return expr(
            f"array({', '.join(f'struct{tuple(alignment)}' for alignment in alignments(num_segments))})"
        )

    def slice_segments(
        start_segment: Column, end_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            floor(boundary * length / segments).cast("int")
            for boundary in (start_segment, end_segment)
        )
        return substr(col(text), start + offset + 1, end - start)

    alignment_array = when(
        col("_block_size") >= CROWDED_BLOCK, build_alignment_array(MANY_SEGMENTS)
    ).otherwise(build_alignment_array(FEW_SEGMENTS))
    aligned = rows.select(
        "*", inline(alignment_array).alias(*Alignment._fields)
    ).filter(length >= 0)
    unedited_substrings = (
        slice_segments(lit(0), first, lit(0)),
        slice_segments(first + 1, second, shift),
        slice_segments(second + 1, segments, length_diff),
    )
    return project(
        aligned,
        *rows.columns,
        _signature=xxhash64(length, first, second, *unedited_substrings),
    ).drop("_block_size")
