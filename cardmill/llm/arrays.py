"""Executor-side helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 16

WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about ``max_bytes`` of ``text``, so working memory doesn't grow with batch size."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each exceeding ``limit`` by at most the size of its first item."""
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // limit).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def single_spaced(text: bytes) -> bytes:
    """Collapse whitespace to single spaces and trim the ends, without allocating an object per word."""
    return re.sub(b"   *", b" ", text.translate(WHITESPACE_TO_SPACE)).strip()


def iter_rows(*columns: pa.Array) -> Iterator[tuple]:
    """Yield the rows of numeric columns as Python tuples, converting one chunk at a time to limit memory use."""
    for start in range(0, len(columns[0]), CHUNK_ROWS):
        yield from zip(
            *(
                np.asarray(column.slice(start, CHUNK_ROWS)).tolist()
                for column in columns
            )
        )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - start_offsets(sizes), sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = find_run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def first_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count of each distinct key, in order of first occurrence."""
    order = np.argsort(keys)
    starts, sizes = runs(keys[order])
    counts = np.zeros(len(keys), np.int32)
    counts[np.minimum.reduceat(order, starts)] = sizes
    first_indices = np.flatnonzero(counts)
    return first_indices, counts[first_indices]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine every ``ngram_size`` consecutive hashes into one n-gram hash."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:ngram_count]
    for offset in range(1, ngram_size):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + ngram_count]
    return mix64(combined)


class TextBuffer:
    """Texts concatenated into one byte array, each padded with spaces so that no word spans two texts."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = start_offsets(self.sizes + 1) + 1

    def eight_bytes(self) -> np.ndarray:
        """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of all bytes in each span. Spans must be non-empty."""
        block_counts = (ends - starts + 7) // 8
        block_offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining_bytes = (np.repeat(ends, block_counts) - block_offsets).view(
            np.uint64
        )
        blocks = self.eight_bytes()[block_offsets] << 8 * (
            8 - np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(blocks + remaining_bytes * GOLDEN_RATIO_64),
            start_offsets(block_counts),
        )

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end offsets of every word, and the word count of each text."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return (
            starts,
            ends,
            np.diff(np.searchsorted(starts, self.starts), append=len(starts)),
        )


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the common prefix length of two byte strings. The first ``known`` bytes are assumed equal and skipped."""
    min_length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[known:min_length], "big") ^ int.from_bytes(
        other[known:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8
