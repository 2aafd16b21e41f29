r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Implements the regex ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, vectorized over
all characters in a batch. This works because whether a character starts a word depends only on nearby characters.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardmill.llm.arrays import concat_ranges, start_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)

# Contraction suffixes (the part after the apostrophe) that are split off as separate words.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def split_words(
    texts: Sequence[str], no_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as UTF-8 and each text's word count. Texts flagged in ``no_split`` are kept as one word."""
    joined = "".join(texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = start_offsets(sizes)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_starts] = is_text_boundary[-1] = True

    char_class = _classify_code_points(code_points)
    is_word_start = is_text_boundary.copy()
    is_space = char_class == SPACE
    is_word_start[1:-1] |= (char_class[1:] != char_class[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    is_word_start[concat_ranges(text_starts[no_split] + 1, sizes[no_split] - 1)] = False

    data = joined.encode()
    word_boundaries = np.flatnonzero(is_word_start)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [None, pa.py_buffer(byte_offsets[word_boundaries]), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_boundaries) - 1, buffers)
    return words, np.diff(
        np.searchsorted(word_boundaries, text_starts), append=len(words)
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    lookup[code_points] = True
    seen = np.flatnonzero(lookup)
    characters = pa.array(map(chr, seen.tolist()), pa.string())
    is_letter, is_number = (
        np.array(predicate(characters), bool)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    lookup[seen] = np.select(
        [is_letter, is_number, np.isin(seen, WHITESPACE_CODE_POINTS)],
        [LETTER, NUMBER, SPACE],
        OTHER,
    )
    return lookup[code_points]
