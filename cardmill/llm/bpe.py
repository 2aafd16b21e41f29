"""Encode documents as byte-level BPE tokens and decode them again, without a shuffle.

Every function returns one row per input row, so null and duplicate ids pass through and empty input gives empty
output. A null text or token list is treated as empty, nothing is truncated or padded, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from cardmill.llm.arrays import (
    to_list_array,
    iter_chunks,
    slice_by_size,
    segment_ids,
    concat_ranges,
    start_offsets,
)
from cardmill.llm.bpe_vocabulary import Vocabulary
from cardmill.llm.bpe_words import split_words
from cardmill.llm.corpus import select_id_and_text
from cardmill.operators.shaping import project

# Each distinct word is encoded once per chunk, so larger chunks trade memory for speed.
ENCODED_BYTES = 1 << 19
DECODED_TOKENS = 1 << 18

# Safe split points: a word always ends where whitespace follows non-whitespace, and each side tokenizes independently.
WORD_END_PATTERN = re.compile(r"\S(?=[ \t\r\n])")


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file from any file system the Spark session can access."""
    return Vocabulary.from_json(spark.read.text(path, wholetext=True).first()[0])


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``tokens``. Special tokens in the text map to their ids; none are added.

    If ``decoded`` is true, the same task also decodes the tokens into a ``decoded`` column.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODED_BYTES):
            tokens = encode_texts(chunk["text"].to_pylist(), vocabulary)
            extra_columns = (
                {"decoded": decode_tokens(tokens, vocabulary)} if decoded else {}
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "tokens": tokens, **extra_columns}
            )

    return select_id_and_text(docs).mapInArrow(
        encode_partition,
        "doc_id bigint, tokens array<int>" + ", decoded string" * decoded,
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``tokens``, returning ``doc_id`` and ``text``. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["tokens"].value_lengths().to_numpy(), DECODED_TOKENS
            ):
                text = decode_tokens(batch["tokens"][row_slice], vocabulary)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": text}
                )

    tokens = coalesce("tokens", array()).cast("array<int>")
    typed_df = project(rows, doc_id=col("doc_id").cast("bigint"), tokens=tokens)
    return typed_df.mapInArrow(decode_partition, "doc_id bigint, text string")


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Return the tokens of each text. Long texts are encoded in chunks, which doesn't change the result."""
    special_pattern = "|".join(
        map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
    )
    split_texts = [list(_split_text(text, special_pattern)) for text in texts]
    parts = [part for text in split_texts for part in text]
    text_ids = segment_ids(np.array(list(map(len, split_texts))))
    chunks = (
        parts[part_slice]
        for part_slice in slice_by_size(np.array(list(map(len, parts))), ENCODED_BYTES)
    )
    tokens, counts = map(
        np.concatenate, zip(*(_encode_parts(chunk, vocabulary) for chunk in chunks))
    )
    return to_list_array(tokens, np.bincount(text_ids, counts))


def _split_text(text: str, special_pattern: str) -> Iterator[str]:
    """Yield special tokens and the text between them, splitting long text at the first word end past the chunk size."""
    for index, part in enumerate(
        re.split(f"({special_pattern})", text) if special_pattern else [text]
    ):
        start, is_special = 0, index % 2 == 1
        while not is_special and (
            match := WORD_END_PATTERN.search(part, start + ENCODED_BYTES)
        ):
            yield part[start : match.end()]
            start = match.end()
        yield part[start:]


def _encode_parts(
    parts: list[str], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens and the token count of each part. Each distinct word is encoded only once."""
    is_special = np.array([part in vocabulary.special for part in parts])
    words, words_per_part = split_words(parts, is_special)

    dict_array = words.dictionary_encode()
    sizes = pc.binary_length(dict_array.dictionary).to_numpy()
    word_ids = dict_array.indices.to_numpy()
    tokens, offsets, counts = vocabulary.encode(
        np.frombuffer(dict_array.dictionary.buffers()[2], np.uint8), sizes
    )
    offsets = offsets[word_ids]
    counts = counts[word_ids]

    special_ids = np.int32(
        [vocabulary.special[parts[index]] for index in np.flatnonzero(is_special)]
    )
    special_word_indices = start_offsets(words_per_part)[is_special]
    offsets[special_word_indices], counts[special_word_indices] = (
        len(tokens) + np.arange(len(special_ids)),
        1,
    )
    ordered_tokens = np.append(tokens, special_ids)[concat_ranges(offsets, counts)]
    return ordered_tokens, np.bincount(segment_ids(words_per_part), counts, len(parts))


def decode_tokens(token_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    tokens = token_lists.flatten().fill_null(-1).to_numpy()
    in_vocabulary = (tokens >= 0) & (tokens < len(vocabulary))
    data, offsets = bytearray(), np.zeros(len(tokens) + 1, np.int64)
    for chunk_start in range(0, len(tokens), DECODED_TOKENS):
        indices = chunk_start + np.flatnonzero(
            in_vocabulary[chunk_start : chunk_start + DECODED_TOKENS]
        )
        token_bytes, offsets[indices + 1] = vocabulary.spell(tokens[indices])
        data += token_bytes.data
    ends = np.cumsum(offsets, out=offsets)[
        np.cumsum(token_lists.value_lengths().to_numpy())
    ]
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise([0, *ends])
        ],
        pa.string(),
    )
