"""Remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Each document is split into *reference blocks*, and later documents are greedily factorized against them (Kuruppu,
Puglisi and Zobel, 2010). Comparing every document with every block would be quadratic, so an index maps each
window of words to a single candidate block:

1. A window's *anchor* (minimizer) is the smallest hash of its word n-grams, so equal windows have equal anchors.
   The index maps each anchor to the first block that contains it. Windows with a unique anchor are skipped.
2. Consecutive windows that map to the same block form a *passage*, which is colocated with that block and parsed
   against its suffix array. Factors at least one window long are duplicate spans.
3. Parsing resumes at the first window that crosses the end of a factor, because a greedy parse would skip a repeat
   there. If a window is missing from the block, all of its occurrences are unmatched, since they were all sent to
   that block. A final pass matches these few boundary windows against each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from cardmill.functions.columns import all_not_null
from cardmill.llm.arrays import (
    TextBuffer,
    iter_rows,
    iter_chunks,
    common_prefix,
    ngram_hashes,
    concat_ranges,
    runs,
    sliding_min,
    start_offsets,
    to_utf8_bytes,
)
from cardmill.llm.corpus import select_id_and_text, count_text_bytes, with_unique_ids
from cardmill.llm.shared_keys import Records, take, process_duplicate_keys
from cardmill.llm.spans import remove_spans
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import find_hot_keys, salt_bucket_count
from cardmill.scratch import materialize_and_release

BYTES_PER_WORD = 6
BLOCK_KEY = ("source_id", "block")


@dataclass(frozen=True)
class ParseConfig:
    """Settings for passage deduplication.

    ``window`` is the minimum length of a repeat in words. The other fields affect performance, never the spans.
    Longer anchors make the index larger but produce fewer false-positive candidate passages.
    """

    window: int = 13
    anchor_words: int = 8
    block_words: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.window or self.block_words < 1:
            raise ValueError(
                "anchors and blocks need a word at least, and an anchor must fit in a window"
            )


def remove_repeated_passages(
    docs: DataFrame, parsing: ParseConfig = ParseConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched against the original input. The first occurrence is kept, as are repeats within a single
    document. Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word
    offsets, and ``text``, the remaining words joined by single spaces.

    Null text is treated as empty, text shorter than a window loses no words, and long text is never truncated.
    Null and duplicate ids are resolved by ``with_unique_ids``. Other columns are ignored, and empty input produces
    an empty result.
    """
    docs = with_unique_ids(select_id_and_text(docs))
    deduped = remove_spans(
        docs,
        _compute_factors(docs, parsing),
        bytes.split,
        lambda parts: b" ".join(chain.from_iterable(parts)),
    )
    text = col("remainder").cast("string")
    return project(
        deduped,
        "doc_id",
        n_words="size",
        n_removed="n_removed",
        spans="spans",
        text=text,
    )


def find_repeated_passages(
    docs: DataFrame, parsing: ParseConfig = ParseConfig()
) -> DataFrame:
    """Return duplicate spans: words ``[start, end)`` of ``doc_id`` also occur in the earlier ``source_id``."""
    return _compute_factors(with_unique_ids(select_id_and_text(docs)), parsing)


class ReferenceBlock:
    """A word-level suffix array over a block of text in which each word is followed by one space."""

    def __init__(self, words: bytes) -> None:
        self._size = len(words)
        self._suffixes = sorted(words[start:] for start in _word_offsets(words)[:-1])

    def parse(
        self, passage: bytes, window: int
    ) -> Iterator[tuple[int, int, bytes | None]]:
        """Yield greedy factors as ``(start, end, None)`` and unmatched windows as ``(start, end, words)``."""
        offsets, word_idx = _word_offsets(passage), 0
        while word_idx + window < len(offsets):
            length = self._longest_match(
                passage[offsets[word_idx] : offsets[word_idx] + self._size]
            )
            if length >= window:
                yield word_idx, word_idx + length, None
                word_idx += length - window + 1
            else:
                yield word_idx, word_idx + window, passage[
                    offsets[word_idx] : offsets[word_idx + window]
                ]
                word_idx += 1

    def _longest_match(self, text: bytes) -> int:
        insert_idx = bisect_left(self._suffixes, text)
        neighbours = self._suffixes[max(insert_idx - 1, 0) : insert_idx + 1]
        return text.count(
            b" ", 0, max(common_prefix(text, suffix) for suffix in neighbours)
        )


def _word_offsets(words: bytes) -> list[int]:
    return list(accumulate((len(word) + 1 for word in words.split()), initial=0))


def _compute_factors(docs: DataFrame, parsing: ParseConfig) -> DataFrame:
    windows_per_anchor = (parsing.window - parsing.anchor_words + 2) / 2
    passages = process_duplicate_keys(
        docs,
        lambda chunk: _extract_anchors(chunk, parsing),
        lambda anchors: _build_candidate_passages(anchors, parsing),
        "doc_id bigint, start int, end int, source_id bigint, block int",
        fields=("start", "size"),
        from_first=("doc_id", "start"),
        expected_records=int(
            count_text_bytes(docs) / BYTES_PER_WORD / windows_per_anchor
        ),
    )
    parsed = _colocate_with_blocks(
        docs, materialize_and_release(passages), parsing
    ).mapInArrow(
        lambda batches: _factorize_passages(batches, parsing.window),
        "doc_id bigint, start int, end int, source_id bigint, unmatched binary",
    )
    parsed = materialize_and_release(parsed)
    factors = parsed.filter(isnull("unmatched")).drop("unmatched")
    return factors.unionByName(
        _match_boundary_windows(
            parsed.filter(all_not_null("unmatched")).drop("source_id")
        )
    )


def _extract_anchors(chunk: pa.RecordBatch, parsing: ParseConfig) -> Records:
    """Return one record per run of consecutive windows that share an anchor and start in the same block."""
    texts = TextBuffer(to_utf8_bytes(chunk["text"]))
    word_starts, word_ends, word_counts = texts.words()
    ngrams = ngram_hashes(texts.hashes(word_starts, word_ends), parsing.anchor_words)
    window_counts = np.maximum(word_counts - parsing.window + 1, 0)
    anchors = sliding_min(ngrams, parsing.window - parsing.anchor_words + 1)[
        concat_ranges(start_offsets(word_counts), window_counts)
    ]
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), window_counts)
    starts = concat_ranges(0, window_counts).astype(np.int32)
    run_starts, run_lengths = runs(doc_ids, anchors, starts // parsing.block_words)
    return {
        "key": anchors[run_starts].view(np.int64),
        "doc_id": doc_ids[run_starts],
        "start": starts[run_starts],
        "size": np.int32(run_lengths),
    }


def _build_candidate_passages(anchors: Records, parsing: ParseConfig) -> pa.Table:
    """Merge consecutive window runs that map to the same block, excluding runs that map to their own block."""
    anchors["block"] = anchors["first_start"] // parsing.block_words
    own_block = anchors["start"] // parsing.block_words
    anchors = take(
        anchors,
        (anchors["first_doc_id"] != anchors["doc_id"])
        | (anchors["block"] != own_block),
    )
    anchors = take(anchors, np.lexsort((anchors["start"], anchors["doc_id"])))
    cumulative_gap = anchors["start"] - start_offsets(anchors["size"])
    run_starts, run_lengths = runs(
        anchors["doc_id"], anchors["first_doc_id"], anchors["block"], cumulative_gap
    )
    return pa.table(
        {
            "doc_id": anchors["doc_id"][run_starts],
            "start": anchors["start"][run_starts],
            "end": (anchors["start"] + anchors["size"] + parsing.window - 1)[
                run_starts + run_lengths - 1
            ],
            "source_id": anchors["first_doc_id"][run_starts],
            "block": anchors["block"][run_starts],
        }
    )


def _colocate_with_blocks(
    docs: DataFrame, passages: DataFrame, parsing: ParseConfig
) -> DataFrame:
    """Return the text of each referenced block, followed in the same partition by the text of its passages.

    Hot blocks are salted and replicated across tasks to limit skew.
    """
    block_start = col("block") * parsing.block_words
    blocks = project(
        passages.select(*BLOCK_KEY).distinct(),
        *BLOCK_KEY,
        doc_id="source_id",
        start=block_start,
        end=block_start + parsing.block_words + parsing.window - 1,
        is_block=lit(True),
    )
    ranges = passages.withColumn("is_block", lit(False)).unionByName(blocks)
    ranges_by_doc = aggregate_by(ranges, "doc_id", wanted=collect_list(struct("*")))
    excerpts = docs.join(ranges_by_doc, "doc_id").mapInArrow(
        _extract_excerpts, ranges.schema.toNullable().add("text", "binary")
    )

    num_salts = salt_bucket_count(BLOCK_KEY, find_hot_keys(passages, *BLOCK_KEY))
    passage_salt = array(pmod(F.hash("doc_id", "start"), num_salts))
    salt = explode(
        when(col("is_block"), sequence(lit(0), num_salts - 1)).otherwise(passage_salt)
    )
    salted = excerpts.withColumn("piece", salt).repartition(*BLOCK_KEY, "piece")
    return salted.sortWithinPartitions(*BLOCK_KEY, desc("is_block"))


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = [text.split() for text in to_utf8_bytes(chunk["text"])]
        ranges = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        bounds = iter_rows(
            chunk["wanted"].value_parent_indices(), ranges["start"], ranges["end"]
        )
        texts = [b" ".join(words[row][start:end]) + b" " for row, start, end in bounds]
        yield ranges.append_column("text", pa.array(texts, pa.binary()))


def _factorize_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield factors found in earlier documents, and unmatched windows keyed by a 128-bit digest of their words."""
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
    for chunk in iter_chunks(batches):
        results = []
        metadata = iter_rows(
            chunk["is_block"], chunk["doc_id"], chunk["start"], chunk["source_id"]
        )
        for text, (is_block, doc_id, offset, source_id) in zip(
            to_utf8_bytes(chunk["text"]), metadata
        ):
            if is_block:
                block = ReferenceBlock(text)
                continue
            for start, end, unmatched in block.parse(text, window):
                if unmatched or source_id < doc_id:
                    digest = unmatched and blake2b(unmatched, digest_size=16).digest()
                    results.append(
                        (doc_id, offset + start, offset + end, source_id, digest)
                    )
        if results:
            columns = [
                pa.array(column, dtype) for column, dtype in zip(zip(*results), types)
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "end", "source_id", "unmatched"]
            )


def _match_boundary_windows(windows: DataFrame) -> DataFrame:
    doc_id_bounds = aggregate_by(
        windows, "unmatched", source_id=F.min("doc_id"), last_id=F.max("doc_id")
    )
    duplicates = doc_id_bounds.filter(col("source_id") < col("last_id")).drop("last_id")
    matched = join_on(
        windows, duplicates, "unmatched", hot_left=find_hot_keys(windows, "unmatched")
    )
    return matched.filter(col("source_id") < col("doc_id")).drop("unmatched")
