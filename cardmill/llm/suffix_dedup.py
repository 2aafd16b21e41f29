"""Remove long repeated byte strings, using a sparse suffix array built by distributed merge sort.

The sort follows Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020):

1. Each window of ``min_bytes`` samples one of its positions by content, so equal windows select the same offset.
   Only these suffixes, about one in 150, are sorted, and no repeat is missed.
2. Prefix fingerprints are shuffled first. A suffix with a unique prefix cannot be a duplicate and is dropped.
3. Tasks sort the remaining suffixes and send them as front-coded runs to shards partitioned by prefix.
4. Each shard merges its runs with a loser tree, which also yields the longest common prefix (LCP) of adjacent
   suffixes, and finds repeats in the merged order. Fingerprints are only used for filtering and partitioning;
   every repeat is verified against the bytes.

Exact duplicates within a run are resolved before the shuffle, so their text is sent only once. When too many
distinct suffixes share a prefix, their windows are re-anchored so that a longer prefix spreads them over more shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from cardmill.functions.columns import sum_counts
from cardmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    to_list_array,
    iter_rows,
    iter_chunks,
    mix64,
    concat_ranges,
    runs,
    sliding_min,
    start_offsets,
    to_utf8_bytes,
)
from cardmill.llm.corpus import select_id_and_text, count_text_bytes, with_unique_ids
from cardmill.llm.shared_keys import Records, take, process_duplicate_keys
from cardmill.llm.spans import remove_spans, merge_spans
from cardmill.llm.suffix_runs import (
    Suffix,
    decode_run,
    encode_run,
    mark_repeats,
    merge_runs,
)
from cardmill.operators.groups import aggregate_by
from cardmill.scratch import materialize, materialize_and_release
from cardmill.session import get_shuffle_partitions

SUFFIXES_PER_GROUP = 50_000
SHARDS_PER_PARTITION = 3
MIN_CROWD = 500
SAMPLES_PER_HOT_PREFIX = 50
MAX_HOT_PREFIXES_PER_LEVEL = 100_000
REANCHOR_FACTOR = 6

# A sampled suffix begins at ``position`` and represents ``size`` consecutive windows, the first at ``start``.
SUFFIX_SAMPLE_FIELDS = ("position", "start", "size")
SPAN_SCHEMA = "doc_id bigint, start int, end int"


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including overlapping ones within a document. Substrings are matched against the
    original input and never cross document boundaries. Returns one row per document with ``doc_id``, ``n_bytes``,
    ``n_removed``, the merged ``spans`` that were removed, the ``remainder`` as bytes, and its decoded ``text``, in
    which partially removed characters become U+FFFD.

    Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is never truncated.
    Null and duplicate ids are resolved by ``with_unique_ids``, so a duplicated row does not match itself.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    docs = with_unique_ids(select_id_and_text(docs))
    deduped = remove_spans(
        docs, _find_repeated_spans(docs, min_bytes), bytes, b"".join
    ).withColumnRenamed("size", "n_bytes")
    return deduped.withColumn("text", make_valid_utf8(col("remainder").cast("string")))


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    prefix = _prefix_lengths(length)[0]
    candidates = process_duplicate_keys(
        docs,
        lambda chunk: _sample_suffixes(chunk, length, prefix),
        _group_by_document,
        "doc_id bigint, largest_group bigint, position array<int>, start array<int>, size array<int>",
        fields=SUFFIX_SAMPLE_FIELDS,
        expected_records=2 * count_text_bytes(docs) // (length - prefix + 2),
    )
    candidates = materialize_and_release(candidates)
    num_suffixes, largest_group = candidates.agg(
        sum_counts(F.size("position")), F.max("largest_group")
    ).first()
    num_shards = max(
        SHARDS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
        num_suffixes // SUFFIXES_PER_GROUP,
    )
    hot_threshold = max(MIN_CROWD, num_suffixes // num_shards)
    hot_prefixes = (
        _crowded_prefixes(docs, candidates, length, hot_threshold)
        if num_suffixes and largest_group > hot_threshold
        else frozenset()
    )

    def build_sorted_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer in _fill_suffix_buffers(batches, length, hot_prefixes):
            yield buffer.runs(num_shards)

    def merge_shard(shard_rows: pa.Table) -> pa.Table:
        sorted_suffixes = merge_runs(
            [decode_run(run.as_py()) for run in shard_rows["run"]]
        )
        resolved_spans = pa.Table.from_struct_array(
            shard_rows["settled"].combine_chunks().flatten()
        )
        return pa.concat_tables(
            [
                _collect_marked_spans(mark_repeats(sorted_suffixes, length, prefix)),
                resolved_spans,
            ]
        )

    # Sort so that a task retried after executor loss resolves the same duplicates.
    candidate_docs = docs.join(candidates, "doc_id").sortWithinPartitions("doc_id")
    sorted_runs = candidate_docs.mapInArrow(
        build_sorted_runs,
        f"shard bigint, run binary, settled array<struct<{SPAN_SCHEMA}>>",
    )
    return materialize_and_release(
        sorted_runs.groupBy("shard").applyInArrow(merge_shard, SPAN_SCHEMA)
    )


def _prefix_lengths(length: int) -> list[int]:
    """Return the suffix prefix length guaranteed to fit in a window, initially and after each re-anchoring."""
    offset_counts = [length - max(length // 4, 8) + 1]
    while offset_counts[-1] > 1:
        offset_counts.append(max(offset_counts[-1] // REANCHOR_FACTOR, 1))
    return [length - num_offsets + 1 for num_offsets in offset_counts]


def _sample_suffixes(chunk: pa.RecordBatch, length: int, prefix: int) -> Records:
    """Sample each window's minimizer: the first position whose next eight bytes have the lowest hash.

    Only positions that leave room for a full prefix within the window are considered.
    """
    texts = TextBuffer(to_utf8_bytes(chunk["text"]))
    sort_keys = (texts.eight_bytes() * GOLDEN_RATIO_64) >> 32 << 32
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    window_counts = np.maximum(texts.sizes - length + 1, 0)
    minimizers = sliding_min(sort_keys, length - prefix + 1).astype(np.uint32)[
        concat_ranges(texts.starts, window_counts)
    ]
    run_starts, run_lengths = runs(minimizers)
    positions = minimizers[run_starts].astype(np.int64)
    row = np.searchsorted(texts.starts, positions, "right") - 1
    fingerprint = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, prefix - 8, 8), prefix - 8):
        fingerprint = mix64(fingerprint + texts.eight_bytes()[positions + offset])
    return {
        "key": fingerprint.view(np.int64),
        "doc_id": chunk["doc_id"].to_numpy()[row],
        "position": np.int32(positions - texts.starts[row]),
        "start": np.int32(run_starts - start_offsets(window_counts)[row]),
        "size": np.int32(run_lengths),
    }


def _group_by_document(picks: Records) -> pa.Table:
    picks = take(picks, np.lexsort((picks["start"], picks["doc_id"])))
    run_starts, run_lengths = runs(picks["doc_id"])
    summary = {
        "doc_id": picks["doc_id"][run_starts],
        "largest_group": np.maximum.reduceat(picks["count"], run_starts),
    }
    return pa.table(
        summary
        | {
            name: to_list_array(picks[name], run_lengths)
            for name in SUFFIX_SAMPLE_FIELDS
        }
    )


class _SuffixBuffer:
    """The distinct suffixes a task has extracted since it last emitted runs, keyed by prefix hash."""

    def __init__(self, length: int, hot_prefixes: frozenset[int]) -> None:
        self._length = length
        self._prefixes = _prefix_lengths(length)
        self._crowded = hot_prefixes
        self._seen: dict[tuple[int, bytes, bytes], Suffix] = {}
        self._copies: list[Suffix] = []
        self.keyed: list[tuple[int, Suffix]] = []

    def __len__(self) -> int:
        return len(self._seen) + len(self._copies)

    def add(self, suffix: Suffix, level: int = 0) -> None:
        first_seen = self._seen.setdefault((level, suffix.ahead, suffix.behind), suffix)
        if first_seen is not suffix:
            match_lengths = len(first_seen.behind), len(first_seen.ahead)
            first_seen.mark_repeated(*match_lengths)
            self._copies.append(
                Suffix(b"", b"", suffix.doc_id, suffix.position, *match_lengths)
            )
            return
        key = xxh3_64_intdigest(suffix.ahead[: self._prefixes[level]]) >> 1
        if key in self._crowded and level + 1 < len(self._prefixes):
            for reanchored in self._re_anchored(
                suffix, self._length - self._prefixes[level + 1] + 1
            ):
                self.add(reanchored, level + 1)
        else:
            self.keyed.append((key, suffix))

    def runs(self, num_shards: int) -> pa.RecordBatch:
        """Build one sorted run per shard.

        Spans of exact duplicates are spread evenly over the output rows and pass through the merge unchanged.
        """
        suffixes_by_shard = defaultdict(list)
        for key, suffix in self.keyed:
            suffixes_by_shard[key % num_shards].append(suffix)
        resolved_spans = _collect_marked_spans([*self._seen.values(), *self._copies])
        spans = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in resolved_spans.columns],
            resolved_spans.column_names,
        )
        spans_per_shard = np.diff(
            np.arange(len(suffixes_by_shard) + 1) * len(spans) // len(suffixes_by_shard)
        )
        encoded = pa.array(map(encode_run, suffixes_by_shard.values()), pa.binary())
        return pa.record_batch(
            {
                "shard": list(suffixes_by_shard),
                "run": encoded,
                "settled": to_list_array(spans, spans_per_shard),
            }
        )

    def _re_anchored(self, suffix: Suffix, step: int) -> Iterator[Suffix]:
        """Shift each window's suffix back by the largest multiple of ``step`` that keeps it inside the window.

        Equal windows shift by the same amount.
        """
        text = suffix.behind[::-1] + suffix.ahead
        anchor = len(suffix.behind)
        last_window = len(text) - self._length
        for offset in range(anchor % step, last_window + step, step):
            behind = text[max(offset - step + 1, 0) : offset]
            ahead = text[offset : min(offset, last_window) + self._length]
            yield Suffix(
                ahead, behind[::-1], suffix.doc_id, suffix.position - anchor + offset
            )


def _fill_suffix_buffers(
    batches: Iterable[pa.RecordBatch], length: int, hot_prefixes: frozenset[int]
) -> Iterator[_SuffixBuffer]:
    buffer = _SuffixBuffer(length, hot_prefixes)
    for chunk in iter_chunks(batches):
        texts = to_utf8_bytes(chunk["text"])
        doc_ids = chunk["doc_id"].to_pylist()
        columns = (
            chunk["position"].value_parent_indices(),
            *(chunk[name].flatten() for name in SUFFIX_SAMPLE_FIELDS),
        )
        for row, position, start, size in iter_rows(*columns):
            text, end = texts[row], start + size - 1 + length
            buffer.add(
                Suffix(
                    text[position:end],
                    text[start:position][::-1],
                    doc_ids[row],
                    position,
                )
            )
            if len(buffer) >= SUFFIXES_PER_GROUP:
                yield buffer
                buffer = _SuffixBuffer(length, hot_prefixes)
    if buffer:
        yield buffer


def _crowded_prefixes(
    docs: DataFrame, picks: DataFrame, length: int, crowd: int
) -> frozenset[int]:
    """Return the hashes of hot prefixes: those shared by roughly ``crowd`` or more distinct suffixes.

    Counts are estimated from a sample of documents. The result only affects which shard receives a window, never
    whether a repeat is detected.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_PREFIX / crowd)
    is_sampled = pmod(xxhash64("doc_id"), lit(1 << 32)) < fraction * (1 << 32)
    sample = materialize(
        docs.filter(is_sampled).join(picks.filter(is_sampled), "doc_id")
    )
    hot_prefixes: frozenset[int] = frozenset()

    def hash_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _fill_suffix_buffers(batches, length, hot_prefixes):
            content_hashes = [
                xxh3_64_intdigest(suffix.behind + suffix.ahead) >> 1
                for _, suffix in buffer.keyed
            ]
            yield pa.record_batch(
                {"key": [key for key, _ in buffer.keyed], "content": content_hashes}
            )

    for _level in _prefix_lengths(length)[1:]:
        key_counts = aggregate_by(
            sample.mapInArrow(hash_suffixes, "key bigint, content bigint"),
            "key",
            size=countDistinct("content"),
        )
        top_keys = (
            key_counts.filter(col("size") >= fraction * crowd)
            .orderBy(desc("size"), "key")
            .limit(MAX_HOT_PREFIXES_PER_LEVEL)
        )
        if not (hot_keys := {row.key for row in top_keys.collect()}):
            break
        hot_prefixes |= hot_keys
    return hot_prefixes


def _collect_marked_spans(suffixes: Iterable[Suffix]) -> pa.Table:
    spans = [
        (
            suffix.doc_id,
            suffix.position - suffix.repeated_behind,
            suffix.position + suffix.repeated_ahead,
        )
        for suffix in suffixes
        if suffix.repeated_ahead
    ]
    return pa.table(
        merge_spans(*np.array(spans, np.int64).reshape(-1, 3).T),
        ["doc_id", "start", "end"],
    )
