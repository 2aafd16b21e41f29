"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The index has one entry per distinct text: its hash key, its bytes, and the id of the retained document. A
*directory* maps the leading bits of a key to a *bucket*, which is a folder of Parquet files. A bucket that would
exceed its capacity is split on its next bit, and the directory doubles if it isn't deep enough yet. Each bucket is
processed by one task in key order. Hash collisions are resolved by chaining and comparing the bytes.

Adding a batch writes a new generation of the affected buckets and leaves the others in place. A generation only
becomes visible once its commit marker is written, so a failed attempt leaves the index unchanged. Concurrent
writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    lit,
    lower,
    pmod,
    shiftright,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from cardmill.functions.columns import all_not_null, sum_counts
from cardmill.llm.arrays import CHUNK_BYTES, iter_chunks, to_utf8_bytes
from cardmill.llm.corpus import select_id_and_text, with_unique_ids, exclude_documents
from cardmill.llm.hash_directory import KEY_BITS, MAX_DEPTH, HashDirectory
from cardmill.operators.groups import aggregate_by
from cardmill.operators.shaping import empty_dataframe, project, union_by_name
from cardmill.scratch import materialize, create_scratch_folder, scratch_scope
from cardmill.session import get_shuffle_partitions, eager_shuffle_cleanup
from cardmill.sources.folders import Folder

WHITESPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"

MIN_BUCKET_BYTES = 256 << 10
MAX_BUCKET_BYTES = 256 << 20
COMBINER_BUFFER_BYTES = 32 << 20
ROWS_PER_SLICE = 256

# Measure load at this many more bits than a uniform distribution needs, so skewed buckets can split further.
SPARE_BITS = 2

# Input to a bucket task: existing index entries (null length); candidates, each the best of the duplicates that one
# map task combined; and the remaining duplicates (null key and content), whose ``claim_id`` refers to their candidate.
SHUFFLE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "content": pa.binary(),
        "length": pa.int64(),
        "doc_id": pa.int64(),
        "group_size": pa.int64(),
        "claim_id": pa.int64(),
    }
)

# Output of a bucket task: index entries (non-null content) and one result row per input document.
BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "key": pa.int64(),
        "size": pa.int64(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "doc_id": pa.int64(),
        "claim_id": pa.int64(),
        "sha256": pa.binary(),
    }
)


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group exact duplicates by running ``TextIndex.add`` on a new index in the session's scratch folder."""
    return TextIndex(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "text-index")
    ).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per distinct text, as chosen by ``TextIndex.add``, preserving all columns."""
    spark = docs.sparkSession
    docs = with_unique_ids(docs)
    duplicate_ids_path = f"{create_scratch_folder(spark, 'copies')}/ids"
    with scratch_scope():
        exact_duplicate_groups(docs).where(~col("kept")).select("doc_id").write.parquet(
            duplicate_ids_path
        )
    return exclude_documents(docs, spark.read.parquet(duplicate_ids_path))


@dataclass(frozen=True)
class TextIndex:
    """Persistent index of the distinct texts in all batches added so far. All executors need access to ``folder``.

    A bucket is split when it exceeds ``bucket_bytes``, which defaults to the index size divided by the number of
    shuffle partitions, clamped to between 256 KB and 256 MB. Lowering ``key_bits`` lengthens collision chains but
    never changes the result; it must stay constant for the lifetime of an index.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int | None = None
    key_bits: int = KEY_BITS

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and map each document to the document retained for its text.

        Texts are compared with ASCII whitespace removed. A text indexed by an earlier batch keeps its existing
        document. Otherwise the one with the most code points is retained, with ties broken by smallest id. Returns
        one row per document: ``doc_id``, ``keep_id``, ``group_size`` (cumulative across batches, including re-added
        ones), ``kept`` and ``text_sha256`` (of the text without whitespace).

        Null, empty and blank texts are equal. Long texts are compared in full. Null and duplicate ids are resolved
        by ``with_unique_ids``, so a repeated row counts once. Other columns are ignored. Empty input produces
        empty output.
        """
        docs = with_unique_ids(select_id_and_text(docs))
        key_bits = self.key_bits
        version, manifest = self._current()
        keys = materialize(
            docs.mapInArrow(
                lambda batches: _keys(batches, key_bits), "key bigint, size bigint"
            )
        )
        old_directory = HashDirectory.of(manifest)
        affected_buckets = [
            row[0]
            for row in keys.select(old_directory.bucket_of("key")).distinct().collect()
        ]
        existing = self._entries(
            {bucket: manifest.pop(bucket) for bucket in affected_buckets}
        )
        directory = self._grown(
            old_directory, keys.unionByName(existing.select("key", "size")).distinct()
        )

        generation = f"{version + 1:08}-{uuid.uuid4().hex}"
        combined = docs.sortWithinPartitions("doc_id").mapInArrow(
            lambda batches: _combine_duplicates(batches, key_bits),
            from_arrow_schema(SHUFFLE_SCHEMA),
        )
        records = union_by_name(
            [
                combined,
                project(existing, "key", "content", "group_size", doc_id="keep_id"),
            ]
        )
        buckets_to_rewrite = [
            bucket for bucket in directory.buckets() if bucket not in manifest
        ]
        written = self._rewrite(records, directory, buckets_to_rewrite, generation)
        self._commit(
            generation, manifest | dict.fromkeys(buckets_to_rewrite, generation)
        )

        groups = project(
            written.where(all_not_null("sha256")),
            "claim_id",
            "keep_id",
            "group_size",
            "sha256",
        )
        assignments = (
            written.where(all_not_null("doc_id"))
            .select("doc_id", "claim_id")
            .join(groups, "claim_id")
        )
        is_kept = col("doc_id") == col("keep_id")
        digest = lower(F.hex("sha256"))
        return project(
            assignments,
            "doc_id",
            "keep_id",
            "group_size",
            kept=is_kept,
            text_sha256=digest,
        )

    def buckets(self) -> dict[int, str | None]:
        """Return the manifest, which maps each bucket to the generation containing its files."""
        return self._current()[1]

    def _current(self) -> tuple[int, dict[int, str | None]]:
        commits = Folder(self.spark, f"{self.folder}/_generations").names()
        if not commits:
            return 0, dict.fromkeys(HashDirectory.of([]).buckets())
        return len(commits), dict(
            self.spark.read.parquet(f"{self.folder}/{commits[-1]}/directory").collect()
        )

    def _commit(self, generation: str, manifest: dict[int, str | None]) -> None:
        table = pa.table(
            {
                "bucket": list(manifest),
                "generation": pa.array(manifest.values(), pa.string()),
            }
        )
        self.spark.createDataFrame(table).coalesce(1).write.parquet(
            f"{self.folder}/{generation}/directory"
        )
        Folder(self.spark, f"{self.folder}/_generations").mark(generation)

    def _entries(self, manifest: dict[int, str | None]) -> DataFrame:
        """Read the index entries of the given buckets. A bucket that has never received rows has no folder."""
        paths = [
            f"{self.folder}/{generation}/buckets/{name}"
            for generation in set(manifest.values()) - {None}
            for name in Folder(
                self.spark, f"{self.folder}/{generation}/buckets"
            ).names()
            if name.startswith("bucket=")
            and manifest.get(int(name.removeprefix("bucket="))) == generation
        ]
        schema = from_arrow_schema(BUCKET_SCHEMA)
        rows = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )
        return rows.where(all_not_null("size"))

    def _grown(self, directory: HashDirectory, sizes: DataFrame) -> HashDirectory:
        """Split the buckets that would exceed capacity. Only distinct texts count toward a bucket's size."""
        total_bytes = sizes.agg(sum_counts("size")).first()[0]
        auto_size = min(
            max(total_bytes // get_shuffle_partitions(self.spark), MIN_BUCKET_BYTES),
            MAX_BUCKET_BYTES,
        )
        capacity = self.bucket_bytes or auto_size
        depth = min(
            max(directory.depth, (total_bytes // capacity).bit_length()) + SPARE_BITS,
            MAX_DEPTH,
        )
        slots = aggregate_by(
            sizes, shiftright("key", KEY_BITS - depth).alias("slot"), load=F.sum("size")
        ).toArrow()
        return directory.split(
            np.bincount(slots["slot"].to_numpy(), slots["load"].to_numpy(), 1 << depth),
            capacity,
        )

    def _rewrite(
        self,
        records: DataFrame,
        directory: HashDirectory,
        buckets: list[int],
        generation: str,
    ) -> DataFrame:
        """Rewrite each bucket in one task. Keyless duplicates only pass through, so they are distributed evenly."""
        path = f"{self.folder}/{generation}/buckets"
        schema = from_arrow_schema(BUCKET_SCHEMA)
        if not buckets:
            return empty_dataframe(self.spark, schema)
        fallback_partition_id = pmod(F.hash("doc_id"), lit(len(buckets)))
        partition_id = coalesce(
            directory.place_among(buckets, "key"), fallback_partition_id
        )
        partitioned = records.withColumn("owner", partition_id).repartitionById(
            len(buckets), "owner"
        )
        sorted_records = partitioned.sortWithinPartitions(
            "key", desc_nulls_first("length"), "doc_id"
        )
        rows = sorted_records.mapInArrow(
            lambda batches: _merge_into_buckets(batches, buckets), schema
        )
        with eager_shuffle_cleanup(self.spark):
            rows.write.partitionBy("bucket").parquet(path, compression="zstd")
        return self.spark.read.schema(schema).parquet(path)


def _strip_whitespace(chunk: pa.RecordBatch) -> list[bytes]:
    return [
        text.translate(None, WHITESPACE_BYTES) for text in to_utf8_bytes(chunk["text"])
    ]


def _hash_key(content: bytes, bits: int) -> int:
    return xxh3_64_intdigest(content) >> 64 - bits << KEY_BITS - bits


def _keys(batches: Iterable[pa.RecordBatch], key_bits: int) -> Iterator[pa.RecordBatch]:
    for texts in map(_strip_whitespace, iter_chunks(batches)):
        yield pa.record_batch(
            {
                "key": [_hash_key(text, key_bits) for text in texts],
                "size": list(map(len, texts)),
            }
        )


def _combine_duplicates(
    batches: Iterable[pa.RecordBatch], key_bits: int
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side in a bounded buffer, so a heavily duplicated text doesn't skew its bucket's task."""

    def emit_records(
        docs_by_content: dict[bytes, list[tuple[int, int]]],
    ) -> Iterator[dict]:
        for content, docs in docs_by_content.items():
            length, best_id = max(docs, key=lambda doc: (doc[0], -doc[1]))
            key = _hash_key(content, key_bits)
            yield {
                "key": key,
                "content": content,
                "length": length,
                "doc_id": best_id,
                "group_size": len(docs),
            }
            yield from (
                {"doc_id": doc_id, "claim_id": best_id}
                for _, doc_id in docs
                if doc_id != best_id
            )

    docs_by_content, buffered_bytes = {}, 0
    for chunk in iter_chunks(batches):
        docs = zip(
            pc.utf8_length(chunk["text"]).to_pylist(), chunk["doc_id"].to_pylist()
        )
        for content, doc in zip(_strip_whitespace(chunk), docs):
            docs_by_content.setdefault(content, []).append(doc)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= COMBINER_BUFFER_BYTES:
            yield from _to_record_batches(emit_records(docs_by_content), SHUFFLE_SCHEMA)
            docs_by_content, buffered_bytes = {}, 0
    yield from _to_record_batches(emit_records(docs_by_content), SHUFFLE_SCHEMA)


@dataclass
class _IndexEntry:
    content: bytes
    keep_id: int
    group_size: int = 0
    claims: list[int] = field(default_factory=list)


def _merge_into_buckets(
    batches: Iterable[pa.RecordBatch], buckets: list[int]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, ROWS_PER_SLICE)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_SLICE)
    )
    rows = (row for batch_slice in slices for row in batch_slice.to_pylist())

    def iter_bucket_rows() -> Iterator[dict]:
        for (partition_id, key), key_rows in groupby(rows, itemgetter("owner", "key")):
            for row in key_rows if key is None else _resolve_hash_chain(key, key_rows):
                yield row | {"bucket": buckets[partition_id]}

    return _to_record_batches(iter_bucket_rows(), BUCKET_SCHEMA)


def _resolve_hash_chain(key: int, rows: Iterable[dict]) -> Iterator[dict]:
    """Yield one key's index entries and a result row per candidate. The row to retain for each text must come first."""
    chain: list[_IndexEntry] = []
    for row in rows:
        entry = next(
            (entry for entry in chain if entry.content == row["content"]), None
        )
        if entry is None:
            chain.append(entry := _IndexEntry(row["content"], row["doc_id"]))
        entry.group_size += row["group_size"]
        if row["length"] is not None:
            entry.claims.append(row["doc_id"])
    for entry in chain:
        group, digest = {
            "keep_id": entry.keep_id,
            "group_size": entry.group_size,
        }, sha256(entry.content).digest()
        yield group | {"key": key, "size": len(entry.content), "content": entry.content}
        yield from (
            group | {"doc_id": doc_id, "claim_id": doc_id, "sha256": digest}
            for doc_id in entry.claims
        )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 8 * len(schema) + len(row.get("content") or b"")
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
