"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles.

1. Documents with identical words are collapsed to one representative, so exact duplicates need only one vector.
2. Document frequencies are computed over the representatives. A shingle unique to one document cannot match, so a
   vector stores the shared shingles and only the total weight of the rest. Documents with too little shared weight
   to reach the threshold get no signature.
3. Signatures are split into bands, and documents with an identical band share an LSH bucket.
4. Each document is verified against the most typical document of its buckets. This resolves most of a large
   cluster with one comparison per member.
5. In buckets that still contain several clusters, documents outside the leader's cluster are verified against all
   members, in tiles. Only pairs that are already linked, or whose weights rule out a match, are skipped, so bucket
   sizes are never capped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardmill.functions.columns import sum_counts
from cardmill.llm.arrays import (
    TextBuffer,
    to_list_array,
    iter_chunks,
    first_occurrences,
    ngram_hashes,
    mix64,
    concat_ranges,
    runs,
    single_spaced,
    start_offsets,
    to_utf8_bytes,
)
from cardmill.llm.corpus import select_id_and_text, with_unique_ids, exclude_documents
from cardmill.llm.shared_keys import Records, take, process_duplicate_keys
from cardmill.llm.weighted_minhash import SparseVectors, WeightedMinHashSampler
from cardmill.operators.components import connected_components
from cardmill.operators.groups import aggregate_by, with_group_aggregates
from cardmill.operators.joins import join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import HotKeys, find_hot_keys
from cardmill.scratch import materialize, materialize_and_release
from cardmill.session import get_shuffle_partitions

# The block size for tiling is the average number of shingles per partition, clamped to these bounds.
MIN_BLOCK_SHINGLES = 5_000
MAX_BLOCK_SHINGLES = 500_000

# Keeps floating-point rounding from rejecting a similarity that equals the threshold.
FLOAT_TOLERANCE = 1e-9

# Sentinel key emitted once per document, with the shingle count as its ``tf``. Its count is the number of documents.
DOC_COUNT_KEY = 0

VECTOR_SCHEMA = """doc_id bigint, total double, shared double, size int,
    shingles array<bigint>, weights array<double>, buckets array<bigint>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle weighting and LSH parameters for near-duplicate detection.

    A shingle that occurs ``tf`` times in a document, and in ``df`` of ``n`` distinct texts, has weight
    ``tf * (1 - (1 - common_weight) * ln df / ln n)``. A ``common_weight`` of 0 gives plain TF-IDF, which splits large
    clusters of near duplicates because their shared text has negligible weight compared with each member's edits.
    The default smooths the IDF so that a shingle present in every text has half the weight of a unique one.

    A pair with similarity ``s`` shares a bucket with probability ``1 - (1 - s ** rows) ** bands``: 99.93% at 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    common_weight: float = 0.5
    bands: int = 24
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.common_weight <= 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the common weight from 0 to 1"
            )
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError(
                "there must be at least one word per shingle, one band and one row"
            )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by weighted Jaccard similarity.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size``, and
    ``kept`` (true for the document with that id). Words are lowercased before comparison.

    A text shorter than the shingle width becomes a single shingle. Null and blank texts form one cluster. Long texts
    are not truncated. Null and duplicate ids are resolved by ``with_unique_ids``. Other columns are ignored. Empty
    input produces empty output.
    """
    return _cluster_documents(with_unique_ids(select_id_and_text(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document that ``near_duplicate_classes`` keeps from each cluster, with all of its columns."""
    docs = with_unique_ids(docs)
    return exclude_documents(
        docs,
        _cluster_documents(select_id_and_text(docs), similarity).filter(~col("kept")),
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    digests = materialize(
        docs.mapInArrow(_compute_digests, "doc_id bigint, digest binary, words bigint")
    )
    doc_nodes = materialize(
        with_group_aggregates(digests, "digest", node=F.min("doc_id")).drop("digest")
    )
    is_duplicate = col("doc_id") != col("node")
    vectors = process_duplicate_keys(
        exclude_documents(docs, doc_nodes.filter(is_duplicate)),
        lambda chunk: _extract_shingles(chunk, similarity.shingle_words),
        lambda shingles: _build_lsh_vectors(shingles, similarity),
        VECTOR_SCHEMA,
        fields=("tf",),
        expected_records=doc_nodes.agg(sum_counts("words", ~is_duplicate)).first()[0],
    )
    components = connected_components(
        _find_similarity_edges(
            materialize_and_release(vectors), similarity.threshold - FLOAT_TOLERANCE
        )
    )

    joined = join_on(
        doc_nodes, components, "node", "left", hot_left=find_hot_keys(doc_nodes, "node")
    )
    grouped = materialize(
        project(joined, "doc_id", group=coalesce("component", "node"))
    )
    clusters = with_group_aggregates(
        grouped, "group", class_id=F.min("doc_id"), class_size=count("*")
    )
    return project(
        clusters,
        "doc_id",
        "class_id",
        "class_size",
        kept=col("doc_id") == col("class_id"),
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = list(map(single_spaced, to_utf8_bytes(pc.utf8_lower(chunk["text"]))))
        digests = [sha256(text).digest() for text in texts]
        word_counts = [text.count(b" ") + 1 if text else 0 for text in texts]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "digest": digests, "words": word_counts}
        )


def _extract_shingles(chunk: pa.RecordBatch, width: int) -> Records:
    """Return each document's distinct shingles and their term frequencies. Short texts are padded to one shingle."""
    texts = TextBuffer(to_utf8_bytes(pc.utf8_lower(chunk["text"])))
    doc_ids = chunk["doc_id"].to_numpy()
    word_starts, word_ends, word_counts = texts.words()
    padded = np.zeros((word_counts + width).sum(), np.uint64)
    starts = start_offsets(word_counts + width)
    padded[concat_ranges(starts, word_counts)] = texts.hashes(word_starts, word_ends)
    sizes = np.maximum(word_counts - width + 1, 1)
    keys = (ngram_hashes(padded, width)[concat_ranges(starts, sizes)] | 1).view(
        np.int64
    )
    key_doc_ids = np.repeat(doc_ids, sizes)
    first_indices, term_frequencies = first_occurrences(keys + key_doc_ids)
    return {
        "key": np.append(np.full(len(doc_ids), DOC_COUNT_KEY), keys[first_indices]),
        "doc_id": np.append(doc_ids, key_doc_ids[first_indices]),
        "tf": np.append(np.int32(sizes), term_frequencies),
    }


def _build_lsh_vectors(records: Records, similarity: SimilarityConfig) -> pa.Table:
    """Build TF-IDF vectors and LSH buckets for documents with enough shared weight to reach the threshold."""
    records = take(
        records, np.lexsort((records["key"].view(np.uint64), records["doc_id"]))
    )
    doc_starts, sizes = runs(records["doc_id"])
    idf = 1 - (1 - similarity.common_weight) * np.log(records["count"]) / np.log(
        records["count"][0]
    )
    weights = records["tf"] * np.maximum(idf, FLOAT_TOLERANCE)
    weights[doc_starts] = 0
    shared = np.add.reduceat(weights, doc_starts)
    shingle_counts = records["tf"][doc_starts]
    unique = shingle_counts - (
        np.add.reduceat(records["tf"], doc_starts) - shingle_counts
    )
    is_candidate = shared >= (similarity.threshold - FLOAT_TOLERANCE) * (
        shared + unique
    )
    doc_starts, sizes, shared, unique = (
        doc_starts[is_candidate],
        sizes[is_candidate] - 1,
        shared[is_candidate],
        unique[is_candidate],
    )

    # For sampling, replace each sentinel record with a document-specific feature representing all unique shingles.
    features = records["key"].view(np.uint64)
    features[doc_starts], weights[doc_starts] = mix64(
        ~records["doc_id"][doc_starts].view(np.uint64)
    ), np.maximum(unique, FLOAT_TOLERANCE)
    sampler = WeightedMinHashSampler(
        similarity.bands * similarity.rows, similarity.seed
    )
    buckets = [
        sampler.bands(features[start:end], weights[start:end], similarity.rows)
        for start, end in zip(doc_starts, doc_starts + sizes + 1)
    ]
    shared_indices = concat_ranges(doc_starts + 1, sizes)
    return pa.table(
        {
            "doc_id": records["doc_id"][doc_starts],
            "total": shared + unique,
            "shared": shared,
            "size": np.int32(sizes),
            "shingles": to_list_array(records["key"][shared_indices], sizes),
            "weights": to_list_array(weights[shared_indices], sizes),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _find_similarity_edges(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return verified edges that yield the same connected components as all similar pairs within the buckets."""
    leader_order = struct(
        (1 - col("shared") / col("total")).alias("unique_share"), "doc_id"
    )
    members = project(
        vectors, "doc_id", "total", "shared", "size", group=explode("buckets")
    )
    hot_keys = find_hot_keys(members, "group")

    with_leader = with_group_aggregates(
        members, "group", hot_keys, leader=F.min(leader_order)
    )
    followers = aggregate_by(
        with_leader, "doc_id", "size", group=F.min("leader")["doc_id"]
    ).filter(col("doc_id") != col("group"))
    followers = materialize(followers.withColumn("is_probe", lit(False)))
    leaders = project(
        followers, "group", doc_id="group", size=lit(1), is_probe=lit(True)
    ).distinct()
    first_pass = followers.unionByName(leaders).withColumn("label", col("doc_id"))
    leader_edges = materialize(
        _verify_candidates(
            first_pass, vectors, threshold, find_hot_keys(followers, "group")
        )
    )

    labelled = vectors.join(leader_edges.toDF("doc_id", "label"), "doc_id", "left")
    members = project(
        labelled,
        "doc_id",
        "total",
        "shared",
        "size",
        label=coalesce("label", "doc_id"),
        group=explode("buckets"),
    )
    return leader_edges.union(
        _verify_candidates(
            _find_unresolved_members(members, leader_order, threshold, hot_keys),
            vectors,
            threshold,
            hot_keys,
        )
    )


def _find_unresolved_members(
    members: DataFrame, leader_order: Column, threshold: float, hot_keys: HotKeys
) -> DataFrame:
    """Return bucket members that may still match across clusters. Those outside the leader's cluster are probes."""

    def may_match(max_shared_col: str, min_total_col: str) -> Column:
        overlap = least("shared", max_shared_col)
        return overlap >= threshold * (col("total") + col(min_total_col) - overlap)

    members = with_group_aggregates(members, "group", hot_keys, lightest=F.min("total"))
    members = members.filter(may_match("shared", "lightest"))
    members = with_group_aggregates(
        members, "group", hot_keys, leading=min_by("label", leader_order)
    )
    is_probe = col("label") != col("leading")
    members = with_group_aggregates(
        members,
        "group",
        hot_keys,
        fullest_probe=F.max(when(is_probe, col("shared"))),
        lightest_probe=F.min(when(is_probe, col("total"))),
    )
    # Only the leader's cluster must pair with a probe. Probes may match any member, a bound already applied above.
    members = members.filter(is_probe | may_match("fullest_probe", "lightest_probe"))
    return materialize(
        project(members, "group", "doc_id", "size", "label", is_probe=is_probe)
    )


def _verify_candidates(
    members: DataFrame, vectors: DataFrame, threshold: float, hot_keys: HotKeys
) -> DataFrame:
    """Compare each group's probes with all its members and return edges between the labels of similar documents.

    Members and probes are hash-partitioned into blocks of bounded size. Each tile pairs one block of each.
    """
    shingles_per_partition = vectors.agg(sum_counts("size")).first()[
        0
    ] // get_shuffle_partitions(vectors.sparkSession)
    block_size = min(
        max(shingles_per_partition, MIN_BLOCK_SHINGLES), MAX_BLOCK_SHINGLES
    )
    block_counts = {
        "columns": ceil(F.sum("size") / block_size),
        "rows": ceil(F.sum(when(col("is_probe"), col("size"))) / block_size),
    }
    with_block_counts = join_on(
        members,
        aggregate_by(members, "group", **block_counts),
        "group",
        hot_left=hot_keys,
    )
    num_rows = col("rows")
    num_columns = col("columns")
    row_index = pmod(xxhash64("doc_id"), num_rows)
    column_index = pmod(F.hash("doc_id"), num_columns)
    member_tiles = sequence(column_index, num_rows * num_columns - 1, num_columns)
    probe_tiles = sequence(
        row_index * num_columns, row_index * num_columns + num_columns - 1
    )
    tile = explode(
        when(col("is_probe"), array_union(member_tiles, probe_tiles)).otherwise(
            member_tiles
        )
    )
    tiles = project(
        with_block_counts, "group", "doc_id", "label", "is_probe", tile=tile
    )
    tile_vectors = tiles.join(
        vectors.select("doc_id", "total", "shingles", "weights"), "doc_id"
    )
    return tile_vectors.groupBy("group", "tile").applyInArrow(
        lambda docs: _compute_tile_edges(docs, threshold),
        "label bigint, probe_label bigint",
    )


def _compute_tile_edges(docs: pa.Table, threshold: float) -> pa.Table:
    """Return one edge per merge of two clusters by a probe, so a tile yields fewer edges than it has documents."""
    shingles, weights = (
        pc.list_flatten(docs[name]).to_numpy() for name in ("shingles", "weights")
    )
    sizes = pc.list_value_length(docs["weights"]).to_numpy()
    vectors = SparseVectors(shingles, weights, sizes, docs["total"].to_numpy())
    labels = docs["label"].to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(docs["is_probe"].to_numpy()):
        candidates = np.flatnonzero(
            (labels != labels[probe]) & (vectors.upper_bounds(probe) >= threshold)
        )
        matched_labels = np.unique(
            labels[candidates[vectors.similarities(probe, candidates) >= threshold]]
        )
        edges += [(label, labels[probe]) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["label", "probe_label"]
    )
