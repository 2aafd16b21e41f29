"""A document quality classifier trained on labelled documents, using attention pooling over passages.

Feature extraction and scoring run on the executors without a shuffle. Only the features of a bounded sample of
labelled documents are collected to the driver for training. Scores depend only on the document text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cardmill.llm.arrays import (
    TextBuffer,
    to_list_array,
    iter_chunks,
    first_occurrences,
    ngram_hashes,
    segment_ids,
    concat_ranges,
    start_offsets,
    to_utf8_bytes,
)
from cardmill.llm.attention import AttentionModel, TrainingConfig
from cardmill.llm.corpus import select_id_and_text
from cardmill.operators.groups import aggregate_by
from cardmill.scratch import materialize

PASSAGE_WORDS = 64
NUM_WORD_LENGTH_BINS = 16
NUM_WORD_BUCKETS = 64

# Byte classes whose frequencies are passage features. All other bytes (mainly non-ASCII) form one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t",
    "\r\n",
    *string.punctuation,
)

REPEAT_NGRAM_SIZES = (2, 5)
NUM_FEATURES = (
    len(BYTE_CLASSES)
    + 1
    + NUM_WORD_LENGTH_BINS
    + NUM_WORD_BUCKETS
    + len(REPEAT_NGRAM_SIZES)
    + 2
)

SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "n_passages": pa.int64(),
        "attention": pa.list_(pa.float32()),
    }
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 60_000,
    training: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train on full documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    The training sample is the first ``max_documents`` of them ordered by id hash, excluding those that would push
    it over ``max_passages``. This limits it to about 30 MB by default. Null labels and ids are ignored, multiple
    labels for a document are averaged, and duplicate rows count once. With no labels, the model scores every
    document 0.5.
    """
    docs = select_id_and_text(docs)
    mean_labels = aggregate_by(
        labels.where(col("label").isin(0, 1)), "doc_id", label=avg("label")
    )
    sample_hash = xxhash64(lit(training.seed), "doc_id")
    candidates = mean_labels.join(docs.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", sample_hash
    )
    sampled_docs = docs.join(
        broadcast(candidates.orderBy("draw").limit(max_documents)), "doc_id"
    )
    examples = sampled_docs.select(
        xxhash64("draw", "text").alias("draw"), "label", "text"
    ).mapInArrow(
        _featurize_batches,
        "draw bigint, label double, size bigint, features array<float>",
    )
    examples = materialize(
        examples.dropDuplicates(["draw"]).where(col("size") <= max_passages)
    )

    ordered = (
        examples.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    )
    selected_hashes = ordered["draw"].to_numpy()[
        np.cumsum(ordered["size"].to_numpy()) <= max_passages
    ]
    sample = (
        examples.where(col("draw") <= int(max(selected_hashes, default=0)))
        .toArrow()
        .sort_by("draw")
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    return AttentionModel.fit(
        features, sample["size"].to_numpy(), sample["label"].to_numpy(), training
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_passages`` and per-passage ``attention`` weights for each row.

    Passage n starts at word 64 * n, and long texts are not truncated. A null or blank text is one empty passage.
    Rows with null or duplicate ids are scored normally, and identical texts get identical scores. Other columns are
    ignored. Empty input produces empty output.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, passage_counts = extract_passage_features(
                to_utf8_bytes(chunk["text"])
            )
            scores, attention = model.predict(features, passage_counts)
            attention_lists = to_list_array(np.float32(attention), passage_counts)
            yield pa.record_batch(
                [chunk["doc_id"], scores, passage_counts, attention_lists],
                schema=SCORE_SCHEMA,
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, from_arrow_schema(SCORE_SCHEMA)
    )


def extract_passage_features(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each document.

    The features are the square roots of: the relative frequencies of byte classes, word lengths and hashed words;
    the fraction of words seen earlier in the passage; the passage length relative to a full passage; and the
    fraction of word n-grams seen earlier in the document.
    """
    texts = TextBuffer(documents)
    word_starts, word_ends, word_counts = texts.words()
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    num_passages = passage_counts.sum()
    word_positions = concat_ranges(0, word_counts)
    passage_ids = (
        np.repeat(start_offsets(passage_counts), word_counts)
        + word_positions // PASSAGE_WORDS
    )
    passage_lengths = np.bincount(passage_ids, minlength=num_passages)

    def normalized_histogram(
        row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def repeat_fraction(keys: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        is_repeat = np.ones(len(keys), np.int64)
        is_repeat[first_occurrences(keys)[0]] = 0
        return normalized_histogram(row_ids, is_repeat, 2)[:, 1]

    passage_starts = np.repeat(texts.starts, passage_counts)
    is_boundary = (word_positions % PASSAGE_WORDS == 0) & (word_positions > 0)
    passage_starts[passage_ids[is_boundary]] = word_starts[is_boundary]
    end = texts.starts[-1] + texts.sizes[-1] + 1
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id

    hashes = texts.hashes(word_starts, word_ends)
    doc_indices = segment_ids(word_counts).view(np.uint64)
    columns = [
        normalized_histogram(
            segment_ids(np.diff(passage_starts, append=end)),
            byte_to_class[texts.data[1:end]],
            len(BYTE_CLASSES) + 1,
        ),
        normalized_histogram(
            passage_ids,
            np.minimum(word_ends - word_starts, NUM_WORD_LENGTH_BINS) - 1,
            NUM_WORD_LENGTH_BINS,
        ),
        normalized_histogram(
            passage_ids, (hashes % NUM_WORD_BUCKETS).view(np.int64), NUM_WORD_BUCKETS
        ),
        repeat_fraction(hashes + passage_ids.view(np.uint64), passage_ids),
        passage_lengths / PASSAGE_WORDS,
    ]
    for width in REPEAT_NGRAM_SIZES:
        ngram_starts = concat_ranges(
            start_offsets(word_counts), np.maximum(word_counts - width + 1, 0)
        )
        columns.append(
            repeat_fraction(
                ngram_hashes(hashes, width)[ngram_starts] + doc_indices[ngram_starts],
                passage_ids[ngram_starts],
            )
        )
    return np.sqrt(np.column_stack(columns), dtype=np.float32), passage_counts


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        passage_features, passage_counts = extract_passage_features(
            to_utf8_bytes(chunk["text"])
        )
        features = to_list_array(
            passage_features.ravel(), passage_counts * NUM_FEATURES
        )
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "label": chunk["label"],
                "size": passage_counts,
                "features": features,
            }
        )
