"""Queries that run each operator on a folder of tables with default parameters, replacing long values with digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from cardmill.llm.bpe import encode, read_vocabulary
from cardmill.llm.bpe_vocabulary import Vocabulary
from cardmill.llm.corpus import read_table
from cardmill.llm.exact_dedup import exact_duplicate_groups
from cardmill.llm.licenses import scan_licenses
from cardmill.llm.mixing import SourceMix
from cardmill.llm.near_dedup import near_duplicate_classes
from cardmill.llm.quality_classifier import fit_quality_model, score_quality
from cardmill.llm.quality_rules import evaluate_quality
from cardmill.llm.substring_dedup import remove_repeated_passages
from cardmill.llm.suffix_dedup import remove_repeated_bytes
from cardmill.operators.shaping import project

VOCABULARY_FILE = "byte_bpe_50k.json"

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def load_default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return read_vocabulary(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def default_mix_targets(mix: SourceMix) -> DataFrame:
    """Allocate 150% of the corpus word count with round-robin weights 5, 2 and 1, capped at two epochs per source."""
    return mix.targets(mix.cycling_weights(*MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_EPOCHS)


def passage_removals(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents. Return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, source, "documents"))
    return project(
        deduplicated, "doc_id", "n_words", "n_removed", kept_sha256=sha2("text", 256)
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    encoded = encode(
        read_table(spark, source, "documents"),
        load_default_vocabulary(spark, tokenizer_folder),
        decoded=True,
    )
    return project(
        encoded,
        "doc_id",
        n_tokens=size("tokens").cast("bigint"),
        ids_sha256=sha2(array_join(col("tokens").cast("array<string>"), ","), 256),
        decoded_sha256=sha2("decoded", 256),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each document passes the quality filter, with its main signals, posterior and failed rules."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, source, "documents"))
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", "posterior", "objections"
    )


def byte_removals(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicated 400-byte substrings. Return byte and span counts and a digest of each remaining text."""
    deduplicated = remove_repeated_bytes(read_table(spark, source, "documents"))
    span_count = size("spans").cast("bigint")
    digest = sha2("remainder", 256)
    return project(
        deduplicated,
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans=span_count,
        kept_sha256=digest,
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, including repeats, with its source's target."""
    mix = SourceMix(read_table(spark, source, "documents"))
    plan = mix.plan(default_mix_targets(mix)).withColumn(
        "taken", col("copies") * col("size")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_copy_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, weighted Jaccard similarity >= 0.8)."""
    return near_duplicate_classes(read_table(spark, source, "documents"))


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences detected in each document and the positions of matches for the three base phrases."""
    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    return project(
        scan_licenses(read_table(spark, source, "documents")),
        "doc_id",
        "n_words",
        n_base=size(base_detections).cast("bigint"),
        first_word=array_min(base_detections["start"]),
        last_word=array_max(base_detections["start"]),
        base_labels=array_join(
            sort_array(array_distinct(base_detections["label"])), ","
        ),
        labels=array_join("labels", ","),
        score="score",
    )


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace differences."""
    return exact_duplicate_groups(read_table(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality classifier score. A third of the ids are ``held_out`` from training."""
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(
        docs, project(labels.filter(~held_out), "doc_id", label="quality")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return project(
        score_quality(docs, model),
        "doc_id",
        held_out=held_out,
        score="score",
        predicted=predicted,
    )
