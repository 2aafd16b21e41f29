"""Convert raw documents into training tokens: ``spark-submit corpus_pipeline.py <tables> <output>``.

Each stage consumes the full output of the previous one, which is checkpointed to Parquet, so losing an executor
recomputes at most part of one stage. Every stage but the last preserves its input columns, whatever their names.
Null text is treated as empty, long texts are not truncated, and empty input produces empty output. Before the last
stage, duplicate rows count once and rows without a unique id are assigned one; see ``with_unique_ids``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from cardmill.llm.bpe import encode
from cardmill.llm.corpus import read_table
from cardmill.llm.exact_dedup import drop_exact_duplicates
from cardmill.llm.mixing import SourceMix
from cardmill.llm.near_dedup import drop_near_duplicates
from cardmill.llm.quality_rules import drop_low_quality
from cardmill.llm.queries import default_mix_targets, load_default_vocabulary
from cardmill.operators.shaping import project
from cardmill.scratch import scratch_scope, shared_folder
from cardmill.session import build_session
from cardmill.sources.folders import TemporaryFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, blank and very short texts."""
    return drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the default mix. Null counts as its own source."""
    mix = SourceMix(docs)
    return mix.documents(default_mix_targets(mix))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``tokens``, token count and the SHA-256 digest of the decoded text."""
    encoded_df = encode(docs, load_default_vocabulary(spark), decoded=True)
    token_count = size("tokens").cast("bigint")
    digest = sha2("decoded", 256)
    return project(
        encoded_df, "doc_id", "tokens", n_tokens=token_count, decoded_sha256=digest
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``<sf_dir>/documents.parquet`` and return the tokenized mix.

    The shared directory holds only the current stage's input, scratch files and output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, shared_folder(spark), name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{stage_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(f"{stage_dir.path}/rows")
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a table of documents."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
