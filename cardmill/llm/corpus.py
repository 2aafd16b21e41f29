"""Helpers for document tables, which have ``doc_id`` and ``text`` columns and may have others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from cardmill.functions.columns import sum_counts
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import is_broadcastable
from cardmill.operators.shaping import project
from cardmill.scratch import materialize

# A word is a run of characters other than ASCII whitespace, matching the behavior of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

FIRST_DERIVED_ID = 1 << 62

# Each task holds several off-heap copies of an Arrow batch. Spark's 64 MB default suits narrow rows that never
# reach the limit, but with documents the batches would use more memory than the processing itself.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<source>/<table>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and null-safe ``text``, so other columns can't collide with intermediate ones.

    Every operator calls this first, so it also lowers the session's Arrow batch size unless one is already set.
    """
    if docs.sparkSession.conf.get(BATCH_SIZE_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)
    return project(docs, doc_id=col("doc_id").cast("bigint"), text=text_or_empty())


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(sum_counts(octet_length("text"))).first()[0]


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Ensure every document has a unique, non-null id. If that already holds, only the id column is read.

    Rows with the same id and text are deduplicated. When different texts share an id, one of them keeps it. The
    others, and rows with a null id, get a content-derived id of at least 2**62, which sorts after the real ids.
    """
    doc_id = col("doc_id").cast("bigint")
    id_counts = aggregate_by(docs, doc_id.alias("doc_id"), uses=count("*"))
    if id_counts.filter(isnull("doc_id") | (col("uses") > 1)).isEmpty():
        return docs

    derived_id = shiftrightunsigned(xxhash64(doc_id, "text"), 2) + FIRST_DERIVED_ID
    rows = project(docs, given=doc_id, derived=derived_id, row=struct("*"))
    deduplicated = aggregate_by(
        rows, "given", "derived", row=min_by("row", to_json("row"))
    )
    retained_ids = aggregate_by(
        deduplicated, col("given").alias("owned"), derived=F.min("derived")
    )
    joined = deduplicated.join(retained_ids, "derived", "left")
    reassigned = project(
        joined, row=col("row").withField("doc_id", coalesce("owned", "derived"))
    )
    return materialize(reassigned.select("row.*"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``. Small id sets are broadcast to avoid shuffling text."""
    ids = materialize(excluded_docs.select("doc_id"))
    return docs.join(
        broadcast(ids) if is_broadcastable(ids) else ids,
        docs["doc_id"] == ids["doc_id"],
        "anti",
    )
