"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardmill.errors import CardmillError
from cardmill.session import eager_shuffle_cleanup
from cardmill.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise CardmillError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cardmill-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared storage that is deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = TemporaryFolder(spark, shared_folder(spark), purpose)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


def create_scratch_table_path(spark: SparkSession, purpose: str) -> str:
    """Return a path inside a new scratch folder, for a table or lake that stores its history in a sibling path."""
    return f"{create_scratch_folder(spark, purpose)}/{purpose}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so that long-running jobs don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, giving later steps stable rows and truncated lineage.

    Unlike a checkpoint, the files support column pruning and give the optimizer accurate size statistics,
    whereas a checkpoint's size estimate would compound across loop iterations.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'intermediate')}/rows"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the shuffle files, so that input-sized shuffles free disk for the next step."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)
