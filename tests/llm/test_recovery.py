"""Verify that results are unchanged when a task fails after producing output and is retried."""

import multiprocessing
import random
import uuid
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext
from pyspark.sql import GroupedData
from pyspark.sql.classic.dataframe import DataFrame

from cardmill.llm.exact_dedup import exact_duplicate_groups
from cardmill.llm.near_dedup import near_duplicate_classes
from cardmill.llm.substring_dedup import remove_repeated_passages
from cardmill.llm.suffix_dedup import remove_repeated_bytes
from cardmill.session import build_session
from tests.llm.corpora import (
    documents,
    replace_random_words,
    numbered,
    generate_overlapping_texts,
    generate_clean_text,
)
from tests.support import session_settings

# These operators exchange intermediate results between tasks, so a retry must match what other tasks already received.
OPERATORS = (
    exact_duplicate_groups,
    near_duplicate_classes,
    remove_repeated_passages,
    remove_repeated_bytes,
)


def collect_operator_results(spark):
    rng = random.Random(7)
    template = generate_clean_text(rng, 300)
    texts = numbered(
        rng,
        [
            *generate_overlapping_texts(rng, 40, 900),
            *(replace_random_words(rng, template, 1) for _ in range(5)),
        ],
    )
    return [
        sorted(operator(documents(spark, texts)).collect()) for operator in OPERATORS
    ]


def results_despite_failures(home):
    """Return operator results from a session where partition 0 of every Arrow UDF fails on its first attempt."""
    map_in_arrow = DataFrame.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def fail_first_attempt():
        task_context = TaskContext.get()
        if task_context.partitionId() == task_context.attemptNumber() == 0:
            (home / f"failure-{uuid.uuid4().hex}").touch()
            raise OSError("failure made up for a test")

    def failing_map(df, func, schema):
        def run_then_fail(batches):
            yield from func(batches)
            fail_first_attempt()

        return map_in_arrow(df, run_then_fail, schema)

    def failing_apply(grouped_data, func, schema):
        return apply_in_arrow(
            grouped_data, lambda table: fail_first_attempt() or func(table), schema
        )

    DataFrame.mapInArrow, GroupedData.applyInArrow = failing_map, failing_apply
    with build_session(
        "cardmill-recovery", {**session_settings(home), "spark.master": "local[4,2]"}
    ) as spark:
        return collect_operator_results(spark)


def test_task_retries_do_not_change_results(spark, tmp_path):
    # Enabling task retries requires a new Spark session, which needs its own process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        future = executor.submit(results_despite_failures, tmp_path)
        assert collect_operator_results(spark) == future.result()
    assert len(list(tmp_path.glob("failure-*"))) >= 3 * len(OPERATORS)
