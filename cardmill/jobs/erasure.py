"""Erase personal data from the lake, on request or when there is no longer a reason to retain it."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col

from cardmill.codes import ACCOUNT_CLOSED, DEFAULT_RUN_DATE
from cardmill.errors import MissingDatasetError
from cardmill.functions.identifiers import plain_tax_id
from cardmill.jobs.lake import ALL_EXTRACTS, Lake, new_lake, run_lake_extract
from cardmill.operators.groups import aggregate_by
from cardmill.plans.extracts import ExtractContext
from cardmill.running import run_concurrently
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def erase_persons(spark: SparkSession, lake_path: str, tax_ids: DataFrame) -> list[str]:
    """Delete the given persons from every dataset, by account and by tax id, and exclude them from future loads.

    The persons and their accounts are recorded before any dataset is modified, so an interrupted erasure can be
    completed by rerunning it, and repeating a completed one rewrites nothing. Afterwards no file in the lake contains
    their rows. The returned directories still may: they hold the lake's history, which is stored outside the lake
    and must be expired by its owner.
    """
    lake = Lake(spark, lake_path)
    if not lake.dataset("t_conta").loads():
        raise MissingDatasetError(
            f"{lake_path} lacks t_conta, which tells whose an account is"
        )
    lake.erased.add(tax_ids)
    lake.erased.note_accounts(lake.dataset("t_conta").read())

    def erase_from_dataset(name: str) -> None:
        dataset = lake.dataset(name)
        df = dataset.read()
        retained_df = lake.erased.removed_from(df)
        if retained_df is not df and (erased_count := df.count() - retained_df.count()):
            dataset.replace(retained_df, dataset.labels()[-1])
            log.info("erased %d rows from %s", erased_count, name)

    run_concurrently(
        spark, *(partial(erase_from_dataset, name) for name in ALL_EXTRACTS)
    )
    return lake.superseded_folders()


def find_former_customers(accounts: DataFrame) -> DataFrame:
    """Return the normalized tax ids of customers whose accounts are all closed."""
    all_closed = bool_and(col("ds_status_conta").eqNullSafe(ACCOUNT_CLOSED))
    persons = aggregate_by(
        accounts, plain_tax_id("nu_cpf_cnpj").alias("tax_id"), closed=all_closed
    )
    return persons.filter("closed").select("tax_id").dropna()


def person_erasure(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each dataset's row count in a new lake, after erasing former customers, and after the next refresh."""
    lake = new_lake(spark)

    def snapshot_row_counts(column: str) -> DataFrame:
        return materialize(
            lake.inventory(ALL_EXTRACTS).select(
                "dataset", col("row_count").alias(column)
            )
        )

    run_lake_extract(spark, ExtractContext(run_date), source, lake.path)
    counts_before = snapshot_row_counts("rows_before")
    erase_persons(
        spark,
        lake.path,
        find_former_customers(Warehouse(spark, source).read("accounts")),
    )
    counts_after = snapshot_row_counts("rows_after")
    run_lake_extract(spark, ExtractContext(run_date), source, lake.path)
    return counts_before.join(counts_after, "dataset").join(
        snapshot_row_counts("rows_refreshed"), "dataset"
    )
