"""Shared purchase and registration transformations that most reports build on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardmill.codes import APPROVED
from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import days_before, parse_day_of_time, on_or_before
from cardmill.functions.money import total
from cardmill.operators.groups import aggregate_by


def filter_approved(purchases: DataFrame) -> DataFrame:
    """Return approved purchases without deduplicating, for metrics that duplicates don't affect."""
    return purchases.filter(col("fl_status") == APPROVED)


def deduplicate_approved(purchases: DataFrame) -> DataFrame:
    """Return approved purchases deduplicated by purchase id. This triggers a shuffle, so filter the input first."""
    return filter_approved(purchases).dropDuplicates(["id_venda"])


def summarize_account_activity(purchases: DataFrame, run_date: date) -> DataFrame:
    """Compute recency in days, purchase count and total spend as of ``run_date`` for each account with purchases."""
    approved = deduplicate_approved(
        purchases.filter(all_not_null("id_conta") & on_or_before("dt_venda", run_date))
    )
    return aggregate_by(
        approved,
        "id_conta",
        recency_days=days_before(F.max("dt_venda"), run_date),
        purchases=count("*"),
        spent=total("vl_venda"),
    )


def parse_registration_dates(registrations: DataFrame) -> DataFrame:
    """Parse the registration date into ``dtainclusao``, dropping rows without an account or a valid timestamp."""
    parsed = registrations.withColumn("dtainclusao", parse_day_of_time("dt_cadastro"))
    return parsed.filter(all_not_null("id_conta", "dtainclusao"))
