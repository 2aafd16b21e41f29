"""Billing tables that are updated incrementally, one month at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardmill.codes import DEFAULT_RUN_DATE, YES
from cardmill.functions.columns import flag_equals, all_not_null
from cardmill.functions.dates import first_of_month, in_month, year_month_key
from cardmill.functions.money import MONEY, MONEY_TOTAL, total
from cardmill.incremental.state import UpsertTable
from cardmill.operators.groups import aggregate_by
from cardmill.operators.shaping import project
from cardmill.plans.payments import invoice_status
from cardmill.scratch import materialize, create_scratch_table_path
from cardmill.sources.schemas import DATE, ID, INT, TEXT, schema
from cardmill.sources.tables import ParquetTable
from cardmill.sources.warehouse import Warehouse

STATUS_SCHEMA = schema(
    year_month=TEXT,
    id_fatura=ID,
    id_conta=ID,
    dt_vencimento_fatura=DATE,
    vlr_fatura=MONEY,
    vlr_pago=MONEY_TOTAL,
    dt_pagamento_ult_fatura=DATE,
)
BILLING_SCHEMA = schema(id_conta=ID, billed=MONEY_TOTAL, sms=INT)


class InvoiceStatusTable:
    """Invoices with the amount paid during their due month, partitioned by that month."""

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        self._warehouse = warehouse
        self._table = ParquetTable(
            warehouse.spark, folder, STATUS_SCHEMA, partition_by="year_month"
        )

    def backfill(self) -> None:
        """Backfill all months in a single pass over the source tables."""
        self._table.replace(self._rows())

    def redo_month(self, day: date) -> None:
        """Recompute and overwrite the partition for the month of ``day``. Other months aren't read or written."""
        self._table.replace_partition(self._rows(day), f"{day.year}{day.month}")

    def read(self) -> DataFrame:
        return self._table.read()

    def _rows(self, month: date | None = None) -> DataFrame:
        return invoice_status(self._warehouse, month).withColumn(
            "year_month", year_month_key("dt_vencimento_fatura")
        )


class AccountBilling:
    """Billed total and SMS service flag per account for a single month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = UpsertTable(spark, folder, BILLING_SCHEMA, ["id_conta"])

    def changes_to(self, invoices: DataFrame, month: date) -> DataFrame:
        """Diff the stored table against ``month``, returning inserts, updates and deletes with old and new values."""
        month_invoices = invoices.filter(
            all_not_null("id_conta") & in_month("dt_vencimento", month)
        )
        deduplicated = month_invoices.withColumn(
            "sms", flag_equals("fl_envia_sms", YES)
        ).dropDuplicates(["id_fatura"])
        new_df = aggregate_by(
            deduplicated,
            "id_conta",
            new_billed=total("vl_fatura"),
            new_sms=F.max("sms"),
        )
        old_df = project(
            self._table.read(), "id_conta", old_billed="billed", old_sms="sms"
        )
        change_type = (
            when(col("old_billed").isNull(), "insert")
            .when(col("new_billed").isNull(), "delete")
            .when(
                (col("old_billed") != col("new_billed"))
                | (col("old_sms") != col("new_sms")),
                "update",
            )
        )
        joined = old_df.join(new_df, "id_conta", "full").withColumn(
            "change_type", change_type
        )
        changes = joined.filter(all_not_null("change_type"))
        return changes.select(
            "id_conta", "change_type", "old_billed", "new_billed", "old_sms", "new_sms"
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge changes into the table. This is idempotent because changes hold absolute values, not deltas."""
        is_delete = col("change_type") == "delete"
        self._table.merge(
            project(
                changes,
                "id_conta",
                billed="new_billed",
                sms="new_sms",
                deleted=is_delete,
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


def invoice_status_backfill(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill a new invoice status table, then recompute only the partition for the run date's month."""
    table = InvoiceStatusTable(
        Warehouse(spark, source), create_scratch_table_path(spark, "invoice-status")
    )
    table.backfill()
    table.redo_month(run_date)
    return table.read()


def billing_changes_merge(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Seed a new billing table with the previous month, merge in the run date's month, and return the changes."""
    invoices = Warehouse(spark, source).read("invoices")
    billing = AccountBilling(spark, create_scratch_table_path(spark, "account-billing"))
    billing.apply(billing.changes_to(invoices, first_of_month(run_date, -1)))
    changes = materialize(billing.changes_to(invoices, run_date))
    billing.apply(changes)
    return changes
