"""Maintain each invoice's total paid and settlement status as payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardmill.functions.columns import all_not_null
from cardmill.functions.money import MONEY, MONEY_TOTAL, total
from cardmill.incremental.ranges import RangeSet
from cardmill.incremental.state import UpsertTable
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import build_prefilter
from cardmill.scratch import materialize
from cardmill.sources.schemas import BOOLEAN, COUNT, DATE, ID, schema
from cardmill.streaming.job import StreamJob

INVOICE_PAYMENTS_SCHEMA = schema(
    id_fatura=ID,
    payments=COUNT,
    vlr_pago=MONEY_TOTAL,
    dt_pagamento_ult_fatura=DATE,
    vlr_fatura=MONEY,
    settled=BOOLEAN,
)


class InvoicePayments(StreamJob):
    """Aggregates payments per invoice and upserts the changed rows into the output table.

    An invoice can be paid or reversed at any time, so there is no watermark. The state holds one small row per
    invoice and is stored on disk in RocksDB rather than on the executor heap.
    """

    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    @property
    def _paid(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/paid", INVOICE_PAYMENTS_SCHEMA, ["id_fatura"]
        )

    def rows(self) -> DataFrame:
        return aggregate_by(
            self.landed("payments").filter(all_not_null("id_fatura")),
            "id_fatura",
            payments=count("*"),
            vlr_pago=total("vl_pagamento"),
            dt_pagamento_ult_fatura=F.max("dt_pagamento"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch, since every action on it would otherwise update the state store again.
        payment_totals = materialize(batch_df)
        invoices_in_range = RangeSet.covering(payment_totals, "id_fatura").narrow(
            self.warehouse.read("invoices"), "id_fatura"
        )
        invoices = invoices_in_range.transform(
            build_prefilter(payment_totals.select("id_fatura"))
        )
        updates = payment_totals.join(
            aggregate_by(invoices, "id_fatura", vlr_fatura=F.max("vl_fatura")),
            "id_fatura",
            "left",
        )
        self._paid.merge(
            updates.withColumn("settled", col("vlr_pago") >= col("vlr_fatura"))
        )

    def read(self) -> DataFrame:
        return self._paid.read()


def stream_invoice_payments(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process all available input and return the settlement status of every invoice with a payment."""
    return InvoicePayments(spark, source, folder).drain()
