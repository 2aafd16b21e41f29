"""Compute daily purchase totals per store from a stream with duplicate and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardmill.codes import APPROVED
from cardmill.functions.columns import flag_equals, all_not_null
from cardmill.functions.money import MONEY, MONEY_TOTAL, total
from cardmill.incremental.state import UpsertTable, DeduplicatedLog
from cardmill.operators.shaping import add_literal_columns, project
from cardmill.sources.schemas import COUNT, DATE, ID, INT, schema
from cardmill.streaming.job import StreamJob

COUNTED_PURCHASES_SCHEMA = schema(
    id_venda=ID, cod_loja=INT, purchase_day=DATE, approved=INT, approved_amount=MONEY
)
TOTALS_SCHEMA = schema(
    cod_loja=INT,
    purchase_day=DATE,
    attempts=COUNT,
    approved=COUNT,
    approved_amount=MONEY_TOTAL,
)


class StoreDailyTotals(StreamJob):
    """Deduplicates purchases and adds them to each store's daily totals. Late data is always accepted."""

    @property
    def _totals(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/totals",
            TOTALS_SCHEMA,
            ["purchase_day", "cod_loja"],
        )

    def rows(self) -> DataFrame:
        return project(
            self.landed("purchases").filter(all_not_null("dt_venda")),
            "id_venda",
            "cod_loja",
            purchase_day=col("dt_venda").cast("date"),
            approved=flag_equals("fl_status", APPROVED),
            approved_amount=when(col("fl_status") == APPROVED, col("vl_venda")),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        purchase_log = DeduplicatedLog(
            self.spark,
            f"{self.folder}/counted",
            COUNTED_PURCHASES_SCHEMA,
            ["id_venda"],
            "purchase_day",
        )
        purchase_log.add(batch_df)
        self._totals.catch_up(purchase_log, self._raised_totals)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _raised_totals(self, new_purchases: DataFrame) -> DataFrame:
        return self._totals.combined_with(
            add_literal_columns(new_purchases, attempts=1),
            attempts=F.sum("attempts"),
            approved=F.sum("approved"),
            approved_amount=total("approved_amount"),
        )


def stream_store_daily(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process all available input and return each store's daily attempts, approvals and approved amount."""
    return StoreDailyTotals(spark, source, folder).drain()
