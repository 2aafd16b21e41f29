"""Incrementally maintain each account's first and last purchase without reprocessing purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardmill.functions.columns import all_not_null
from cardmill.incremental.state import UpsertTable, DeduplicatedLog
from cardmill.operators.shaping import project
from cardmill.plans.activity import filter_approved
from cardmill.sources.schemas import COUNT, DATE, ID, TIMESTAMP, schema

SPAN_SCHEMA = schema(
    id_conta=ID,
    dt_primeira_compra=TIMESTAMP,
    dt_ultima_compra=TIMESTAMP,
    purchases=COUNT,
)
PURCHASE_LOG_SCHEMA = schema(id_venda=ID, id_conta=ID, dt_venda=TIMESTAMP, day=DATE)


class PurchaseSpans:
    """Per-account purchase spans, backed by a deduplicated log so redelivered purchases aren't double-counted."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._counted = DeduplicatedLog(
            spark, f"{base_path}/counted", PURCHASE_LOG_SCHEMA, ["id_venda"], "day"
        )
        self._spans = UpsertTable(
            spark, f"{base_path}/spans", SPAN_SCHEMA, ["id_conta"]
        )

    def merge(self, purchases: DataFrame) -> None:
        """Merge a batch of purchases, which may overlap arbitrarily with earlier batches."""
        batch = filter_approved(purchases).filter(all_not_null("id_conta"))
        self._counted.add(
            project(
                batch,
                "id_venda",
                "id_conta",
                "dt_venda",
                day=col("dt_venda").cast("date"),
            )
        )
        self._spans.catch_up(self._counted, self._widened_spans)

    def read(self) -> DataFrame:
        return self._spans.read()

    def _widened_spans(self, new_df: DataFrame) -> DataFrame:
        return self._spans.combined_with(
            project(
                new_df,
                "id_conta",
                dt_primeira_compra="dt_venda",
                dt_ultima_compra="dt_venda",
                purchases=lit(1),
            ),
            dt_primeira_compra=F.min("dt_primeira_compra"),
            dt_ultima_compra=F.max("dt_ultima_compra"),
            purchases=F.sum("purchases"),
        )
