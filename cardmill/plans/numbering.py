"""Assign row numbers to large tables and select rows by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_last

from cardmill.operators.keys import assign_dense_ids
from cardmill.operators.ordering import OrderedRows
from cardmill.sources.warehouse import Warehouse


def numbered_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct purchases with deterministic, zero-based ids, ordered by account and time."""
    columns = ("id_conta", "dt_venda", "id_venda")
    purchases = Warehouse(spark, source).read("purchases").select(*columns)
    numbered = assign_dense_ids(
        purchases, [asc_nulls_last(name) for name in columns], "id_fila"
    )
    return numbered.select("id_venda", "id_conta", "id_fila")


def invoice_preview(
    spark: SparkSession, source: str, head: int = 5, inner: int = 12
) -> DataFrame:
    """Return the first ``head`` invoices by due date and amount, and the ``inner`` invoices after the midpoint."""
    columns = ("id_fatura", "id_conta", "dt_vencimento", "vl_fatura")
    invoices = Warehouse(spark, source).read("invoices").select(*columns)
    sort_order = [
        asc_nulls_last("dt_vencimento"),
        desc_nulls_last("vl_fatura"),
        asc("id_fatura"),
    ]
    ordered = OrderedRows(invoices, sort_order, distinct=True)
    midpoint = ordered.count() // 2
    position = col("row_position")
    in_preview = (position < head) | position.between(midpoint + 1, midpoint + inner)
    return (
        ordered.numbered("row_position")
        .filter(in_preview)
        .select("row_position", *columns)
    )
