"""Store-level reports on opened accounts and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc

from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import truncate_to_month
from cardmill.functions.money import total
from cardmill.operators.groups import aggregate_by, top_n_per_group
from cardmill.plans.activity import deduplicate_approved
from cardmill.plans.extracts import run_extract
from cardmill.sources.warehouse import Warehouse


def origin_store_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize opened accounts, accounts in arrears and approved purchases for each import-enabled store.

    Accounts are joined to stores on tax ID, so stores that share a tax ID report the same accounts.
    """
    warehouse = Warehouse(spark, source)
    accounts = (
        run_extract(warehouse, "t_conta")
        .select("id_conta", "cnpj", "qtd_dias_atraso")
        .distinct()
    )
    account_counts = aggregate_by(
        accounts,
        "cnpj",
        accounts_opened=count("*"),
        accounts_in_arrears=count_if(col("qtd_dias_atraso") > 0),
    )
    purchases = deduplicate_approved(warehouse.read("purchases")).withColumnRenamed(
        "cod_loja", "codigo_loja"
    )
    purchase_totals = aggregate_by(
        purchases, "codigo_loja", purchases=count("*"), spent=total("vl_venda")
    )
    metric_columns = ["accounts_opened", "accounts_in_arrears", "purchases", "spent"]
    return (
        run_extract(warehouse, "t_vd_lojas")
        .distinct()
        .join(account_counts, "cnpj", "left")
        .join(purchase_totals, "codigo_loja", "left")
        .fillna(0, metric_columns)
        .select("codigo_loja", "cnpj", *metric_columns)
    )


def top_accounts_per_store(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """Return the top-spending accounts per store and month, breaking ties by lowest account ID."""
    purchases = (
        Warehouse(spark, source)
        .read("purchases")
        .filter(all_not_null("id_conta", "cod_loja", "dt_venda"))
    )
    month = truncate_to_month("dt_venda").alias("purchase_month")
    spending = aggregate_by(
        deduplicate_approved(purchases),
        "cod_loja",
        month,
        "id_conta",
        spent=total("vl_venda"),
    )
    top_accounts = top_n_per_group(
        spending, ["cod_loja", "purchase_month"], [desc("spent"), "id_conta"], places
    )
    return top_accounts.select(
        "cod_loja", "purchase_month", "place", "id_conta", "spent"
    )
