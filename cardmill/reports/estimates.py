"""Sketch-based approximations for metrics whose exact computation would shuffle every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lit,
    percentile_approx,
)

from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import truncate_to_month
from cardmill.functions.money import MONEY
from cardmill.functions.sketches import estimate_distinct_count, distinct_sketch
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_on
from cardmill.operators.skew import repartition_unless_skewed, get_table_hot_keys
from cardmill.plans.accounts import with_card_product
from cardmill.plans.activity import filter_approved
from cardmill.sources.warehouse import Warehouse

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The sketch stores doubles, which preserve cent precision for amounts below this magnitude.
MAX_EXACT_DOUBLE_AMOUNT = 10**13


def approx_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct purchasing accounts per store and month, per store, per month and overall.

    Sketches are built once at the finest grain and merged for the coarser grouping levels.
    """
    purchases = filter_approved(Warehouse(spark, source).read("purchases")).filter(
        all_not_null("id_conta", "cod_loja", "dt_venda")
    )
    month = truncate_to_month("dt_venda").alias("purchase_month")
    sketches = aggregate_by(
        purchases, "cod_loja", month, buyers=distinct_sketch("id_conta")
    )
    level = get(
        lit(["store_month", "store", "month", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("cod_loja", "purchase_month")
        .agg(
            level.alias("group_level"),
            estimate_distinct_count("buyers").alias("accounts_estimate"),
        )
        .select("group_level", "cod_loja", "purchase_month", "accounts_estimate")
    )


def approx_invoice_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts per card product and due month.

    Each estimate is an actual amount from its group. Amounts too large for a double to preserve cent
    precision are recovered by joining back to the original decimal values.
    """
    warehouse = Warehouse(spark, source)
    keys = ["id_produto", "due_month"]
    invoices = warehouse.read("invoices").filter(
        all_not_null("id_conta", "dt_vencimento", "vl_fatura")
    )
    hot_keys = get_table_hot_keys("id_conta", warehouse.read("invoices"), nulls=False)
    amount = col("vl_fatura")

    def prepare_invoices(df: DataFrame) -> DataFrame:
        deduplicated = repartition_unless_skewed(
            df, "id_conta", hot_keys
        ).dropDuplicates(["id_conta", "id_fatura"])
        enriched = with_card_product(
            deduplicated, warehouse.read("accounts"), "inner", hot_keys
        )
        return enriched.withColumns(
            {
                "due_month": truncate_to_month("dt_vencimento"),
                "rough": amount.cast("double"),
            }
        )

    percentiles = percentile_approx(
        "rough", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = aggregate_by(
        prepare_invoices(invoices), *keys, invoices=count("*"), estimates=percentiles
    )
    exceeds_precision = (amount >= MAX_EXACT_DOUBLE_AMOUNT) | (
        amount <= -MAX_EXACT_DOUBLE_AMOUNT
    )
    exact_lookup = aggregate_by(
        prepare_invoices(invoices.filter(exceeds_precision)),
        *keys,
        "rough",
        exact=F.min(amount),
    )
    for index, name in enumerate(QUANTILES):
        estimated = summary.withColumn("rough", col("estimates")[index])
        joined = join_on(
            estimated, exact_lookup, [*keys, "rough"], "left", nulls_match=True
        )
        summary = joined.withColumn(
            name, coalesce("exact", col("rough").try_cast(MONEY))
        ).drop("exact")
    return summary.select(*keys, "invoices", *QUANTILES)
