"""Reports on billing, collections and outstanding balances."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    greatest,
    lead,
    lit,
    when,
)

from cardmill.codes import CYCLE_CLOSE_DAYS, DEFAULT_RUN_DATE
from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import (
    days_before,
    in_month,
    truncate_to_month,
    on_or_before,
    year_month_key,
)
from cardmill.functions.money import MONEY_TOTAL, total
from cardmill.operators.groups import nth_per_group, aggregate_by
from cardmill.operators.joins import join_dimension, join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import repartition_unless_skewed, get_table_hot_keys
from cardmill.plans.accounts import with_card_product
from cardmill.plans.payments import paid_up_to, with_payment_aggregates
from cardmill.sources.warehouse import Warehouse

# Maps each aging bucket column to its inclusive range of days overdue.
AGING_BUCKETS = {
    "open_1_30": (1, 30),
    "open_31_60": (31, 60),
    "open_61_90": (61, 90),
    "open_over_90": (91, None),
}


def monthly_billing(spark: SparkSession, source: str) -> DataFrame:
    """Return billed and collected amounts per due month and card product.

    ``paid`` includes payments of any date. ``paid_in_month`` is the portion visible to the card snapshot.
    """
    warehouse = Warehouse(spark, source)
    hot_keys = get_table_hot_keys("id_conta", warehouse.read("invoices"))
    invoices_with_payments = with_payment_aggregates(
        _invoices_with_due_date(warehouse),
        warehouse.read("payments"),
        paid=total("vl_pagamento"),
        paid_in_month=total(
            "vl_pagamento",
            where=truncate_to_month("dt_pagamento")
            == truncate_to_month("dt_vencimento"),
        ),
    )
    return aggregate_by(
        with_card_product(
            invoices_with_payments, warehouse.read("accounts"), "left", hot_keys
        ),
        year_month_key("dt_vencimento").alias("year_month"),
        "id_produto",
        invoices=count("*"),
        billed=total("vl_fatura"),
        paid=total("paid"),
        paid_in_month=total("paid_in_month"),
    )


def receivables_aging(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each account's overdue balance by aging bucket. Overpaying one invoice doesn't offset another."""
    warehouse = Warehouse(spark, source)
    invoices = _invoices_with_due_date(warehouse).filter(
        all_not_null("id_conta") & (col("dt_vencimento") < run_date)
    )
    overdue = (
        invoices.dropDuplicates(["id_fatura"])
        .join(paid_up_to(warehouse.read("payments"), run_date), "id_fatura", "left")
        .fillna(0, ["vl_fatura", "vlr_pago"])
        .withColumn("open", col("vl_fatura") - col("vlr_pago"))
    )
    days_overdue = days_before("dt_vencimento", run_date)
    bucket_totals = {
        name: total(
            "open",
            where=(
                days_overdue.between(min_days, max_days)
                if max_days
                else days_overdue >= min_days
            ),
        )
        for name, (min_days, max_days) in AGING_BUCKETS.items()
    }
    return aggregate_by(
        overdue.filter(col("open") > 0),
        "id_conta",
        open_invoices=count("*"),
        max_days=F.max(days_overdue),
        **bucket_totals,
    )


def payment_roll_rates(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the share of accounts moving between ``paid``, ``short`` and ``unpaid`` in consecutive due months.

    Only payments made by the due date count. An account that isn't billed in the next month moves to ``none``.
    """
    warehouse = Warehouse(spark, source)
    is_due = (
        all_not_null("id_conta")
        & (col("vl_fatura") > 0)
        & (col("dt_vencimento") < run_date)
    )
    due_invoices = _invoices_with_due_date(warehouse).filter(is_due)
    paid_on_time = total(
        "vl_pagamento", where=col("dt_pagamento") <= col("dt_vencimento")
    )
    invoices = with_payment_aggregates(
        due_invoices, warehouse.read("payments"), paid=paid_on_time
    )
    hot_keys = get_table_hot_keys("id_conta", warehouse.read("invoices"), nulls=False)
    invoices = repartition_unless_skewed(invoices, "id_conta", hot_keys)
    paid = F.sum("paid")
    state = (
        when(paid >= F.sum("vl_fatura"), "paid")
        .when(paid > 0, "short")
        .otherwise("unpaid")
    )
    states = aggregate_by(
        invoices,
        "id_conta",
        truncate_to_month("dt_vencimento").alias("due_month"),
        from_state=state,
    )

    # Both windows are small: one row per month for each account, then at most a dozen rows per month for the rates.
    account_window = Window.partitionBy("id_conta").orderBy("due_month")
    is_billed_next_month = lead("due_month").over(account_window) == add_months(
        "due_month", 1
    )
    transitions = states.withColumn(
        "to_state",
        when(is_billed_next_month, lead("from_state").over(account_window)).otherwise(
            "none"
        ),
    )
    counts = aggregate_by(
        transitions, "due_month", "from_state", "to_state", accounts=count("*")
    )
    from_state_window = Window.partitionBy("due_month", "from_state")
    return counts.withColumn(
        "roll_rate", col("accounts") / F.sum("accounts").over(from_state_window)
    )


def latest_invoice_per_account(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each account's latest invoice and the amount paid on it, as of the run date."""
    warehouse = Warehouse(spark, source)
    is_issued = on_or_before(
        "dt_vencimento", run_date + timedelta(days=CYCLE_CLOSE_DAYS)
    )
    issued = warehouse.read("invoices").filter(all_not_null("id_conta") & is_issued)
    latest = nth_per_group(
        issued, ["id_conta"], [desc("dt_vencimento"), desc("id_fatura")], 1
    )
    projected = project(
        latest,
        "id_conta",
        "id_fatura",
        dt_vencimento_fatura="dt_vencimento",
        vlr_fatura="vl_fatura",
    )
    return join_on(
        projected, paid_up_to(warehouse.read("payments"), run_date), "id_fatura", "left"
    )


def annual_fee_minimums(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the month's billing shortfall against the product minimum for each account with an annual fee.

    If a product has multiple minimums, the lowest is used. If it has none, the shortfall is null.
    """
    warehouse = Warehouse(spark, source)
    invoices = (
        warehouse.read("invoices")
        .filter(in_month("dt_vencimento", run_date))
        .dropDuplicates(["id_fatura"])
    )
    accounts = (
        warehouse.read("accounts")
        .select("id_conta", "id_produto")
        .dropDuplicates(["id_conta"])
    )
    billing = accounts.join(
        aggregate_by(invoices, "id_conta", billed=total("vl_fatura")),
        "id_conta",
        "left",
    )
    minimums = aggregate_by(
        warehouse.read("fee_products"),
        "id_produto",
        minimum=F.min("vl_faturamento_minimo"),
    )
    shortfall = when(
        all_not_null("minimum"), greatest(col("minimum") - col("billed"), lit(0))
    )
    compared = join_dimension(billing.fillna({"billed": 0}), minimums, "id_produto")
    return compared.withColumn("shortfall", shortfall.cast(MONEY_TOTAL))


def _invoices_with_due_date(warehouse: Warehouse) -> DataFrame:
    invoices = warehouse.read("invoices").filter(all_not_null("dt_vencimento"))
    return invoices.select("id_fatura", "id_conta", "dt_vencimento", "vl_fatura")
