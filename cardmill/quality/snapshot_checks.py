"""Data quality checks for rows that the card snapshot drops, duplicates, fails to match or double-counts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cardmill.codes import DEFAULT_RUN_DATE
from cardmill.functions.columns import all_not_null, has_multiple_values
from cardmill.functions.dates import first_of_month, in_month, parse_day_of_time
from cardmill.functions.identifiers import plain_tax_id
from cardmill.functions.money import MONEY_TOTAL, total
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_dimension, join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import find_hot_keys
from cardmill.plans.extracts import ExtractContext, run_extract
from cardmill.plans.insurance import get_insurance_holders
from cardmill.plans.payments import with_month_payments
from cardmill.sources.warehouse import Warehouse


def snapshot_reconciliation(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize the month's invoices by their outcome in the snapshot. The outcomes add up to the month's totals.

    ``no_account`` and ``no_product`` invoices are dropped. A ``conflicting`` invoice joins to multiple product
    minimums, limit rows or registration dates and may be duplicated. The rest are ``single``.
    """
    warehouse = Warehouse(spark, source)
    invoices = (
        warehouse.read("invoices")
        .filter(in_month("dt_vencimento", run_date))
        .dropDuplicates(["id_fatura"])
    )
    registration_dates = project(
        warehouse.read("registrations"),
        "id_conta",
        day=parse_day_of_time("dt_cadastro"),
    )
    limits_vary = has_multiple_values(
        "vl_limite", "vl_devedor_contabil", "disponivel_rotativo"
    )

    by_account = aggregate_by(
        invoices, "id_conta", invoices=count("*"), billed=total("vl_fatura")
    )
    for account_attributes in (
        aggregate_by(
            warehouse.read("accounts"),
            "id_conta",
            id_produto=F.max("id_produto"),
            known=lit(True),
        ),
        aggregate_by(
            warehouse.read("credit_limits"), "id_conta", limits_vary=limits_vary
        ),
        aggregate_by(
            registration_dates, "id_conta", days_vary=has_multiple_values("day")
        ),
    ):
        by_account = by_account.join(account_attributes, "id_conta", "left")

    # The product key has low cardinality, so aggregate accounts by product before joining on it.
    totals = {"invoices": F.sum("invoices"), "billed": total("billed")}
    by_product = aggregate_by(
        by_account, "id_produto", "known", "limits_vary", "days_vary", **totals
    )
    products = aggregate_by(
        warehouse.read("fee_products"),
        "id_produto",
        minimums_vary=has_multiple_values("vl_faturamento_minimo"),
    )
    outcome = (
        when(col("known").isNull(), "no_account")
        .when(col("minimums_vary").isNull(), "no_product")
        .when(
            col("minimums_vary") | col("limits_vary") | col("days_vary"), "conflicting"
        )
        .otherwise("single")
    )
    joined = join_on(by_product, products, "id_produto", "left", nulls_match=True)
    return aggregate_by(joined, outcome.alias("outcome"), **totals)


def insurance_match_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return insurance holders whose tax id matches no account and therefore sets no flag in the snapshot.

    ``cause`` is ``formatting`` if an account's tax id has the same digits, and ``unknown`` otherwise.
    """
    warehouse = Warehouse(spark, source)
    accounts = project(warehouse.read("accounts"), "id_conta", cpf="nu_cpf_cnpj")
    holders = (
        get_insurance_holders(warehouse.read("enrolments"))
        .select("cpf")
        .dropna()
        .distinct()
    )
    unmatched = holders.join(accounts.select("cpf").distinct(), "cpf", "anti")
    candidates = aggregate_by(
        accounts.distinct(),
        plain_tax_id("cpf").alias("plain"),
        count=count("*"),
        first=F.min("id_conta"),
    )
    # Fall back to the raw value to avoid null-key skew. A value that can't be normalized never matches a normalized id.
    with_join_key = unmatched.withColumn("plain", coalesce(plain_tax_id("cpf"), "cpf"))
    return project(
        with_join_key.join(candidates, "plain", "left"),
        "cpf",
        cause=when(all_not_null("count"), "formatting").otherwise("unknown"),
        candidate_accounts=coalesce("count", lit(0)),
        first_candidate="first",
    )


def unseen_payments(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the month's invoices whose snapshot ``vlr_pago`` differs from the amount ``paid`` by month end.

    The snapshot misses payments made in earlier months, and a month's payments if only other accounts made them.
    Reminders based on the snapshot alone would reach customers who owe nothing. Invoices that the snapshot
    drops entirely are excluded here; ``snapshot_reconciliation`` counts them.
    """
    warehouse = Warehouse(spark, source)
    invoices = run_extract(warehouse, "t_fatura", ExtractContext(run_date)).filter(
        all_not_null("id_conta")
    )
    compared = with_month_payments(
        invoices.drop("fl_ativa", "fl_servico_sms"),
        warehouse.read("payments").filter(
            col("dt_pagamento") < first_of_month(run_date, 1)
        ),
        paid_earlier=total(
            "vl_pagamento", where=col("dt_pagamento") < first_of_month(run_date)
        ),
        paid=total("vl_pagamento"),
    )
    products = warehouse.read("fee_products").select("id_produto").distinct()
    snapshot_accounts = join_dimension(
        warehouse.read("accounts"), products, "id_produto", "semi", nulls_match=True
    )
    mismatched = compared.filter(col("paid") != coalesce("vlr_pago", lit(0)))
    hot_keys = find_hot_keys(invoices, "id_conta")
    in_snapshot = join_on(
        mismatched,
        snapshot_accounts.select("id_conta").distinct(),
        "id_conta",
        "semi",
        hot_left=hot_keys,
    )
    return in_snapshot.select(
        "id_fatura", "id_conta", "vlr_fatura", "vlr_pago", "paid_earlier", "paid"
    )


def double_payments(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate payments with the same invoice, account, date and amount, and compute the excess paid."""
    payments = Warehouse(spark, source).read("payments")
    payment_groups = aggregate_by(
        payments.filter(
            all_not_null("id_fatura", "dt_pagamento") & (col("vl_pagamento") > 0)
        ),
        "id_fatura",
        "id_conta",
        "dt_pagamento",
        "vl_pagamento",
        payments=count("*"),
        first_payment=F.min("id_pagamento_fatura"),
    )
    excess = (col("vl_pagamento") * (col("payments") - 1)).cast(MONEY_TOTAL)
    return payment_groups.filter(col("payments") > 1).withColumn("excess", excess)


def reissued_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices with different ids but the same account, due date and amount.

    The snapshot collapses them into one row only if their payments also match; billing totals count them all.
    """
    keys = ("id_conta", "dt_vencimento", "vl_fatura")
    invoices = (
        Warehouse(spark, source)
        .read("invoices")
        .filter(all_not_null(*keys))
        .dropDuplicates(["id_fatura"])
    )
    invoice_groups = aggregate_by(
        invoices,
        *keys,
        invoices=count("*"),
        first_invoice=F.min("id_fatura"),
        last_invoice=F.max("id_fatura"),
    )
    return invoice_groups.filter(col("invoices") > 1)


def limit_discrepancies(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct credit limit rows where used plus available differs from the total by at least one cent.

    The snapshot passes these rows through unchanged. Rows with a null amount can't be checked and are skipped.
    """
    limits = run_extract(Warehouse(spark, source), "t_fat_limite")
    gap = (
        col("vlr_absoluto_limite")
        - col("vlr_limite_utilizado")
        - col("vlr_limite_disponivel")
    )
    return (
        limits.withColumn("gap", gap).filter(F.abs("gap") >= Decimal("0.01")).distinct()
    )
