"""Account-level and customer-level reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, count, count_if, floor, struct

from cardmill.codes import ACTIVE, DEFAULT_RUN_DATE
from cardmill.functions.columns import sum_counts
from cardmill.functions.dates import (
    days_before,
    in_month,
    truncate_to_month,
    calendar_months_between,
    on_or_before,
)
from cardmill.functions.money import fill_missing, fill_zero, safe_divide, total
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_on
from cardmill.operators.ordering import exact_order_statistics
from cardmill.operators.shaping import project
from cardmill.plans.activity import (
    filter_approved,
    deduplicate_approved,
    parse_registration_dates,
)
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

CARD_STATUS_SQL = """
SELECT upper(trim(ds_status_cartao)) AS tx_status_cartao,
       ds_motivo_bloqueio_cartao AS tx_motivo_bloqueio,
       count(*) AS accounts,
       count_if(nu_dias_atraso > :grace_days) AS accounts_in_arrears,
       coalesce(sum(vl_fatura_ativa), 0) AS open_amount
FROM (SELECT DISTINCT id_conta, ds_status_cartao, ds_motivo_bloqueio_cartao, nu_dias_atraso, vl_fatura_ativa
      FROM {accounts})
GROUP BY ALL
"""


def card_status_summary(
    spark: SparkSession, source: str, grace_days: int = 0
) -> DataFrame:
    """Summarize accounts, arrears and open invoices by card status (trimmed and uppercased) and block reason."""
    return Warehouse(spark, source).sql(CARD_STATUS_SQL, grace_days=grace_days)


def limit_utilisation(spark: SparkSession, source: str) -> DataFrame:
    """Compute overall and exact median credit limit utilisation, and the over-limit count, per card product.

    Conflicting limit rows resolve to their maximum values. Accounts without a positive limit are excluded.
    """
    warehouse = Warehouse(spark, source)
    accounts = warehouse.read("accounts").dropDuplicates(["id_conta"])
    limits = aggregate_by(
        warehouse.read("credit_limits"),
        "id_conta",
        limit=F.max("vl_limite"),
        used=F.max("vl_devedor_contabil"),
    )
    joined = accounts.join(limits, "id_conta", "left")
    usage = project(
        joined,
        "id_produto",
        limit=fill_missing("limit", "vl_limite"),
        used=fill_zero("used"),
    )
    usage = materialize(
        usage.filter(col("limit") > 0).withColumn("ratio", safe_divide("used", "limit"))
    )
    totals = aggregate_by(
        usage,
        "id_produto",
        accounts=count("*"),
        over_limit=count_if(col("used") > col("limit")),
        utilisation=safe_divide(F.sum("used"), F.sum("limit")),
    )
    median_rows = exact_order_statistics(
        usage, "id_produto", "ratio", lambda n: [floor((n - 1) / 2), floor(n / 2)]
    )
    medians = aggregate_by(median_rows, "id_produto", median_utilisation=avg("ratio"))
    return join_on(totals, medians, "id_produto", nulls_match=True)


def account_inactivity(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the date, store and age in days of each account's latest approved purchase, or nulls if it has none."""
    warehouse = Warehouse(spark, source)
    purchases = filter_approved(warehouse.read("purchases")).filter(
        on_or_before("dt_venda", run_date)
    )
    latest = aggregate_by(
        purchases, "id_conta", last=F.max(struct("dt_venda", "id_venda", "cod_loja"))
    )
    return project(
        warehouse.read("accounts")
        .select("id_conta")
        .distinct()
        .join(latest, "id_conta", "left"),
        "id_conta",
        dt_ultima_compra="last.dt_venda",
        cod_loja="last.cod_loja",
        qtd_dias_inativo=days_before("last.dt_venda", run_date),
    )


def person_overview(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate limits, arrears, dependents, billing and purchases across accounts into one row per tax ID."""
    warehouse = Warehouse(spark, source)
    accounts = project(
        warehouse.read("accounts").filter(col("nu_cpf_cnpj") != ""),
        "id_conta",
        "vl_limite",
        "nu_dias_atraso",
        id_pessoa="nu_cpf_cnpj",
        dependents=array_size(
            F.filter("dependentes.fl_status", lambda status: status == ACTIVE)
        ),
    )
    invoices = (
        warehouse.read("invoices")
        .filter(in_month("dt_vencimento", run_date))
        .dropDuplicates(["id_fatura"])
    )
    invoice_totals = aggregate_by(invoices, "id_conta", billed=F.sum("vl_fatura"))
    purchase_stats = aggregate_by(
        deduplicate_approved(warehouse.read("purchases")),
        "id_conta",
        spent=F.sum("vl_venda"),
        first=F.min("dt_venda"),
        last=F.max("dt_venda"),
    )
    return aggregate_by(
        accounts.distinct()
        .join(invoice_totals, "id_conta", "left")
        .join(purchase_stats, "id_conta", "left"),
        "id_pessoa",
        accounts=count("*"),
        total_limit=total("vl_limite"),
        qtd_dias_atraso=F.max("nu_dias_atraso"),
        active_dependents=sum_counts("dependents"),
        billed_this_month=total("billed"),
        spent=total("spent"),
        dt_primeira_compra=F.min("first"),
        dt_ultima_compra=F.max("last"),
    )


def activation_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cohort's monthly share of purchasing accounts, starting from its month of first registration."""
    warehouse = Warehouse(spark, source)
    cohorts = aggregate_by(
        parse_registration_dates(warehouse.read("registrations")),
        "id_conta",
        cohort_month=truncate_to_month(F.min("dtainclusao")),
    )
    active_months = project(
        filter_approved(warehouse.read("purchases")),
        "id_conta",
        month=truncate_to_month("dt_venda"),
    ).distinct()
    active_counts = aggregate_by(
        active_months.join(cohorts, "id_conta").filter(
            col("month") >= col("cohort_month")
        ),
        "cohort_month",
        calendar_months_between("month", "cohort_month").alias("months_since"),
        active_accounts=count("*"),
    )
    return project(
        active_counts.join(
            aggregate_by(cohorts, "cohort_month", cohort_size=count("*")),
            "cohort_month",
        ),
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_accounts",
        active_share=col("active_accounts") / col("cohort_size"),
    )
