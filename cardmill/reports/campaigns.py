"""Customer segmentation and audience selection for campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit

from cardmill.codes import CARD_ACTIVE, DEFAULT_RUN_DATE
from cardmill.functions.columns import flag, all_not_null
from cardmill.functions.dates import on_or_before, within_lookback
from cardmill.functions.identifiers import is_dialable_mobile
from cardmill.operators.groups import aggregate_by
from cardmill.operators.ordering import exact_order_statistics
from cardmill.operators.shaping import project
from cardmill.plans.activity import summarize_account_activity, filter_approved
from cardmill.plans.insurance import get_insurance_holders, with_insurance_flags
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

MAX_SCORE = 5


def rfm_scores(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score each account with purchases from 1 to 5 on recency, frequency and monetary value (RFM).

    An account gains a point for each quintile boundary that it strictly exceeds, so ties get equal scores.
    Only the twelve exact boundary values are collected to the driver.
    """
    activity = materialize(
        summarize_account_activity(Warehouse(spark, source).read("purchases"), run_date)
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchases"),
        "m_score": col("spent"),
    }

    def get_quintile_positions(row_count: Column) -> list[Column]:
        return [
            ceil(row_count * quintile / MAX_SCORE) - 1
            for quintile in range(1, MAX_SCORE)
        ]

    unpivoted = project(activity, **metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, threshold in exact_order_statistics(
        unpivoted, "score", "merit", get_quintile_positions
    ).collect():
        scores[name] += flag(metrics[name] > threshold)
    return activity.withColumns(scores)


def dental_offer_audience(
    spark: SparkSession,
    source: str,
    run_date: date = DEFAULT_RUN_DATE,
    active_days: int = 90,
) -> DataFrame:
    """Return recently active accounts in good standing that have a valid mobile number and no dental cover."""
    warehouse = Warehouse(spark, source)
    in_good_standing = (col("ds_status_cartao") == CARD_ACTIVE) & (
        col("nu_dias_atraso") == 0
    )
    accounts = warehouse.read("accounts").filter(
        in_good_standing & all_not_null("nu_cpf_cnpj")
    )
    holders = get_insurance_holders(warehouse.read("enrolments"))
    flagged = with_insurance_flags(accounts.select("id_conta", "nu_cpf_cnpj"), holders)
    is_recent = within_lookback("dt_venda", run_date, active_days - 1) & on_or_before(
        "dt_venda", run_date
    )
    purchases = filter_approved(warehouse.read("purchases")).filter(is_recent)
    phones = warehouse.read("phones").filter(is_dialable_mobile("telefone_celular"))
    return (
        project(
            flagged.filter(col("fl_possui_odonto") == 0),
            "id_conta",
            id_pessoa="nu_cpf_cnpj",
        )
        .join(
            aggregate_by(phones, "id_conta", fone_celular=F.max("telefone_celular")),
            "id_conta",
        )
        .join(
            aggregate_by(purchases, "id_conta", dt_ultima_compra=F.max("dt_venda")),
            "id_conta",
        )
    )
