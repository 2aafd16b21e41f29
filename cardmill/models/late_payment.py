"""Predict which of a month's invoices won't be paid in full by their due date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dayofmonth, lit, log1p, unix_date

from cardmill.codes import DEFAULT_RUN_DATE
from cardmill.functions.columns import flag, all_not_null
from cardmill.functions.dates import first_of_month, truncate_to_month
from cardmill.functions.money import total
from cardmill.models.chance import with_features, with_predicted_probability
from cardmill.operators.groups import aggregate_by
from cardmill.operators.shaping import project
from cardmill.operators.skew import transform_by_key, get_table_hot_keys
from cardmill.plans.payments import with_payment_aggregates
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

ACCOUNT_MONTH_KEY = ["id_conta", "month"]

# Columns summed over an account's earlier invoices to build its payment history.
HISTORY_COLUMNS = ("bills", "late", "ignored", "size")


def late_payment_model(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the last full month's invoices with their late-payment probability and actual label.

    The model is trained on all earlier invoices. Features are computed as of the start of each invoice's due
    month, so the scores match what the collections team could have had on that day.
    """
    warehouse = Warehouse(spark, source)
    is_eligible = (
        all_not_null("id_conta")
        & (col("vl_fatura") > 0)
        & (col("dt_vencimento") < first_of_month(run_date))
    )
    invoices = warehouse.read("invoices")
    labelled = _label_invoices(invoices.filter(is_eligible), warehouse.read("payments"))
    hot_keys = get_table_hot_keys("id_conta", invoices, nulls=False)
    history_df = transform_by_key(
        labelled,
        "id_conta",
        _with_payment_history,
        _with_hot_account_history,
        hot_keys,
        invoices.count(),
    )
    features_df = with_features(materialize(history_df), _feature_columns())
    is_train = col("month") < first_of_month(run_date, -1)
    scored = with_predicted_probability(
        features_df.filter(~is_train), features_df.filter(is_train), "late"
    )
    return scored.select("id_fatura", "id_conta", "late", "score")


def _label_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    payment_date = col("dt_pagamento")
    invoice_payments = with_payment_aggregates(
        invoices.select("id_fatura", "id_conta", "dt_vencimento", "vl_fatura"),
        payments,
        in_time=total("vl_pagamento", where=payment_date <= col("dt_vencimento")),
        ahead=total(
            "vl_pagamento", where=payment_date < truncate_to_month("dt_vencimento")
        ),
    )
    return project(
        invoice_payments,
        "id_fatura",
        "id_conta",
        month=truncate_to_month("dt_vencimento"),
        due_day=dayofmonth("dt_vencimento"),
        bills=lit(1),
        size=log1p("vl_fatura"),
        prepaid=flag(col("ahead") >= col("vl_fatura")),
        late=flag(col("in_time") < col("vl_fatura")),
        ignored=flag(col("in_time") <= 0),
    )


def _with_payment_history(bills: DataFrame) -> DataFrame:
    """Add the account's cumulative payment history before the row's month, and the previous month's late rate."""
    window = Window.partitionBy("id_conta").orderBy(unix_date("month"))
    prior_months = window.rangeBetween(Window.unboundedPreceding, -1)
    last_month = window.rangeBetween(-31, -1)
    sums = {f"past_{name}": F.sum(name).over(prior_months) for name in HISTORY_COLUMNS}
    return bills.withColumns(
        {
            **sums,
            "last_late": F.sum("late").over(last_month)
            / F.sum("bills").over(last_month),
        }
    )


def _with_hot_account_history(bills: DataFrame) -> DataFrame:
    """Add payment history for the few hot accounts by broadcasting one aggregated row per account and month."""
    monthly_totals = aggregate_by(
        bills, *ACCOUNT_MONTH_KEY, **{name: F.sum(name) for name in HISTORY_COLUMNS}
    )
    return bills.join(
        broadcast(_with_payment_history(monthly_totals).drop(*HISTORY_COLUMNS)),
        ACCOUNT_MONTH_KEY,
    )


def _feature_columns() -> list[Column]:
    past_bills = col("past_bills")
    past_late = col("past_late")
    return [
        log1p(past_late),
        log1p(past_bills - past_late),
        past_late / past_bills,
        col("past_ignored") / past_bills,
        col("last_late"),
        past_bills.isNull(),
        col("size"),
        col("size") - col("past_size") / past_bills,
        col("prepaid"),
        1 / col("due_day"),
    ]
