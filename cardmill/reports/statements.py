"""Reports that reconcile purchases with payments and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, lit

from cardmill.codes import CYCLE_CLOSE_DAYS
from cardmill.functions.columns import all_not_null, sum_counts
from cardmill.functions.money import MONEY_TOTAL, total
from cardmill.operators.groups import aggregate_by
from cardmill.operators.ordering import WindowApplier, per_key_ordered, running_total
from cardmill.operators.shaping import project, union_by_name
from cardmill.operators.skew import HotKeys, transform_by_key, get_table_hot_keys
from cardmill.plans.activity import filter_approved
from cardmill.sources.warehouse import Warehouse


def account_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's purchases and payments with a running balance in chronological order.

    Payments are posted at the start of their day. Hot accounts are split into blocks and processed in parallel.
    """
    warehouse = Warehouse(spark, source)
    purchases = project(
        filter_approved(warehouse.read("purchases")).filter(
            all_not_null("id_conta", "dt_venda", "vl_venda")
        ),
        entry_type=lit("purchase"),
        entry_id="id_venda",
        id_conta="id_conta",
        entry_time="dt_venda",
        amount="vl_venda",
    )
    payments = project(
        warehouse.read("payments").filter(
            all_not_null("id_conta", "dt_pagamento", "vl_pagamento")
        ),
        entry_type=lit("payment"),
        entry_id="id_pagamento_fatura",
        id_conta="id_conta",
        entry_time=col("dt_pagamento").cast("timestamp_ntz"),
        amount=-col("vl_pagamento"),
    )
    # On timestamp ties, "payment" intentionally sorts before "purchase".
    order_by = ["entry_time", "entry_type", "entry_id"]
    hot_keys = _find_hot_accounts(warehouse, "purchases", "payments")
    row_count = _count_total_rows(warehouse, "purchases", "payments")
    return per_key_ordered(
        union_by_name([purchases, payments]),
        "id_conta",
        order_by,
        _with_running_balance,
        hot_keys,
        row_count,
    )


def _find_hot_accounts(warehouse: Warehouse, *tables: str) -> HotKeys:
    return get_table_hot_keys("id_conta", *map(warehouse.read, tables), nulls=False)


def _count_total_rows(warehouse: Warehouse, *tables: str) -> int:
    """Return the combined row count of the tables, which requires no column data to be read."""
    return union_by_name(
        warehouse.read(table).select("id_conta") for table in tables
    ).count()


def _with_running_balance(entries: DataFrame, windowed: WindowApplier) -> DataFrame:
    ledger = windowed(entries.distinct(), balance=running_total("amount"))
    return ledger.withColumn("balance", col("balance").cast(MONEY_TOTAL))


def purchases_by_billing_cycle(spark: SparkSession, source: str) -> DataFrame:
    """Compare the billed amount with the billing cycle's purchases for each account and due date.

    This is an as-of join implemented with a union and a window: purchases and invoices form one timeline per
    account, and each row is assigned the next due date. Hot accounts are pre-aggregated by day.
    """
    warehouse = Warehouse(spark, source)
    purchases = project(
        filter_approved(warehouse.read("purchases")).filter(
            all_not_null("id_conta", "dt_venda")
        ),
        "id_conta",
        entry_id="id_venda",
        day=date_add(col("dt_venda").cast("date"), CYCLE_CLOSE_DAYS),
        purchases=lit(1),
        purchased="vl_venda",
    )
    invoices = project(
        warehouse.read("invoices").filter(all_not_null("id_conta", "dt_vencimento")),
        "id_conta",
        entry_id="id_fatura",
        day="dt_vencimento",
        due="dt_vencimento",
        billed="vl_fatura",
    )
    sums = {
        "billed": total("billed"),
        "purchases": sum_counts("purchases"),
        "purchased": total("purchased"),
    }

    def aggregate_by_cycle(timeline: DataFrame) -> DataFrame:
        desc_window = Window.partitionBy("id_conta").orderBy(desc("day"))
        assigned = timeline.withColumn("dt_vencimento", F.min("due").over(desc_window))
        return aggregate_by(
            assigned.filter(all_not_null("dt_vencimento")),
            "id_conta",
            "dt_vencimento",
            **sums,
        )

    cycle_totals = transform_by_key(
        union_by_name([purchases, invoices]),
        "id_conta",
        lambda regular_df: aggregate_by_cycle(regular_df.distinct()),
        lambda hot_df: aggregate_by_cycle(
            aggregate_by(hot_df.distinct(), "id_conta", "day", "due", **sums)
        ),
        _find_hot_accounts(warehouse, "purchases", "invoices"),
        _count_total_rows(warehouse, "purchases", "invoices"),
    )
    return cycle_totals.withColumn(
        "difference", (col("billed") - col("purchased")).cast(MONEY_TOTAL)
    )
