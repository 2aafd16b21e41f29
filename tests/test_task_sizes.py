"""Test that task count scales with row count and task size stays bounded, even with few shuffle partitions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, when

from cardmill.operators import skew
from cardmill.operators.skew import find_hot_keys, is_hot_key
from cardmill.reports.statements import account_ledger, purchases_by_billing_cycle
from cardmill.session import overridden
from tests.support import assert_same_rows, largest_partition_share, make_records

TASK_ROWS, ROWS = 1_000, 12_000
NOON = datetime(2023, 5, 1, 12)
DUE = date(2023, 5, 20)

PURCHASE_COLUMNS = "id_venda id_conta fl_status dt_venda vl_venda"


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", TASK_ROWS)
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_key_exceeding_rows_per_task_is_hot_even_below_average_partition_size(spark):
    df = spark.range(ROWS).select(
        when(col("id") % 4 == 0, -1).otherwise(col("id")).alias("k")
    )
    assert_same_rows(
        df.filter(is_hot_key("k", find_hot_keys(df, "k"))).distinct(), [(-1,)]
    )


def test_billing_cycle_aggregation_has_bounded_partition_size(run):
    account_ids = range(ROWS // 2)
    cycles_df = run(
        purchases_by_billing_cycle,
        purchases=make_records(
            PURCHASE_COLUMNS, *((n, n, "A", NOON, 3) for n in account_ids)
        ),
        invoices=make_records(
            "id_fatura id_conta dt_vencimento vl_fatura",
            *((n, n, DUE, 5) for n in account_ids),
        ),
    )
    assert_same_rows(cycles_df, [(n, DUE, 5, 1, 3, 2) for n in account_ids])
    assert largest_partition_share(cycles_df) < 1.5 * TASK_ROWS / ROWS


@pytest.mark.parametrize(
    "entries", [2, ROWS], ids=["ordinary accounts", "one busy account"]
)
def test_running_balances_have_bounded_partition_size(run, entries):
    ledger_df = run(
        account_ledger,
        purchases=make_records(
            PURCHASE_COLUMNS, *((n, n // entries, "A", NOON, 1) for n in range(ROWS))
        ),
    )
    assert_same_rows(
        ledger_df,
        [("purchase", n, n // entries, NOON, 1, n % entries + 1) for n in range(ROWS)],
    )
    assert largest_partition_share(ledger_df) < 1.5 * TASK_ROWS / ROWS
