"""Edge-case tests for report rules, with hand-calculated expected results. The run date is 15 June 2023."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from cardmill.quality.integrity import load_delay_report
from cardmill.reports.billing import (
    latest_invoice_per_account,
    payment_roll_rates,
    receivables_aging,
)
from cardmill.reports.campaigns import rfm_scores
from cardmill.reports.customers import account_inactivity, limit_utilisation
from cardmill.reports.statements import purchases_by_billing_cycle
from cardmill.reports.stores import top_accounts_per_store
from tests.support import assert_same_rows, make_records

TODAY = date(2023, 6, 15)
NOON = datetime(2023, 6, 15, 12)

INVOICE_COLUMNS = "id_fatura id_conta dt_vencimento vl_fatura"
PAYMENT_COLUMNS = "id_fatura dt_pagamento vl_pagamento"


def make_approved_purchases(*rows):
    rows_with_ids = ((purchase_id, "A", *row) for purchase_id, row in enumerate(rows))
    return make_records(
        "id_venda fl_status id_conta dt_venda vl_venda cod_loja", *rows_with_ids
    )


def test_aging_buckets_are_inclusive_and_overpayments_do_not_offset_other_invoices(run):
    ages = (0, 1, 30, 31, 60, 61, 90, 91, 200)
    result = run(
        receivables_aging,
        invoices=make_records(
            INVOICE_COLUMNS,
            *((age, 1, TODAY - timedelta(age), 2**n) for n, age in enumerate(ages))
        )
        * 2,
        payments=make_records(
            PAYMENT_COLUMNS,
            (200, TODAY, 999),
            (91, TODAY + timedelta(1), 128),
            (1, TODAY, Decimal("0.50")),
        ),
    )
    assert_same_rows(result, [(1, 7, 91, Decimal("5.50"), 8 + 16, 32 + 64, 128)])


def test_rfm_ties_get_equal_scores_and_worst_values_score_one(run):
    earlier = NOON - timedelta(9)
    purchase_rows = [
        (1, earlier, 5),
        (2, earlier, 7),
        (3, NOON, 7),
        (4, NOON, 7),
        (5, NOON, 4),
        (5, NOON, 4),
    ]
    result = run(
        rfm_scores,
        purchases=make_approved_purchases(*purchase_rows, (6, NOON + timedelta(1), 1)),
    )
    expected = [(1, 1, 1, 1), (2, 1, 1, 2), (3, 3, 1, 2), (4, 3, 1, 2), (5, 3, 5, 5)]
    assert_same_rows(
        result.select("id_conta", "r_score", "f_score", "m_score"), expected
    )


def test_billing_cycle_closes_at_end_of_tenth_day_before_due_date(run):
    timestamps = (
        "2020-01-01T00:00",
        "2023-05-10T23:59",
        "2023-05-11T00:00",
        "2023-06-11T00:00",
    )
    result = run(
        purchases_by_billing_cycle,
        invoices=make_records(
            INVOICE_COLUMNS,
            (1, 1, date(2023, 5, 20), 10),
            (2, 1, date(2023, 6, 20), None),
        ),
        purchases=make_approved_purchases(
            *((1, datetime.fromisoformat(ts), 2**n) for n, ts in enumerate(timestamps))
        ),
    )
    assert_same_rows(
        result,
        [(1, date(2023, 5, 20), 10, 2, 3, 7), (1, date(2023, 6, 20), 0, 1, 4, -4)],
    )


def test_median_utilisation_averages_middle_values_for_even_count(run):
    result = run(
        limit_utilisation,
        accounts=make_records(
            "id_conta vl_limite", (1, 100), (2, 1), (3, 100), (4, 100), (5, 0)
        ),
        credit_limits=make_records(
            "id_conta vl_limite vl_devedor_contabil",
            (2, 200, 10),
            (2, 50, 100),
            (3, None, 100),
            (4, None, 300),
        ),
    )
    assert_same_rows(result, [(None, 4, 1, 1.0, 0.75)])


def test_monthly_roll_rates_are_based_on_payments_made_by_due_date(run):
    march, april, june = (date(2023, month, 10) for month in (3, 4, 6))
    result = run(
        payment_roll_rates,
        invoices=make_records(
            INVOICE_COLUMNS,
            (1, 1, march, 10),
            (2, 1, april, 10),
            (3, 1, june, 10),
            (4, 2, march, 10),
        ),
        payments=make_records(
            PAYMENT_COLUMNS,
            (1, march, 10),
            (2, april, 9),
            (2, april + timedelta(1), 1),
            (4, march, 11),
        ),
    )
    expected = [
        (3, "paid", "short", 0.5),
        (3, "paid", "none", 0.5),
        (4, "short", "none", 1),
        (6, "unpaid", "none", 1),
    ]
    assert_same_rows(
        result.selectExpr("month(due_month)", "from_state", "to_state", "roll_rate"),
        expected,
    )


def test_latest_invoice_is_issued_ten_days_before_due_date(run):
    result = run(
        latest_invoice_per_account,
        invoices=make_records(
            INVOICE_COLUMNS,
            *(
                (n, 1, TODAY + timedelta(days), n)
                for n, days in ((1, 10), (2, 10), (3, 11))
            )
        ),
        payments=make_records(
            PAYMENT_COLUMNS, (2, TODAY, None), (2, TODAY + timedelta(1), 5)
        ),
    )
    assert_same_rows(result, [(1, 2, TODAY + timedelta(10), 2, 0, TODAY)])


def test_inactivity_counts_calendar_days_and_breaks_ties_by_highest_purchase_id(run):
    last_night = datetime(2023, 6, 14, 23, 59)
    purchases = make_approved_purchases(
        (1, last_night, 1, 7), (1, last_night, 1, None), (1, NOON + timedelta(1), 1, 8)
    )
    result = run(
        account_inactivity,
        accounts=make_records("id_conta", (1,), (2,)),
        purchases=purchases,
    )
    assert_same_rows(result, [(1, last_night, None, 1), (2, None, None, None)])


def test_top_accounts_breaks_ties_by_lowest_account_id(run):
    purchases = make_approved_purchases(
        *((n, NOON, 5, 1) for n in range(1, 13)), (12, NOON, 1, 1)
    )
    result = run(top_accounts_per_store, purchases=purchases * 2)
    assert_same_rows(
        result.select("place", "id_conta", "spent"),
        [(1, 12, 6), *((n + 1, n, 5) for n in range(1, 10))],
    )


def test_load_delay_is_zero_for_rows_loaded_before_event_date(run):
    payment_rows = ((TODAY - timedelta(days), NOON) for days in (-3, 0, 0, 2))
    result = run(
        load_delay_report,
        payments=make_records("dt_pagamento dt_carga", *payment_rows, (None, NOON)),
    )
    assert_same_rows(result, [("payments", 0, 3, 0.75), ("payments", 2, 1, 1.0)])
