"""Compare sketch-based approximations with exact results."""

from datetime import date
from decimal import Decimal

import pytest

from cardmill.quality.profiling import (
    PROFILED_TABLES,
    MONITORED_COLUMNS,
    approx_frequent_values,
    approx_source_profile,
)
from cardmill.reports.estimates import (
    QUANTILES,
    approx_active_accounts,
    approx_invoice_quantiles,
)
from cardmill.sources.schemas import SOURCE_SCHEMAS
from tests.support import assert_same_rows, make_records, connect_duckdb, write_sources


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request, samples, odd_source, tmp_path):
    return {"sample": str(samples / "sf0.1"), "odd": odd_source}.get(
        request.param
    ) or write_sources(tmp_path)


def test_source_profile(spark, source):
    profile = {
        row[:2]: row[2:] for row in approx_source_profile(spark, source).collect()
    }
    connection = connect_duckdb(source)
    assert profile.keys() == {
        (table, column)
        for table in PROFILED_TABLES
        for column in SOURCE_SCHEMAS[table].names
    }
    for (table, column), (row_count, null_count, distinct_estimate) in profile.items():
        [exact_counts] = connection.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert (row_count, row_count - null_count) == exact_counts[:2]
        assert distinct_estimate == pytest.approx(
            exact_counts[2], rel=0.05, abs=2 if exact_counts[2] else 0
        )


def test_frequent_values(spark, source):
    frequent_values = approx_frequent_values(spark, source).collect()
    for table, columns in MONITORED_COLUMNS.items():
        for column in columns:
            query = f"SELECT {column}::VARCHAR, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
            exact_counts = dict(connect_duckdb(source).sql(query).fetchall())
            estimates = {
                value: count for name, value, count in frequent_values if name == column
            }
            total = sum(exact_counts.values())
            assert estimates.keys() >= {
                value for value, count in exact_counts.items() if count >= 0.005 * total
            }
            for value, estimate in estimates.items():
                assert exact_counts[value] >= 0.004 * total
                assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_active_accounts(spark, source):
    query = """
        SELECT cod_loja, date_trunc('month', dt_venda)::DATE AS month, count(DISTINCT id_conta) AS accounts
        FROM purchases
        WHERE fl_status = 'A' AND id_conta IS NOT NULL AND cod_loja IS NOT NULL AND dt_venda IS NOT NULL
        GROUP BY CUBE (cod_loja, month) HAVING accounts > 0"""
    grouping_levels = {
        (True, True): "store_month",
        (True, False): "store",
        (False, True): "month",
        (False, False): "all",
    }
    exact_counts = {
        (
            grouping_levels[store is not None, month is not None],
            store,
            month,
        ): account_count
        for store, month, account_count in connect_duckdb(source).sql(query).fetchall()
    }
    estimates = {
        row[:3]: row.accounts_estimate
        for row in approx_active_accounts(spark, source).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_invoice_quantiles(spark, source):
    query = """
        SELECT id_produto, date_trunc('month', dt_vencimento)::DATE, list(vl_fatura ORDER BY vl_fatura)
        FROM (SELECT DISTINCT * FROM invoices)
        JOIN (SELECT DISTINCT id_conta, id_produto FROM accounts) USING (id_conta)
        WHERE dt_vencimento IS NOT NULL AND vl_fatura IS NOT NULL
        GROUP BY ALL"""
    sorted_amounts = {
        row[:2]: row[2] for row in connect_duckdb(source).sql(query).fetchall()
    }
    estimates = {
        row[:2]: row for row in approx_invoice_quantiles(spark, source).collect()
    }
    assert estimates.keys() == sorted_amounts.keys()
    for key, row in estimates.items():
        group_size = len(sorted_amounts[key])
        assert row.invoices == group_size and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = (
                rank
                for rank, amount in enumerate(sorted_amounts[key], start=1)
                if amount == row[name]
            )
            assert any(
                abs(rank - quantile * group_size) <= 0.005 * group_size + 1
                for rank in ranks
            )


def test_quantiles_preserve_precision_of_large_amounts(run):
    amounts = [
        Decimal(text)
        for text in (
            "1234567890123456.78",
            "9999999999999999.99",
            "-9999999999999.99",
            "0.07",
        )
    ]
    invoices = [
        (month, 1, date(2023, month, 1), amount)
        for month, amount in enumerate(amounts, 1)
    ]
    result_df = run(
        approx_invoice_quantiles,
        accounts=[{"id_conta": 1}],
        invoices=make_records("id_fatura id_conta dt_vencimento vl_fatura", *invoices),
    )
    assert_same_rows(
        result_df.select(*QUANTILES), [(amount,) * 3 for amount in amounts]
    )
