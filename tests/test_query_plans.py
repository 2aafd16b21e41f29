"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from cardmill.plans.extracts import (
    ExtractContext,
    extract_month_invoices,
    extract_purchase_span,
    run_extracts,
)
from cardmill.plans.feed import FEED_EXTRACTS, validate_new_customers
from cardmill.reports.statements import account_ledger, purchases_by_billing_cycle
from cardmill.session import overridden
from cardmill.sources.warehouse import Warehouse
from tests.support import get_query_plan


def feed(spark, source):
    context = ExtractContext()
    return validate_new_customers(
        run_extracts(Warehouse(spark, source), FEED_EXTRACTS, context), context.run_date
    )


@pytest.fixture
def plan(spark, samples):
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield lambda query: get_query_plan(query(spark, str(samples / "sf0.001")))


def test_month_filter_is_pushed_down_as_date_range(plan):
    pushed_filters = "GreaterThanOrEqual(dt_vencimento,2023-06-01), LessThan(dt_vencimento,2023-07-01)"
    assert pushed_filters in plan(extract_month_invoices)


def test_purchase_span_scan_is_pruned_to_three_columns(plan):
    assert (
        "ReadSchema: struct<id_conta:bigint,dt_venda:timestamp_ntz,fl_status:string>"
        in plan(extract_purchase_span)
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (account_ledger, 1),
        (purchases_by_billing_cycle, 1),
        (feed, 3),
    ],
)
def test_shuffle_count_is_within_limit(plan, query, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan(query), re.MULTILINE)) <= shuffles


@pytest.mark.parametrize("query", [feed, account_ledger, purchases_by_billing_cycle])
def test_plan_has_no_python_udf_single_partition_or_cross_join(plan, query):
    assert not re.search(
        "EvalPython|SinglePartition|CartesianProduct|NestedLoop", plan(query)
    )
