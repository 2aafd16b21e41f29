"""Source checks for referential integrity, duplicate keys, conflicting values and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
)

from cardmill.functions.columns import all_not_null, sum_counts
from cardmill.functions.dates import parse_day_of_time
from cardmill.functions.identifiers import plain_tax_id
from cardmill.operators.groups import aggregate_by, with_group_aggregates
from cardmill.operators.shaping import project, union_by_name
from cardmill.sources.warehouse import Warehouse

ACCOUNT_DETAIL_TABLES = (
    "customer_master",
    "registrations",
    "credit_limits",
    "instalment_plans",
    "phones",
)
TAX_ID_TABLES = ("accounts", "customer_master", "registrations")

# Each entry is (key column, parent table, child tables).
FOREIGN_KEYS = (
    (
        "id_conta",
        "accounts",
        ("invoices", "payments", "purchases", *ACCOUNT_DETAIL_TABLES),
    ),
    ("id_fatura", "invoices", ("payments",)),
    ("id_produto", "fee_products", ("accounts",)),
)


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """For each foreign key, count the rows with a null key and the rows that reference a missing parent."""
    warehouse = Warehouse(spark, source)
    return union_by_name(
        _check_foreign_keys(warehouse, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _check_foreign_keys(
    warehouse: Warehouse, key: str, parent: str, children: Sequence[str]
) -> DataFrame:
    """Count null and orphan keys per child table. One shared aggregation avoids joins and scans the parent once."""
    tables = (parent, *children)
    keys = union_by_name(
        project(warehouse.read(table), key, origin=lit(index))
        for index, table in enumerate(tables)
    )
    key_counts = aggregate_by(
        keys,
        key,
        **{
            table: count_if(col("origin") == index)
            for index, table in enumerate(tables)
        },
    )

    def build_metrics(child: str) -> Column:
        is_orphan = all_not_null(key) & (col(parent) == 0) & (col(child) > 0)
        return struct(
            lit(child).alias("child_table"),
            lit(key).alias("key_column"),
            sum_counts(child).alias("row_count"),
            sum_counts(child, where=~all_not_null(key)).alias("null_rows"),
            sum_counts(child, where=is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return aggregate_by(
        key_counts, findings=array(*map(build_metrics, children))
    ).select(inline("findings"))


def repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Summarize duplicate and conflicting account rows in the tables where repeated keys cause join fan-out."""
    warehouse = Warehouse(spark, source)

    def count_duplicates(table: str) -> DataFrame:
        df = warehouse.read(table).filter(all_not_null("id_conta"))
        versions = aggregate_by(df, *df.columns, rows=count("*"))
        return aggregate_by(
            aggregate_by(versions, "id_conta", rows=F.sum("rows"), versions=count("*")),
            table_name=lit(table),
            row_count=sum_counts("rows"),
            distinct_rows=sum_counts("versions"),
            accounts=count("*"),
            conflicting_accounts=count_if(col("versions") > 1),
            max_rows=coalesce(F.max("rows"), lit(0)),
        )

    return union_by_name(map(count_duplicates, ACCOUNT_DETAIL_TABLES))


def tax_id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each source's tax id for accounts whose tax ids conflict, ignoring formatting differences.

    The snapshot reads the tax id from the accounts table and the feed reads it from the customer master, so
    the CRM would link such an account to two different people.
    """
    warehouse = Warehouse(spark, source)
    tax_ids = union_by_name(
        project(
            warehouse.read(table),
            "id_conta",
            table_name=lit(table),
            nu_cpf_cnpj="nu_cpf_cnpj",
        )
        for table in TAX_ID_TABLES
    )
    normalized_id = plain_tax_id("nu_cpf_cnpj")
    compared = with_group_aggregates(
        tax_ids.filter(all_not_null("id_conta", normalized_id)),
        "id_conta",
        least=F.min(normalized_id),
        greatest=F.max(normalized_id),
    )
    return (
        compared.filter(col("least") != col("greatest"))
        .select(*tax_ids.columns)
        .distinct()
    )


def load_delay_report(spark: SparkSession, source: str) -> DataFrame:
    """Count rows by days between event and load, with the cumulative share that a lookback of that length covers."""
    warehouse = Warehouse(spark, source)
    event_dates = {
        "purchases": col("dt_venda").cast("date"),
        "payments": col("dt_pagamento"),
        "registrations": parse_day_of_time("dt_cadastro"),
    }
    delays = union_by_name(
        project(
            warehouse.read(table),
            table_name=lit(table),
            days=datediff(col("dt_carga").cast("date"), event_date),
        )
        for table, event_date in event_dates.items()
    )
    delay = greatest("days", lit(0)).alias("delay_days")
    counts = aggregate_by(
        delays.filter(all_not_null("days")), "table_name", delay, row_count=count("*")
    )
    # Window partitions are small: one row per day of delay.
    table_window = Window.partitionBy("table_name")
    covered_share = F.sum("row_count").over(table_window.orderBy("delay_days")) / F.sum(
        "row_count"
    ).over(table_window)
    return counts.withColumn("covered_share", covered_share)
