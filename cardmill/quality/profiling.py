"""Approximate profiling of large source tables. Each profile scans a table once and shuffles only sketches."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from cardmill.functions.columns import all_not_null, sum_counts
from cardmill.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    frequency_sketch,
    estimate_top_k,
)
from cardmill.operators.groups import aggregate_by
from cardmill.operators.shaping import (
    add_literal_columns,
    literal_dataframe,
    project,
    union_by_name,
)
from cardmill.sources.warehouse import Warehouse

PROFILED_TABLES = ("purchases", "payments", "invoices", "customer_master")

# Columns in which a very frequent value indicates a hot join key or a placeholder.
MONITORED_COLUMNS = {
    "purchases": ("id_conta", "cod_loja"),
    "phones": ("telefone_celular",),
    "customer_master": ("ds_email", "dt_nascimento"),
}

# Per-partition sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 512


def approx_source_profile(
    spark: SparkSession, source: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for every column."""
    warehouse = Warehouse(spark, source)

    def sketch_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        placeholder_rows = literal_dataframe(spark, column_name=df.columns)
        return add_literal_columns(
            union_by_name([_sketch_columns(df, distinct_sketch), placeholder_rows]),
            table_name=table,
        )

    return aggregate_by(
        union_by_name(map(sketch_table, tables)),
        "table_name",
        "column_name",
        row_count=sum_counts("rows"),
        null_count=sum_counts("rows") - sum_counts("values"),
        distinct_estimate=estimate_distinct_count("sketch"),
    )


def approx_frequent_values(
    spark: SparkSession, source: str, share: float = 0.0045
) -> DataFrame:
    """Return values that make up about ``share`` or more of a key or contact column, with estimated row counts."""
    warehouse = Warehouse(spark, source)
    sketches = union_by_name(
        _sketch_columns(
            warehouse.read(table).select(
                *(col(name).cast("string") for name in columns)
            ),
            frequency_sketch,
        )
        for table, columns in MONITORED_COLUMNS.items()
    )
    # At most 1 / share values can reach the threshold; doubling that allows for null and for estimation error.
    top_k = estimate_top_k("sketch", math.ceil(2 / share))
    merged = aggregate_by(sketches, "column_name", values=F.sum("values"), top=top_k)
    entries = merged.select("column_name", "values", inline("top"))
    frequent = entries.filter(
        all_not_null("item") & (col("count") >= share * col("values"))
    )
    return project(
        frequent, "column_name", frequent_value="item", rows_estimate="count"
    )


def _sketch_columns(df: DataFrame, sketch_fn: Callable[[str], Column]) -> DataFrame:
    """Return up to ``MERGE_GROUPS`` partial aggregates per column: row count, non-null count and sketch."""
    entries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("values"),
            sketch_fn(name).alias("sketch"),
        )
        for name in df.columns
    )
    grouped = df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
    partial_sketches = aggregate_by(
        grouped, "_group", rows=count("*"), entries=array(*entries)
    )
    return partial_sketches.select("rows", inline("entries"))
