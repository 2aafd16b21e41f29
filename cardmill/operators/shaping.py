"""Helpers to select, rename, cast and truncate columns for downstream consumers. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, explode, inline, lit, substring
from pyspark.sql.types import StructType

from cardmill.errors import ColumnMismatchError
from cardmill.functions.columns import ColumnOrName, as_column


def project(
    rows: DataFrame, /, *kept: ColumnOrName, **aliased: ColumnOrName
) -> DataFrame:
    """Select the ``kept`` columns unchanged, followed by those aliased as ``new_name=column``."""
    return rows.select(
        *kept, *(as_column(column).alias(name) for name, column in aliased.items())
    )


def add_literal_columns(rows: DataFrame, /, **values: object) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def rename_columns_by_position(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns by position, lowercasing the new names."""
    if len(names) != len(rows.columns):
        raise ColumnMismatchError(
            f"{len(names)} names were given for {len(rows.columns)} columns"
        )
    return rows.toDF(*(name.lower() for name in names))


def require_columns(
    rows: DataFrame, names: Iterable[str], label: str = "the input"
) -> None:
    """Raise ``ColumnMismatchError`` if any required column is missing, ignoring order and case."""
    available = {name.lower() for name in rows.columns}
    missing = [name for name in names if name.lower() not in available]
    if missing:
        raise ColumnMismatchError(f"{label} lacks the columns {', '.join(missing)}")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types.

    A missing column raises an error. Under Spark's default ANSI mode, so does a value that can't be cast.
    """
    require_columns(rows, schema.names)
    if rows.schema.toNullable() == schema:
        return rows
    return rows.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def truncate_to_widths(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate string columns to the widths of their target columns, measured in code points."""
    return rows.withColumns(
        {name: substring(name, 1, width) for name, width in widths.items()}
    )


def explode_structs(rows: DataFrame, column: str, *kept: str) -> DataFrame:
    """Explode an array of structs into one row per non-null element, with the ``kept`` columns and its fields."""
    elements = rows.select(*kept, explode(column).alias("_element"))
    return elements.filter(col("_element").isNotNull()).select(*kept, "_element.*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def literal_dataframe(spark: SparkSession, /, **columns: Sequence[object]) -> DataFrame:
    """Create a small DataFrame from per-column literals. Unlike ``createDataFrame``, this needs no Python worker."""
    arrays = (lit(list(values)).alias(name) for name, values in columns.items())
    return spark.range(1, numPartitions=1).select(inline(arrays_zip(*arrays)))
