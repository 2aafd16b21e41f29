"""Column helpers for null checks, aggregates and the 1/0 flags used in the CRM tables."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date, when
from pyspark.sql.types import DateType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def to_ordinal(df: DataFrame, column: str) -> Column:
    """Cast an integer column to bigint, or convert a date column to days since the Unix epoch."""
    return (
        unix_date(column) if df.schema[column].dataType == DateType() else col(column)
    ).cast("bigint")


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def flag_equals(column: ColumnOrName, value: object) -> Column:
    """Return 1 if the column equals ``value``, and 0 otherwise, including for null."""
    return flag(as_column(column) == value)


def flag_not_null(column: ColumnOrName) -> Column:
    """Return 1 if the column is non-null, and 0 otherwise."""
    return flag(all_not_null(column))


def has_multiple_values(*columns: str) -> Column:
    """Aggregate function: return whether any of the columns has more than one distinct value in the group.

    Null counts as a value. This takes a single pass, whereas a distinct count needs two shuffles.
    """

    def is_non_constant(name: str) -> Column:
        non_null = F.count(name)
        return (non_null > 0) & (
            (non_null < F.count("*")) | (F.min(name) != F.max(name))
        )

    return reduce(operator.or_, map(is_non_constant, columns))


def sum_counts(count: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum the counts, optionally filtered by ``where``. Return 0 if there are none."""
    count = as_column(count) if where is None else when(where, as_column(count))
    return coalesce(F.sum(count), lit(0))
