"""Aggregation, null handling and rounding of monetary amounts. Decimal types keep sums independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    isnan,
    lit,
    translate,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from cardmill.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
AMOUNT_PATTERN = r"\A[0-9]+(\.[0-9]{1,2})?\z"


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum the non-null amounts, optionally filtered by ``where``. Return 0 if there are none."""
    amount = as_column(amount) if where is None else when(where, as_column(amount))
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def fill_missing(number: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Replace null or NaN with ``fallback``. Zero is not treated as missing."""
    number = as_column(number)
    return when(number.isNull() | isnan(number), as_column(fallback)).otherwise(number)


def fill_zero(number: ColumnOrName) -> Column:
    """Replace null or NaN with 0."""
    return fill_missing(number, lit(0))


def round_money(amount: ColumnOrName) -> Column:
    """Round an amount to cents using half-even (banker's) rounding."""
    return bround(amount, 2).cast(MONEY)


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount formatted like ``12``, ``12.5`` or ``12,50`` after trimming. Return null for other formats."""
    normalized = translate(trim(text), ",", ".")
    return when(normalized.rlike(AMOUNT_PATTERN), normalized.try_cast(MONEY))
