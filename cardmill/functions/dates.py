"""Date parsing and calendar predicates, independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    datediff,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    trunc,
    when,
)

from cardmill.codes import DAILY_RUN_TIME
from cardmill.functions.columns import ColumnOrName, as_column

# Strict yyyy-M-d. A cast alone would also accept whitespace, a time component or just a year.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATE_LENGTH = 10
DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string strictly as a yyyy-M-d date. Return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_day_of_time(text: ColumnOrName) -> Column:
    """Parse the date part of a timestamp string such as ``2023-06-15 09:30:00``. Return null if it is invalid."""
    return parse_date(substring(text, 1, DATE_LENGTH))


def guess_date(text: ColumnOrName) -> Column:
    """Parse a date leniently: ignore surrounding spaces and any time component, and also accept d/M/yyyy."""
    date_part = regexp_extract(trim(text), r"\A[^ T]*", 0)
    return parse_date(regexp_replace(date_part, DAY_FIRST_PATTERN, "$3-$2-$1"))


def first_of_month(day: date, months_ahead: int = 0) -> date:
    """Return the first day of the month of ``day``, offset by ``months_ahead`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_ahead, 12)
    return date(year, month + 1, 1)


def trailing_days(end_date: date, num_days: int) -> list[date]:
    """Return ``num_days`` consecutive dates, up to and including ``end_date``."""
    return [end_date - timedelta(days=offset) for offset in reversed(range(num_days))]


def in_month(column: ColumnOrName, day: date) -> Column:
    """Return whether a date or timestamp is in the month of ``day``, using a range to allow predicate pushdown."""
    column = as_column(column)
    return (column >= first_of_month(day)) & (column < first_of_month(day, 1))


def on_or_before(column: ColumnOrName, day: date) -> Column:
    """Return whether a date or timestamp falls on or before ``day``."""
    return as_column(column) < day + timedelta(days=1)


def within_lookback(column: ColumnOrName, run_date: date, days: int) -> Column:
    """Return whether a date or timestamp is at most ``days`` before the run date. There is no upper bound."""
    return as_column(column) >= run_date - timedelta(days=days)


def truncate_to_month(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(column).cast("date"), "month")


def calendar_months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def days_before(column: ColumnOrName, day: date) -> Column:
    """Return the number of calendar days from a date or timestamp to ``day``."""
    return datediff(lit(day), as_column(column).cast("date"))


def year_month_key(column: ColumnOrName) -> Column:
    """Concatenate the year and unpadded month, e.g. ``20236``. This is only a label; use ``in_month`` to filter."""
    return concat(F.year(column).cast("string"), F.month(column).cast("string"))


def daily_run_start(day: ColumnOrName) -> Column:
    """Return the start timestamp of the daily jobs on the given day."""
    time_of_day = timedelta(hours=DAILY_RUN_TIME.hour, minutes=DAILY_RUN_TIME.minute)
    return as_column(day).cast("timestamp_ntz") + interval_literal(time_of_day)


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval literal, dropping fractional seconds."""
    return make_dt_interval(days=lit(duration.days), secs=lit(duration.seconds))
