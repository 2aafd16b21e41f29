"""Point-in-interval range join, implemented as a binned equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

from cardmill.operators.joins import join_dimension


def join_ranges(
    df: DataFrame,
    ranges: DataFrame,
    point_col: str,
    low_col: str,
    high_col: str,
    domain: range,
) -> DataFrame:
    """Left-join each row to every range with ``low_col <= point_col <= high_col``.

    ``domain`` spans all possible points, and its step is the bin width. Each range is exploded into one row
    per bin it overlaps, so a point is only compared with the ranges in its own bin.
    A step close to the typical range width works best. Ranges with null or reversed bounds never match.
    """
    clamped_low = greatest(col(low_col), lit(domain.start))
    clamped_high = least(col(high_col), lit(domain.stop - 1))
    valid_ranges = ranges.filter(
        (col(low_col) <= col(high_col)) & (clamped_low <= clamped_high)
    )
    bins = sequence(floor(clamped_low / domain.step), floor(clamped_high / domain.step))
    return join_dimension(
        df.withColumn("_bin", floor(col(point_col) / domain.step)),
        valid_ranges.withColumn("_bin", explode(bins)),
        "_bin",
        "left",
        condition=col(point_col).between(col(low_col), col(high_col)),
    ).drop("_bin")
