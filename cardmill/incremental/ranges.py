"""Range predicates over the dates or ids in a batch, used for data skipping in Parquet scans."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from cardmill.functions.columns import to_ordinal
from cardmill.sources.schemas import DATE

# Maximum number of distinct values to collect. Above this, adjacent values are grouped into coarser buckets first.
MAX_LISTED_VALUES = 20_000
COARSE_BUCKET_BITS = 10

# A scan checks every page against every range, so split only at the widest gaps and ignore those that prune too little.
MAX_RANGE_COUNT = 64
MIN_GAP_SHARE = 0.001


@dataclass(frozen=True)
class RangeSet:
    """Inclusive ranges of integers or epoch days in ascending order, with a flag for whether null is included."""

    bounds: list[tuple[int, int]]
    has_null: bool

    @classmethod
    def covering(cls, df: DataFrame, column: str) -> RangeSet:
        """Build a small set of tight ranges covering every value of an integer or date column."""
        for bits in count(0, COARSE_BUCKET_BITS):
            buckets_df = (
                df.select(shiftright(to_ordinal(df, column), bits))
                .distinct()
                .limit(MAX_LISTED_VALUES + 1)
            )
            if (
                len(buckets := {bucket for bucket, in buckets_df.collect()})
                <= MAX_LISTED_VALUES
            ):
                break
        values = sorted(buckets - {None})
        splits = sorted({0, len(values), *_find_wide_gaps(values)})
        bounds = [
            (values[start] << bits, (values[end - 1] + 1 << bits) - 1)
            for start, end in pairwise(splits)
        ]
        return cls(bounds, None in buckets)

    def overlap(
        self, min_value: int | None, max_value: int | None, has_null: bool
    ) -> bool:
        """Return whether rows with these min/max statistics could contain a value in the ranges."""
        if self.has_null and has_null:
            return True
        return min_value is not None and any(
            lower <= max_value and min_value <= upper for lower, upper in self.bounds
        )

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` value falls within the ranges."""
        to_sql = (
            "date_from_unix_date({})".format
            if df.schema[column].dataType == DATE
            else str
        )
        predicates = [
            f"{column} >= {to_sql(lower)} AND {column} <= {to_sql(upper)}"
            for lower, upper in self.bounds
        ]
        return df.filter(
            " OR ".join(
                [f"{column} IS NULL" if self.has_null else "false", *predicates]
            )
        )


def _find_wide_gaps(values: list[int]) -> Iterator[int]:
    """Yield the indices of sorted ``values`` that follow a gap wide enough to split a range at."""
    gaps = sorted(
        (
            (curr - prev, index)
            for index, (prev, curr) in enumerate(pairwise(values), 1)
        ),
        reverse=True,
    )
    covered_width = sum(gap for gap, _ in gaps)
    for gap, index in gaps[: MAX_RANGE_COUNT - 1]:
        if gap <= max(MIN_GAP_SHARE * covered_width, 1):
            return
        covered_width -= gap
        yield index
