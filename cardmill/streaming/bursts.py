"""Detect bursts of rapid purchases on an account, as candidates for a card block."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    hour,
    lag,
    minute,
    sequence,
)

from cardmill.codes import APPROVED
from cardmill.functions.columns import (
    ColumnOrName,
    as_column,
    flag,
    flag_equals,
    all_not_null,
)
from cardmill.functions.dates import interval_literal
from cardmill.incremental.ranges import RangeSet
from cardmill.incremental.state import UpsertTable, DeduplicatedLog
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import build_prefilter
from cardmill.operators.shaping import add_literal_columns, project, union_by_name
from cardmill.scratch import materialize
from cardmill.sources.schemas import COUNT, DATE, ID, INT, TIMESTAMP, schema
from cardmill.streaming.job import StreamJob

# A burst is a session of at least MIN_ATTEMPTS purchases, each within MAX_GAP of the previous one.
MIN_ATTEMPTS = 3
MAX_GAP_MINUTES = 10
MAX_GAP = timedelta(minutes=MAX_GAP_MINUTES)

ATTEMPT_SCHEMA = schema(
    id_venda=ID, id_conta=ID, dt_venda=TIMESTAMP, day=DATE, approved=INT
)
BURST_SCHEMA = schema(
    id_conta=ID,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    attempts=COUNT,
    approved=COUNT,
)
BURST_KEY_COLUMNS = ["id_conta", "burst_start"]
ACCOUNT_DAY_KEYS = ["id_conta", "day"]


class PurchaseBursts(StreamJob):
    """Deduplicates purchases into a log and recomputes bursts for the account-days each batch affects.

    A late purchase can therefore create a burst, extend one or merge two, and open bursts are emitted immediately.
    """

    @property
    def _attempts(self) -> DeduplicatedLog:
        return DeduplicatedLog(
            self.spark, f"{self.folder}/attempts", ATTEMPT_SCHEMA, ["id_venda"], "day"
        )

    @property
    def _bursts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/bursts", BURST_SCHEMA, BURST_KEY_COLUMNS
        )

    def rows(self) -> DataFrame:
        return project(
            self.landed("purchases").filter(all_not_null("id_conta", "dt_venda")),
            "id_venda",
            "id_conta",
            "dt_venda",
            day=col("dt_venda").cast("date"),
            approved=flag_equals("fl_status", APPROVED),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._attempts.add(batch_df)
        self._bursts.catch_up(self._attempts, self._revised_bursts)

    def read(self) -> DataFrame:
        return self._bursts.read()

    def _revised_bursts(self, new_attempts: DataFrame) -> DataFrame:
        # A session too short to have been stored lies within this margin of any new purchase that extends it.
        margin = interval_literal(MAX_GAP * (MIN_ATTEMPTS - 1))
        event_time = col("dt_venda")
        affected_days = materialize(
            _expand_account_days(new_attempts, event_time - margin, event_time + margin)
        )
        stored_bursts = self._bursts.read(sharing_keys_with=affected_days).withColumn(
            "day", _explode_date_range("burst_start", "burst_end")
        )
        stale_bursts = materialize(
            _filter_by_account_days(stored_bursts, affected_days).drop("day").distinct()
        )
        scan_days = materialize(
            union_by_name(
                [
                    affected_days,
                    _expand_account_days(stale_bursts, "burst_start", "burst_end"),
                ]
            ).distinct()
        )

        attempts = self._attempts.read(RangeSet.covering(scan_days, "day")).transform(
            build_prefilter(scan_days)
        )
        candidate_bursts = _sessionize_slots(
            _filter_by_account_days(_aggregate_time_slots(attempts), scan_days)
        )
        # Only bursts that overlap an affected day can have changed, and only those are guaranteed to be fully read.
        updated_bursts = _filter_by_account_days(
            candidate_bursts.withColumn(
                "day", _explode_date_range("burst_start", "burst_end")
            ),
            affected_days,
        )
        changes = union_by_name(
            [
                add_literal_columns(updated_bursts, deleted=False),
                add_literal_columns(
                    stale_bursts.select(*BURST_KEY_COLUMNS), deleted=True
                ),
            ]
        )
        value_columns = [
            name
            for name in (*BURST_SCHEMA.names, "deleted")
            if name not in BURST_KEY_COLUMNS
        ]
        return aggregate_by(
            changes, *BURST_KEY_COLUMNS, **{name: F.min(name) for name in value_columns}
        )


def _explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    return explode(sequence(as_column(start).cast("date"), as_column(end).cast("date")))


def _expand_account_days(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    return project(df, "id_conta", day=_explode_date_range(start, end)).distinct()


def _filter_by_account_days(bursts: DataFrame, account_days: DataFrame) -> DataFrame:
    return bursts.join(account_days, ACCOUNT_DAY_KEYS, "semi")


def _aggregate_time_slots(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate purchases into partial bursts per account and ten-minute slot.

    This is lossless because no gap within a slot is long enough to end a burst. It also limits skew by capping
    each account at 144 rows per day for the downstream joins and window.
    """
    slot = floor((hour("dt_venda") * 60 + minute("dt_venda")) / MAX_GAP_MINUTES)
    return aggregate_by(
        attempts,
        "id_conta",
        "day",
        slot,
        burst_start=F.min("dt_venda"),
        burst_end=F.max("dt_venda"),
        attempts=count("*"),
        approved=F.sum("approved"),
    ).select("day", *BURST_SCHEMA.names)


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    """Sessionize per account and day, then merge only the sessions near midnight (at most two a day) across days."""
    daily_sessions = _merge_intervals(slots, *ACCOUNT_DAY_KEYS)
    gap = interval_literal(MAX_GAP)
    near_midnight = (col("burst_start") - gap).cast("date") != (
        col("burst_end") + gap
    ).cast("date")
    sessions = union_by_name(
        [
            daily_sessions.filter(~near_midnight).drop("day"),
            _merge_intervals(daily_sessions.filter(near_midnight), "id_conta"),
        ]
    )
    return sessions.filter(col("attempts") >= MIN_ATTEMPTS)


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("burst_start")
    is_session_start = flag(
        col("burst_start") > lag("burst_end").over(window) + interval_literal(MAX_GAP)
    )
    return aggregate_by(
        intervals.withColumn("after_gap", is_session_start).withColumn(
            "run", F.sum("after_gap").over(window)
        ),
        *keys,
        "run",
        burst_start=F.min("burst_start"),
        burst_end=F.max("burst_end"),
        attempts=F.sum("attempts"),
        approved=F.sum("approved"),
    ).drop("run")


def stream_purchase_bursts(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process all available input and return every burst, including open ones."""
    return PurchaseBursts(spark, source, folder).drain()
