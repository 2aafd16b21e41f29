"""Find accounts that purchase within a week of registering, using the registration and purchase streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    unix_date,
)

from cardmill.functions.columns import all_not_null
from cardmill.incremental.ranges import RangeSet
from cardmill.incremental.state import UpsertTable, DeduplicatedLog
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import build_prefilter
from cardmill.operators.shaping import project, union_by_name
from cardmill.plans.activity import filter_approved, parse_registration_dates
from cardmill.sources.schemas import BOOLEAN, COUNT, DATE, ID, TIMESTAMP, schema
from cardmill.streaming.job import StreamJob

# A purchase activates a card if it occurs on the registration date or up to this many days later.
ACTIVATION_DAYS = 6

EVENT_SCHEMA = schema(
    id_conta=ID, day=DATE, registered=BOOLEAN, id_venda=ID, dt_venda=TIMESTAMP
)
ACTIVATION_SCHEMA = schema(
    id_conta=ID, dtainclusao=DATE, dt_primeira_compra=TIMESTAMP, purchases=COUNT
)


class CardActivations(StreamJob):
    """Unions registrations and purchases into an event log and recomputes the activation windows a batch affects.

    A stream-stream join would require a watermark to bound lateness, and would store all of a high-volume
    account's purchases under a single state key.
    """

    @property
    def _events(self) -> DeduplicatedLog:
        return DeduplicatedLog(
            self.spark,
            f"{self.folder}/events",
            EVENT_SCHEMA,
            ["id_conta", "day", "id_venda"],
            "day",
        )

    @property
    def _activations(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/activations",
            ACTIVATION_SCHEMA,
            ["id_conta", "dtainclusao"],
        )

    def rows(self) -> DataFrame:
        registrations = parse_registration_dates(self.landed("registrations"))
        purchases = filter_approved(self.landed("purchases")).filter(
            all_not_null("id_conta", "dt_venda")
        )
        return union_by_name(
            [
                project(
                    registrations, "id_conta", day="dtainclusao", registered=lit(True)
                ),
                project(
                    purchases,
                    "id_conta",
                    "id_venda",
                    "dt_venda",
                    day=col("dt_venda").cast("date"),
                ),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.add(batch_df)
        self._activations.catch_up(self._events, self._touched_weeks)

    def read(self) -> DataFrame:
        return self._activations.read()

    def _touched_weeks(self, new_events: DataFrame) -> DataFrame:
        surrounding_days = sequence(
            date_sub("day", ACTIVATION_DAYS), date_add("day", ACTIVATION_DAYS)
        )
        scan_ranges = RangeSet.covering(
            project(new_events.select("day").distinct(), day=explode(surrounding_days)),
            "day",
        )
        daily_activity = aggregate_by(
            self._events.read(scan_ranges).transform(
                build_prefilter(new_events.select("id_conta"))
            ),
            "id_conta",
            "day",
            registered=F.max("registered"),
            first=F.min("dt_venda"),
            purchases=count("id_venda"),
        )
        # Pre-aggregation leaves one row per account and day, so high-volume accounts don't skew the window.
        activation_window = (
            Window.partitionBy("id_conta")
            .orderBy(unix_date("day"))
            .rangeBetween(0, ACTIVATION_DAYS)
        )
        weekly_activity = project(
            daily_activity,
            "id_conta",
            "registered",
            dtainclusao="day",
            dt_primeira_compra=F.min("first").over(activation_window),
            purchases=F.sum("purchases").over(activation_window),
        )
        complete_ranges = RangeSet(
            [(start, end - ACTIVATION_DAYS) for start, end in scan_ranges.bounds],
            has_null=False,
        )
        return complete_ranges.narrow(weekly_activity, "dtainclusao").filter(
            col("registered") & (col("purchases") > 0)
        )


def stream_card_activation(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process all available input and return the registrations followed by a purchase within a week."""
    return CardActivations(spark, source, folder).drain()
