"""Deliver each registration exactly once on arrival, replacing an overlapping daily lookback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnull, when

from cardmill.codes import FEED_LOOKBACK_DAYS
from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import parse_day_of_time
from cardmill.incremental.loads import SortedRunTable
from cardmill.incremental.ranges import RangeSet
from cardmill.incremental.state import DeduplicatedLog
from cardmill.operators.joins import build_prefilter
from cardmill.operators.skew import detect_join_skew
from cardmill.plans.extracts import run_extract
from cardmill.plans.feed import join_customer_master
from cardmill.running import run_concurrently
from cardmill.sources.schemas import (
    DATE,
    ID,
    SOURCE_SCHEMAS,
    TEXT,
    extend_schema,
    schema,
)
from cardmill.streaming.job import StreamJob

REGISTRATION_KEYS = ("id_conta", "dtainclusao")
DELIVERED_SCHEMA = schema(
    id_conta=ID, dtainclusao=DATE, cpf_cnpj=TEXT, nomerazao=TEXT, email=TEXT
)
QUARANTINE_SCHEMA = extend_schema(SOURCE_SCHEMAS["registrations"], reason=TEXT)


class NewRegistrations(StreamJob):
    """Appends each account's registration date enriched with customer details, and quarantines invalid or late rows.

    Lateness is based on each row's load timestamp rather than a watermark, so it is independent of batch boundaries.
    """

    @property
    def quarantine(self) -> SortedRunTable:
        return SortedRunTable(
            self.spark,
            f"{self.folder}/quarantine",
            QUARANTINE_SCHEMA,
            QUARANTINE_SCHEMA.names,
        )

    @property
    def _delivered(self) -> DeduplicatedLog:
        return DeduplicatedLog(
            self.spark,
            f"{self.folder}/delivered",
            DELIVERED_SCHEMA,
            REGISTRATION_KEYS,
            "dtainclusao",
        )

    def rows(self) -> DataFrame:
        rejection_reason = (
            when(col("id_conta").isNull(), "no account")
            .when(col("dtainclusao").isNull(), "no registration date")
            .when(
                datediff(col("dt_carga").cast("date"), "dtainclusao")
                > FEED_LOOKBACK_DAYS,
                "late",
            )
        )
        registrations = self.landed("registrations").withColumn(
            "dtainclusao", parse_day_of_time("dt_cadastro")
        )
        return registrations.withColumn("reason", rejection_reason)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.filter(all_not_null("reason"))
        valid_df = batch_df.filter(isnull("reason")).select(*REGISTRATION_KEYS)
        run_concurrently(
            self.spark,
            lambda: self._set_aside(rejected_df, str(batch_id)),
            lambda: self._deliver(valid_df),
        )

    def read(self) -> DataFrame:
        return self._delivered.read()

    def _set_aside(self, rejected_df: DataFrame, label: str) -> None:
        if self.quarantine.current().label != label:
            self.quarantine.append(rejected_df, label)

    def _deliver(self, valid_df: DataFrame) -> None:
        customer_master, account_ranges, prefilter = run_concurrently(
            self.spark,
            lambda: run_extract(self.warehouse, "t_cliente_gold").select(
                "id_conta", "cpf_cnpj", "nomerazao", "email"
            ),
            lambda: RangeSet.covering(valid_df, "id_conta"),
            lambda: build_prefilter(valid_df.select("id_conta")),
        )
        customers = prefilter(account_ranges.narrow(customer_master, "id_conta"))
        join_skew = detect_join_skew("id_conta", customers, valid_df)
        self._delivered.add(
            valid_df,
            complete=lambda new_df: join_customer_master(new_df, customers, join_skew),
        )


def stream_new_registrations(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process all available input and return the delivered registrations."""
    return NewRegistrations(spark, source, folder).drain()
