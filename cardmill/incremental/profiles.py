"""Current account profiles and their version history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cardmill.functions.columns import all_not_null
from cardmill.incremental.state import UpsertTable
from cardmill.operators.groups import aggregate_by
from cardmill.operators.ordering import (
    WindowApplier,
    next_value,
    per_key_ordered,
    previous_value,
    running_total,
)
from cardmill.plans.extracts import EXTRACTS
from cardmill.scratch import create_scratch_table_path
from cardmill.sources.schemas import ID, INT, TEXT, TIMESTAMP, extend_schema, schema
from cardmill.sources.tables import ParquetTable
from cardmill.sources.warehouse import Warehouse

PROFILE_EXTRACT = EXTRACTS["t_cliente"]
PROFILE_SCHEMA = extend_schema(PROFILE_EXTRACT.schema, dt_carga=TIMESTAMP)

# The latest load timestamp takes precedence. The other columns break ties, regardless of arrival order.
PRECEDENCE_COLUMNS = (
    "dt_carga",
    "dt_cadastro",
    "status",
    "cpfcnpj",
    "escolaridade",
    "estadocivil",
    "cmpltologradouro",
)

# A change in any of these columns creates a new version.
VERSIONED_COLUMNS = ("status", "escolaridade", "estadocivil", "cmpltologradouro")
HISTORY_SCHEMA = schema(
    id_conta=ID,
    version=INT,
    **dict.fromkeys(VERSIONED_COLUMNS, TEXT),
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


class CurrentProfiles:
    """One profile per account, taken from its most recently loaded registration."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = UpsertTable(spark, folder, PROFILE_SCHEMA, ["id_conta"])

    def merge(self, registrations: DataFrame) -> None:
        """Upsert a batch of registrations. An older row never overwrites a newer one."""
        latest = self._table.combined_with(
            _to_profiles(registrations), newest=F.max(struct(*PRECEDENCE_COLUMNS))
        )
        self._table.merge(latest.select("id_conta", "newest.*"))

    def read(self) -> DataFrame:
        return self._table.read()


def build_profile_history(registrations: DataFrame) -> DataFrame:
    """Build each account's profile versions with their validity periods. The current version is open-ended."""

    def build_versions(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        snapshots = aggregate_by(
            df, "id_conta", "valid_from", profile=F.max(struct(*VERSIONED_COLUMNS))
        )
        with_previous = apply_window(snapshots, before=previous_value("profile"))
        changes = with_previous.filter(~col("profile").eqNullSafe(col("before")))
        return apply_window(
            changes.select("id_conta", "valid_from", "profile.*"),
            version=running_total(lit(1)),
            valid_to=next_value("valid_from"),
        )

    profiles = _to_profiles(registrations).withColumnRenamed("dt_carga", "valid_from")
    return per_key_ordered(profiles, "id_conta", ["valid_from"], build_versions)


def customer_profile_history(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write the profile history table, preserving versions that the daily overwrite of the lake would lose."""
    history = ParquetTable(
        spark,
        folder or create_scratch_table_path(spark, "profile-history"),
        HISTORY_SCHEMA,
    )
    history.replace(
        build_profile_history(Warehouse(spark, source).read("registrations"))
    )
    return history.read()


def _to_profiles(registrations: DataFrame) -> DataFrame:
    rename_map = {
        column.source: column.name
        for column in PROFILE_EXTRACT.columns
        if column.source
    }
    return registrations.filter(all_not_null("id_conta")).withColumnsRenamed(rename_map)
