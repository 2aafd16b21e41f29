"""Read source tables from Parquet files, a catalog or a database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardmill.errors import CardmillError, MissingDatasetError, UnknownNameError
from cardmill.operators.shaping import (
    rename_columns_by_position,
    conform_to_schema,
    require_columns,
)
from cardmill.sources.database import DatabaseTable
from cardmill.sources.folders import Folder
from cardmill.sources.schemas import FLAT_SCHEMAS, SOURCE_SCHEMAS

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Warehouse:
    """Reads the source tables at a location using their declared schemas.

    ``location`` is either a directory with one ``<table>.parquet`` file or directory per table, or
    ``catalog:<database>`` for a database in the session catalog, such as a Hive metastore.

    ``places`` overrides the location or name of individual tables. Each value is a Parquet path,
    ``catalog:<database>.<table>`` or a database table. With ``flat``, stores, dependants, answers
    and form fields are separate tables rather than arrays nested in their parent tables.

    Spark reads a declared column that is missing from the files as nulls. ``verify`` raises an error instead,
    at the cost of opening one file per table up front.
    """

    spark: SparkSession
    location: str
    verify: bool = False
    places: Mapping[str, str | DatabaseTable] = field(default_factory=dict)
    flat: bool = False

    def read(self, table: str) -> DataFrame:
        schema = self._declared_schema(table)
        source = self._place(table)
        if isinstance(source, DatabaseTable):
            return conform_to_schema(source.read(), schema)
        with self._expecting(table):
            if source.startswith(CATALOG_PREFIX):
                return conform_to_schema(
                    self.spark.table(source.removeprefix(CATALOG_PREFIX)), schema
                )
            if self.verify:
                require_columns(self.spark.read.parquet(source), schema.names, table)
            return self.spark.read.schema(schema).parquet(source)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL with ``{table}`` placeholders for source tables and ``:parameter`` markers for values.

        Column names in the result are lowercased.
        """
        tables = {
            table: self.read(table)
            for table in self._schemas
            if f"{{{table}}}" in statement
        }
        result = self.spark.sql(statement, parameters, **tables)
        return rename_columns_by_position(result, result.columns)

    def stream(self, table: str, max_bytes_per_batch: str | None = None) -> DataFrame:
        """Read the table as a file stream, optionally capping each micro-batch at a size such as ``64g``."""
        schema = self._declared_schema(table)
        source = self._place(table)
        if isinstance(source, DatabaseTable):
            raise CardmillError(f"{table} is in a database, where no files land")
        reader = self.spark.readStream
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        with self._expecting(table):
            if source.startswith(CATALOG_PREFIX):
                return conform_to_schema(
                    reader.table(source.removeprefix(CATALOG_PREFIX)), schema
                )
            parent, _, name = source.rpartition("/")
            if Folder(self.spark, parent).has_file(name):
                # Streaming a single file requires a glob. Globbing a directory would lose its partition columns.
                source = f"{parent}/{{{name}}}"
            return reader.schema(schema).parquet(source)

    @contextmanager
    def _expecting(self, table: str) -> Iterator[None]:
        try:
            yield
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise MissingDatasetError(
                    f"{self.places.get(table, self.location)} has no table {table}"
                ) from error
            raise

    def _place(self, table: str) -> str | DatabaseTable:
        in_catalog = str(self.location).startswith(CATALOG_PREFIX)
        return self.places.get(
            table,
            (
                f"{self.location}.{table}"
                if in_catalog
                else f"{self.location}/{table}.parquet"
            ),
        )

    @property
    def _schemas(self) -> Mapping[str, StructType]:
        return FLAT_SCHEMAS if self.flat else SOURCE_SCHEMAS

    def _declared_schema(self, table: str) -> StructType:
        for name in (table, *self.places):
            if name not in self._schemas:
                raise UnknownNameError(
                    f"unknown source table {name!r}; known are {', '.join(self._schemas)}"
                )
        return self._schemas[table]


def open_validated_warehouse(spark: SparkSession, source: Warehouse | str) -> Warehouse:
    """Return a warehouse that raises on missing columns, given an existing warehouse or a location."""
    return (
        replace(source, verify=True)
        if isinstance(source, Warehouse)
        else Warehouse(spark, source, verify=True)
    )
