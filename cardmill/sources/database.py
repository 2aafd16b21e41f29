"""Read and load relational database tables over JDBC.

Spark commits JDBC writes per task, so a failed job leaves partial data and a retried task can insert
duplicates. Executors therefore write to a staging table, and once its row count is validated the database
copies the rows to the target in a single transaction. The same transaction records the load's label in the
``<table>_loads`` journal. The database user needs permission to create these tables.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cardmill.errors import ColumnMismatchError
from cardmill.operators.shaping import rename_columns_by_position

BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3

# URL prefixes of databases where Spark maps strings to 255-byte columns, and the JDBC codes of bounded text types.
SHORT_TEXT_URLS = ("jdbc:oracle", "jdbc:teradata")
BOUNDED_TEXT_TYPES = (1, 12, -9, -15)


@dataclass(frozen=True)
class Database:
    """A JDBC database: its URL, Spark JDBC options such as user and password, and a concurrent connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def table(self, name: str, split_by: str | None = None) -> DatabaseTable:
        return DatabaseTable(self, name, split_by)

    def read(self, relation: str, split_by: str | None = None) -> DataFrame:
        """Read a table or aliased subquery, lowercasing its column names. Filters are pushed down to the database.

        If ``split_by`` names an integer column, the read is range-partitioned on it, one partition per connection.
        The outer ranges are unbounded and the first includes nulls, so every row is read exactly once.
        """
        reader = self.spark.read.format("jdbc").options(**self._spark_options(relation))
        low, high = self.bounds(relation, split_by) if split_by else (None, None)
        if low is not None:
            reader = reader.options(
                partitionColumn=split_by, lowerBound=low, upperBound=high
            )
        df = reader.load()
        return rename_columns_by_position(df, df.columns)

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect."""
        return self.read(f"({sql}) extracted", split_by)

    def column_names(self, relation: str) -> list[str]:
        """Return the column names in the database's original case."""
        return (
            self.spark.read.format("jdbc")
            .options(**self._spark_options(relation))
            .load()
            .columns
        )

    def bounds(self, relation: str, column: str) -> tuple[int | None, int | None]:
        """Return the minimum and maximum of an integer column."""
        with self.transaction() as txn:
            [(low, high)] = txn.query(
                f"SELECT MIN({column}), MAX({column}) FROM {relation}"
            )
        return (None, None) if low is None else (int(low), int(high))

    def create_from(self, df: DataFrame, name: str) -> None:
        """Create a table and write ``df`` to it from the executors, in batches of ``BATCH_SIZE``."""
        # Repartition explicitly, or Spark would cap connections by coalescing the entire final stage.
        writer = df.repartition(self.max_connections).write
        writer.format("jdbc").options(**self._spark_options(name)).save()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction for control statements, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, str(value))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _spark_options(self, relation: str) -> dict[str, object]:
        return {
            "batchsize": BATCH_SIZE,
            "fetchsize": BATCH_SIZE,
            "numPartitions": self.max_connections,
            "preferTimestampNTZ": True,
            **self.options,
            "url": self.url,
            "dbtable": relation,
        }


class Transaction:
    """A JDBC transaction for server-side statements. Table data is never transferred over this connection."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    def execute(self, sql: str, *parameters: object) -> None:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(parameters, start=1):
                statement.setObject(position, value)
            statement.execute()

    def query(self, sql: str) -> list[tuple[str | None, ...]]:
        """Run a control query with a small result set and return its rows as tuples of strings."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(sql)
            positions = range(1, result.getMetaData().getColumnCount() + 1)
            rows = []
            while result.next():
                rows.append(tuple(result.getString(position) for position in positions))
            return rows

    def text_widths(self, table: str) -> dict[str, int]:
        """Return the declared width of each bounded text column in a table."""
        with closing(self._connection.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            positions = range(1, metadata.getColumnCount() + 1)
            text_positions = (
                n for n in positions if metadata.getColumnType(n) in BOUNDED_TEXT_TYPES
            )
            return {
                metadata.getColumnName(n): metadata.getPrecision(n)
                for n in text_positions
            }

    def quoted(self, name: str) -> str:
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return quote + name.replace(quote, quote * 2) + quote


@dataclass(frozen=True)
class DatabaseTable:
    """An existing table that is loaded atomically, preserving its schema, indexes and grants."""

    database: Database
    name: str
    split_by: str | None = None

    def read(self) -> DataFrame:
        return self.database.read(self.name, self.split_by)

    def highest(self, column: str) -> int | None:
        """Return the maximum of an integer column, computed in the database."""
        return self.database.bounds(self.name, column)[1]

    def labels(self) -> list[str]:
        """Return the load labels recorded since the table was last overwritten, oldest first."""
        if not self._has_journal():
            return []
        with self.database.transaction() as txn:
            rows = txn.query(
                f"SELECT load_label FROM {self._journal} ORDER BY load_number"
            )
        return [label for (label,) in rows]

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table, matching columns by name."""
        self._load(df, label, replace=False)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table's contents with ``df``, matching columns by name."""
        self._load(df, label, replace=True)

    def _load(self, df: DataFrame, label: str, replace: bool) -> None:
        df = self._under_target_names(df)
        has_journal = self._has_journal()
        if label and not has_journal:
            with self.database.transaction() as txn:
                txn.execute(
                    f"CREATE TABLE {self._journal} (load_number INTEGER, load_label VARCHAR(200))"
                )
        with self._side_table(df) as staging_table, self.database.transaction() as txn:
            if replace:
                txn.execute(f"DELETE FROM {self.name}")
                if has_journal:
                    txn.execute(f"DELETE FROM {self._journal}")
            columns = ", ".join(txn.quoted(name) for name in df.columns)
            txn.execute(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            if label:
                [(load_count,)] = txn.query(f"SELECT COUNT(*) FROM {self._journal}")
                txn.execute(
                    f"INSERT INTO {self._journal} VALUES (?, ?)",
                    int(load_count) + 1,
                    label,
                )

    def _under_target_names(self, df: DataFrame) -> DataFrame:
        target_columns = self.database.column_names(self.name)
        actual, expected = (
            sorted(name.lower() for name in names)
            for names in (df.columns, target_columns)
        )
        if actual != expected:
            raise ColumnMismatchError(
                f"{self.name} has the columns {expected}, but the rows have {actual}"
            )
        column_mapping = {name.lower(): name for name in target_columns}
        return df.toDF(*(column_mapping[name.lower()] for name in df.columns))

    @contextmanager
    def _side_table(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table and yield its name, using a new table if task retries wrote duplicates."""
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
            try:
                self._with_room_for_text(df).create_from(df, staging_table)
                with self.database.transaction() as txn:
                    [(staged_count,)] = txn.query(
                        f"SELECT COUNT(*) FROM {staging_table}"
                    )
                if int(staged_count) == expected_count:
                    yield staging_table
                    return
            finally:
                with suppress(Py4JJavaError), self.database.transaction() as txn:
                    txn.execute(f"DROP TABLE {staging_table}")
        raise OSError(f"tasks kept writing their rows twice; {self.name} is unchanged")

    def _with_room_for_text(self, df: DataFrame) -> Database:
        """Return the database, configured to size staging text columns for the target if Spark's default is narrow."""
        if not self.database.url.startswith(SHORT_TEXT_URLS):
            return self.database
        with self.database.transaction() as txn:
            widths = txn.text_widths(self.name)
        text_columns = (
            name
            for name, data_type in df.dtypes
            if data_type == "string" and name in widths
        )
        # The target may measure width in characters while the staging table measures it in bytes.
        types = ", ".join(
            f"`{name}` VARCHAR({max(widths[name], min(4 * widths[name], 4000))})"
            for name in text_columns
        )
        options = {"createTableColumnTypes": types} if types else {}
        return dataclasses.replace(
            self.database, options={**options, **self.database.options}
        )

    @property
    def _journal(self) -> str:
        return f"{self.name}_loads"

    def _has_journal(self) -> bool:
        try:
            with self.database.transaction() as txn:
                txn.query(f"SELECT 1 FROM {self._journal} WHERE 1 = 0")
        except Py4JJavaError as error:
            # SQLSTATE class 42 covers a missing table. A connection failure must not be treated as an empty journal.
            if (error.java_exception.getSQLState() or "").startswith("42"):
                return False
            raise
        return True
