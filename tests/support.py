"""Test helpers for configuring sessions, comparing Spark results with SQL, and writing source tables."""

from __future__ import annotations

from collections import Counter, OrderedDict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.incremental.loads import SortedRunTable
from cardmill.operators import joins, skew
from cardmill.session import overridden
from cardmill.sources.database import Database
from cardmill.sources.schemas import SOURCE_SCHEMAS
from cardmill.sources.tables import ParquetTable

# The tests run many query plans on small inputs, so the JVM's optimizing JIT compiler would cost more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Without these, Spark would broadcast the small tables and coalesce every shuffle into a single partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def session_settings(base_dir: Path) -> dict[str, str]:
    """Return the config for a local Spark session that stores its files in ``base_dir``."""
    return {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-data code paths: shuffle joins, multiple partitions and salted keys."""
    with pytest.MonkeyPatch.context() as patch, overridden(spark, LARGE_DATA_SETTINGS):
        patch.setattr(skew, "MIN_HOT_ROWS", 1)
        patch.setattr(skew, "COUNTED_SHARE", 1.0)
        patch.setattr(skew, "_searches", OrderedDict())
        patch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        yield


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for table_name in SOURCE_SCHEMAS:
        path = Path(source_dir, f"{table_name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence[object]]) -> Counter:
    """Convert rows to a multiset of tuples, rounding doubles to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[Sequence[object]],
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, source_dir: str) -> int:
    """Assert that the column names, types and rows match the SQL result, and return the row count."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = connect_duckdb(source_dir).sql(sql).to_arrow_table()
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )
    assert_same_rows(actual_table, expected_table)
    return actual_table.num_rows


def make_source_table(
    table_name: str, rows: Sequence[Mapping[str, object]]
) -> pa.Table:
    """Build an Arrow table with a source table's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(SOURCE_SCHEMAS[table_name])
    )


def make_records(columns: str, *rows: Sequence[object]) -> list[dict[str, object]]:
    """Convert tuples to records for ``write_sources``, given space-separated column names."""
    return [dict(zip(columns.split(), row)) for row in rows]


def append_source_file(
    source_dir: Path, table_name: str, rows: pa.Table | Sequence[Mapping[str, object]]
) -> None:
    """Append a Parquet part file to a source table."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_source_table(table_name, rows),
        file,
    )


def write_sources(
    source_dir: Path, **tables: pa.Table | Sequence[Mapping[str, object]]
) -> str:
    """Write all source tables. Omitted tables are written empty."""
    for table_name in SOURCE_SCHEMAS:
        append_source_file(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string such as ``"name type, ..."``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(schema)), schema
    )


def with_executor_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails on the executors when evaluated."""
    return df.where(assert_true(rand() > 1, "failure made up for a test").isNull())


def fail_before_commit(monkeypatch: pytest.MonkeyPatch, table_name: str) -> None:
    """Make the next write to a table fail after its data files are written but before they are committed."""
    pending_errors = [OSError("stop made up for a test")]

    def inject_failure(commit: Callable[..., None]) -> Callable[..., None]:
        def failing_commit(table: ParquetTable | SortedRunTable, *args: object) -> None:
            if pending_errors and table.path.endswith(f"/{table_name}"):
                raise pending_errors.pop()
            commit(table, *args)

        return failing_commit

    for table_class in (ParquetTable, SortedRunTable):
        monkeypatch.setattr(table_class, "_mark", inject_failure(table_class._mark))


def list_data_files(directory: str | Path) -> list[Path]:
    return sorted(Path(directory).rglob("*.parquet"))


def get_compression_codecs(directory: str | Path) -> set[str]:
    """Return the compression codecs of the Parquet files under a directory."""
    footers = [pq.read_metadata(file) for file in list_data_files(directory)]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.withColumn("_partition", spark_partition_id())
        .toArrow()["_partition"]
        .to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def execute(database: Database, sql: str) -> None:
    with database.transaction() as session:
        session.execute(sql)


def create_table(database: Database, name: str, schema: StructType) -> None:
    sql_type_overrides = {"string": "VARCHAR(4000)", "timestamp_ntz": "TIMESTAMP"}
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    columns_ddl = ", ".join(
        f"{column} {sql_type_overrides.get(data_type, data_type)}"
        for column, data_type in column_types.items()
    )
    execute(database, f"CREATE TABLE {name} ({columns_ddl})")
