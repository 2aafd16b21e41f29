from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cardmill.errors import ColumnMismatchError
from cardmill.sources.database import Database
from tests.support import (
    assert_same_rows,
    execute,
    with_executor_failure,
    make_df,
    get_query_plan,
)

TABLE_SCHEMA = "id long, name string, amount decimal(18,4), seen timestamp_ntz"
ROWS = [
    (1, "São", Decimal("0.0001"), datetime(2023, 6, 15, 12, 35)),
    (2, None, None, None),
    (2, None, None, None),
]


@pytest.fixture
def target(database):
    execute(
        database,
        "CREATE TABLE target (seen TIMESTAMP, amount DECIMAL(18,4), name VARCHAR(5), id BIGINT)",
    )
    return database.table("target")


def read_stored_rows(table):
    return table.read().select("id", "name", "amount", "seen")


def list_table_names(database):
    with database.transaction() as session:
        return {
            name
            for (name,) in session.query(
                "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
            )
        }


def test_append_round_trips_rows_and_matches_columns_by_name(spark, target):
    target.append(make_df(spark, ROWS, TABLE_SCHEMA))
    assert_same_rows(read_stored_rows(target), ROWS)
    assert target.highest("id") == 2
    assert list_table_names(target.database) == {"TARGET"}


def test_replace_preserves_columns_and_accepts_empty_input(spark, target):
    target.append(make_df(spark, ROWS, TABLE_SCHEMA), "old")
    target.replace(make_df(spark, ROWS[:1], TABLE_SCHEMA), "new")
    assert_same_rows(read_stored_rows(target), ROWS[:1])
    assert target.labels() == ["new"]
    target.replace(make_df(spark, [], TABLE_SCHEMA))
    assert (target.read().columns, target.read().count()) == (
        ["seen", "amount", "name", "id"],
        0,
    )


def test_column_mismatch_fails_before_writing(spark, target):
    df = make_df(spark, ROWS, TABLE_SCHEMA)
    target.append(df)
    for mismatched_df in (df.drop("name"), df.withColumn("more", df["id"])):
        with pytest.raises(ColumnMismatchError):
            target.replace(mismatched_df)
    assert_same_rows(read_stored_rows(target), ROWS)


def test_spark_or_database_failure_leaves_target_unchanged(spark, target):
    target.append(make_df(spark, ROWS, TABLE_SCHEMA), "good")
    with pytest.raises(PySparkException):
        target.replace(with_executor_failure(make_df(spark, ROWS, TABLE_SCHEMA)), "bad")
    with pytest.raises(Py4JJavaError):
        target.replace(
            make_df(spark, [(3, "too long", None, None)], TABLE_SCHEMA), "bad"
        )
    assert_same_rows(read_stored_rows(target), ROWS)
    assert target.labels() == ["good"]
    assert list_table_names(target.database) == {"TARGET", "TARGET_LOADS"}


def test_task_retry_does_not_duplicate_rows_in_target(spark, target, monkeypatch):
    create_from = Database.create_from
    pending_duplicates = [1]

    def create_with_task_retry(database, df, name):
        create_from(
            database,
            df.union(df.limit(pending_duplicates.pop() if pending_duplicates else 0)),
            name,
        )

    monkeypatch.setattr(Database, "create_from", create_with_task_retry)
    target.append(make_df(spark, ROWS, TABLE_SCHEMA))
    assert not pending_duplicates
    assert_same_rows(read_stored_rows(target), ROWS)


def test_partitioned_read_returns_every_row_exactly_once(spark, database):
    values = [None, None, -5, *range(40), 10**12]
    database.create_from(make_df(spark, zip(values), "ID long"), "numbers")
    df = database.query("SELECT id AS n FROM numbers", split_by="n")
    assert "numPartitions=3" in get_query_plan(df)
    assert "*GreaterThan(N,7)" in get_query_plan(df.filter("n > 7"))
    assert_same_rows(df, zip(values))


def test_accepts_numeric_jdbc_options(spark, target):
    configured_table = Database(spark, target.database.url, {"batchsize": 2}).table(
        target.name
    )
    configured_table.append(make_df(spark, ROWS, TABLE_SCHEMA))
    assert_same_rows(read_stored_rows(configured_table), ROWS)


def test_staging_table_fits_target_column_widths_when_default_text_type_is_narrow(
    spark, database, monkeypatch
):
    execute(
        database, "CREATE TABLE notes (id BIGINT, note VARCHAR(5000), code CHAR(2))"
    )
    create_from, widths = Database.create_from, {}

    def create_and_record_widths(db, df, name):
        create_from(db, df, name)
        with db.transaction() as session:
            widths.update(session.text_widths(name))

    monkeypatch.setattr(Database, "create_from", create_and_record_widths)
    monkeypatch.setattr("cardmill.sources.database.SHORT_TEXT_URLS", ("jdbc:derby",))
    database.table("notes").append(
        make_df(spark, [(1, "a" * 5_000, "ÃÉ")], "id long, note string, code string")
    )
    assert widths == {"NOTE": 5_000, "CODE": 8}
