import pyarrow as pa
import pytest

from cardmill.errors import ColumnMismatchError, UnknownNameError
from cardmill.sources.warehouse import Warehouse
from cardmill.specs import read_spec
from cardmill.streaming.takings import stream_store_daily
from tests.support import assert_matches_sql, assert_same_rows, append_source_file


def test_sql_binds_tables_and_parameters_and_lowercases_column_names(spark, odd_source):
    statement = (
        "SELECT DISTINCT id_conta AS Conta FROM {accounts} WHERE id_conta < :below"
    )
    result_df = Warehouse(spark, odd_source).sql(statement, below=2)
    assert result_df.columns == ["conta"]
    assert_same_rows(result_df, [(0,), (1,)])


def test_schema_validation_raises_on_missing_column(spark, tmp_path):
    append_source_file(tmp_path, "phones", pa.table({"id_conta": [1]}))
    with pytest.raises(ColumnMismatchError, match="telefone_celular"):
        Warehouse(spark, str(tmp_path), verify=True).read("phones")


def test_read_raises_on_unknown_table(spark, odd_source):
    with pytest.raises(UnknownNameError):
        Warehouse(spark, odd_source).read("phone")


def test_catalog_table_can_be_streamed(spark, odd_source):
    spark.sql("CREATE DATABASE landing")
    Warehouse(spark, odd_source).read("purchases").write.saveAsTable(
        "landing.purchases", partitionBy="fl_status"
    )
    assert_matches_sql(
        stream_store_daily(spark, "catalog:landing"),
        read_spec(stream_store_daily),
        odd_source,
    )
