from datetime import datetime

import pytest
from pyspark.errors import DateTimeException, NumberFormatException

from cardmill.errors import ColumnMismatchError
from cardmill.operators.shaping import (
    rename_columns_by_position,
    conform_to_schema,
    truncate_to_widths,
    explode_structs,
)
from cardmill.sources.schemas import DOUBLE, ID, TIMESTAMP, schema
from tests.support import assert_same_rows, make_df


def test_conform_matches_by_name_and_casts(spark):
    df = make_df(
        spark,
        [("x", "2023-06-15 10:00:00", "1.5"), ("y", None, None)],
        "extra string, AT string, n string",
    )
    result = conform_to_schema(df, schema(n=DOUBLE, at=TIMESTAMP))
    assert result.columns == ["n", "at"]
    assert_same_rows(result, [(1.5, datetime(2023, 6, 15, 10)), (None, None)])


def test_conform_raises_on_missing_column(spark):
    with pytest.raises(ColumnMismatchError, match="other"):
        conform_to_schema(spark.range(1), schema(id=ID, other=ID))


@pytest.mark.parametrize(
    ("data_type", "error"),
    [(ID, NumberFormatException), (TIMESTAMP, DateTimeException)],
)
def test_conform_raises_on_malformed_value(spark, data_type, error):
    with pytest.raises(error):
        conform_to_schema(
            make_df(spark, [("junk",)], "value string"), schema(value=data_type)
        ).collect()


def test_rename_columns_by_position(spark):
    df = make_df(spark, [(1, 2)], "_1 int, _2 int")
    assert rename_columns_by_position(df, ["Codigo", "CNPJ"]).columns == [
        "codigo",
        "cnpj",
    ]
    with pytest.raises(ColumnMismatchError):
        rename_columns_by_position(df, ["codigo"])


def test_truncate_to_widths_counts_code_points(spark):
    df = make_df(
        spark, [("São João",), ("🏠🏠🏠🏠",), ("éé",), (None,)], "name string"
    )
    assert_same_rows(
        truncate_to_widths(df, {"name": 3}), [("São",), ("🏠🏠🏠",), ("ée",), (None,)]
    )


def test_explode_structs_keeps_null_fields_but_drops_null_elements(spark):
    df = make_df(
        spark,
        [(1, [{"x": 1}, None, {"x": None}]), (2, []), (3, None)],
        "k int, xs array<struct<x:int>>",
    )
    assert_same_rows(explode_structs(df, "xs", "k"), [(1, 1), (1, None)])
