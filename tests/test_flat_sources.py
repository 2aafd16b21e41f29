"""Test flat sources (no array columns) and sources spread across multiple locations."""

import pytest
from cardmill.codes import HOLDER_TAX_ID_FIELD
from cardmill.errors import ColumnMismatchError, MissingDatasetError, UnknownNameError
from cardmill.plans.extracts import run_extract
from cardmill.sources.warehouse import Warehouse
from tests.support import execute

# Assign each form field its own id, as a real form system would.
FLATTEN_QUERIES = {
    "enrolments": "SELECT DISTINCT * EXCLUDE (respostas) FROM enrolments",
    "answers": f"""SELECT id_adesao, (a.ds_codigo = '{HOLDER_TAX_ID_FIELD}')::INT AS id_campo, a.vl_resposta
                   FROM (SELECT id_adesao, unnest(respostas) AS a FROM enrolments)""",
    "form_fields": f"FROM (VALUES (0, 'observacao'), (1, '{HOLDER_TAX_ID_FIELD}')) fields(id_campo, ds_codigo)",
    "dependents": """SELECT id_conta, d.* FROM (SELECT id_conta, unnest(dependentes) AS d FROM accounts)
                     WHERE d IS NOT NULL""",
    "stores": "SELECT s.* FROM (SELECT unnest(lojas) AS s FROM cities)",
}


def test_raises_on_missing_column_missing_table_or_unknown_source_name(
    spark, odd_source, database
):
    execute(database, "CREATE TABLE lojas (cod_loja INT)")
    warehouse = Warehouse(
        spark, odd_source, places={"stores": database.table("lojas")}, flat=True
    )
    with pytest.raises(ColumnMismatchError, match="cgc"):
        run_extract(warehouse, "t_vd_lojas")
    with pytest.raises(MissingDatasetError, match="dependents"):
        run_extract(warehouse, "t_dependentes")
    with pytest.raises(UnknownNameError, match="phone"):
        Warehouse(spark, odd_source, places={"phone": "elsewhere"}).read("phones")
