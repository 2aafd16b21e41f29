"""Dataset exports for downstream teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit

from cardmill.functions.identifiers import pseudonym
from cardmill.operators.ordering import OrderedRows, running_total
from cardmill.operators.shaping import conform_to_schema
from cardmill.operators.skew import add_duplicate_salt
from cardmill.plans.extracts import run_extract
from cardmill.scratch import create_scratch_table_path
from cardmill.sources.schemas import COUNT, ID, INT, TEXT, schema
from cardmill.sources.tables import ParquetTable
from cardmill.sources.warehouse import Warehouse

PHONE_EXPORT_SCHEMA = schema(
    row_position=COUNT, id_conta=ID, fone_celular=TEXT, phone_rank=COUNT
)
PSEUDONYM_SCHEMA = schema(
    id_conta=ID,
    id_pessoa=TEXT,
    id_produto=ID,
    tx_status_conta=TEXT,
    qtd_dias_atraso=INT,
)


def phones_sorted_export(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export all phones sorted by account and descending number, with their row position and rank within the account.

    The files are written in parallel and preserve the sort order when read in filename order.
    """
    phones = add_duplicate_salt(
        run_extract(Warehouse(spark, source), "t_telefone"), "copy"
    )
    ordered = OrderedRows(
        phones, [asc_nulls_last("id_conta"), desc_nulls_last("fone_celular"), "copy"]
    )
    export_table = ParquetTable(
        spark, folder or create_scratch_table_path(spark, "phones"), PHONE_EXPORT_SCHEMA
    )
    export_table.replace(
        ordered.windowed(
            "id_conta", position="row_position", phone_rank=running_total(lit(1))
        )
    )
    return export_table.read()


def pseudonymized_accounts(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export each account's product, status and days overdue, with the tax id replaced by its hash.

    The hash is unsalted so it can be used as a join key across exports. This is pseudonymization, so the output
    is still personal data.
    """
    accounts = run_extract(Warehouse(spark, source), "t_conta").withColumn(
        "id_pessoa", pseudonym("nu_cpf_cnpj")
    )
    export_table = ParquetTable(
        spark,
        folder or create_scratch_table_path(spark, "pseudonyms"),
        PSEUDONYM_SCHEMA,
    )
    export_table.replace(conform_to_schema(accounts, PSEUDONYM_SCHEMA).distinct())
    return export_table.read()
