"""Validate tax id check digits, which the feed extracts without verifying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, endswith, isnull, lit, when

from cardmill.codes import COMPANY
from cardmill.functions.columns import all_not_null
from cardmill.functions.identifiers import expected_check_digits, normalize_tax_id
from cardmill.operators.shaping import project, union_by_name
from cardmill.sources.warehouse import Warehouse

# Maps each validated table to its record id column.
RECORD_ID_COLUMNS = {
    "customer_master": "id_conta",
    "business_applications": "id_proposta",
}


def tax_id_check_digits(spark: SparkSession, source: str) -> DataFrame:
    """Return invalid customer and applicant tax ids with their expected check digits.

    ``problem`` is ``malformed`` if the id is not a number of up to 14 digits after removing punctuation,
    ``placeholder`` if it is a single repeated digit, and ``wrong`` otherwise. Only invalid rows are shuffled.
    """
    warehouse = Warehouse(spark, source)
    normalized_id = normalize_tax_id(
        "nu_cpf_cnpj", is_company=col("fl_tipo_pessoa") == COMPANY
    )
    records = union_by_name(
        project(
            warehouse.read(table),
            table_name=lit(table),
            record_id=key,
            nu_cpf_cnpj="nu_cpf_cnpj",
            full_id=normalized_id,
        )
        for table, key in RECORD_ID_COLUMNS.items()
    )
    problem = (
        when(isnull("full_id"), "malformed")
        .when(col("full_id").rlike(r"^(.)\1*$"), "placeholder")
        .when(~endswith("full_id", "expected_digits"), "wrong")
    )
    checked = records.filter(all_not_null("nu_cpf_cnpj")).withColumn(
        "expected_digits", expected_check_digits("full_id")
    )
    return (
        checked.withColumn("problem", problem)
        .filter(all_not_null("problem"))
        .distinct()
    )
