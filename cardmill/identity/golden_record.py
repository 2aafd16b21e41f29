"""Consolidation of duplicate and conflicting customer master rows into one golden record per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, nullif, struct, trim, when

from cardmill.codes import PLACEHOLDER_BIRTH_DATE
from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import parse_date
from cardmill.functions.identifiers import null_if_empty, plain_tax_id
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import find_hot_keys, repartition_unless_skewed
from cardmill.sources.warehouse import Warehouse

# Maps address fields to source columns. The field order determines how addresses are compared.
ADDRESS_COLUMN_MAP = {
    "cep": "nu_cep",
    "cidade": "nm_cidade",
    "logradouro": "nm_logradouro",
    "nrologradouro": "nu_endereco",
}


def customer_golden_record(spark: SparkSession, source: str) -> DataFrame:
    """Return one record per person with their name, email, birth date, postal address and account count.

    Survivorship rules: each attribute comes from the most recently registered account where it is non-null, with
    ties broken by highest account id. Within an account, the maximum value is used. An address requires a postal
    code and is taken from a single row, so that fields from different addresses are never mixed.
    """
    warehouse = Warehouse(spark, source)
    master = warehouse.read("customer_master").filter(all_not_null("id_conta"))
    address = struct(
        *(
            _trim_to_null(column).alias(field)
            for field, column in ADDRESS_COLUMN_MAP.items()
        )
    )
    attributes = {
        "nomerazao": _trim_to_null("nm_cliente"),
        "email": when(col("ds_email").contains("@"), _trim_to_null("ds_email")),
        "dtanascfund": nullif(
            parse_date(_trim_to_null("dt_nascimento")), lit(PLACEHOLDER_BIRTH_DATE)
        ),
        "address": when(all_not_null(_trim_to_null("nu_cep")), address),
    }
    hot_keys = find_hot_keys(master, "id_conta")
    df = project(
        master, "id_conta", id_pessoa=plain_tax_id("nu_cpf_cnpj"), **attributes
    ).filter(all_not_null("id_pessoa"))
    accounts = aggregate_by(
        repartition_unless_skewed(df, "id_conta", hot_keys),
        "id_conta",
        "id_pessoa",
        **{name: F.max(name) for name in attributes},
    )
    latest_registrations = aggregate_by(
        warehouse.read("registrations"), "id_conta", loaded=F.max("dt_carga")
    )
    precedence = struct("loaded", "id_conta")
    persons = aggregate_by(
        join_on(accounts, latest_registrations, "id_conta", "left", hot_left=hot_keys),
        "id_pessoa",
        accounts=count("*"),
        **{
            name: max_by(name, when(all_not_null(name), precedence))
            for name in attributes
        },
    )
    return persons.select("*", "address.*").drop("address")


def _trim_to_null(column: str) -> Column:
    return null_if_empty(trim(column))
