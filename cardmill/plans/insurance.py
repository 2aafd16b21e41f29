"""Derive insurance holders and flags. An enrolment's holder is identified only in its form answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardmill.codes import (
    DENTAL_PRODUCT,
    HOLDER_TAX_ID_FIELD,
    INSURANCE_PRODUCTS,
    INVOICE_PROTECTION_PRODUCTS,
    ACTIVE_ENROLMENT_STATUSES,
)
from cardmill.operators.joins import flag_exists_by_category, join_attribute
from cardmill.operators.shaping import project, explode_structs
from cardmill.operators.skew import repartition_unless_skewed, get_table_hot_keys


def filter_active_enrolments(enrolments: DataFrame) -> DataFrame:
    """Return the active enrolments in the insurance products tracked by the CRM."""
    return enrolments.filter(
        col("ds_status").isin(*ACTIVE_ENROLMENT_STATUSES)
        & col("id_produto").isin(*INSURANCE_PRODUCTS)
    )


def get_insurance_holders(enrolments: DataFrame) -> DataFrame:
    """Return raw ``(cpf, id_produto)`` rows for the holder answers of active enrolments, including duplicates."""
    answers = explode_structs(
        filter_active_enrolments(enrolments), "respostas", "id_produto"
    )
    holders = answers.filter(col("ds_codigo") == HOLDER_TAX_ID_FIELD)
    return project(holders, cpf="vl_resposta", id_produto="id_produto")


def insurance_holders_from_forms(
    enrolments: DataFrame, answers: DataFrame, fields: DataFrame
) -> DataFrame:
    """Like ``get_insurance_holders``, for a source that stores answers and form fields in separate tables."""
    is_holder = col("ds_codigo") == HOLDER_TAX_ID_FIELD
    holders = join_attribute(
        filter_active_enrolments(enrolments),
        answers,
        fields,
        "id_adesao",
        "id_campo",
        is_holder,
    )
    return project(holders, cpf="vl_resposta", id_produto="id_produto")


def with_insurance_flags(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Deduplicate accounts and add flags for any insurance, dental cover and invoice protection.

    A holder's tax id must match ``nu_cpf_cnpj`` exactly. The join key can be skewed because many accounts can
    share a null or placeholder tax id.
    """
    product = col("id_produto")
    categories = {
        "fl_possui_seguros": lit(True),
        "fl_possui_odonto": product == DENTAL_PRODUCT,
        "fl_possui_fatura_garantida": product.isin(*INVOICE_PROTECTION_PRODUCTS),
    }
    holders = holders.withColumnRenamed("cpf", "nu_cpf_cnpj")
    hot_keys = get_table_hot_keys("nu_cpf_cnpj", accounts)
    deduplicated = repartition_unless_skewed(
        accounts, "nu_cpf_cnpj", hot_keys
    ).distinct()
    return flag_exists_by_category(
        deduplicated, holders, "nu_cpf_cnpj", categories, hot_keys
    )
