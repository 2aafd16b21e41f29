"""Insurance penetration and premium reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    transform,
    trim,
    upper,
)

from cardmill.codes import PREMIUM_FIELD, SALES_CHANNEL_FIELD
from cardmill.functions.money import parse_money, total
from cardmill.operators.groups import aggregate_by
from cardmill.operators.shaping import project
from cardmill.plans.insurance import (
    get_insurance_holders,
    filter_active_enrolments,
    with_insurance_flags,
)
from cardmill.sources.warehouse import Warehouse


def insurance_penetration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of insured accounts by card product and origin store, with subtotals and a grand total."""
    warehouse = Warehouse(spark, source)
    accounts = project(
        warehouse.read("accounts"),
        "id_conta",
        "nu_cpf_cnpj",
        "id_produto",
        tx_loja_origem="nm_origem_comercial",
    )
    level = get(
        lit(["product_store", "product", "store", "all"]), grouping_id().cast("int")
    )
    counts = (
        with_insurance_flags(
            accounts, get_insurance_holders(warehouse.read("enrolments"))
        )
        .cube("id_produto", "tx_loja_origem")
        .agg(
            level.alias("group_level"),
            count("*").alias("accounts"),
            F.sum("fl_possui_seguros").alias("insured"),
            F.sum("fl_possui_odonto").alias("dental"),
        )
    )
    columns = (
        "group_level",
        "id_produto",
        "tx_loja_origem",
        "accounts",
        "insured",
        "dental",
    )
    return project(counts, *columns, insured_share=col("insured") / col("accounts"))


def insurance_premiums(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate active enrolments and their premiums by insurance product and sales channel.

    ``unpriced`` counts enrolments with a missing or unparseable premium. If a field has multiple answers,
    the maximum value is used.
    """
    enrolments = project(
        filter_active_enrolments(Warehouse(spark, source).read("enrolments")),
        "id_adesao",
        "id_produto",
        channel=array_max(
            transform(
                _answer_values(SALES_CHANNEL_FIELD), lambda text: upper(trim(text))
            )
        ),
        premium=array_max(transform(_answer_values(PREMIUM_FIELD), parse_money)),
    )
    return aggregate_by(
        enrolments.distinct(),
        "id_produto",
        "channel",
        enrolments=count("*"),
        unpriced=count_if(col("premium").isNull()),
        premiums=total("premium"),
    )


def _answer_values(field: str) -> Column:
    return F.filter("respostas", lambda answer: answer["ds_codigo"] == field)[
        "vl_resposta"
    ]
