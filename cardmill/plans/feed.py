"""Build the customer feed: recently registered customers, formatted for the CRM's intake queue."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when

from cardmill.codes import FEED_LOOKBACK_DAYS
from cardmill.functions.columns import ColumnOrName, all_not_null
from cardmill.functions.dates import parse_date, parse_day_of_time, within_lookback
from cardmill.functions.identifiers import is_tax_id, split_tax_id
from cardmill.operators.joins import join_on, build_prefilter
from cardmill.operators.shaping import add_literal_columns, truncate_to_widths
from cardmill.operators.skew import (
    JoinSkew,
    detect_join_skew,
    repartition_unless_skewed,
)
from cardmill.plans.contacts import top_phones
from cardmill.running import run_concurrently
from cardmill.sources.schemas import DATE, ID, TEXT, schema

FEED_EXTRACTS = ("t_cliente_gold", "t_cliente_cadastro", "t_telefone")
QUEUE_KEY = "id_pessoa_fila"

# Queue table schema, in column order, and the maximum widths of columns that are narrower than their source.
FEED_SCHEMA = schema(
    id_pessoa_fila=ID,
    edi_source=TEXT,
    nomerazao=TEXT,
    fantasia=TEXT,
    email=TEXT,
    palavrachave=TEXT,
    pais=TEXT,
    uf=TEXT,
    bairro=TEXT,
    logradouro=TEXT,
    cep=TEXT,
    nrologradouro=TEXT,
    cpf_cnpj=TEXT,
    digcgccpf=ID,
    dtanascfund=DATE,
    origem=TEXT,
    usuinclusao=TEXT,
    sexo=TEXT,
    cidade=TEXT,
    fisicajuridica=TEXT,
    inscricaorg=TEXT,
    tipo_integracao=TEXT,
    status_integracao=TEXT,
    dtainclusao=DATE,
    data_selecao=DATE,
    nrocgccpf=ID,
    foneddd1=TEXT,
    fonenro1=TEXT,
    foneddd2=TEXT,
    fonenro2=TEXT,
)
QUEUE_WIDTHS = {"bairro": 50, "cidade": 30, "logradouro": 80}

# Rejected rows keep their raw values so that they can be traced and fixed at the source.
QUARANTINE_SCHEMA = schema(
    id_conta=ID,
    reason=TEXT,
    dtainclusao=TEXT,
    dtanascfund=TEXT,
    cpf_cnpj=TEXT,
    data_selecao=DATE,
)


def bad_registration_time(text: ColumnOrName) -> Column:
    return all_not_null(text) & parse_day_of_time(text).isNull()


def bad_birth_date(text: ColumnOrName) -> Column:
    return all_not_null(text) & parse_date(text).isNull()


def bad_tax_id(text: ColumnOrName) -> Column:
    return all_not_null(text) & ~is_tax_id(text)


def may_be_in_lookback(run_date: date, lookback_days: int) -> Column:
    """Check whether a registration is in the lookback window. Unparseable timestamps match until they are fixed."""
    is_recent = within_lookback(
        parse_day_of_time("dtainclusao"), run_date, lookback_days
    )
    return coalesce(is_recent, all_not_null("dtainclusao"))


def validate_new_customers(
    extracts: Mapping[str, DataFrame],
    run_date: date,
    lookback_days: int = FEED_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the feed's candidate rows with a rejection ``reason``, which is null for valid rows.

    The result has one row per distinct pair of master row and registration that may be in the lookback window.
    Only accounts with a phone row are included.
    """
    master = extracts["t_cliente_gold"]
    registrations = extracts["t_cliente_cadastro"].filter(
        may_be_in_lookback(run_date, lookback_days)
    )
    prefilter = build_prefilter(registrations.select("id_conta"))
    skew, phones = run_concurrently(
        master.sparkSession,
        lambda: detect_join_skew("id_conta", prefilter(master), registrations),
        lambda: top_phones(prefilter(extracts["t_telefone"])).drop(
            "fone_celular_1", "fone_celular_2"
        ),
    )
    _, registration_hot_keys = skew.tables
    deduplicated = repartition_unless_skewed(
        registrations, "id_conta", registration_hot_keys
    ).distinct()
    with_phones = join_on(
        deduplicated, phones, "id_conta", hot_left=registration_hot_keys
    )
    customers = join_customer_master(with_phones, prefilter(master), skew)
    return add_literal_columns(customers, data_selecao=run_date).withColumn(
        "reason", _rejection_reason()
    )


def join_customer_master(
    recent_accounts: DataFrame, master: DataFrame, skew: JoinSkew
) -> DataFrame:
    """Join recent accounts to their distinct master rows, using the ``skew`` from ``detect_join_skew``.

    The master is wide and mostly holds old accounts, so it is deduplicated after the join has filtered it.
    If there are hot keys, it is also deduplicated before the join to limit fan-out.
    """
    [(master_hot_keys, recent_hot_keys)] = skew.joins
    if master_hot_keys or recent_hot_keys:
        master = master.distinct()
    return join_on(
        master,
        recent_accounts,
        "id_conta",
        hot_left=master_hot_keys,
        hot_right=recent_hot_keys,
    ).distinct()


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the candidate rows to quarantine."""
    return validated.filter(all_not_null("reason"))


def build_queue_records(validated: DataFrame) -> DataFrame:
    """Convert accepted rows to the queue's column types and widths, without assigning the queue key.

    The account id and full registration timestamp are kept alongside the queue columns to distinguish the rows.
    """
    base_number, check_digits = split_tax_id("cpf_cnpj")
    parsed_columns = {
        "dt_cadastro": col("dtainclusao"),
        "dtainclusao": parse_day_of_time("dtainclusao"),
        "dtanascfund": parse_date("dtanascfund"),
        "nrocgccpf": base_number,
        "digcgccpf": check_digits,
    }
    accepted = validated.filter(col("reason").isNull()).drop("reason", QUEUE_KEY)
    return truncate_to_widths(accepted.withColumns(parsed_columns), QUEUE_WIDTHS)


def _rejection_reason() -> Column:
    errors = (
        when(bad_registration_time("dtainclusao"), "malformed registration date"),
        when(bad_birth_date("dtanascfund"), "malformed birth date"),
        when(bad_tax_id("cpf_cnpj"), "malformed tax id"),
    )
    return nullif(concat_ws("; ", *errors), lit(""))
