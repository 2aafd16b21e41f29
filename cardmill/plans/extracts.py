"""Extract definitions: the source table, row filter and column mapping for each data lake dataset.

An extract filters, unnests and renames. It never cleans values or deduplicates, so the lake mirrors the
sources and each consumer can apply its own rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from cardmill.codes import ACTIVE, APPROVED, DEFAULT_RUN_DATE, YES
from cardmill.errors import UnknownNameError
from cardmill.functions.columns import all_not_null
from cardmill.functions.dates import in_month
from cardmill.functions.money import MONEY
from cardmill.operators.groups import aggregate_by
from cardmill.operators.shaping import (
    add_literal_columns,
    conform_to_schema,
    project,
    explode_structs,
)
from cardmill.plans.insurance import get_insurance_holders, insurance_holders_from_forms
from cardmill.sources.database import Database
from cardmill.sources.schemas import (
    DATE,
    ID,
    INT,
    CREDIT_LIMIT,
    TEXT,
    TIMESTAMP,
    schema,
)
from cardmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ExtractContext:
    """Run parameters for an extract: the business date and the tags identifying this system and loader in the queue."""

    run_date: date = DEFAULT_RUN_DATE
    source_tag: str = "CARD"
    loader_tag: str = "SPARK"


class OutputColumn(NamedTuple):
    """An output column's name and type, and its source column if the name differs."""

    name: str
    data_type: DataType
    source: str | None = None


@dataclass(frozen=True)
class ExtractSpec:
    """The definition of a dataset. Extracts that unnest an array also define a transform for ``flat`` sources."""

    table: str
    columns: list[OutputColumn]
    rows: Callable[[DataFrame, ExtractContext], DataFrame] | None = None
    flat_tables: tuple[str, ...] = ()
    flat_rows: Callable[..., DataFrame] | None = None

    @property
    def schema(self) -> StructType:
        return schema(**{column.name: column.data_type for column in self.columns})

    def apply(self, warehouse: Warehouse, run: ExtractContext) -> DataFrame:
        """Build the dataset from the warehouse's nested or flat source tables."""
        if warehouse.flat and self.flat_rows:
            rows = self.flat_rows(*map(warehouse.read, self.flat_tables))
        else:
            table = warehouse.read(self.table)
            rows = self.rows(table, run) if self.rows else table
        return conform_to_schema(
            project(rows, **{name: source or name for name, _, source in self.columns}),
            self.schema,
        )


def get_purchase_date_ranges(purchases: DataFrame) -> DataFrame:
    """Return each account's last and first approved purchase time. Duplicates affect neither, so they aren't removed."""
    approved = purchases.filter(col("fl_status") == APPROVED)
    return aggregate_by(
        approved,
        "id_conta",
        dt_ultima_compra=F.max("dt_venda"),
        dt_primeira_compra=F.min("dt_venda"),
    )


def _filter_import_enabled(stores: DataFrame) -> DataFrame:
    return stores.filter(col("importar_venda") == YES)


def _with_queue_constants(master: DataFrame, run: ExtractContext) -> DataFrame:
    # Constants required by the queue's consumer, plus two null columns that the feed populates later.
    return add_literal_columns(
        master,
        edi_source=run.source_tag,
        origem=run.source_tag,
        usuinclusao=run.loader_tag,
        palavrachave="CLIENTE",
        pais="BRASIL",
        tipo_integracao="I",
        status_integracao="F",
        id_pessoa_fila=None,
        digcgccpf=None,
    )


# Dataset and column names match those used by the CRM tables and their consumers.
EXTRACTS = {
    "t_anuidade_produto": ExtractSpec(
        table="fee_products",
        columns=[
            OutputColumn("ds_produto", TEXT),
            OutputColumn("id_produto", ID),
            OutputColumn("vl_faturamento_minimo", MONEY),
        ],
    ),
    "t_fatura": ExtractSpec(
        table="invoices",
        rows=lambda invoices, run: invoices.filter(
            in_month("dt_vencimento", run.run_date)
        ),
        columns=[
            OutputColumn("id_fatura", ID),
            OutputColumn("id_conta", ID),
            OutputColumn("dt_vencimento_fatura", DATE, "dt_vencimento"),
            OutputColumn("fl_ativa", TEXT),
            OutputColumn("fl_servico_sms", TEXT, "fl_envia_sms"),
            OutputColumn("vlr_fatura", MONEY, "vl_fatura"),
        ],
    ),
    "t_seguros": ExtractSpec(
        table="enrolments",
        rows=lambda enrolments, _: get_insurance_holders(enrolments),
        flat_tables=("enrolments", "answers", "form_fields"),
        flat_rows=insurance_holders_from_forms,
        columns=[OutputColumn("cpf", TEXT), OutputColumn("id_produto", INT)],
    ),
    "t_venda": ExtractSpec(
        table="purchases",
        rows=lambda purchases, _: get_purchase_date_ranges(purchases),
        columns=[
            OutputColumn("id_conta", ID),
            OutputColumn("dt_ultima_compra", TIMESTAMP),
            OutputColumn("dt_primeira_compra", TIMESTAMP),
        ],
    ),
    "t_pagamento_fatura": ExtractSpec(
        table="payments",
        rows=lambda payments, run: payments.filter(
            in_month("dt_pagamento", run.run_date)
        ),
        columns=[
            OutputColumn("id_fatura", ID),
            OutputColumn("id_conta", ID),
            OutputColumn("dt_pagamento_ult_fatura", DATE, "dt_pagamento"),
            OutputColumn("vlr_pago", MONEY, "vl_pagamento"),
        ],
    ),
    "t_vd_lojas": ExtractSpec(
        table="cities",
        rows=lambda cities, _: _filter_import_enabled(explode_structs(cities, "lojas")),
        flat_tables=("stores",),
        flat_rows=_filter_import_enabled,
        columns=[
            OutputColumn("codigo_loja", INT, "cod_loja"),
            OutputColumn("cnpj", TEXT, "cgc"),
        ],
    ),
    "t_conta": ExtractSpec(
        table="accounts",
        columns=[
            OutputColumn("id_conta", ID),
            OutputColumn("nu_cpf_cnpj", TEXT),
            OutputColumn("tx_status_conta", TEXT, "ds_status_conta"),
            OutputColumn("tx_status_cartao", TEXT, "ds_status_cartao"),
            OutputColumn("tx_motivo_bloqueio", TEXT, "ds_motivo_bloqueio_cartao"),
            OutputColumn("id_produto", ID),
            OutputColumn("tx_descricao_produto", TEXT, "nm_produto"),
            OutputColumn("qtd_dias_atraso", INT, "nu_dias_atraso"),
            OutputColumn("vl_absoluto_limite", MONEY, "vl_limite"),
            OutputColumn("vl_fatura_ativa", MONEY),
            OutputColumn("renda", MONEY, "vl_renda_titular"),
            OutputColumn("cnpj", TEXT, "nu_cnpj_origem_comercial"),
            OutputColumn("tx_loja_origem", TEXT, "nm_origem_comercial"),
        ],
    ),
    "t_cliente": ExtractSpec(
        table="registrations",
        columns=[
            OutputColumn("id_conta", ID),
            OutputColumn("status", TEXT, "fl_status_analise"),
            OutputColumn("cpfcnpj", TEXT, "nu_cpf_cnpj"),
            OutputColumn("escolaridade", TEXT, "ds_escolaridade"),
            OutputColumn("estadocivil", TEXT, "ds_estado_civil"),
            OutputColumn("cmpltologradouro", TEXT, "ds_complemento"),
            OutputColumn("dt_cadastro", TEXT),
        ],
    ),
    "t_parcelamento_fatura": ExtractSpec(
        table="instalment_plans",
        rows=lambda plans, _: plans.filter(col("fl_status") == ACTIVE),
        columns=[OutputColumn("id_conta", ID), OutputColumn("fl_status", TEXT)],
    ),
    "t_fat_limite": ExtractSpec(
        table="credit_limits",
        columns=[
            OutputColumn("id_conta", ID),
            OutputColumn("vlr_absoluto_limite", CREDIT_LIMIT, "vl_limite"),
            OutputColumn("vlr_limite_utilizado", CREDIT_LIMIT, "vl_devedor_contabil"),
            OutputColumn("vlr_limite_disponivel", CREDIT_LIMIT, "disponivel_rotativo"),
        ],
    ),
    "t_cliente_gold": ExtractSpec(
        table="customer_master",
        rows=_with_queue_constants,
        columns=[
            OutputColumn("id_pessoa_fila", ID),
            OutputColumn("edi_source", TEXT),
            OutputColumn("nomerazao", TEXT, "nm_cliente"),
            OutputColumn("fantasia", TEXT, "nm_cliente"),
            OutputColumn("email", TEXT, "ds_email"),
            OutputColumn("palavrachave", TEXT),
            OutputColumn("pais", TEXT),
            OutputColumn("uf", TEXT, "cd_uf"),
            OutputColumn("bairro", TEXT, "nm_bairro"),
            OutputColumn("logradouro", TEXT, "nm_logradouro"),
            OutputColumn("cep", TEXT, "nu_cep"),
            OutputColumn("nrologradouro", TEXT, "nu_endereco"),
            OutputColumn("cpf_cnpj", TEXT, "nu_cpf_cnpj"),
            OutputColumn("digcgccpf", ID),
            OutputColumn("dtanascfund", TEXT, "dt_nascimento"),
            OutputColumn("origem", TEXT),
            OutputColumn("usuinclusao", TEXT),
            OutputColumn("sexo", TEXT, "fl_sexo"),
            OutputColumn("cidade", TEXT, "nm_cidade"),
            OutputColumn("fisicajuridica", TEXT, "fl_tipo_pessoa"),
            OutputColumn("inscricaorg", TEXT, "nu_rg"),
            OutputColumn("id_conta", ID),
            OutputColumn("tipo_integracao", TEXT),
            OutputColumn("status_integracao", TEXT),
        ],
    ),
    "t_cliente_cadastro": ExtractSpec(
        table="registrations",
        columns=[
            OutputColumn("dtainclusao", TEXT, "dt_cadastro"),
            OutputColumn("id_conta", ID),
        ],
    ),
    "t_telefone": ExtractSpec(
        table="phones",
        columns=[
            OutputColumn("id_conta", ID),
            OutputColumn("fone_celular", TEXT, "telefone_celular"),
        ],
    ),
    "t_gecidade": ExtractSpec(
        table="cities",
        rows=lambda cities, _: cities.filter(all_not_null("codmunicipio")),
        columns=[
            OutputColumn("seqcidade", ID),
            OutputColumn("cepinicial", INT),
            OutputColumn("cepfinal", INT),
            OutputColumn("cidade", TEXT),
        ],
    ),
    "t_dependentes": ExtractSpec(
        table="accounts",
        rows=lambda accounts, _: explode_structs(accounts, "dependentes", "id_conta"),
        flat_tables=("dependents",),
        flat_rows=lambda dependents: dependents,
        columns=[
            OutputColumn("id_dependente", ID),
            OutputColumn("id_conta", ID),
            OutputColumn("nomerazao", TEXT, "nm_dependente"),
            OutputColumn("dtainclusao", DATE, "dt_cadastro"),
            OutputColumn("dtanascfund", DATE, "dt_nascimento"),
            OutputColumn("status", TEXT, "fl_status"),
            OutputColumn("sexo", TEXT, "fl_sexo"),
            OutputColumn("cpfcnpj", TEXT, "nu_cpf"),
        ],
    ),
}


def get_extract(name: str) -> ExtractSpec:
    if name not in EXTRACTS:
        raise UnknownNameError(
            f"unknown extract {name!r}; known are {', '.join(EXTRACTS)}"
        )
    return EXTRACTS[name]


def run_extract(
    warehouse: Warehouse, name: str, run: ExtractContext = ExtractContext()
) -> DataFrame:
    """Build a dataset directly from its source, bypassing the lake."""
    return get_extract(name).apply(warehouse, run)


def run_extracts(
    warehouse: Warehouse, names: Iterable[str], run: ExtractContext
) -> dict[str, DataFrame]:
    """Build several datasets directly from their sources and return them keyed by name."""
    return {name: run_extract(warehouse, name, run) for name in names}


def extract_key_pool(database: Database, table: str) -> DataFrame:
    """Read the queue keys allocated by a database sequence. They are target-side state and aren't stored in the lake."""
    return conform_to_schema(
        database.read(table, split_by="id_fila"), schema(id_fila=ID)
    )


def extract_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Extract account attributes with the column names used by the card snapshot."""
    return run_extract(Warehouse(spark, source), "t_conta")


def extract_month_invoices(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract invoices due in the run date's month, including those due after the run date."""
    return run_extract(Warehouse(spark, source), "t_fatura", ExtractContext(run_date))


def extract_month_payments(
    spark: SparkSession, source: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract payments dated in the run date's month, regardless of invoice due date."""
    return run_extract(
        Warehouse(spark, source), "t_pagamento_fatura", ExtractContext(run_date)
    )


def extract_insurance_holders(spark: SparkSession, source: str) -> DataFrame:
    """Extract the holder's tax id and the product for each active insurance enrolment."""
    return run_extract(Warehouse(spark, source), "t_seguros")


def extract_purchase_span(spark: SparkSession, source: str) -> DataFrame:
    """Extract each account's last and first approved purchase time over the full history."""
    return run_extract(Warehouse(spark, source), "t_venda")


def extract_customer_master(spark: SparkSession, source: str) -> DataFrame:
    """Extract the customer master in the queue table's schema."""
    return run_extract(Warehouse(spark, source), "t_cliente_gold")


def extract_customer_profile(spark: SparkSession, source: str) -> DataFrame:
    """Extract the credit review status, education level and marital status of each registration."""
    return run_extract(Warehouse(spark, source), "t_cliente")


def extract_registrations(spark: SparkSession, source: str) -> DataFrame:
    """Extract each registration's account id and unparsed timestamp string."""
    return run_extract(Warehouse(spark, source), "t_cliente_cadastro")


def extract_phones(spark: SparkSession, source: str) -> DataFrame:
    """Extract each account's mobile numbers without normalizing them."""
    return run_extract(Warehouse(spark, source), "t_telefone")


def extract_active_instalments(spark: SparkSession, source: str) -> DataFrame:
    """Extract the active instalment plans."""
    return run_extract(Warehouse(spark, source), "t_parcelamento_fatura")


def extract_credit_limits(spark: SparkSession, source: str) -> DataFrame:
    """Extract the total, used and available credit limits as stored in the warehouse."""
    return run_extract(Warehouse(spark, source), "t_fat_limite")


def extract_stores(spark: SparkSession, source: str) -> DataFrame:
    """Extract the code and tax id of each store with purchase import enabled."""
    return run_extract(Warehouse(spark, source), "t_vd_lojas")


def extract_dependents(spark: SparkSession, source: str) -> DataFrame:
    """Extract each account's additional cardholders, regardless of status."""
    return run_extract(Warehouse(spark, source), "t_dependentes")
