"""Declared schemas of the source tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardmill.functions.money import MONEY

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
CREDIT_LIMIT = DecimalType(18, 4)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with the given columns appended."""
    return StructType(base.fields + schema(**columns).fields)


DEPENDENT_SCHEMA = schema(
    id_dependente=ID,
    nm_dependente=TEXT,
    dt_cadastro=DATE,
    dt_nascimento=DATE,
    fl_status=TEXT,
    fl_sexo=TEXT,
    nu_cpf=TEXT,
)
ANSWER_SCHEMA = schema(id_campo=INT, ds_codigo=TEXT, vl_resposta=TEXT)
STORE_SCHEMA = schema(cod_loja=INT, cgc=TEXT, importar_venda=TEXT)

SOURCE_SCHEMAS = {
    "accounts": schema(
        id_conta=ID,
        nu_cpf_cnpj=TEXT,
        ds_status_conta=TEXT,
        ds_status_cartao=TEXT,
        ds_motivo_bloqueio_cartao=TEXT,
        id_produto=ID,
        nm_produto=TEXT,
        nu_dias_atraso=INT,
        vl_limite=MONEY,
        vl_fatura_ativa=MONEY,
        vl_renda_titular=MONEY,
        nu_cnpj_origem_comercial=TEXT,
        nm_origem_comercial=TEXT,
        dependentes=ArrayType(DEPENDENT_SCHEMA),
    ),
    "invoices": schema(
        id_fatura=ID,
        id_conta=ID,
        dt_vencimento=DATE,
        fl_ativa=TEXT,
        fl_envia_sms=TEXT,
        vl_fatura=MONEY,
    ),
    "payments": schema(
        id_pagamento_fatura=ID,
        id_fatura=ID,
        id_conta=ID,
        dt_pagamento=DATE,
        vl_pagamento=MONEY,
        dt_carga=TIMESTAMP,
    ),
    "purchases": schema(
        id_venda=ID,
        id_conta=ID,
        dt_venda=TIMESTAMP,
        fl_status=TEXT,
        vl_venda=MONEY,
        cod_loja=INT,
        dt_carga=TIMESTAMP,
    ),
    "credit_limits": schema(
        id_conta=ID,
        vl_limite=CREDIT_LIMIT,
        vl_devedor_contabil=CREDIT_LIMIT,
        disponivel_rotativo=CREDIT_LIMIT,
    ),
    "instalment_plans": schema(id_conta=ID, fl_status=TEXT),
    "enrolments": schema(
        id_adesao=ID, id_produto=INT, ds_status=TEXT, respostas=ArrayType(ANSWER_SCHEMA)
    ),
    "customer_master": schema(
        id_conta=ID,
        nm_cliente=TEXT,
        ds_email=TEXT,
        cd_uf=TEXT,
        nm_bairro=TEXT,
        nm_logradouro=TEXT,
        nu_cep=TEXT,
        nu_endereco=TEXT,
        nu_cpf_cnpj=TEXT,
        dt_nascimento=TEXT,
        fl_sexo=TEXT,
        nm_cidade=TEXT,
        fl_tipo_pessoa=TEXT,
        nu_rg=TEXT,
    ),
    "registrations": schema(
        id_conta=ID,
        dt_cadastro=TEXT,
        fl_status_analise=TEXT,
        nu_cpf_cnpj=TEXT,
        ds_escolaridade=TEXT,
        ds_estado_civil=TEXT,
        ds_complemento=TEXT,
        dt_carga=TIMESTAMP,
    ),
    "phones": schema(id_conta=ID, telefone_celular=TEXT),
    "fee_products": schema(id_produto=ID, ds_produto=TEXT, vl_faturamento_minimo=MONEY),
    "cities": schema(
        seqcidade=ID,
        cepinicial=INT,
        cepfinal=INT,
        cidade=TEXT,
        codmunicipio=INT,
        lojas=ArrayType(STORE_SCHEMA),
    ),
    "business_applications": schema(
        id_proposta=ID, nm_cliente=TEXT, nu_cpf_cnpj=TEXT, fl_tipo_pessoa=TEXT
    ),
}

# Relational sources have no array columns, so the array elements are normalized into four additional tables.
FLAT_SCHEMAS = {
    **{
        table: StructType(
            [
                field
                for field in source_schema
                if not isinstance(field.dataType, ArrayType)
            ]
        )
        for table, source_schema in SOURCE_SCHEMAS.items()
    },
    "stores": STORE_SCHEMA,
    "dependents": extend_schema(DEPENDENT_SCHEMA, id_conta=ID),
    "answers": schema(id_adesao=ID, id_campo=INT, vl_resposta=TEXT),
    "form_fields": schema(id_campo=INT, ds_codigo=TEXT),
}
