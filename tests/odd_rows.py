"""Small source tables with many nulls, duplicate rows, duplicate keys, ties and boundary values.

All names, tax ids, phone numbers and addresses are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

Row = dict[str, object]

NUM_ACCOUNTS = 60
NUM_INVOICES = 300

TAX_IDS = [
    *(f"{number:011}" for number in range(1201, 1221)),
    *(
        "00900800000100",
        "000.000.012-01",
        "1202",
        "00000001203 ",
        "",
        "0",
        "7",
        "9" * 20,
        "9" * 21,
        "１２",
        "12\n",
    ),
]
NAMES = [
    "Ana Lima",
    " ana  LIMA ",
    "Ana Lina",
    "Anna Limas",
    "Ána Lima",
    "Bo",
    "B",
    "",
    "  ",
    "Zé 😀 Vaz",
    "Zé Vaz",
]
EMAILS = [
    *(f"p{number}@example.com" for number in range(60)),
    " P1@Example.com ",
    "no-mail",
    "",
]
PHONES = [
    *(f"1190000{number:04}" for number in range(150)),
    *(
        "01900000001",
        "999",
        "",
        "(11) 90000-0001",
        "5511900000001",
        "😀1900000001",
        "1130000001",
    ),
]
BIRTH_DATES = [
    *["1980-01-05"] * 4,
    *(
        "1980-1-5",
        "1992-02-29",
        "1993-02-29",
        "05/01/1980",
        "1980-01-05 00:00:00",
        "1900-01-01",
        "",
        " 1980-01-05",
    ),
]
REGISTRATION_TIMES = [
    *(f"2023-06-{day} 09:30:00" for day in range(9, 17)),
    *(
        "2023-06-13",
        "2023-06-13T23:59:59.9",
        "2023-6-14",
        "2023-6-1 10:00:00",
        "2023-06-31 09:00:00",
    ),
    *(
        "2023-03-11 08:00:00",
        "2023-05-31 23:59:59",
        "2022-12-31",
        "2024-01-01",
        "14/06/2023",
        "pendente",
        "",
    ),
]
DAYS = [
    date.fromisoformat(day)
    for day in """2022-06-10 2022-12-31 2023-01-01 2023-03-16 2023-03-17 2023-04-15 2023-04-16 2023-04-30 2023-05-01
    2023-05-15 2023-05-16 2023-05-31 2023-06-01 2023-06-10 2023-06-14 2023-06-15 2023-06-16 2023-06-25 2023-06-26
    2023-06-30 2023-07-01""".split()
]
# Covers both DST transitions in the test session's time zone: the skipped hour and the repeated hour.
PURCHASE_TIMES = [
    datetime.fromisoformat(time)
    for time in """2022-11-06T00:50 2023-03-12T01:50 2023-03-17T23:50 2023-05-21T23:50 2023-05-31T23:50
    2023-06-09T00:00 2023-06-15T23:50 2023-06-19T23:50""".split()
]
LOAD_TIMES = [
    datetime.fromisoformat(time)
    for time in """2022-12-31T23:59:59 2023-01-01 2023-05-31T23:59:59 2023-06-01 2023-06-11T08:00 2023-06-12T12:34:59
    2023-06-12T12:35 2023-06-13 2023-06-14T12:35 2023-06-15 2023-06-15T12:35 2023-06-17""".split()
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-20", "0.01", "10", "50", "50", "60", "100", "9999999.99")
]
CREDIT_LIMITS = [
    Decimal(text)
    for text in (
        "0",
        "-0.005",
        "0.005",
        "0.015",
        "-1.235",
        "100",
        "100.0049",
        "250.1251",
        "50",
    )
]
ADDRESS_PARTS = [
    "Centro",
    "",
    "a" * 30,
    "é" * 16,
    "🏠" * 51,
    'Rua "A"\n' * 11,
    "b" * 3000,
]
FORM_FIELDS = [
    *["contratante.dadosPessoais.cpf"] * 3,
    *("beneficiario.dadosPessoais.cpf", "plano.valorPremio", "venda.canal"),
]
STORE_TAX_IDS = ["00000000000191", "00000000000272", "00000000000353"]


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every source table.

    Only the source guarantees hold: ids are non-null, and rows with the same id are exact duplicates.
    """
    rng = random.Random(seed)

    def choice_or_null(*values: object) -> object:
        return None if rng.random() < 0.1 else rng.choice(values)

    def skewed_account_id(hot_key: int) -> object:
        return (
            hot_key
            if rng.random() < 1 / 3
            else choice_or_null(*range(NUM_ACCOUNTS + 5))
        )

    def random_array(make_element: Callable[[], Row]) -> object:
        return choice_or_null(
            [choice_or_null(make_element()) for _ in range(rng.randrange(4))]
        )

    def generate_with_duplicates(
        count: int, make_row: Callable[[int], Row]
    ) -> list[Row]:
        rows = [make_row(index) for index in range(count)]
        rows += rng.choices(rows, k=count // 5) + [rows[0]] * (count // 5)
        return rng.sample(rows, len(rows))

    def random_purchase_time() -> object:
        minutes = rng.choice([0, 5, 10, 20, 30, 40, 70, 80])
        seconds = rng.choice([0, 0, 0, 1])
        return choice_or_null(
            rng.choice(PURCHASE_TIMES) + timedelta(minutes=minutes, seconds=seconds)
        )

    def make_dependent() -> Row:
        return {
            "id_dependente": choice_or_null(1, 2),
            "fl_status": choice_or_null("A", "A", "A", "a"),
            "nu_cpf": choice_or_null(*TAX_IDS, "55"),
        }

    def make_answer() -> Row:
        code = choice_or_null(*FORM_FIELDS)
        value = (
            choice_or_null(*TAX_IDS[10:])
            if code and code.endswith("cpf")
            else choice_or_null("9.90", " 12,5", "isento", "loja ")
        )
        return {
            "id_campo": choice_or_null(1, 2),
            "ds_codigo": code,
            "vl_resposta": value,
        }

    def make_store() -> Row:
        return {
            "cod_loja": choice_or_null(1, 2, 3),
            "cgc": choice_or_null(*STORE_TAX_IDS),
            "importar_venda": choice_or_null("S", "S", "s"),
        }

    def make_account(index: int) -> Row:
        return {
            "id_conta": index,
            "nu_cpf_cnpj": choice_or_null(*TAX_IDS, *["00900800000100"] * 10),
            "ds_status_conta": choice_or_null("NORMAL", "Normal"),
            "ds_status_cartao": choice_or_null(
                "ATIVO", "ATIVO", "ATIVO", "ATIVO ", "BLOQUEADO"
            ),
            "id_produto": choice_or_null(11, 11, 12, 13, 19),
            "nu_dias_atraso": choice_or_null(0, 0, 0, 7),
            "vl_limite": choice_or_null(*AMOUNTS),
            "vl_fatura_ativa": choice_or_null(*AMOUNTS),
            "vl_renda_titular": choice_or_null(*AMOUNTS),
            "nu_cnpj_origem_comercial": choice_or_null(*STORE_TAX_IDS),
            "nm_origem_comercial": choice_or_null("LOJA A", "Loja A", ""),
            "dependentes": random_array(make_dependent),
        }

    def make_invoice(index: int) -> Row:
        return {
            "id_fatura": index,
            "id_conta": skewed_account_id(hot_key=1),
            "dt_vencimento": date(2023, 6, 10) if index == 0 else choice_or_null(*DAYS),
            "fl_ativa": choice_or_null("S", "s", "N"),
            "fl_envia_sms": choice_or_null("S", "S ", "N"),
            "vl_fatura": choice_or_null(*AMOUNTS),
        }

    def make_payment(index: int) -> Row:
        return {
            "id_pagamento_fatura": 3 * index,
            "id_fatura": (
                0 if index % 3 == 0 else choice_or_null(*range(NUM_INVOICES + 9))
            ),
            "id_conta": skewed_account_id(hot_key=1),
            "dt_pagamento": choice_or_null(*DAYS),
            "vl_pagamento": choice_or_null(*AMOUNTS),
            "dt_carga": rng.choice(LOAD_TIMES),
        }

    def make_purchase(index: int) -> Row:
        return {
            "id_venda": index,
            "id_conta": skewed_account_id(hot_key=1),
            "dt_venda": random_purchase_time(),
            "fl_status": choice_or_null("A", "A", "A", "a", "N"),
            "vl_venda": choice_or_null(*AMOUNTS),
            "cod_loja": choice_or_null(1, 1, 2, 9),
            "dt_carga": rng.choice(LOAD_TIMES),
        }

    def make_credit_limit(_: int) -> Row:
        amounts = {
            name: choice_or_null(*CREDIT_LIMITS)
            for name in ("vl_limite", "vl_devedor_contabil", "disponivel_rotativo")
        }
        return {"id_conta": skewed_account_id(hot_key=1), **amounts}

    def make_enrolment(index: int) -> Row:
        status = choice_or_null(
            "ATIVA",
            "INCONSISTENTE",
            "PENDENTE_CONFIRMACAO_PROVEDOR",
            "ativa",
            "CANCELADA",
        )
        return {
            "id_adesao": index,
            "id_produto": choice_or_null(*range(7)),
            "ds_status": status,
            "respostas": random_array(make_answer),
        }

    def make_customer(_: int) -> Row:
        return {
            "id_conta": skewed_account_id(hot_key=2),
            "nm_cliente": choice_or_null(*NAMES),
            "ds_email": choice_or_null(*EMAILS, *["none@example.com"] * 80),
            "nm_bairro": choice_or_null(*ADDRESS_PARTS),
            "nm_logradouro": choice_or_null(*ADDRESS_PARTS),
            "nm_cidade": choice_or_null(*ADDRESS_PARTS),
            "nu_cep": choice_or_null(
                "00019999",
                "20000",
                "00020-001",
                "99999999",
                "123456789",
                "-",
                "SEM CEP",
                "20000 ",
            ),
            "nu_cpf_cnpj": choice_or_null(
                *TAX_IDS, *(f"{number:011}" for number in range(100))
            ),
            "dt_nascimento": choice_or_null(*BIRTH_DATES),
            "fl_tipo_pessoa": choice_or_null("F", "J"),
        }

    def make_registration(_: int) -> Row:
        return {
            "id_conta": skewed_account_id(hot_key=2),
            "dt_cadastro": choice_or_null(*REGISTRATION_TIMES),
            "fl_status_analise": choice_or_null("A", "A", "A", "P"),
            "nu_cpf_cnpj": choice_or_null(*TAX_IDS),
            "ds_escolaridade": choice_or_null("MÉDIO"),
            "ds_complemento": choice_or_null("", "", "￮", "😀"),
            "dt_carga": rng.choice(LOAD_TIMES),
        }

    def make_city(index: int) -> Row:
        bounds = (-5, 0, 19_999, 20_000, 20_001, 60_000, 99_999_999, 2**31 - 1)
        return {
            "seqcidade": index,
            "cepinicial": choice_or_null(*bounds),
            "cepfinal": choice_or_null(*bounds),
            "cidade": choice_or_null(f"CIDADE {index}"),
            "codmunicipio": choice_or_null(index),
            "lojas": random_array(make_store),
        }

    product_minimums = [
        (11, AMOUNTS[0]),
        (11, AMOUNTS[0]),
        (12, AMOUNTS[4]),
        (12, None),
        (13, None),
        (None, AMOUNTS[3]),
    ]
    return {
        "accounts": generate_with_duplicates(NUM_ACCOUNTS, make_account),
        "invoices": generate_with_duplicates(NUM_INVOICES, make_invoice),
        "payments": [make_payment(index) for index in range(900)],
        "purchases": generate_with_duplicates(900, make_purchase),
        "credit_limits": generate_with_duplicates(50, make_credit_limit),
        "instalment_plans": generate_with_duplicates(
            30,
            lambda _: {
                "id_conta": skewed_account_id(hot_key=3),
                "fl_status": choice_or_null("A", "a"),
            },
        ),
        "enrolments": generate_with_duplicates(150, make_enrolment),
        "customer_master": generate_with_duplicates(110, make_customer),
        "registrations": generate_with_duplicates(300, make_registration),
        "phones": generate_with_duplicates(
            120,
            lambda _: {
                "id_conta": skewed_account_id(hot_key=2),
                "telefone_celular": choice_or_null(*PHONES),
            },
        ),
        "fee_products": [
            {"id_produto": product_id, "vl_faturamento_minimo": amount}
            for product_id, amount in product_minimums
        ],
        "cities": [make_city(index) for index in range(25)],
        "business_applications": generate_with_duplicates(
            80,
            lambda n: {
                "id_proposta": n,
                "nu_cpf_cnpj": choice_or_null(*TAX_IDS, "191"),
                "fl_tipo_pessoa": choice_or_null("J", "j"),
            },
        ),
    }
