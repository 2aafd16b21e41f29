"""Test data quality checks and customer records against hand-computed results.

All names, tax ids and phone numbers are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

from cardmill.identity.golden_record import customer_golden_record
from cardmill.identity.matching import similar_customer_groups
from cardmill.quality.feed_checks import (
    city_mismatches,
    displaced_phones,
    feed_coverage,
)
from cardmill.quality.snapshot_checks import (
    double_payments,
    limit_discrepancies,
    reissued_invoices,
    unseen_payments,
)
from cardmill.quality.tax_ids import tax_id_check_digits
from tests.support import assert_same_rows, make_records

MAY, JUNE = date(2023, 5, 30), date(2023, 6, 10)


def test_phone_is_displaced_by_invalid_numbers_but_not_by_format_variants(run):
    phones_by_account = {
        1: ["5511900000001"],
        2: ["(11) 90000-0002", "999"],
        3: ["999", "888", "11900000003"],
        4: ["999", "5511900000004", "11900000005"],
        5: ["999", None],
    }
    phones = make_records(
        "id_conta telefone_celular",
        *(
            (n, number)
            for n, numbers in phones_by_account.items()
            for number in numbers
        ),
    )
    assert_same_rows(
        run(displaced_phones, phones=phones), [(3, "999", "888", "11900000003")]
    )


def test_city_mismatches_ignore_accents_and_report_missing_cities_separately(run):
    cities = make_records(
        "seqcidade cepinicial cepfinal cidade codmunicipio",
        (1, 100, 199, "SÃO GÍPOÇÃO", 1),
    )
    raw_city_names = ["Sao  Gipocao ", "São Gípoção", "São Gipoca", " ", None]
    customers = make_records(
        "id_conta nm_cidade nu_cep",
        *((n, city, "150") for n, city in enumerate(raw_city_names)),
        (9, "X", "200"),
    )
    result_df = run(city_mismatches, cities=cities, customer_master=customers).select(
        "id_conta", "cause"
    )
    assert_same_rows(result_df, [(2, "different"), (3, "missing"), (4, "missing")])


def test_unseen_payments_only_cover_invoices_in_the_snapshot(run):
    result_df = run(
        unseen_payments,
        accounts=make_records("id_conta id_produto", (1, 11), (2, 19), (4, 11)),
        fee_products=make_records("id_produto", (11,)),
        invoices=make_records(
            "id_fatura id_conta dt_vencimento vl_fatura",
            *((n, n, JUNE, 100) for n in (1, 2, 3, 4)),
        ),
        payments=make_records(
            "id_fatura id_conta dt_pagamento vl_pagamento",
            *((n, n, MAY, 100) for n in (1, 2, 3)),
            (4, 4, JUNE, 100),
        ),
    )
    assert_same_rows(result_df, [(1, 1, 100, None, 100, 100)])


def test_registration_is_late_once_the_last_run_in_its_lookback_window_starts(run):
    registrations = [
        (1, "2023-06-10", datetime(2023, 6, 12, 12, 34, 59)),
        (2, "2023-06-10", datetime(2023, 6, 12, 12, 35)),
    ]
    result_df = run(
        feed_coverage,
        registrations=make_records(
            "id_conta dt_cadastro dt_carga",
            *registrations,
            *((n, *registrations[0][1:]) for n in (3, 4)),
        ),
        customer_master=make_records("id_conta", (1,), (2,), (3,)),
        phones=make_records("id_conta", (1,), (2,), (4,)),
    )
    assert_same_rows(
        result_df,
        [
            (JUNE, outcome, 1)
            for outcome in ("eligible", "late", "no_phone", "no_master")
        ],
    )


def test_double_payments_flag_duplicate_payments_but_not_reversals(run):
    rows = [
        (1, 7, JUNE, 30),
        (2, 7, JUNE, 30),
        (3, 7, JUNE, 30),
        (4, 7, MAY, 30),
        (5, 7, JUNE, -5),
        (6, 7, JUNE, -5),
    ]
    result_df = run(
        double_payments,
        payments=make_records(
            "id_pagamento_fatura id_fatura dt_pagamento vl_pagamento", *rows
        ),
    )
    assert_same_rows(
        result_df.select("payments", "first_payment", "excess"), [(3, 1, 60)]
    )


def test_reissued_invoices_ignore_exact_duplicates(run):
    rows = [
        (1, 1, JUNE, 10),
        (1, 1, JUNE, 10),
        (2, 2, JUNE, 10),
        (5, 2, JUNE, 10),
        (6, 2, MAY, 10),
    ]
    result_df = run(
        reissued_invoices,
        invoices=make_records("id_fatura id_conta dt_vencimento vl_fatura", *rows),
    )
    assert_same_rows(result_df, [(2, JUNE, 10, 2, 2, 5)])


def test_limit_discrepancies_require_a_gap_of_at_least_one_cent(run):
    rows = [
        (1, 100, 40, Decimal("59.9901")),
        (2, 100, 40, Decimal("60.01")),
        (3, 100, None, 5),
    ]
    limits = make_records(
        "id_conta vl_limite vl_devedor_contabil disponivel_rotativo", *rows
    )
    assert_same_rows(
        run(limit_discrepancies, credit_limits=limits).select("id_conta", "gap"),
        [(2, Decimal("-0.01"))],
    )


def test_check_digits(run):
    # For base number 1, the weight is 2, so the first check digit is 11 - 2 = 9. Then (3 * 1 + 2 * 9) % 11 = 10, so the
    # second is 1. The ninth digit from the right has weight 10 for a person (CPF) but wraps to 2 for a company (CNPJ).
    cases = {
        ("000.000.001-91", "F"): None,
        ("10000000019", "F"): None,
        ("10000000019", "J"): ("00010000000019", "91", "wrong"),
        ("190", None): ("00000000190", "91", "wrong"),
        ("00.000.000/0001-91", "F"): None,
        ("11111111111", "j"): ("11111111111", "11", "placeholder"),
        ("191\n", "F"): (None, None, "malformed"),
        ("1" * 15, "J"): (None, None, "malformed"),
        (" - ", "F"): (None, None, "malformed"),
        (None, "F"): None,
    }
    applications = make_records(
        "id_proposta nu_cpf_cnpj fl_tipo_pessoa",
        *((n, *case) for n, case in enumerate(cases)),
    )
    result_df = run(tax_id_check_digits, business_applications=applications * 2).drop(
        "table_name", "nu_cpf_cnpj"
    )
    assert_same_rows(
        result_df,
        [(n, *violation) for n, violation in enumerate(cases.values()) if violation],
    )


def test_golden_record_takes_latest_valid_value_per_field_and_address_from_one_row(run):
    customers = make_records(
        "id_conta nu_cpf_cnpj nm_cliente ds_email dt_nascimento nu_cep nm_cidade nm_logradouro",
        (1, "00123", " Ana ", "none", "1900-01-01", " ", "Newest", "No code"),
        (2, "1-23", "Zoe", "a@example.com", None, "10", "Alto", "Rua Z"),
        (2, "123", "Zoe", "b@example.com", None, "10", "Baixo", None),
        (9, "123", "Zoe", "z@example.com", " 1980-1-5", "99", "Unregistered", "Rua A"),
        (None, "123", "Zzz"),
        (5, "000", "Nobody"),
    )
    registrations = make_records(
        "id_conta dt_carga",
        *((n, datetime(year, 1, 1)) for n, year in ((1, 2023), (2, 2022), (1, 2020))),
    )
    expected = [
        ("123", 3, "Ana", "b@example.com", date(1980, 1, 5), "10", "Baixo", None, None)
    ]
    assert_same_rows(
        run(
            customer_golden_record,
            customer_master=customers,
            registrations=registrations,
        ),
        expected,
    )


def test_similar_customers_are_grouped_transitively_without_pair_explosion_on_common_names(
    run,
):
    customers = make_records(
        "id_conta nm_cliente dt_nascimento",
        (1, "Ana Lima", "1980-01-05"),
        (2, "ana  limaes", "1980-1-5"),
        (3, "Ana Limaesto", "1980-01-05"),
        (3, "Bo Vaz", "1990-02-02"),
        (4, "BO VAZ", "1990-02-02"),
        (5, "Ana Lima", "1980-01-06"),
        (6, "Bo Vaz", "1900-01-01"),
        (7, "Bo Vaz", "1900-01-01"),
        *((n, "Cliente", "2000-01-01") for n in range(100, 50_100)),
    )
    groups_df = (
        run(similar_customer_groups, customer_master=customers)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_same_rows(
        groups_df, [(1, 4, 4), (5, 1, 1), (6, 1, 1), (7, 1, 1), (100, 50_000, 50_000)]
    )
