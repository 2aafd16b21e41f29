"""Test erasure of personal data from the data lake. All tax ids and phone numbers are synthetic."""

import pyarrow.parquet as pq
import pytest
from cardmill.jobs.erasure import find_former_customers, person_erasure
from cardmill.sources.warehouse import Warehouse
from tests.support import assert_same_rows, write_sources

TAX_IDS = {"00012345601", "000.123.456-01", "12345601"}
ACCOUNTS = {701, 702, 703}


@pytest.fixture
def source(tmp_path):
    holders = [
        (701, "00012345601", "ENCERRADA"),
        (702, "000.123.456-01", "ENCERRADA"),
        (3, "000", "ENCERRADA"),
    ]
    holders += [(4, "555", "ENCERRADA"), (5, "0555", None), (6, None, "ENCERRADA")]
    dependents = [{"nu_cpf": "12345601"}, {"nu_cpf": "9"}]
    return write_sources(
        tmp_path / "source",
        accounts=[
            {
                "id_conta": account_id,
                "nu_cpf_cnpj": tax_id,
                "ds_status_conta": status,
                "dependentes": dependents,
            }
            for account_id, tax_id, status in holders
        ],
        phones=[
            {"id_conta": account_id, "telefone_celular": "11900000001"}
            for account_id in (701, 703, 4, 4, None)
        ],
        registrations=[
            {"id_conta": 4, "nu_cpf_cnpj": "12345601"},
            {"id_conta": 702},
            {"nu_cpf_cnpj": ""},
        ],
    )


def test_former_customers_exclude_anyone_with_an_open_account(spark, source):
    assert_same_rows(
        find_former_customers(Warehouse(spark, source).read("accounts")),
        [("12345601",)],
    )


def test_erases_rows_matching_account_id_or_tax_id(spark, source):
    expected = [
        ("t_conta", 6, 4, 4),
        ("t_dependentes", 12, 4, 4),
        ("t_telefone", 5, 4, 4),
        ("t_cliente", 3, 1, 1),
        ("t_cliente_cadastro", 3, 2, 2),
    ]
    assert_same_rows(person_erasure(spark, source).filter("rows_before > 0"), expected)
