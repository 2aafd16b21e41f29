"""Clustering of accounts by shared tax ids, email addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from cardmill.functions.columns import all_not_null
from cardmill.functions.identifiers import extract_digits, plain_email, plain_tax_id
from cardmill.operators.components import label_components
from cardmill.operators.groups import top_n_per_group
from cardmill.operators.joins import join_on
from cardmill.operators.shaping import project, union_by_name
from cardmill.operators.skew import find_hot_keys
from cardmill.sources.warehouse import Warehouse

# An identifier shared by more accounts than this is treated as a placeholder and ignored for matching.
MAX_ACCOUNTS_PER_IDENTIFIER = 20
MIN_PHONE_DIGITS = 10


def identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each account to a cluster: its connected component in the graph of shared identifiers.

    The cluster id is the lowest account id in the cluster. An unlinked account forms a singleton cluster.
    """
    warehouse = Warehouse(spark, source)
    master = warehouse.read("customer_master").filter(all_not_null("id_conta"))
    accounts = master.select("id_conta").distinct()
    edges = _build_edges(
        _extract_identifiers(master, warehouse.read("phones"), accounts)
    )
    return label_components(accounts, edges).toDF(
        "id_conta", "cluster_id", "cluster_size"
    )


def _extract_identifiers(
    master: DataFrame, phones: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return distinct ``(id_conta, kind, identifier)`` rows for the given accounts, with identifiers normalized."""
    hot_keys = find_hot_keys(phones, "id_conta")
    account_phones = join_on(
        phones.distinct() if hot_keys else phones,
        accounts,
        "id_conta",
        hot_left=hot_keys,
    )
    phone_digits = extract_digits("telefone_celular")
    normalized_dfs = [
        project(
            master,
            "id_conta",
            tax_id=plain_tax_id("nu_cpf_cnpj"),
            email=plain_email("ds_email"),
        ),
        project(
            account_phones,
            "id_conta",
            phone=when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
        ),
    ]
    return (
        union_by_name(
            df.unpivot("id_conta", None, "kind", "identifier") for df in normalized_dfs
        )
        .dropna()
        .distinct()
    )


def _build_edges(identifiers: DataFrame) -> DataFrame:
    """Connect the accounts that share a non-placeholder identifier by linking each to the lowest account id.

    Limit + 1 accounts are enough to detect a placeholder, so no more than that are shuffled per identifier.
    """
    keys = ["kind", "identifier"]
    holders = top_n_per_group(
        identifiers, keys, ["id_conta"], MAX_ACCOUNTS_PER_IDENTIFIER + 1
    )
    window = Window.partitionBy(*keys)
    edges = project(
        holders,
        "id_conta",
        lowest=F.min("id_conta").over(window),
        holders=count("*").over(window),
    )
    return edges.filter(col("holders").between(2, MAX_ACCOUNTS_PER_IDENTIFIER)).drop(
        "holders"
    )
