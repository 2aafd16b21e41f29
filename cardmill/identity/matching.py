"""Fuzzy matching of accounts that are likely to belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from cardmill.codes import PLACEHOLDER_BIRTH_DATE
from cardmill.functions.dates import parse_date
from cardmill.functions.identifiers import plain_name
from cardmill.operators.components import label_components
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_on
from cardmill.operators.shaping import project, union_by_name
from cardmill.operators.similarity import find_near_duplicates
from cardmill.operators.skew import find_hot_keys
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

MATCH_COLUMNS = ["born", "name"]


def similar_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return all account pairs with the same birth date and names within an edit distance of 2.

    Names are deduplicated per birth date before comparison, and only the matching names are expanded into
    account pairs.
    """
    candidates = _prepare_match_candidates(
        Warehouse(spark, source).read("customer_master")
    )
    distinct_names = aggregate_by(candidates, *MATCH_COLUMNS, accounts=count("*"))
    matches = union_by_name(
        [
            find_near_duplicates(distinct_names, "born", "name"),
            project(
                distinct_names.filter(col("accounts") > 1),
                "born",
                text_a="name",
                text_b="name",
                distance=lit(0),
            ),
        ]
    )
    hot_keys = find_hot_keys(candidates, *MATCH_COLUMNS)
    for name_col, account_col in (("text_a", "one"), ("text_b", "another")):
        accounts = candidates.withColumnsRenamed(
            {"name": name_col, "id_conta": account_col}
        )
        matches = join_on(matches, accounts, ["born", name_col], hot_right=hot_keys)
    return aggregate_by(
        matches.filter(col("one") != col("another")),
        least("one", "another").alias("id_conta_a"),
        greatest("one", "another").alias("id_conta_b"),
        distance=F.min("distance"),
    )


def similar_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into connected components, linking those with the same birth date and a similar name.

    The group id is the lowest account id in the group. To avoid generating all pairs, each account is linked to
    the lowest account id with the same birth date and name, and these representatives are linked when their names
    are within an edit distance of 2. The cost of a common name is therefore linear in its row count.
    """
    master = Warehouse(spark, source).read("customer_master")
    candidates = _prepare_match_candidates(master)
    distinct_names = materialize(
        aggregate_by(candidates, *MATCH_COLUMNS, lowest=F.min("id_conta"))
    )
    exact_matches = join_on(
        candidates,
        distinct_names,
        MATCH_COLUMNS,
        hot_left=find_hot_keys(candidates, *MATCH_COLUMNS),
    )
    fuzzy_matches = find_near_duplicates(distinct_names, "born", "name")
    for name_col, account_col in (("text_a", "one"), ("text_b", "another")):
        fuzzy_matches = join_on(
            fuzzy_matches,
            distinct_names.withColumnsRenamed(
                {"name": name_col, "lowest": account_col}
            ),
            ["born", name_col],
        )
    edges = exact_matches.select("id_conta", "lowest").union(
        fuzzy_matches.select("one", "another")
    )
    groups = label_components(master.select("id_conta").dropna().distinct(), edges)
    return groups.toDF("id_conta", "group_id", "group_size")


def _prepare_match_candidates(master: DataFrame) -> DataFrame:
    candidates = project(
        master,
        "id_conta",
        born=parse_date("dt_nascimento"),
        name=plain_name("nm_cliente"),
    ).dropna()
    return materialize(
        candidates.filter(col("born") != PLACEHOLDER_BIRTH_DATE).distinct()
    )
