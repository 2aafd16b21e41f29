"""Reachability in the graph of account holders and their dependents, who may hold accounts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmill.codes import ACTIVE
from cardmill.functions.identifiers import null_if_empty
from cardmill.operators.reach import reach
from cardmill.operators.shaping import project, explode_structs
from cardmill.sources.warehouse import Warehouse


def dependent_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count the persons reachable from each holder, directly and transitively through active dependents' accounts."""
    dependents = explode_structs(
        Warehouse(spark, source).read("accounts"), "dependentes", "nu_cpf_cnpj"
    )
    edges = dependents.filter(col("fl_status") == ACTIVE).select(
        null_if_empty("nu_cpf_cnpj"), null_if_empty("nu_cpf")
    )
    return project(
        reach(edges),
        id_pessoa="source",
        direct_persons="direct",
        reached_persons="reached",
        max_steps="steps",
    )
