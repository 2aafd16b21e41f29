"""Insurance propensity model: score accounts by their similarity to insured accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log,
    nullif,
    pmod,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from cardmill.codes import COMPANY, DEFAULT_RUN_DATE, PLACEHOLDER_BIRTH_DATE
from cardmill.functions.columns import flag, flag_equals, sum_counts
from cardmill.functions.dates import days_before, parse_date
from cardmill.functions.identifiers import plain_tax_id
from cardmill.models.chance import with_features, with_predicted_probability
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_dimension
from cardmill.operators.shaping import project, union_by_name
from cardmill.plans.insurance import get_insurance_holders, with_insurance_flags
from cardmill.running import run_concurrently
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

# Target encoding smooths each product's or store's insured rate towards the overall rate with this pseudo-count.
CATEGORICAL_COLUMNS = ("product", "store")
PRIOR_ACCOUNTS = 40

# A monthly income or an age in years outside these bounds is assumed to be a data entry error and set to null.
VALID_INCOME_RANGE = (100, 50_000)
VALID_AGE_RANGE = (14, 110)

# Features are centred on these typical values, so missing values are effectively imputed with them.
TYPICAL_INCOME = 2_500
TYPICAL_AGE = 40


def insurance_propensity(
    spark: SparkSession,
    source: str,
    run_date: date = DEFAULT_RUN_DATE,
    folds: int = 4,
    dominant_share: float = 0.02,
) -> DataFrame:
    """Return each account's probability of being insured, given income, age, product and store, with the actual label.

    Scores are out-of-fold: each person is hashed to a fold, which is scored by a model trained on the others. A
    person's own label never leaks into their score, so a high score on an uninsured account marks a prospect.
    Training accounts are weighted equally, except when one tax id holds more than ``dominant_share`` of all
    accounts. Its accounts then share a total weight of 1, so that a single holder can't dominate the model.
    """
    accounts = materialize(
        _build_account_features(
            Warehouse(spark, source), run_date, folds, dominant_share
        )
    )
    enriched = accounts
    for category in CATEGORICAL_COLUMNS:
        fold_counts = array(
            *(_weighted_counts(col("fold") == fold) for fold in range(folds))
        )
        category_counts = aggregate_by(
            accounts, category, **{f"{category}_folds": fold_counts}
        )
        enriched = join_dimension(enriched, category_counts, category, nulls_match=True)
    enriched = materialize(enriched)
    scored = run_concurrently(
        spark, *(partial(_score_fold, enriched, fold, folds) for fold in range(folds))
    )
    return union_by_name(scored).select("id_conta", "insured", "score")


def _build_account_features(
    warehouse: Warehouse, run_date: date, folds: int, dominant_share: float
) -> DataFrame:
    columns = (
        "id_conta",
        "nu_cpf_cnpj",
        "id_produto",
        "nm_origem_comercial",
        "vl_renda_titular",
    )
    holders = get_insurance_holders(warehouse.read("enrolments"))
    flagged = with_insurance_flags(warehouse.read("accounts").select(*columns), holders)
    customers = aggregate_by(
        warehouse.read("customer_master"),
        "id_conta",
        born=F.max(nullif(parse_date("dt_nascimento"), lit(PLACEHOLDER_BIRTH_DATE))),
        company=F.max(flag_equals("fl_tipo_pessoa", COMPANY)),
    )
    person_key = coalesce(
        plain_tax_id("nu_cpf_cnpj"), "nu_cpf_cnpj", col("id_conta").cast("string")
    )
    weights = _find_hot_tax_ids(warehouse.read("accounts"), dominant_share)
    return project(
        flagged.join(broadcast(weights), "nu_cpf_cnpj", "left").join(
            customers, "id_conta", "left"
        ),
        "id_conta",
        "company",
        weight=coalesce("weight", lit(1.0)),
        insured="fl_possui_seguros",
        product="id_produto",
        store=upper(trim("nm_origem_comercial")),
        income=_null_if_out_of_range(
            col("vl_renda_titular").cast("double"), VALID_INCOME_RANGE
        ),
        age=_null_if_out_of_range(
            days_before("born", run_date) / 365.25, VALID_AGE_RANGE
        ),
        fold=pmod(xxhash64(person_key), lit(folds)),
    )


def _find_hot_tax_ids(accounts: DataFrame, share: float) -> DataFrame:
    """Return the tax ids holding over ``share`` of all accounts (fewer than ``1 / share``) and their per-account weight."""
    counts = aggregate_by(
        accounts.select("id_conta", "nu_cpf_cnpj").distinct(),
        "nu_cpf_cnpj",
        accounts=count("*"),
    )
    hot_tax_ids = counts.filter(
        col("accounts") > counts.agg(F.sum("accounts") * share).scalar()
    )
    return project(hot_tax_ids, "nu_cpf_cnpj", weight=1 / col("accounts"))


def _score_fold(accounts: DataFrame, fold: int, folds: int) -> DataFrame:
    is_holdout = col("fold") == fold
    num_accounts, num_insured = accounts.agg(_weighted_counts(~is_holdout)).first()[0]
    training_folds = [other for other in range(folds) if other != fold]
    income, age = col("income"), col("age")
    features = [
        log(income / TYPICAL_INCOME),
        income.isNull(),
        (age - TYPICAL_AGE) / 10,
        age.isNull(),
        col("company"),
        *(
            _category_lift(
                category, training_folds, (num_insured + 1) / (num_accounts + 2)
            )
            for category in CATEGORICAL_COLUMNS
        ),
    ]
    features_df = with_features(accounts, features)
    return with_predicted_probability(
        features_df.filter(is_holdout),
        features_df.filter(~is_holdout),
        "insured",
        "weight",
    )


def _category_lift(
    category: str, training_folds: Sequence[int], base_rate: float
) -> Column:
    """Target-encode the row's product or store as the smoothed log lift of its insured rate over ``base_rate``.

    Both the holdout fold and the row's own fold are excluded to prevent target leakage.
    """
    fold_counts = col(f"{category}_folds")
    num_accounts, num_insured = (
        sum(
            fold_counts[fold][name] * flag(col("fold") != fold)
            for fold in training_folds
        )
        for name in ("accounts", "insured")
    )
    return log(
        (num_insured / base_rate + PRIOR_ACCOUNTS) / (num_accounts + PRIOR_ACCOUNTS)
    )


def _weighted_counts(condition: Column) -> Column:
    is_insured = condition & (col("insured") == 1)
    return struct(
        sum_counts("weight", condition).alias("accounts"),
        sum_counts("weight", is_insured).alias("insured"),
    )


def _null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    return when(value.between(*bounds), value)
