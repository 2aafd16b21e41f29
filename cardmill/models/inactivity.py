"""Predict which accounts will make no purchases in the coming weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, log1p, when

from cardmill.codes import DEFAULT_RUN_DATE
from cardmill.functions.columns import flag, all_not_null
from cardmill.functions.dates import days_before
from cardmill.models.chance import with_features, with_predicted_probability
from cardmill.operators.groups import aggregate_by
from cardmill.operators.shaping import project
from cardmill.plans.activity import filter_approved
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

# Lookback windows, in days before a cutoff, over which an account's distinct purchase days are counted.
LOOKBACK_DAYS = (30, 90, 180)


def inactivity_model(
    spark: SparkSession,
    source: str,
    run_date: date = DEFAULT_RUN_DATE,
    horizon_days: int = 60,
) -> DataFrame:
    """Return each account's probability of no purchases in the last ``horizon_days``, with the actual label.

    To avoid leakage, features use only purchases from before that period. The model is trained on the
    preceding period, whose labels were known by then.
    """
    purchases = filter_approved(Warehouse(spark, source).read("purchases"))
    valid_purchases = purchases.filter(
        all_not_null("id_conta") & (col("dt_venda") < run_date)
    )
    purchase_days = project(
        valid_purchases, "id_conta", ago=days_before("dt_venda", run_date)
    ).distinct()

    # Evaluate each purchase day at two cutoffs, one and two horizons back. Age is positive before the cutoff.
    days_by_cutoff = purchase_days.withColumn("horizons_back", explode(lit([1, 2])))
    age = col("ago") - col("horizons_back") * horizon_days
    past_age = when(age > 0, age)
    accounts = aggregate_by(
        days_by_cutoff,
        "id_conta",
        "horizons_back",
        inactive=flag(count_if((age <= 0) & (age > -horizon_days)) == 0),
        recency=F.min(past_age),
        tenure=F.max(past_age),
        days=count(past_age),
        **{
            f"days_in_{lookback}": count_if(past_age <= lookback)
            for lookback in LOOKBACK_DAYS
        },
    )

    recency = col("recency")
    tenure = col("tenure")
    days = col("days")
    purchase_rate = days / (tenure - recency + horizon_days)
    features = [
        recency,
        tenure,
        days,
        recency * purchase_rate,
        *(col(f"days_in_{lookback}") for lookback in LOOKBACK_DAYS),
    ]
    features_df = with_features(
        materialize(accounts.filter(days > 0)), [log1p(feature) for feature in features]
    )
    is_latest = col("horizons_back") == 1
    scored = with_predicted_probability(
        features_df.filter(is_latest), features_df.filter(~is_latest), "inactive"
    )
    return scored.select("id_conta", "inactive", "score")
