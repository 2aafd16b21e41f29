"""Behavioural (RFM) segmentation of accounts with purchases."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, log1p, stddev_pop, struct

from cardmill.codes import DEFAULT_RUN_DATE
from cardmill.functions.columns import has_multiple_values
from cardmill.models.chance import FEATURES_COLUMN, with_features
from cardmill.plans.activity import summarize_account_activity
from cardmill.scratch import materialize
from cardmill.sources.warehouse import Warehouse

RFM_COLUMNS = ("recency_days", "purchases", "spent")

# k-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
SEED = 1

log = logging.getLogger(__name__)


def account_segments(
    spark: SparkSession,
    source: str,
    run_date: date = DEFAULT_RUN_DATE,
    segments: int = 5,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster accounts with k-means on recency, purchase count and spend, and return those metrics with the segment.

    The metrics are log-transformed and standardised so that a few very large accounts don't dominate the
    clusters. Refunds and zero-value purchases are excluded.
    """
    purchases = Warehouse(spark, source).read("purchases").filter(F.col("vl_venda") > 0)
    activity = materialize(summarize_account_activity(purchases, run_date))
    features = _standardised_log_features(activity)
    if not features:
        return activity.withColumn("segment", lit(0))
    features_df = with_features(activity, features)
    k_means = KMeans(
        featuresCol=FEATURES_COLUMN,
        predictionCol="segment",
        k=segments,
        tol=TOLERANCE,
        maxIter=max_iterations,
        seed=SEED,
    )
    model = k_means.fit(features_df)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "the segments had not settled after %d iterations; raise max_iterations",
            max_iterations,
        )
    return model.transform(features_df).drop(FEATURES_COLUMN)


def _standardised_log_features(activity: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed RFM column, skipping constant columns."""
    log_cols = {name: log1p(name) for name in RFM_COLUMNS}
    stats = activity.agg(
        *(
            struct(has_multiple_values(name), avg(col), stddev_pop(col))
            for name, col in log_cols.items()
        )
    )
    return [
        (col - mean) / stddev
        for col, (has_variance, mean, stddev) in zip(log_cols.values(), stats.first())
        if has_variance
    ]
