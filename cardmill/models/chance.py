"""Logistic regression helpers shared by all scoring models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit

from cardmill.operators.shaping import project

FEATURES_COLUMN = "_features"

# L2 regularisation strength, in equivalent rows. Keeps coefficients finite on small samples and decays as data grows.
PRIOR_ROWS = 5.0

TOLERANCE = 1e-5
SCORE_DECIMALS = 6


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the feature vector column. Features should be roughly unit scale; nulls are imputed as 0."""
    imputed = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    return df.withColumn(FEATURES_COLUMN, array_to_vector(array(*imputed)))


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, label_col: str, weight_col: str | None = None
) -> DataFrame:
    """Fit on ``train_df``, optionally weighted, and add ``score``: the probability that ``label_col`` is 1.

    Both DataFrames must come from ``with_features``. If the training data doesn't contain both classes, no
    model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    num_rows, num_positive = train_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if num_positive in (0, num_rows):
        return df.withColumn("score", lit((num_positive + 1) / (num_rows + 2)))
    regression = LogisticRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol=label_col,
        regParam=PRIOR_ROWS / num_rows,
        tol=TOLERANCE,
    )
    if weight_col:
        regression.setWeightCol(weight_col)
    scored = regression.fit(train_df).transform(df)
    return project(
        scored,
        *df.columns,
        score=F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS),
    )
