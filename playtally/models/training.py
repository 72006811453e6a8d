"""Fit Spark ML regressions on named columns and return the models as column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REG_STRENGTH = 1e-3
_LOG_ODDS_LIMIT = 30.0  # keeps probabilities strictly between 0 and 1


def _add_weights(train_df: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the training data with a `weight` column, the total weight and the weighted sum of labels."""
    if "weight" not in train_df.columns:
        train_df = train_df.withColumn("weight", F.lit(1.0))
    train_df = train_df.withColumn("label", F.col("label").cast("double"))
    weight_sum, label_sum = train_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    return train_df, weight_sum or 0.0, label_sum or 0.0


def _fit(estimator: Estimator, train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a linear model and return its linear predictor: the intercept plus the weighted features."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    terms = (
        F.col(name) * float(coefficient)
        for name, coefficient in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def fit_classifier(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return the probability that the boolean `label` is true.

    Regularization is stronger for smaller training sets. If all labels are the same, skip fitting and
    return the Laplace-smoothed positive rate.
    """
    train_df, weight_sum, positives = _add_weights(train_df)
    if positives in (0, weight_sum):
        return F.lit((positives + 1) / (weight_sum + 2))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_STRENGTH + 1 / weight_sum,
        tol=1e-4,
        maxIter=40,
    )
    log_odds = _fit(estimator, train_df, features)
    return 1 / (
        1
        + F.exp(
            -F.least(
                F.greatest(log_odds, F.lit(-_LOG_ODDS_LIMIT)), F.lit(_LOG_ODDS_LIMIT)
            )
        )
    )


def fit_regressor(
    train_df: DataFrame, scale: Column, features: Sequence[str]
) -> Column:
    """Predict the non-negative `label` as a positive `scale` times a factor learned from the features.

    Weighting examples by their scale keeps the predicted total calibrated. The fit has a closed-form solution,
    so unlike a Poisson regression it can't diverge when one example is a million times larger than the others.
    """
    train_df, weight_sum, total = _add_weights(
        train_df.withColumns({"label": F.col("label") / scale, "weight": scale})
    )
    if total == 0:
        return F.lit(0.0)
    estimator = LinearRegression(
        weightCol="weight", regParam=_REG_STRENGTH, solver="normal"
    )
    return scale * F.greatest(_fit(estimator, train_df, features), F.lit(0.0))
