"""Logistic regression that maps feature columns to a probability column."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit

from tradelake.session import durable_with_totals


def fit_logistic_regression(
    examples_df: DataFrame, features: Mapping[str, Column], label_column: str
) -> Column:
    """Fit a model on a boolean label and return a probability expression for any DataFrame with the features.

    Iteratively reweighted least squares (IRLS) needs only a few passes over the data. The L2 penalty has the
    weight of one example, which prevents probabilities of 0 or 1 on small or separable samples. If the
    training data has fewer than two classes, every row gets the Laplace-smoothed base rate.
    """
    label = col(label_column).cast("double").alias("label")
    feature_array = array(
        *(feature.cast("double") for feature in features.values())
    ).alias("features")
    training_df, (row_count, positive_count) = durable_with_totals(
        examples_df.select(label, feature_array), count("*"), F.sum("label")
    )
    if not positive_count or positive_count == row_count:
        return lit(((positive_count or 0) + 1) / ((row_count or 0) + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1 / row_count, tol=1e-3, maxIter=25
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features.values())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
