"""Fit and apply logistic regression on DataFrames with a numeric array column ``features``."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, exp, expr, lit

from mailwake.session import cached

# Save with ``model.save(path)`` and load with ``Model.load(path)``.
Model = GeneralizedLinearRegressionModel


def fit(examples: DataFrame, label: str, feature_count: int) -> Model:
    """Fit a logistic regression that predicts the boolean column ``label``.

    With few features, iteratively reweighted least squares (IRLS) needs a few passes where gradient methods need
    dozens. One all-zero example per class is added so that empty or single-class input still produces a model.
    """
    labeled_rows = examples.select(
        col("features").cast("array<double>"), col(label).cast("double").alias("label")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), feature_count), "id"
    )
    with cached(
        labeled_rows.union(prior).withColumn("features", array_to_vector("features"))
    ) as training_df:
        return GeneralizedLinearRegression(
            family="binomial", regParam=0.005, tol=1e-3
        ).fit(training_df)


def with_predicted_probability(
    df: DataFrame, model: Model, output_col: str
) -> DataFrame:
    """Replace ``features`` with the positive-class probability, computed as a SQL expression without ML vectors."""
    terms = (
        f"features[{index}] * {weight!r}d"
        for index, weight in enumerate(model.coefficients.tolist())
    )
    margin = expr(" + ".join(terms)) + model.intercept
    return df.withColumn(output_col, 1 / (1 + exp(-margin))).drop("features")


def smoothed_log_odds(
    successes: str, trials: str, prior: float, prior_tries: float
) -> Column:
    """Return the log odds of success, smoothed towards the rate ``prior`` with ``prior_tries`` pseudo-observations."""
    return expr(
        f"ln(({successes} + {prior * prior_tries}d) / ({trials} - {successes} + {(1 - prior) * prior_tries}d))"
    )
