"""L2-regularized logistic regression, fitted by MLlib on aggregated counts."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.operators.encoding import Encoding
from courtlab.operators.models import LinearModel
from courtlab.operators.tally import COUNT, count_where

# Near the practical limit for L-BFGS: below this, loss changes are smaller than float precision.
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200


def adjust_reg_param_for_weights(
    reg_param: float, n: int, sum_squared_counts: float
) -> float:
    """Rescale ``regParam`` so a count-weighted fit matches a fit on the ``n`` unaggregated rows.

    MLlib classifiers do not treat weights as frequencies: their variance denominator is n - Σw²/n
    instead of n - 1. That scales all penalties by the same factor, which this adjustment cancels.
    """
    return reg_param * (n - sum_squared_counts / n) / (n - 1)


def fit_logistic(
    counts_df: DataFrame,
    encoding: Encoding,
    label_col: str,
    reg_param: float,
    numeric_cols: Sequence[str] = (),
) -> LinearModel:
    """Fit a logistic regression of a 0/1 ``label_col``, matching MLlib on the unaggregated rows.

    The model minimizes ``mean log loss + reg_param/2 · Σ var(x)·w²`` with sample variances and an
    unpenalized intercept. If only one class occurs, the intercept is infinite.
    """
    n, positives, sum_squared_counts = counts_df.agg(
        count_where(), count_where(F.col(label_col) == 1), F.sum(F.pow(COUNT, 2))
    ).first()
    zero_weights = [0.0] * (encoding.width + len(numeric_cols))
    if n == 0:
        return LinearModel(encoding, None, zero_weights, numeric_cols)
    if positives in (0, n):
        return LinearModel(
            encoding, math.inf if positives else -math.inf, zero_weights, numeric_cols
        )
    if not zero_weights:
        return LinearModel(
            encoding, math.log(positives / (n - positives)), zero_weights, numeric_cols
        )

    estimator = LogisticRegression(
        labelCol=label_col,
        weightCol=COUNT,
        regParam=adjust_reg_param_for_weights(reg_param, n, sum_squared_counts),
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(encoding.vectorize(counts_df, numeric_cols))
    return LinearModel(
        encoding, model.intercept, model.coefficients.toArray().tolist(), numeric_cols
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def classify(model: LinearModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` that is 1 above ``threshold``."""
    probability = sigmoid(F.col("_log_odds"))
    return (
        model.predict(df, "_log_odds")
        .select(*df.columns, probability.alias("probability"))
        .withColumn("prediction", (F.col("probability") > threshold).cast("int"))
    )


def odds_ratios(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return each coefficient with its ``odds_ratio``.

    The result is empty unless the training data contained both classes.
    """
    has_optimum = model.intercept is not None and math.isfinite(model.intercept)
    coefficients_df = model.coefficients(spark).filter(F.lit(has_optimum))
    return coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))
