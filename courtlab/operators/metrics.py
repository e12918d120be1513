"""Model evaluation metrics, computed as grouped aggregates over a scored frequency table.

MLlib's evaluators need one pass per metric and group. These aggregates share a single pass, and an
undefined metric is null rather than an error or infinity.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.operators.tally import COUNT, count_where, weighted_mean, weighted_sum


def regression_metrics(label_col: str, where: Column | None = None) -> list[Column]:
    """Return ``rmse``, ``r2``, ``predicted_total`` and ``actual_total`` aggregates.

    Predictions are read from ``prediction``. R-squared is relative to the mean of the evaluated
    rows, and is null if their label is constant.
    """
    actual = F.col(label_col)
    predicted = F.col("prediction")
    if where is not None:
        actual = F.when(where, actual)
        predicted = F.when(where, predicted)
    mse = weighted_mean(F.pow(actual - predicted, 2))
    variance = weighted_mean(F.pow(actual, 2)) - F.pow(weighted_mean(actual), 2)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, variance))
    return [
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        weighted_sum(predicted).alias("predicted_total"),
        weighted_sum(actual).alias("actual_total"),
    ]


def confusion_counts(label_col: str, where: Column | None = None) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for a 0/1 ``prediction`` column."""
    actual = F.col(label_col) == 1
    predicted = F.col("prediction") == 1
    if where is not None:
        actual = F.when(where, actual)
    return [
        count_where(actual & predicted).alias("tp"),
        count_where(~actual & predicted).alias("fp"),
        count_where(actual & ~predicted).alias("fn"),
        count_where(~actual & ~predicted).alias("tn"),
    ]


def add_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``accuracy`` and class 1 ``precision``, ``recall`` and ``f1`` to confusion counts."""
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def confusion_matrix(
    scored_df: DataFrame, label_col: str, flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows in ``n`` for each combination of 0/1 ``flag_cols``, ``actual`` and ``predicted``.

    Combinations with no rows are included with a count of 0.
    """
    keys = [*flag_cols, "actual", "predicted"]
    schema = ", ".join([*(f"`{key}` int" for key in keys), f"{COUNT} bigint"])
    empty_cells = [(*cell, 0) for cell in product((0, 1), repeat=len(keys))]
    observed_df = scored_df.select(*flag_cols, label_col, "prediction", COUNT).dropna()
    cells_df = create_small_dataframe(
        scored_df.sparkSession, empty_cells, schema
    ).union(observed_df)
    return cells_df.groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))


def threshold_sweep(
    scored_df: DataFrame, label_col: str, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute confusion counts and classification metrics at each ``threshold_pct``.

    A row is predicted positive if its ``probability`` is strictly greater than the threshold.
    """
    # A zero-count placeholder row keeps every threshold in the result when the input is empty.
    schema = f"`{label_col}` int, probability double, {COUNT} bigint"
    placeholder_df = create_small_dataframe(
        scored_df.sparkSession, [(0, 0.0, 0)], schema
    )
    exceeds_threshold = F.col("probability") > F.col("threshold_pct") / 100
    return add_classification_metrics(
        placeholder_df.union(scored_df.select(placeholder_df.columns))
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .withColumn("prediction", exceeds_threshold.cast("int"))
        .groupBy("threshold_pct")
        .agg(*confusion_counts(label_col))
    )


def calibration(scored_df: DataFrame, label_col: str, n_bins: int) -> DataFrame:
    """Compute count, positives, mean probability and positive rate per equal-width ``bin``."""
    probability = F.col("probability")
    actual = F.col(label_col)
    return (
        scored_df.filter(probability.isNotNull())
        .groupBy(
            F.least(F.floor(probability * n_bins), F.lit(n_bins - 1))
            .cast("int")
            .alias("bin")
        )
        .agg(
            count_where().alias(COUNT),
            weighted_sum(actual).alias("n_positive"),
            weighted_mean(probability).alias("mean_probability"),
            weighted_mean(actual).alias("positive_rate"),
        )
    )


def probability_losses(label_col: str) -> list[Column]:
    """Return ``log_loss`` and ``brier`` aggregates for the ``probability`` column."""
    probability = F.col("probability")
    true_class_prob = F.when(F.col(label_col) == 1, probability).otherwise(
        1 - probability
    )
    return [
        weighted_mean(-F.log(true_class_prob)).alias("log_loss"),
        weighted_mean(F.pow(1 - true_class_prob, 2)).alias("brier"),
    ]


def ranking_metrics(
    scored_df: DataFrame,
    label_col: str,
    score: str,
    by: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n``, the exact ``auc`` of ``score`` and the extra aggregates ``also`` per group.

    Tied pairs count as half. A cumulative sum of negatives avoids pairwise comparisons. It runs
    over the frequency table, so window size depends on category cardinality, not raw row count.
    """
    is_positive = F.col(label_col) == 1
    score_window = Window.partitionBy(*by).orderBy(score)
    negative_count = F.sum(F.when(is_positive, 0).otherwise(F.col(COUNT)))
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives_below = (
        negative_count.over(score_window) - negative_count.over(tie_window) / 2
    )
    outranked_negatives = F.when(is_positive & F.isnotnull(score), negatives_below)
    auc = F.try_divide(weighted_mean(F.col("_outranked")), count_where(~is_positive))
    return (
        scored_df.withColumn("_outranked", outranked_negatives)
        .groupBy(*by)
        .agg(count_where().alias(COUNT), auc.alias("auc"), *also)
    )
