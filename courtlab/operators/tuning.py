"""Out-of-sample evaluation of linear models: cross-validation, backtesting and ablation.

Each method replicates a frequency table row once per model trained on it, then fits all models as
groups in a single job. MLlib's ``CrossValidator`` would scan the data for every candidate and fold.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.operators.encoding import Encoding
from courtlab.operators.least_squares import Penalty
from courtlab.operators.linear import fit_linear
from courtlab.operators.lookup import lookup_join
from courtlab.operators.metrics import regression_metrics
from courtlab.operators.tally import count_where

NO_ABLATION = "none"


def penalty_grid(
    reg_params: Sequence[float], elastic_nets: Sequence[float]
) -> list[Penalty]:
    """Return every combination of regularisation strength and L1 ratio."""
    return [Penalty(*params) for params in product(reg_params, elastic_nets)]


def cross_validate(
    counts_df: DataFrame,
    encoding: Encoding,
    label_col: str,
    n_folds: int,
    candidates: Sequence[Penalty],
) -> DataFrame:
    """Compute each candidate's ``mean_rmse`` over the held-out folds given by the ``fold`` column.

    Empty folds are excluded from the mean, which is null unless at least two folds have rows.
    """
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("fold")
    )
    train_df = counts_df.withColumn("fold", F.explode(other_folds))
    grid_df = create_small_dataframe(
        counts_df.sparkSession, candidates, "reg_param double, elastic_net double"
    )
    return (
        fit_linear(train_df, encoding, label_col, ["fold"], candidates)
        .predict(counts_df)
        .groupBy(*Penalty._fields, "fold")
        .agg(*regression_metrics(label_col))
        .unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*Penalty._fields)
        .agg(F.avg("rmse").alias("mean_rmse"))
    )


def select_best_candidate(scores_df: DataFrame) -> tuple[Penalty, float | None]:
    """Return the lowest-RMSE candidate and its mean RMSE. Ties go to the stronger penalty."""
    best = scores_df.orderBy(
        F.round("mean_rmse", 12), F.desc("reg_param"), "elastic_net"
    ).first()
    return Penalty(best.reg_param, best.elastic_net), best.mean_rmse


def backtest(
    counts_df: DataFrame,
    encoding: Encoding,
    label_col: str,
    period_col: str,
    by: Sequence[str],
    penalty: Penalty,
) -> DataFrame:
    """Evaluate each period with a model fitted on all earlier periods of the same group."""
    keys = [period_col, *by]
    window = (
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    later_periods = F.collect_list(period_col).over(window)
    periods_df = counts_df.select(*keys).distinct().withColumn("_later", later_periods)
    train_df = lookup_join(counts_df, periods_df, keys).withColumn(
        period_col, F.explode("_later")
    )
    return (
        fit_linear(train_df, encoding, label_col, keys, [penalty])
        .predict(counts_df)
        .groupBy(*keys, F.col("n_fitted").alias("n_train"))
        .agg(count_where().alias("n_test"), *regression_metrics(label_col))
    )


def ablate(
    train_df: DataFrame,
    test_df: DataFrame,
    encoding: Encoding,
    label_col: str,
    by: Sequence[str],
    penalty: Penalty,
) -> DataFrame:
    """Compute test metrics per group with all feature columns, then with each one ``left_out``."""
    variants = F.explode(F.lit([NO_ABLATION, *encoding.sizes]))
    # Setting a column to its baseline category makes its features constant, so they get no weight.
    ablated_cols = {
        name: F.when(F.col("left_out") == name, encoding.baseline(name)).otherwise(
            F.col(name)
        )
        for name, size in encoding.sizes.items()
        if size
    }
    ablated_df = train_df.withColumn("left_out", variants).withColumns(ablated_cols)
    return (
        fit_linear(ablated_df, encoding, label_col, [*by, "left_out"], [penalty])
        .predict(test_df.withColumn("left_out", variants))
        .groupBy(*by, "left_out")
        .agg(*regression_metrics(label_col))
        .select(*by, "left_out", "rmse", "r2")
    )
