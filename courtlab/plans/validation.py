"""Point model validation: hyperparameter tuning, backtests, ablation and standard errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.functions.arrays import explode_named_values
from courtlab.functions.splits import N_FOLDS, SEED, assign_fold
from courtlab.operators.linear import bootstrap_linear, fit_linear, fit_pooled_linear
from courtlab.operators.membership import flag_members
from courtlab.operators.metrics import regression_metrics
from courtlab.operators.tally import COUNT
from courtlab.operators.tuning import (
    ablate,
    backtest,
    select_best_candidate,
    cross_validate,
    penalty_grid,
)
from courtlab.plans.point_models import (
    compare_cohorts,
    fit_point_models,
    aggregate_point_counts,
)
from courtlab.plans.rosters import fuzzy_match_roster_names, with_season_flags
from courtlab.plans.shots import (
    COHORT,
    FEATURES,
    IN_TRAINING,
    POINTS,
    RIDGE,
    DEFAULT_CONFIG,
    Design,
    ShotCounts,
    read_cohort_shots,
    read_labelled_shots,
    split_sizes,
    aggregate_shot_counts,
)
from courtlab.sources.tables import read_table

# Hyperparameter grid: three regularization strengths, each as ridge, elastic net and lasso.
PENALTY_GRID = penalty_grid(reg_params=(0.1, 0.01, 0.001), elastic_nets=(0.0, 0.5, 1.0))

# With this many resamples, the standard error estimate has a relative error of about 3.5%.
BOOTSTRAP_REPLICATES = 400


def _aggregate_fold_counts(
    spark: SparkSession, data_dir: str, design: Design
) -> ShotCounts:
    fold = F.when(F.col(IN_TRAINING), assign_fold("shot_id")).alias("fold")
    return design.tally(design.shots(spark, data_dir), POINTS, fold)


def _cross_validate_grid(shot_counts: ShotCounts) -> DataFrame:
    return cross_validate(
        shot_counts.train, shot_counts.encoding, POINTS, N_FOLDS, PENALTY_GRID
    )


def cv_grid_scores(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Score nine penalties for the pooled point model by five-fold cross-validation."""
    return _cross_validate_grid(_aggregate_fold_counts(spark, data_dir, design))


def cv_best_model(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Select the best penalty, refit on the full training set and evaluate on the test set."""
    shot_counts = _aggregate_fold_counts(spark, data_dir, design)
    penalty, mean_rmse = select_best_candidate(_cross_validate_grid(shot_counts))
    model = fit_pooled_linear(shot_counts.train, shot_counts.encoding, POINTS, penalty)
    best_candidate = {**penalty._asdict(), "mean_rmse": mean_rmse}
    return (
        model.predict(shot_counts.rows)
        .agg(*split_sizes(), *regression_metrics(POINTS, where=~F.col(IN_TRAINING)))
        .select(
            *(
                F.lit(value).cast("double").alias(name)
                for name, value in best_candidate.items()
            ),
            "n_train",
            "n_test",
            F.col("rmse").alias("test_rmse"),
        )
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest per cohort: train on all earlier seasons and predict the next."""
    shot_counts = aggregate_shot_counts(
        read_cohort_shots(spark, data_dir), "season", COHORT, POINTS
    )
    return backtest(
        shot_counts.rows, shot_counts.encoding, POINTS, "season", [COHORT], RIDGE
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by refitting each cohort without action, zone or range in turn."""
    shot_counts = aggregate_point_counts(read_cohort_shots(spark, data_dir))
    return ablate(
        shot_counts.train,
        shot_counts.test,
        shot_counts.encoding,
        POINTS,
        [COHORT],
        RIDGE,
    )


def coefficient_gap_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the standard error of each coefficient difference, to distinguish it from noise.

    The cohorts are resampled independently, so their coefficient variances are summed.
    """
    shot_counts = aggregate_point_counts(read_cohort_shots(spark, data_dir))
    bootstrap_models = bootstrap_linear(
        shot_counts.train,
        shot_counts.encoding,
        POINTS,
        [COHORT],
        RIDGE,
        BOOTSTRAP_REPLICATES,
        SEED,
    )
    variance = sum(
        F.var_samp(F.when(F.col(COHORT) == cohort, F.col("coefficient")))
        for cohort in (1, 0)
    )
    std_errors = (
        bootstrap_models.coefficients()
        .groupBy("feature")
        .agg(F.sqrt(variance).alias("std_error"))
    )
    differences = compare_cohorts(fit_point_models(shot_counts)).select(
        "feature", "difference"
    )
    return differences.join(std_errors, "feature", "left")


def cohort_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the cohort comparison under alternative All-Star definitions.

    ``any_year`` is the study's rule. ``same_season`` requires a selection in the shot's season,
    and ``repaired_names`` also includes players whose roster name is misspelt. A difference that
    holds under all three is robust to the cohort definition.
    """
    shots = with_season_flags(
        read_labelled_shots(spark, data_dir), read_table(spark, data_dir, "all_stars")
    )
    shots = flag_members(
        shots, fuzzy_match_roster_names(spark, data_dir), ["player_name"], "misspelt"
    )
    shot_counts = aggregate_point_counts(shots, "is_season_all_star", "misspelt")

    rules = {
        "any_year": F.col(COHORT),
        "same_season": F.col("is_season_all_star"),
        "repaired_names": F.greatest(COHORT, "misspelt"),
    }
    train_counts = shot_counts.train.select(
        *FEATURES, POINTS, COUNT, explode_named_values(rules, "rule", COHORT)
    )
    models = fit_linear(
        train_counts, shot_counts.encoding, POINTS, ["rule", COHORT], [RIDGE]
    )
    return compare_cohorts(models)


JOBS = (
    cv_grid_scores,
    cv_best_model,
    season_backtest,
    feature_ablation,
    coefficient_gap_uncertainty,
    cohort_rule_sensitivity,
)
