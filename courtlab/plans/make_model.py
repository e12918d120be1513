"""Jobs for the classifier that predicts whether a shot is made from its action and location.

A single logistic regression covers both cohorts. It is fitted on the training split and evaluated
on the test split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.functions.shots import has_valid_distance
from courtlab.functions.splits import SEED, split_name
from courtlab.operators import metrics
from courtlab.operators.families import (
    BOOSTED_TREES,
    SVM_ITERATIONS,
    compare_families,
    standard_families,
)
from courtlab.operators.logistic import classify, fit_logistic, odds_ratios
from courtlab.operators.models import LinearModel
from courtlab.operators.tally import COUNT
from courtlab.plans.shots import (
    COHORT,
    IN_TRAINING,
    OUTCOME,
    RIDGE,
    DEFAULT_CONFIG,
    Design,
    ShotCounts,
    read_cohort_shots,
    read_labelled_shots,
    split_sizes,
    aggregate_shot_counts,
    training_flag,
)

CALIBRATION_BINS = 10
THRESHOLD_PERCENTS = range(10, 100, 10)


def fit_make_model(
    shot_counts: ShotCounts, reg_param: float = RIDGE.reg_param
) -> LinearModel:
    """Fit the classifier on the training rows of shot counts grouped by outcome and split."""
    return fit_logistic(shot_counts.train, shot_counts.encoding, OUTCOME, reg_param)


def train_make_model(shots: DataFrame) -> LinearModel:
    """Fit the classifier on the training split of labelled shots."""
    return fit_make_model(aggregate_shot_counts(shots, OUTCOME, training_flag()))


def held_out_metrics(predictions: DataFrame) -> DataFrame:
    """Summarize scored shot counts as one row of split sizes, test confusion counts and metrics."""
    confusion_aggs = metrics.confusion_counts(OUTCOME, where=~F.col(IN_TRAINING))
    return metrics.add_classification_metrics(
        predictions.agg(*split_sizes(), *confusion_aggs)
    )


def _fit_and_classify(shots: DataFrame, *group_cols: str) -> ShotCounts:
    shot_counts = aggregate_shot_counts(shots, OUTCOME, training_flag(), *group_cols)
    return ShotCounts(
        classify(fit_make_model(shot_counts), shot_counts.rows), shot_counts.encoding
    )


def _load_and_fit(
    spark: SparkSession, data_dir: str, design: Design
) -> tuple[LinearModel, ShotCounts]:
    if design.penalty.elastic_net:
        raise ValueError("the classifier takes only a ridge penalty")
    shot_counts = design.tally(design.shots(spark, data_dir), OUTCOME)
    return fit_make_model(shot_counts, design.penalty.reg_param), shot_counts


def classification_metrics(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Compute test accuracy, precision, recall and F1, with made shots as the positive class."""
    model, shot_counts = _load_and_fit(spark, data_dir, design)
    return held_out_metrics(classify(model, shot_counts.rows))


def logistic_coefficients(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Report the odds ratio of a made shot for each action, zone and range."""
    model, _ = _load_and_fit(spark, data_dir, design)
    return odds_ratios(spark, model)


def logistic_predictions(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the make probability and outcome of each test shot."""
    model, _ = _load_and_fit(spark, data_dir, design)
    predictions = classify(
        model, design.shots(spark, data_dir).filter(~F.col(IN_TRAINING))
    )
    return predictions.select("shot_id", OUTCOME, "probability", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test shots by actual and predicted outcome."""
    return metrics.confusion_matrix(
        _fit_and_classify(read_labelled_shots(spark, data_dir)).test, OUTCOME
    )


def confusion_matrix_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test confusion matrix per cohort to compare misclassifications."""
    predictions = _fit_and_classify(read_cohort_shots(spark, data_dir), COHORT)
    return metrics.confusion_matrix(predictions.test, OUTCOME, [COHORT])


def classifier_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking and loss metrics for the training and test splits."""
    predictions = _fit_and_classify(read_labelled_shots(spark, data_dir)).rows
    split_metrics = metrics.ranking_metrics(
        predictions.withColumn("split", split_name(F.col(IN_TRAINING))),
        OUTCOME,
        score="probability",
        by=["split"],
        also=metrics.probability_losses(OUTCOME),
    )
    return split_metrics.withColumnRenamed(COUNT, "n_shots")


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed make rates per bin on the test split."""
    test_predictions = _fit_and_classify(read_labelled_shots(spark, data_dir)).test
    return metrics.calibration(
        test_predictions, OUTCOME, CALIBRATION_BINS
    ).withColumnsRenamed(
        {COUNT: "n_shots", "n_positive": "n_made", "positive_rate": "make_rate"}
    )


def classifier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the trade between precision and recall at thresholds from 10% to 90%."""
    test_predictions = _fit_and_classify(read_labelled_shots(spark, data_dir)).test
    return metrics.threshold_sweep(test_predictions, OUTCOME, THRESHOLD_PERCENTS).drop(
        "accuracy"
    )


def logistic_with_distance_and_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add distance and cohort as features to estimate the All-Star effect on comparable shots."""
    numeric_cols = ("shot_distance", COHORT)
    shots = read_cohort_shots(spark, data_dir).filter(has_valid_distance())
    shot_counts = aggregate_shot_counts(shots, OUTCOME, training_flag(), *numeric_cols)
    model = fit_logistic(
        shot_counts.train, shot_counts.encoding, OUTCOME, RIDGE.reg_param, numeric_cols
    )
    return odds_ratios(spark, model)


def classifier_family_comparison(
    spark: SparkSession,
    data_dir: str,
    svm_iterations: int = SVM_ITERATIONS,
    boosted_trees: int = BOOSTED_TREES,
) -> DataFrame:
    """Compare the classifier with a linear SVM, decision tree and boosted trees on the same split."""
    shot_counts = aggregate_shot_counts(
        read_labelled_shots(spark, data_dir), OUTCOME, training_flag()
    )
    families = standard_families(
        shot_counts.encoding,
        OUTCOME,
        RIDGE.reg_param,
        SEED,
        svm_iterations,
        boosted_trees,
    )
    return compare_families(shot_counts.train, shot_counts.test, OUTCOME, families)


JOBS = (
    classification_metrics,
    logistic_coefficients,
    logistic_predictions,
    confusion_matrix,
    confusion_matrix_by_cohort,
    classifier_ranking_quality,
    classifier_calibration,
    classifier_threshold_sweep,
    logistic_with_distance_and_cohort,
    classifier_family_comparison,
)
