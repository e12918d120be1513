"""Jobs that fit and compare ridge models of points per shot for All-Stars and other players.

Each coefficient is relative to its column's least frequent label, and coefficient comparisons
exclude the intercepts. A positive difference therefore does not by itself mean that All-Stars score
more on that shot; use ``expected_points_by_shot_kind`` for that comparison.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.operators.comparison import (
    compare_coefficients,
    count_positive_differences,
    rank_coefficients,
    top_differences,
)
from courtlab.operators.encoding import Encoding
from courtlab.operators.least_squares import Penalty
from courtlab.operators.linear import fit_linear, fit_pooled_linear
from courtlab.operators.metrics import regression_metrics
from courtlab.operators.models import INTERCEPT, ModelTable
from courtlab.operators.ranking import find_key_upper_bound, filter_smallest_keys
from courtlab.operators.tally import COUNT, count_where, weighted_mean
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
    split_sizes,
    aggregate_shot_counts,
    training_flag,
    with_cohort,
)
from courtlab.sources.saved_models import load_model_table, save_model_table
from courtlab.sources.store import open_output_store
from courtlab.sources.tables import read_table
from courtlab.workspace import materialize

TOP_FEATURES = 10
PREVIEW_PREDICTIONS = 5
# Midpoint of the hyperparameter grid.
ELASTIC_NET = Penalty(reg_param=0.01, elastic_net=0.5)


def aggregate_point_counts(shots: DataFrame, *group_cols: str) -> ShotCounts:
    """Aggregate enriched shots into counts by cohort, points and split for the point models."""
    return aggregate_shot_counts(shots, COHORT, POINTS, training_flag(), *group_cols)


def fit_point_models(shot_counts: ShotCounts, penalty: Penalty = RIDGE) -> ModelTable:
    """Fit one point model per cohort on the training split."""
    return fit_linear(
        shot_counts.train, shot_counts.encoding, POINTS, [COHORT], [penalty]
    )


def evaluate_cohort_models(shot_counts: ShotCounts, models: ModelTable) -> DataFrame:
    """Return split sizes, intercept, and test error and totals for each cohort with a model."""
    metric_aggs = regression_metrics(POINTS, where=~F.col(IN_TRAINING))
    intercept = F.first(INTERCEPT).alias(INTERCEPT)
    return (
        models.predict(shot_counts.rows)
        .groupBy(COHORT)
        .agg(*split_sizes(), intercept, *metric_aggs)
    )


def compare_cohorts(models: ModelTable) -> DataFrame:
    """Return both cohorts' coefficients per feature and their difference (All-Star minus other)."""
    return compare_coefficients(models, COHORT, "as_coefficient", "non_as_coefficient")


def top_coefficient_differences(
    comparison: DataFrame, k: int = TOP_FEATURES
) -> DataFrame:
    """Return three top-``k`` feature lists: by highest, lowest and largest absolute difference."""
    diff = F.col("difference")
    return top_differences(
        comparison, k, {"all_star": diff, "other": -diff, "absolute": F.abs(diff)}
    )


def _load_point_counts(
    spark: SparkSession, data_dir: str, design: Design
) -> ShotCounts:
    return design.tally(design.shots(spark, data_dir, cohorts=True), COHORT, POINTS)


def _fit_models_from_dir(
    spark: SparkSession, data_dir: str, design: Design
) -> ModelTable:
    return fit_point_models(_load_point_counts(spark, data_dir, design), design.penalty)


def cohort_report(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Fit each cohort's point model and report test error and predicted versus actual points."""
    shot_counts = _load_point_counts(spark, data_dir, design)
    return evaluate_cohort_models(
        shot_counts, fit_point_models(shot_counts, design.penalty)
    )


def cohort_coefficients(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """List each cohort's coefficients by feature name, ranked in descending order."""
    return rank_coefficients(_fit_models_from_dir(spark, data_dir, design))


def coefficient_comparison(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the two cohorts' point models feature by feature."""
    return compare_cohorts(_fit_models_from_dir(spark, data_dir, design))


def advantage_count(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Count the features with a higher coefficient for All-Stars than for other players."""
    return count_positive_differences(coefficient_comparison(spark, data_dir, design))


def top_coefficient_gaps(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """List the top ten features favouring each cohort, and the top ten by absolute difference."""
    return top_coefficient_differences(coefficient_comparison(spark, data_dir, design))


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net per cohort, which shrinks weak features' coefficients to exactly 0."""
    models = _fit_models_from_dir(
        spark, data_dir, replace(DEFAULT_CONFIG, penalty=ELASTIC_NET)
    )
    return models.coefficients(with_intercept=True).select(
        COHORT, "feature", "coefficient"
    )


def cohort_predictions(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_CONFIG
) -> DataFrame:
    """Predict expected points for each test shot using its cohort's model."""
    test_shots = design.shots(spark, data_dir, cohorts=True).filter(~F.col(IN_TRAINING))
    predictions = _fit_models_from_dir(spark, data_dir, design).predict(test_shots)
    return predictions.select("shot_id", COHORT, POINTS, "prediction")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's first five test shots with actual and expected points.

    The aggregation also records each group's min and max shot ID, so the second scan only needs
    the first few shots.
    """
    id_bounds = F.min("shot_id").alias("lowest"), F.max("shot_id").alias("highest")
    shots = DEFAULT_CONFIG.shots(spark, data_dir, cohorts=True)
    grouped_shots = materialize(
        shots.groupBy(*FEATURES, COHORT, POINTS, IN_TRAINING).agg(
            F.count("*").alias(COUNT), *id_bounds
        )
    )
    shot_counts = ShotCounts(grouped_shots, Encoding.fit(grouped_shots, FEATURES))

    is_candidate = F.col("shot_id") <= find_key_upper_bound(
        shot_counts.test, PREVIEW_PREDICTIONS, [COHORT]
    )
    candidates = materialize(
        DEFAULT_CONFIG.shots(spark, data_dir).filter(is_candidate & ~F.col(IN_TRAINING))
    )
    candidates = materialize(
        with_cohort(candidates, read_table(spark, data_dir, "all_stars"))
    )
    preview_shots = filter_smallest_keys(
        candidates, "shot_id", PREVIEW_PREDICTIONS, [COHORT]
    )
    predictions = fit_point_models(shot_counts).predict(preview_shots)
    return predictions.select(COHORT, "shot_id", *FEATURES, POINTS, "prediction")


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = DEFAULT_CONFIG,
    refit: bool = False,
) -> DataFrame:
    """Save the encoding and both point models, then reload them to score the feed.

    The stored shots are read only if ``output_dir`` has no saved models or ``refit`` is set.
    """
    store = open_output_store(spark, output_dir)
    if refit or not store.has("models"):
        with store.commit() as commit:
            save_model_table(commit, _fit_models_from_dir(spark, data_dir, design))

    roster = read_table(spark, data_dir, "all_stars")
    feed = with_cohort(read_table(spark, data_dir, "shot_feed"), roster)
    predictions = load_model_table(store).predict(feed, how="left")
    return predictions.select(
        "delivery_id", COHORT, F.col("prediction").alias("expected_points")
    )


def expected_points_by_shot_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohorts' expected points for each feature combination, including intercepts."""
    shot_counts = aggregate_point_counts(read_cohort_shots(spark, data_dir))
    exploded_counts = shot_counts.rows.withColumn(COHORT, F.explode(F.lit([1, 0])))
    is_all_star = F.col(COHORT) == 1
    expected_points = F.col("prediction")
    return (
        fit_point_models(shot_counts)
        .predict(exploded_counts, how="left")
        .groupBy(*FEATURES)
        .agg(
            count_where(is_all_star).alias("n_shots"),
            F.max(F.when(is_all_star, expected_points)).alias("as_expected"),
            F.max(F.when(~is_all_star, expected_points)).alias("non_as_expected"),
        )
        .withColumn("difference", F.col("as_expected") - F.col("non_as_expected"))
    )


def season_coefficient_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cohort coefficients per season, using all shots, to see which differences persist."""
    shot_counts = aggregate_shot_counts(
        read_cohort_shots(spark, data_dir), "season", COHORT, POINTS
    )
    models = fit_linear(
        shot_counts.rows, shot_counts.encoding, POINTS, ["season", COHORT], [RIDGE]
    )
    return compare_cohorts(models)


def cohort_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the cohort gap in points per shot into shot selection and execution.

    This is a Blinder-Oaxaca decomposition. Differences in each column's label distribution are
    weighted by the non-All-Star model's coefficients, and ``execution`` is the All-Stars' mean
    residual under that model.
    """
    shot_counts = aggregate_shot_counts(
        read_cohort_shots(spark, data_dir), COHORT, POINTS
    )
    is_all_star = F.col(COHORT) == 1
    model = fit_pooled_linear(
        shot_counts.rows.filter(~is_all_star), shot_counts.encoding, POINTS, RIDGE
    )

    def compute_mean_difference(component: str) -> Column:
        all_star_mean, other_mean = (
            weighted_mean(F.when(in_cohort, F.col(component)))
            for in_cohort in (is_all_star, ~is_all_star)
        )
        return (all_star_mean - other_mean).alias(component)

    # Non-All-Star residuals have zero mean, so execution is also a difference of cohort means.
    components = model.terms()
    components["execution"] = F.col(POINTS) - sum(components.values())
    return (
        shot_counts.encoding.index(shot_counts.rows)
        .withColumns(components)
        .agg(*map(compute_mean_difference, components))
        .unpivot([], list(components), "component", "points_per_shot")
        .dropna()
    )


JOBS = (
    cohort_report,
    cohort_coefficients,
    coefficient_comparison,
    advantage_count,
    top_coefficient_gaps,
    elastic_net_coefficients,
    cohort_predictions,
    prediction_preview,
    saved_model_scoring,
    expected_points_by_shot_kind,
    season_coefficient_trend,
    cohort_gap_decomposition,
)
