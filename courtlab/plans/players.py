"""Per-player ratings and models. Player cardinality, and thus output size, grows with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.operators.comparison import round_to_precision
from courtlab.operators.linear import fit_pooled_linear, fit_sparse_coefficients
from courtlab.operators.tally import COUNT, with_unit_count
from courtlab.operators.two_way import adjusted_means
from courtlab.plans.shots import (
    COHORT,
    FEATURES,
    POINTS,
    RIDGE,
    fit_encoding,
    has_features,
    read_labelled_shots,
    aggregate_shot_counts,
    with_cohort,
)
from courtlab.sources.tables import read_table

# Pseudo-count of average shots used to shrink each effect towards zero.
SHRINKAGE_SHOTS = 50


def player_points_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points over expected per player-season, versus an average shooter on the same shots."""
    shots = read_labelled_shots(spark, data_dir).filter(has_features())
    shot_counts = aggregate_shot_counts(shots, POINTS)
    player_seasons = (
        fit_pooled_linear(shot_counts.rows, shot_counts.encoding, POINTS, RIDGE)
        .predict(shots)
        .groupBy("season", "player_name")
        .agg(
            F.count("*").alias("n_shots"),
            F.sum(POINTS).alias("actual_points"),
            F.sum("prediction").alias("expected_points"),
        )
    )
    return with_cohort(player_seasons, read_table(spark, data_dir, "all_stars")).select(
        "season",
        "player_name",
        COHORT,
        "n_shots",
        "actual_points",
        "expected_points",
        (F.col("actual_points") - F.col("expected_points")).alias("surplus"),
    )


def per_player_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one point model per player and return coefficients for its non-constant features."""
    shots = read_labelled_shots(spark, data_dir)
    player_shots = with_unit_count(
        shots.filter(has_features() & F.isnotnull("player_name"))
    )
    return fit_sparse_coefficients(
        player_shots, fit_encoding(shots), POINTS, ["player_name"], RIDGE
    ).select(
        "player_name",
        "feature",
        F.col("support").alias("n_shots"),
        round_to_precision("coefficient").alias("coefficient"),
    )


def player_adjusted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted points per shot by jointly estimating player skill and shot difficulty."""
    shots = read_labelled_shots(spark, data_dir).filter(
        has_features() & F.isnotnull("player_name")
    )
    player_means = adjusted_means(
        shots, "player_name", FEATURES, POINTS, SHRINKAGE_SHOTS
    )
    return with_cohort(player_means, read_table(spark, data_dir, "all_stars")).select(
        "player_name",
        COHORT,
        F.col(COUNT).alias("n_shots"),
        F.col("mean").alias("points_per_shot"),
        F.col("adjusted").alias("adjusted_points"),
    )


JOBS = (player_points_over_expected, per_player_models, player_adjusted_points)
