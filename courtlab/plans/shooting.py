"""Descriptive statistics on shot locations, shot types and shooters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlab.functions.shots import has_valid_distance, has_valid_location
from courtlab.operators.association import distribution_drift
from courtlab.operators.tally import (
    COUNT,
    unpivot_labels,
    count_where,
    weighted_mean,
    tally,
)
from courtlab.plans.shots import (
    COHORT,
    FEATURES,
    OUTCOME,
    POINTS,
    read_cohort_shots,
    has_features,
)
from courtlab.sources.tables import read_table

CELL_FEET = 2
DISTANCE_PERCENTILES = (10, 50, 90)

# Distinct-count sketches keep 2**14 hashes: exact up to that many, then within 0.8% (one sigma).
_DISTINCT_SKETCH_BITS = 14

# Tracking 1000 players bounds the count error at 0.2% of the group size. A 4.5% threshold therefore
# includes every share of 5% or more and none under 4%, so at most 25 players can qualify.
_TRACKED_PLAYERS = 1000
_FREQUENT_SHARE = 0.045
_MAX_FREQUENT_PLAYERS = 25


def label_efficiency_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohorts' observed make rate and points per label, as a check on the models."""

    def build_efficiency_aggs(prefix: str, cohort: int) -> list[Column]:
        in_cohort = F.col(COHORT) == cohort
        return [
            count_where(in_cohort).alias(f"{prefix}_shots"),
            weighted_mean(F.when(in_cohort, F.col(OUTCOME))).alias(
                f"{prefix}_make_rate"
            ),
            weighted_mean(F.when(in_cohort, F.col(POINTS))).alias(
                f"{prefix}_points_per_shot"
            ),
        ]

    return (
        unpivot_labels(
            tally(
                read_cohort_shots(spark, data_dir), *FEATURES, COHORT, OUTCOME, POINTS
            ),
            FEATURES,
        )
        .groupBy("column_name", "label")
        .agg(*build_efficiency_aggs("as", 1), *build_efficiency_aggs("non_as", 0))
        .withColumn(
            "difference", F.col("as_points_per_shot") - F.col("non_as_points_per_shot")
        )
    )


def shot_chart_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each cohort's shots into two-foot grid cells and compute shot chart metrics."""
    cell_columns = [
        F.floor(F.col(f"loc_{axis}") / CELL_FEET).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    return (
        read_cohort_shots(spark, data_dir)
        .filter(has_valid_location())
        .groupBy(COHORT, *cell_columns)
        .agg(
            F.count("*").alias("n_shots"),
            F.sum(OUTCOME).alias("made"),
            F.avg(POINTS).alias("points_per_shot"),
        )
        .withColumn(
            "share",
            F.col("n_shots") / F.sum("n_shots").over(Window.partitionBy(COHORT)),
        )
    )


def shot_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cohort's feature drift between seasons, to check if seasons can be pooled."""
    shots = read_cohort_shots(spark, data_dir).filter(has_features())
    return distribution_drift(
        tally(shots, *FEATURES, COHORT, "season"), FEATURES, "season", [COHORT]
    )


def approx_distinct_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players and games per action type, by season and overall (null season).

    Per-season sketches are merged for the overall row, so the shots are scanned once and no names
    are shuffled. Theta sketches are insensitive to duplicates and input order.
    """
    # Sketches ignore nulls (intended) but also empty strings, so hash the names first.
    sketch_inputs = {
        "n_players": F.when(F.isnotnull("player_name"), F.xxhash64("player_name")),
        "n_games": F.col("game_id"),
    }
    bits = _DISTINCT_SKETCH_BITS
    sketches = [
        F.theta_sketch_agg(value, bits).alias(name)
        for name, value in sketch_inputs.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, bits)).alias(name)
        for name in sketch_inputs
    ]
    return (
        read_table(spark, data_dir, "shots")
        .filter(F.isnotnull("action_type"))
        .groupBy("action_type", "season")
        .agg(F.count("*").alias("n_shots"), *sketches)
        .groupingSets(
            [["action_type", "season"], ["action_type"]], "action_type", "season"
        )
        .agg(F.sum("n_shots").alias("n_shots"), *estimates)
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shot distance percentiles per action type and cohort.

    Distances are whole feet on a 94-foot court, so a histogram is exact and smaller than a sketch.
    """
    shots = read_cohort_shots(spark, data_dir).filter(
        F.isnotnull("action_type") & has_valid_distance()
    )
    window = Window.partitionBy(COHORT, "action_type")
    cumulative_percent = (
        100
        * F.sum(COUNT).over(window.orderBy("shot_distance"))
        / F.sum(COUNT).over(window)
    )
    percentiles = [
        F.min(F.when(F.col("reached") >= percent, F.col("shot_distance"))).alias(
            f"p{percent}"
        )
        for percent in DISTANCE_PERCENTILES
    ]
    return (
        tally(shots, COHORT, "action_type", "shot_distance")
        .withColumn("reached", cumulative_percent)
        .groupBy(COHORT, "action_type")
        .agg(F.sum(COUNT).alias("n_shots"), *percentiles)
    )


def approx_frequent_player_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who take about 5% or more of their cohort's shots of an action type.

    These heavy hitters can skew the action's coefficient. A frequent-items sketch per group avoids
    shuffling every player and action pair.
    """
    top_players = F.call_function(
        "approx_top_k",
        F.col("player_name"),
        F.lit(_MAX_FREQUENT_PLAYERS),
        F.lit(_TRACKED_PLAYERS),
    )
    return (
        read_cohort_shots(spark, data_dir)
        .filter(F.isnotnull("player_name") & F.isnotnull("action_type"))
        .groupBy(COHORT, "action_type")
        .agg(F.count("*").alias("group_shots"), top_players.alias("frequent"))
        .select("*", F.inline("frequent").alias("player_name", "n_shots"))
        .filter(F.col("n_shots") >= _FREQUENT_SHARE * F.col("group_shots"))
        .select(COHORT, "action_type", "player_name", "group_shots", "n_shots")
    )


JOBS = (
    label_efficiency_by_cohort,
    shot_chart_grid,
    shot_mix_drift,
    approx_distinct_shooters,
    approx_distance_quantiles,
    approx_frequent_player_actions,
)
