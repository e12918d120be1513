"""Summary counts and data quality checks on the shots table, to review before using any model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.functions.shots import (
    MADE_SHOT,
    MISSED_SHOT,
    THREE_POINTER,
    TWO_POINTER,
    has_valid_distance,
    has_valid_location,
    is_made,
    is_three,
)
from courtlab.operators.ranking import filter_smallest_keys
from courtlab.plans.shots import (
    COHORT,
    OUTCOME,
    POINTS,
    has_features,
    read_labelled_shots,
    with_cohort,
    with_labels,
)
from courtlab.sources.tables import read_table

PREVIEW_SHOTS = 20
PREVIEW_COLUMNS = (
    "shot_id",
    "player_name",
    "game_id",
    POINTS,
    OUTCOME,
    "action_type",
    "basic_zone",
    "zone_name",
    "zone_range",
    "loc_x",
    "loc_y",
    "shot_distance",
)


def outcome_totals() -> list[Column]:
    """Return ``total``, ``made`` and ``missed`` count aggregates."""
    made = is_made()
    return [
        F.count("*").alias("total"),
        F.count_if(made).alias("made"),
        F.count_if(~made).alias("missed"),
    ]


def get_first_shots(shots_df: DataFrame, n_ids: int = PREVIEW_SHOTS) -> DataFrame:
    """Return the preview columns of the labelled shots with the ``n_ids`` smallest distinct ids."""
    return filter_smallest_keys(shots_df, "shot_id", n_ids).select(*PREVIEW_COLUMNS)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, made and missed shots. Any shot not recorded as made counts as missed."""
    return read_table(spark, data_dir, "shots").agg(*outcome_totals())


def shot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty shots with their labels, for manual inspection."""
    return get_first_shots(read_labelled_shots(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each event and shot type is labelled, since unexpected values raise no error."""
    type_counts_df = (
        read_table(spark, data_dir, "shots").groupBy("event_type", "shot_type").count()
    )
    return with_labels(type_counts_df).select(
        "event_type", "shot_type", OUTCOME, POINTS, F.col("count").alias("n_shots")
    )


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shots and players per cohort, to check that both cohorts are large enough to model."""
    shots_df = read_table(spark, data_dir, "shots")
    return (
        with_cohort(
            shots_df.groupBy("player_name").count(),
            read_table(spark, data_dir, "all_stars"),
        )
        .groupBy(COHORT)
        .agg(F.sum("count").alias("n_shots"), F.count("player_name").alias("n_players"))
        .withColumn("share", F.col("n_shots") / shots_df.agg(F.count("*")).scalar())
    )


def season_cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise shooting by season and cohort; a null in either column marks a subtotal."""
    aggregates = {
        "n_shots": F.count("*"),
        "made": F.sum(OUTCOME),
        "three_attempts": F.count_if(is_three()),
        "points": F.sum(POINTS),
    }
    player_seasons_df = (
        read_labelled_shots(spark, data_dir)
        .groupBy("season", "player_name")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    n_shots, *scoring_totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in aggregates
    )
    # Spark's cube returns no grand total for empty input, so add an all-null placeholder row.
    placeholder_df = spark.range(1, numPartitions=1).select()
    return (
        with_cohort(player_seasons_df, read_table(spark, data_dir, "all_stars"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .cube("season", COHORT)
        .agg(
            n_shots, F.count_distinct("player_name").alias("n_players"), *scoring_totals
        )
        .filter(
            (F.col("n_shots") > 0) | (F.grouping("season") + F.grouping(COHORT) == 2)
        )
        .withColumn("make_rate", F.try_divide("made", "n_shots"))
        .withColumn("points_per_shot", F.try_divide("points", "n_shots"))
    )


def shot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per season that exclude shots or silently distort the models."""

    def is_null_or_not_in(column: str, *allowed_values: str) -> Column:
        return F.isnull(column) | ~F.col(column).isin(*allowed_values)

    violations = {
        "n_null_player": F.isnull("player_name"),
        "n_odd_event": is_null_or_not_in("event_type", MADE_SHOT, MISSED_SHOT),
        "n_odd_shot_type": is_null_or_not_in("shot_type", TWO_POINTER, THREE_POINTER),
        "n_null_feature": ~has_features(),
        "n_bad_location": ~has_valid_location(),
        "n_bad_distance": ~has_valid_distance(),
    }
    # The distinct count shuffles every id. Run it separately to keep violation counts out of that
    # shuffle.
    by_season = read_table(spark, data_dir, "shots").groupBy("season")
    id_counts_df = by_season.agg(F.count_distinct("shot_id").alias("n_ids"))
    violation_counts = [
        F.count_if(condition).alias(name) for name, condition in violations.items()
    ]
    counts_df = by_season.agg(F.count("*").alias("n_rows"), *violation_counts)
    return counts_df.join(id_counts_df, "season").selectExpr(
        "season", "n_rows", "n_rows - n_ids AS n_repeated_ids", *violations
    )


JOBS = (
    outcome_counts,
    shot_preview,
    label_audit,
    cohort_sizes,
    season_cohort_rollup,
    shot_quality_report,
)
