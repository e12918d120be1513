"""All-Star roster jobs: name matching, unmatched players, and the effect of selection years.

Jobs that only need totals aggregate shots per player before joining to the roster. This avoids
join skew: a player with a third of all shots contributes a single row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.frames import to_ddl
from courtlab.operators.lookup import lookup_join
from courtlab.operators.membership import find_near_matches
from courtlab.operators.ranking import top_k
from courtlab.plans.shots import (
    COHORT,
    OUTCOME,
    POINTS,
    read_labelled_shots,
    with_cohort,
)
from courtlab.sources.roster_files import parse_roster_records
from courtlab.sources.schemas import ALL_STARS_SCHEMA
from courtlab.sources.store import open_output_store
from courtlab.sources.tables import read_table

TOP_SCORERS = 10


def get_selection_years(roster: DataFrame) -> DataFrame:
    """Return one row per roster ``player_name`` with its distinct non-null selection ``years``."""
    return (
        roster.filter(F.isnotnull("player"))
        .groupBy(F.col("player").alias("player_name"))
        .agg(F.collect_set("selection_year").alias("years"))
    )


def _count_shots_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = read_table(spark, data_dir, "shots").filter(F.isnotnull("player_name"))
    return shots.groupBy("player_name").agg(F.count("*").alias("n_shots"))


def _aggregate_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by season and non-null player, adding selection ``years`` (null if unmatched)."""
    return (
        read_labelled_shots(spark, data_dir)
        .filter(F.isnotnull("player_name"))
        .groupBy("season", "player_name")
        .agg(
            F.count("*").alias("n_shots"),
            F.sum(OUTCOME).alias("made"),
            F.sum(POINTS).alias("points"),
        )
        .join(
            get_selection_years(read_table(spark, data_dir, "all_stars")),
            "player_name",
            "left",
        )
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct roster players with their selection year statistics and shot counts."""
    members = (
        read_table(spark, data_dir, "all_stars")
        .filter(F.isnotnull("player"))
        .groupBy("player")
        .agg(
            F.count("*").alias("n_records"),
            F.size(F.collect_set("selection_year")).cast("long").alias("n_years"),
            F.min("selection_year").alias("first_year"),
            F.max("selection_year").alias("last_year"),
        )
    )
    shot_counts = _count_shots_per_player(spark, data_dir).withColumnRenamed(
        "player_name", "player"
    )
    return members.join(shot_counts, "player", "left").fillna({"n_shots": 0})


def fuzzy_match_roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each roster ``player`` against the ``player_name`` values in the shots."""
    roster_names = (
        read_table(spark, data_dir, "all_stars").select("player").dropna().distinct()
    )
    return find_near_matches(
        roster_names, _count_shots_per_player(spark, data_dir), "player", "player_name"
    )


def roster_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster name mismatches caused by case, spaces, garbled accents or a trailing letter."""
    return (
        with_cohort(
            fuzzy_match_roster_names(spark, data_dir),
            read_table(spark, data_dir, "all_stars"),
        )
        .withColumn("already_member", F.col(COHORT) == 1)
        .select("player", "player_name", "match_rule", "n_shots", "already_member")
    )


def with_season_flags(shots: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``is_all_star`` (any season), ``is_season_all_star`` and ``was_all_star`` (earlier)."""
    conditions = {
        COHORT: F.isnotnull("years"),
        "is_season_all_star": F.array_contains("years", F.col("season")),
        "was_all_star": F.array_min("years") < F.col("season"),
    }
    flags = [
        F.when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    ]
    return lookup_join(shots, get_selection_years(roster), ["player_name"]).select(
        *shots.columns, *flags
    )


def cohort_flag_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each shot by whether its shooter was an All-Star ever, in that season, or before it."""
    shots = read_table(spark, data_dir, "shots").select(
        "shot_id", "season", "player_name"
    )
    return with_season_flags(shots, read_table(spark, data_dir, "all_stars"))


def selection_stage_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute All-Stars' shooting efficiency by season offset from their first selection.

    This tests the study's rule that one selection counts for every season.
    """
    season_offset = F.col("season") - F.array_min("years")
    return (
        _aggregate_player_seasons(spark, data_dir)
        .filter(season_offset.isNotNull())
        .groupBy(season_offset.alias("seasons_since_selection"))
        .agg(
            F.count("*").alias("n_players"),
            F.sum("n_shots").alias("n_shots"),
            (F.sum("made") / F.sum("n_shots")).alias("make_rate"),
            (F.sum("points") / F.sum("n_shots")).alias("points_per_shot"),
        )
    )


def top_unselected_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten scorers missing from each season's roster (not selected, or misspelt)."""
    is_selected = F.array_contains("years", F.col("season")).eqNullSafe(True)
    unselected = _aggregate_player_seasons(spark, data_dir).filter(~is_selected)
    top_scorers = top_k(
        unselected, TOP_SCORERS, [F.desc("points"), "player_name"], by=["season"]
    )
    ever_selected = F.isnotnull("years").alias("ever_selected")
    return top_scorers.select(
        "season", "rank", "player_name", "n_shots", "points", ever_selected
    )


def merge_rosters(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate by player and year; ``inserted`` flags rows only in ``incoming``."""
    existing = existing.select(*ALL_STARS_SCHEMA, F.lit(False).alias("inserted"))
    incoming = incoming.select(*ALL_STARS_SCHEMA, F.lit(True).alias("inserted"))
    return (
        existing.unionByName(incoming)
        .filter(F.isnotnull("player"))
        .groupBy(*ALL_STARS_SCHEMA)
        .agg(F.bool_and("inserted").alias("inserted"))
    )


def roster_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the roster files into table ``all_stars``, and count the shots that change cohort.

    The merge is idempotent: selections written to ``output_dir`` by an earlier run count as
    existing rows, so merging the same files again inserts nothing.
    """
    store = open_output_store(spark, output_dir)
    previously_merged = store.latest("all_stars", to_ddl(ALL_STARS_SCHEMA))
    existing = read_table(spark, data_dir, "all_stars").unionByName(previously_merged)
    incoming = parse_roster_records(read_table(spark, data_dir, "roster_files"))
    with store.commit() as commit:
        merged = commit.write("all_stars", merge_rosters(existing, incoming))

    is_inserted = F.col("inserted")
    is_new = F.col("n_stored") == 0
    shot_counts = _count_shots_per_player(spark, data_dir).withColumnRenamed(
        "player_name", "player"
    )
    return (
        merged.groupBy("player")
        .agg(
            F.count_if(~is_inserted).alias("n_stored"),
            F.count_if(is_inserted).alias("n_inserted"),
        )
        .join(shot_counts, "player", "left")
        .select(
            "player",
            "n_stored",
            "n_inserted",
            is_new.alias("is_new_member"),
            F.coalesce(F.when(is_new, F.col("n_shots")), F.lit(0)).alias(
                "shots_reflagged"
            ),
        )
    )


JOBS = (
    distinct_members,
    roster_name_repair,
    cohort_flag_by_season,
    selection_stage_efficiency,
    top_unselected_scorers,
    roster_merge,
)
