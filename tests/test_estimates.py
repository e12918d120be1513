"""Test that approximate and randomised jobs stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtlab.plans import features, shooting
from courtlab.plans.shots_sql import ENRICHED
from tests import made_up
from tests.helpers import make_df, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write more players and games than sketches count exactly, with shares near the 5% threshold."""
    data_dir = tmp_path_factory.mktemp("crowded")
    bucket = F.pmod(F.xxhash64("id"), 1000)
    player = (
        F.when(bucket < 333, "Third Of All")
        .when(bucket < 387, "")
        .when(bucket < 423, "Just Under")
        .when(bucket < 990, F.concat(F.lit("Player "), "id"))
    )
    action = F.when(F.col("id") % 10 < 8, "Jumper").when(F.col("id") % 10 < 9, "Dunk")
    spark.range(300_000).select(
        F.col("id").alias("shot_id"),
        (2020 + F.col("id") % 3).cast("int").alias("season"),
        (F.col("id") / 3).cast("long").alias("game_id"),
        player.alias("player_name"),
        action.alias("action_type"),
    ).write.parquet(str(data_dir / "shots.parquet"))
    roster_df = make_df(
        spark, "all_stars", made_up.roster(("Player 7", 2020), ("Player 11", 2020))
    )
    roster_df.write.parquet(str(data_dir / "all_stars.parquet"))
    return str(data_dir)


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


@pytest.mark.parametrize("folder", ["odd_dir", "crowded_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT action_type, season, count(*),
                  count(DISTINCT player_name), count(DISTINCT game_id)
           FROM shots WHERE action_type IS NOT NULL GROUP BY action_type, ROLLUP (season)""",
    )
    result = shooting.approx_distinct_shooters(spark, data_dir)
    estimates = {row[:3]: row[3:] for row in collect_sorted_rows(result)}
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact_rows
    }


def test_duplicate_rows_do_not_change_distinct_estimates(spark, crowded_dir, tmp_path):
    shots_df = spark.read.parquet(f"{crowded_dir}/shots.parquet")
    shots_df.union(shots_df).repartition(5).write.parquet(
        str(tmp_path / "shots.parquet")
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            shooting.approx_distinct_shooters(spark, data_dir).drop("n_shots")
        )
        for data_dir in (crowded_dir, str(tmp_path))
    )
    assert baseline == with_duplicates


@pytest.mark.parametrize("folder", ["odd_dir", "crowded_dir", "empty_dir"])
def test_frequent_player_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT *, sum(n) OVER (PARTITION BY cohort, action_type)::BIGINT
           FROM (SELECT EXISTS (FROM all_stars WHERE player = player_name)::INT AS cohort,
                        action_type, player_name, count(*) AS n
                 FROM shots WHERE action_type || player_name IS NOT NULL
                 GROUP BY action_type, player_name)""",
    )
    result = shooting.approx_frequent_player_actions(spark, data_dir)
    estimates = {row[:3]: row[3:] for row in collect_sorted_rows(result)}

    assert set(estimates) <= {row[:3] for row in exact_rows}
    for *key, n_shots, group_shots in exact_rows:
        if tuple(key) in estimates:
            assert n_shots >= 0.04 * group_shots
            expected_count = pytest.approx(n_shots, abs=0.002 * group_shots)
            assert estimates[tuple(key)] == (group_shots, expected_count)
        else:
            assert n_shots < 0.05 * group_shots


def test_random_split_preserves_rows_and_is_proportional_and_deterministic(
    spark, data_dir
):
    rows = collect_sorted_rows(features.cohort_random_split(spark, data_dir))

    shots = fetch_sql_rows(
        data_dir, f"SELECT shot_id, season, is_all_star FROM {ENRICHED}"
    )
    assert Counter(row[:3] for row in rows) == Counter(shots)
    assert {row[3] for row in rows} == {"train", "test"}
    for key_fn in (lambda row: row[2], lambda row: row[1:3]):
        train_counts = Counter(key_fn(row) for row in rows if row[3] == "train")
        for group, size in Counter(map(key_fn, rows)).items():
            assert abs(train_counts[group] - 0.8 * size) <= 2 * math.sqrt(size) + 1
    assert collect_sorted_rows(features.cohort_random_split(spark, data_dir)) == rows
