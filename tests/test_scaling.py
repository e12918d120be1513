"""Test the join, shuffle and I/O behavior that lets jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from courtlab.operators import lookup as lookup_module
from courtlab.operators import sieve as sieve_module
from courtlab.operators.lookup import lookup_join
from courtlab.operators.revisions import merge_revisions
from courtlab.plans import (
    counts,
    features,
    loading,
    make_model,
    point_models,
    rosters,
    study,
)
from courtlab.sources.store import Store
from courtlab.sources.tables import read_table
from courtlab.streaming import live_models, live_shots, season_files
from tests.helpers import (
    assert_matches_sql,
    physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.sql_equivalents import SQL_BY_JOB

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def skewed(spark):
    """Return rows where a third are duplicates of one hot key and another third have null keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(0, 24_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(0, 24_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(configure, skewed, table, how):
    configure(BROADCAST_THRESHOLD, "-1")
    assert collect_sorted_rows(
        lookup_join(skewed, table, ["key"], how)
    ) == collect_sorted_rows(skewed.join(table, "key", how))


def test_salted_lookup_distributes_hot_and_null_keys_evenly(configure, skewed, table):
    configure(BROADCAST_THRESHOLD, "-1")
    configure("spark.sql.adaptive.enabled", "false")
    joined = lookup_join(skewed, table, ["key"])
    partition_counts = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 1.2 * 24_000 / 8


def test_lookup_table_is_broadcast_only_within_size_limit(
    configure, monkeypatch, skewed, table
):
    configure(BROADCAST_THRESHOLD, "1")
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, table, ["key"]))
    monkeypatch.setattr(lookup_module, "MAX_BROADCAST_BYTES", 10_000)
    assert "Broadcast" not in physical_plan(lookup_join(skewed, table, ["key"]))


@pytest.fixture
def too_large_to_broadcast(configure, monkeypatch):
    """Keep broadcast joins enabled, but make every lookup table exceed the size limit."""
    configure(BROADCAST_THRESHOLD, "1")
    monkeypatch.setattr(lookup_module, "MAX_BROADCAST_BYTES", 0)


def test_large_feed_merge_avoids_shuffling_unchanged_rows(
    spark, configure, too_large_to_broadcast
):
    configure("spark.sql.adaptive.enabled", "false")
    target_df = spark.range(50_000).selectExpr("id", "0 AS revision")
    feed = spark.range(0, 60_000, 100).selectExpr(
        "id", "1 AS revision", "id % 300 = 0 AS voided"
    )
    merged = merge_revisions(target_df, feed, ["id"], ["revision"], "voided")
    assert 0 < count_shuffled_rows(merged) < 5 * feed.count()
    unchanged_rows = [(key, 0) for key in range(50_000) if key % 100]
    upserted_rows = [(key, 1) for key in range(0, 60_000, 100) if key % 300]
    assert sorted(collect_sorted_rows(merged)) == sorted(unchanged_rows + upserted_rows)


def test_large_feed_merge_matches_sql(spark, odd_dir, too_large_to_broadcast):
    job = loading.shot_corrections_merge
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("is_overfull", [False, True])
def test_bloom_filtered_lookup_matches_regular_join(
    monkeypatch, too_large_to_broadcast, skewed, table, is_overfull
):
    if is_overfull:
        monkeypatch.setattr(sieve_module, "_MAX_BLOCKS", 64)
    left_df = skewed.selectExpr("-key AS payload", "string(key % 5) AS kind", "key")
    right_df = table.selectExpr(
        "nullif(key, 4) AS key", "nullif(string(key % 10), '4') AS kind"
    )
    result = lookup_join(left_df, right_df, ["key", "kind"], "left_anti")
    expected = left_df.join(right_df, ["key", "kind"], "left_anti")
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_shuffles_each_side_once(configure, skewed, table, how):
    configure(BROADCAST_THRESHOLD, "-1")
    configure("spark.sql.adaptive.enabled", "false")
    assert (
        0
        < count_shuffled_rows(lookup_join(skewed, table, ["key"], how))
        < 1.01 * (24_000 + 12_000)
    )


@pytest.mark.parametrize("job", [loading.shot_load_and_count, study.shot_study])
def test_lines_are_parsed_once_when_roster_is_not_broadcast(
    spark, configure, monkeypatch, odd_dir, job
):
    configure(BROADCAST_THRESHOLD, "-1")
    parsed_count = spark.sparkContext.accumulator(0)
    check_lines = loading.check_lines

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(batch.num_rows)
            yield batch

    def check_lines_spy(lines):
        checked = check_lines(lines)
        return checked.mapInArrow(count_rows, checked.schema)

    monkeypatch.setattr(loading, "check_lines", check_lines_spy)
    job(spark, odd_dir).collect()
    assert (
        parsed_count.value
        == check_lines(read_table(spark, odd_dir, "season_lines")).count()
    )


def test_preview_shuffles_shots_once(spark, configure, monkeypatch, sample_dir):
    configure(BROADCAST_THRESHOLD, "-1")
    shuffled_counts = []
    salted_join = lookup_module.salted_join

    def salted_join_spy(df, *args):
        shuffled_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(lookup_module, "salted_join", salted_join_spy)
    point_models.prediction_preview(spark, sample_dir).collect()
    assert (
        0 < sum(shuffled_counts) < 1.2 * read_table(spark, sample_dir, "shots").count()
    )


def test_lookup_rejects_joins_incompatible_with_salting(skewed, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, table, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed.select(F.col("key").cast("int")), table, ["key"])


@pytest.mark.parametrize(
    "job",
    [
        loading.shot_load_and_count,
        loading.csv_inferred_schemas,
        loading.season_union,
        loading.shot_corrections_merge,
        rosters.cohort_flag_by_season,
        point_models.prediction_preview,
        point_models.saved_model_scoring,
        live_shots.stream_outcome_counts,
        live_shots.stream_hourly_efficiency,
        live_models.stream_model_monitor,
        season_files.stream_season_files,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_with_broadcast_disabled(spark, configure, odd_dir, job):
    configure(BROADCAST_THRESHOLD, "-1")
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        loading.csv_season_scan,
        loading.csv_roster_scan,
        features.feature_vectors,
        features.train_test_split,
        make_model.logistic_predictions,
    ],
    ids=lambda job: job.__name__,
)
def test_map_only_job_has_no_shuffle_or_python_udf(spark, odd_dir, job):
    plan = physical_plan(job(spark, odd_dir))
    assert not re.search(r"\bExchange|Python|InArrow|InPandas|UDF", plan)


@pytest.mark.parametrize(("folders", "n_folders"), [("seasons", 25), ("tables", 2)])
def test_task_writes_rows_incrementally_without_session_config(
    spark, tmp_path, folders, n_folders
):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_SETTING)
    open_file_count = spark.sparkContext.accumulator(0)

    def count_files_at_last_row(batches):
        yield from batches
        open_file_count.add(len(list(tmp_path.rglob("part-*"))))

    # The input exceeds the Python-JVM buffers, so the writer receives rows before the input ends.
    df = session.range(3_000_000, numPartitions=1).selectExpr("id", "id % 25 AS season")
    df = df.mapInArrow(count_files_at_last_row, df.schema)
    with Store(session, tmp_path).commit() as commit:
        if folders == "seasons":
            commit.write("shots", df, partition_by=["season"])
        else:
            commit.route(df, {"early": F.col("season") < 5}, otherwise="late")
    assert open_file_count.value == n_folders
    assert session.read.parquet(commit.path).count() == 3_000_000
    assert session.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_write_preserves_rows_when_partitions_exceed_max_writers(spark, tmp_path):
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", "nullif(id % 50, 0) AS season"
    )
    with Store(spark, tmp_path).commit() as commit:
        assert collect_sorted_rows(
            commit.write("shots", df, partition_by=["season"])
        ) == collect_sorted_rows(df)


def test_each_line_is_split_once(spark, odd_dir):
    assert (
        physical_plan(loading.csv_season_scan(spark, odd_dir)).count("split(line_text")
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = physical_plan(counts.outcome_counts(spark, odd_dir))
    assert "ReadSchema: struct<event_type:string>" in plan
    assert "LessThanOrEqual(shot_id" in physical_plan(
        counts.shot_preview(spark, odd_dir)
    )


def test_top_scorers_apply_group_limit_before_season_shuffle(spark, odd_dir):
    plan = physical_plan(rosters.top_unselected_scorers(spark, odd_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
