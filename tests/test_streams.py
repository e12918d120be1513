"""Tests that streams match batch results regardless of micro-batch boundaries or restarts."""

import os
import random
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from courtlab.frames import create_small_dataframe
from courtlab.plans import loading
from courtlab.sources.store import Store
from courtlab.sources.tables import read_table, stream_table
from courtlab.streaming import live_models, live_shots, season_files, sinks
from tests import made_up
from tests.faults import inject_commit_failure
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.made_up import make_delivery
from tests.sql_equivalents import SQL_BY_JOB

STREAMED_TABLES = ("shot_feed", "season_lines")
ALL_JOBS = [*live_shots.JOBS, *live_models.JOBS, *season_files.JOBS]


class StreamInputDir:
    """An input directory whose streaming source tables are appended to one file at a time."""

    def __init__(self, base_dir, **static_tables):
        self.data_dir = str(base_dir)
        self.output_dir = str(base_dir / "output")
        self._files = 0
        for name in STREAMED_TABLES:
            (base_dir / f"{name}.parquet").mkdir()
        for name in ("shots", "all_stars", "roster_files"):
            self.replace(name, static_tables.get(name, []))

    def replace(self, name, rows):
        pq.write_table(
            made_up.make_arrow_table(name, rows),
            Path(self.data_dir) / f"{name}.parquet",
        )

    def deliver(self, **rows):
        self._files += 1
        for name in STREAMED_TABLES:
            path = Path(self.data_dir) / f"{name}.parquet" / f"{self._files}.parquet"
            pq.write_table(made_up.make_arrow_table(name, rows.get(name, [])), path)


def commits_read_by(rows):
    return {int(re.search(r"commit=(\d+)", path)[1]) for path in rows.inputFiles()}


def split_into_batches(tables, n_batches):
    """Shuffle each streamed table's rows and split them round-robin into batches."""
    shuffled = {
        name: random.Random(3).sample(tables[name], len(tables[name]))
        for name in STREAMED_TABLES
    }
    return [
        {name: rows[i::n_batches] for name, rows in shuffled.items()}
        for i in range(n_batches)
    ]


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda job: job.__name__)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, tmp_path, odd_dir, job
):
    tables = made_up.make_edge_case_tables()
    source = StreamInputDir(tmp_path, **tables)
    first, second, third, fourth = split_into_batches(tables, 4)

    source.deliver(**first)
    job(spark, source.data_dir, source.output_dir)
    for batch, published in ((second, False), (third, True)):
        source.deliver(**batch)
        expect_failure = pytest.raises(StreamingQueryException, match="made-up stop")
        with inject_commit_failure(published), expect_failure:
            job(spark, source.data_dir, source.output_dir)
    source.deliver(**fourth)

    result = job(spark, source.data_dir, source.output_dir)
    if job in SQL_BY_JOB:
        assert_matches_sql(result, source.data_dir, SQL_BY_JOB[job])
    else:
        assert_rows(result, collect_sorted_rows(job(spark, odd_dir)))
    assert_rows(
        job(spark, source.data_dir, source.output_dir), collect_sorted_rows(result)
    )


def test_refresh_before_first_batch_fits_historical_data(spark, tmp_path):
    job = live_models.stream_ridge_refresh
    source = StreamInputDir(tmp_path, **made_up.make_edge_case_tables())
    result = job(spark, source.data_dir, source.output_dir)

    source.deliver()
    assert_matches_sql(result, source.data_dir, SQL_BY_JOB[job])


def test_resumed_refresh_does_not_reread_historical_data(spark, tmp_path, odd_dir):
    job = live_models.stream_ridge_refresh
    tables = made_up.make_edge_case_tables()
    source = StreamInputDir(tmp_path, **tables)
    for batch in split_into_batches(tables, 2):
        source.deliver(**batch)
        result = job(spark, source.data_dir, source.output_dir)
        source.replace("shots", [])

    assert_matches_sql(result, odd_dir, SQL_BY_JOB[job])


def test_shot_upsert_ignores_stale_revisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "PARTS_PER_MERGE", 2)
    source = StreamInputDir(tmp_path, all_stars=made_up.roster(("Ada Vex", 2020)))
    three_pointer = {"shot_type": "3PT Field Goal", "player_name": "Ada Vex"}
    steps = [
        (make_delivery(10, 1, revision=2), [10], [(2021, 0, 1, 1, 0, 2)]),
        (make_delivery(11, 1, event_type="Missed Shot"), [10], [(2021, 0, 1, 1, 0, 2)]),
        (make_delivery(12, 1, revision=3, voided=True), [], []),
        (make_delivery(13, 1, revision=2), [], []),
        (
            make_delivery(5, 1, revision=4, **three_pointer),
            [5],
            [(2021, 1, 1, 1, 0, 3)],
        ),
        (
            make_delivery(6, 1, revision=4, season=None, event_type=None),
            [6],
            [(None, 0, 1, 0, 1, 0)],
        ),
    ]
    for event, expected_delivery_ids, expected_counts in steps:
        source.deliver(shot_feed=[event])
        current_shots = live_shots.stream_current_shots(
            spark, source.data_dir, str(tmp_path / "current")
        )
        assert [
            row.delivery_id for row in current_shots.collect()
        ] == expected_delivery_ids
        outcome_counts = live_shots.stream_outcome_counts(
            spark, source.data_dir, source.output_dir
        )
        assert_rows(outcome_counts, expected_counts)
    assert commits_read_by(current_shots) == {3, 5}


def test_upsert_table_compaction_preserves_latest_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "PARTS_PER_MERGE", 3)
    table = sinks.UpsertTable(
        "t", {"key": "int", "version": "int"}, ["key"], ["version"]
    )
    store, rng, max_versions = Store(spark, str(tmp_path)), random.Random(5), {}
    for _ in range(14):
        rows = [(key, rng.randrange(100)) for key in rng.sample(range(30), 4)]
        with store.commit() as commit:
            table.upsert(
                store,
                commit,
                create_small_dataframe(spark, rows, "key int, version int"),
            )
        max_versions |= {
            key: max(version, max_versions.get(key, 0)) for key, version in rows
        }
        assert_rows(table.read(store), max_versions.items())

    assert commits_read_by(table.read(store)) == {8, 11, 12, 13}


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("history", [30_000, 300_000])
def test_lookup_scans_at_most_one_page_per_key(
    spark, tmp_path, configure, key_type, history
):
    configure("spark.sql.adaptive.enabled", "false")
    table = sinks.UpsertTable(
        "t", {"key": key_type, "version": "int"}, ["key"], ["version"]
    )
    store = Store(spark, str(tmp_path))
    key_expr = f"{key_type}(id) AS key"
    with store.commit() as commit:
        table.upsert(
            store, commit, spark.range(history).selectExpr(key_expr, "1 AS version")
        )

    result = table.read(
        store, keys=spark.range(7, history, history // 10).selectExpr(key_expr)
    )

    assert count_scanned_rows(result) <= 10 * sinks.ROWS_PER_PAGE
    assert result.count() == 10


@pytest.mark.parametrize(
    "broadcast_threshold", ["10MB", "-1"], ids=["broadcast", "salted"]
)
def test_hourly_efficiency_includes_late_events_and_ignores_duplicates(
    spark, tmp_path, configure, broadcast_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    source = StreamInputDir(tmp_path)
    late_arrival = {"received_at": datetime(2025, 10, 20)}
    steps = [
        ([make_delivery(1, 1), make_delivery(2, 1)], 1),
        ([make_delivery(3, 1, **late_arrival), make_delivery(4, 2, **late_arrival)], 2),
    ]
    for events, n_shots in steps:
        source.deliver(shot_feed=events)
        hourly = live_shots.stream_hourly_efficiency(
            spark, source.data_dir, source.output_dir
        )
        assert_rows(
            hourly, [(date(2024, 10, 20), 23, 0, n_shots, n_shots, 2 * n_shots, 2.0)]
        )


def test_state_store_uses_rocksdb_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    feed = stream_table(spark, odd_dir, "shot_feed")
    store = Store(spark, str(tmp_path))
    roster = read_table(spark, odd_dir, "all_stars")
    query = live_shots.start_hourly_efficiency(feed, roster, store)
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_pending_lines_are_reprocessed_when_header_arrives(spark, tmp_path):
    source = StreamInputDir(tmp_path)
    header, *lines = made_up.season_lines(
        {"s2020.csv": ["EVENT_TYPE,LOC_X", "Made Shot,1", "x,y"]}
    )

    def process_batch(new_lines):
        source.deliver(season_lines=new_lines)
        progress = season_files.stream_season_files(
            spark, source.data_dir, source.output_dir
        )
        rejected = season_files.read_rejected_lines(Store(spark, source.output_dir))
        return collect_sorted_rows(progress), collect_sorted_rows(
            rejected.select("line_no", "reason")
        )

    expected_pending = [("s2020.csv", 2020, 0, 2, 0)], [
        (2, "no_header"),
        (3, "no_header"),
    ]
    assert process_batch(lines) == expected_pending
    assert process_batch([]) == expected_pending
    assert process_batch([header]) == (
        [("s2020.csv", 2020, 1, 1, 1)],
        [(3, "bad_number")],
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        live_shots.stream_current_shots(spark, str(tmp_path))


@pytest.mark.parametrize(
    "owner", [loading.enriched_shots, live_shots.stream_current_shots]
)
def test_stream_rejects_output_dir_owned_by_another_job(
    spark, odd_dir, tmp_path, owner
):
    owner(spark, odd_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another job"):
        live_shots.stream_enriched_shots(spark, odd_dir, str(tmp_path))


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    source = StreamInputDir(tmp_path)
    source.deliver(shot_feed=[make_delivery(1, 1)])
    live_shots.stream_enriched_shots(spark, source.data_dir, source.output_dir)

    source.deliver(shot_feed=[make_delivery(2, 2)])
    os.utime(tmp_path / "shot_feed.parquet" / "2.parquet", (10**9, 10**9))
    assert (
        live_shots.stream_enriched_shots(
            spark, source.data_dir, source.output_dir
        ).count()
        == 2
    )


def test_running_stream_processes_backlog_in_bounded_batches(spark, tmp_path):
    source = StreamInputDir(tmp_path)
    for i in range(3):
        source.deliver(shot_feed=[make_delivery(i, i)])
    store = Store(spark, source.output_dir)
    feed = stream_table(spark, source.data_dir, "shot_feed", batch_bytes=1)

    query = live_shots.start_current_shots(feed, store, interval="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert 2 in store
    assert collect_sorted_rows(
        live_shots.read_current_shots(store).select("shot_id")
    ) == [(0,), (1,), (2,)]
