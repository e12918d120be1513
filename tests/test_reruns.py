"""Idempotency tests: interrupted write jobs can be rerun without losing or duplicating rows."""

import random

import pytest

from courtlab.plans import loading, loading_sql, rosters
from courtlab.sources.store import Store
from tests import made_up
from tests.faults import inject_commit_failure
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql
from tests.sql_equivalents import SQL_BY_JOB


@pytest.mark.parametrize(
    "job",
    [loading.shot_load_and_count, loading.season_union, loading.shot_corrections_merge],
    ids=lambda job: job.__name__,
)
def test_rerun_after_commit_failures_matches_sql(spark, odd_dir, tmp_path, job):
    for published in (False, True):
        with inject_commit_failure(published), pytest.raises(
            RuntimeError, match="made-up stop"
        ):
            job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, SQL_BY_JOB[job])


def test_incremental_load_appends_only_new_lines(spark, tmp_path):
    output_dir = tmp_path / "output"
    files = {"a_2021.csv": ["GAME_ID", "1", "1"]}

    def run_load():
        tables = {
            "shots": [made_up.make_shot(1)],
            "season_lines": made_up.season_lines(files),
        }
        data_dir = made_up.write_tables(tmp_path / "data", **tables)
        return loading.season_union(spark, data_dir, str(output_dir))

    assert_rows(run_load(), [(2021, 1, 2, 3, 1, 1)])
    files["b_2022.csv"] = ["PLAYER_NAME,GAME_ID", "Ada Vex,2"]
    assert_rows(run_load(), [(2021, 1, 2, 3, 1, 1), (2022, 0, 1, 1, 1, 1)])
    partitions = sorted(output_dir.glob("*/table=season_shots/season=*"))
    assert [path.name for path in partitions] == ["season=2021", "season=2022"]

    files["a_2021.csv"].append("3")
    files["c_2023.csv"] = [None, "4"]
    expected_after_append = [(2021, 1, 3, 4, 2, 1), (2022, 0, 1, 1, 1, 1)]
    assert_rows(run_load(), expected_after_append)
    files["c_2023.csv"][0] = "GAME_ID"
    assert_rows(run_load(), [*expected_after_append, (2023, 0, 1, 1, 1, 0)])


def test_out_of_order_incremental_loads_match_full_load(spark, odd_dir, tmp_path):
    tables = made_up.make_edge_case_tables()
    output_dir = str(tmp_path / "output")
    shots = tables["shots"]
    lines = tables["season_lines"]
    random.Random(1).shuffle(lines)
    batch_size = len(lines) // 3
    loads = [
        (shots[:5], lines[:batch_size]),
        (shots[:5], lines[batch_size : 2 * batch_size]),
        (shots, lines),
    ]
    for stored_shots, incoming_lines in loads:
        data_dir = made_up.write_tables(
            tmp_path / "data", shots=stored_shots, season_lines=incoming_lines
        )
        result = loading.season_union(spark, data_dir, output_dir)
    assert_matches_sql(result, odd_dir, loading_sql.SEASON_UNION)

    made_up.write_tables(data_dir, shots=shots[1:])
    with pytest.raises(ValueError, match="since changed"):
        loading.season_union(spark, data_dir, output_dir)


def test_corrections_merge_is_idempotent(spark, odd_dir, tmp_path):
    merged = run_sql(odd_dir, loading_sql.SHOT_CORRECTIONS_MERGE).to_pylist()
    feed = made_up.make_edge_case_tables()["shot_feed"]
    rerun_dir = made_up.write_tables(tmp_path, shots=merged, shot_feed=feed)
    assert_rows(
        loading.shot_corrections_merge(spark, rerun_dir),
        (row.values() for row in merged),
    )


def test_roster_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = rosters.roster_merge(spark, odd_dir, str(tmp_path)).collect()
    stored_rows = collect_sorted_rows(
        Store(spark, str(tmp_path)).latest("all_stars").drop("inserted")
    )
    assert sum(row.n_inserted for row in first_run) > 0

    second_run = rosters.roster_merge(spark, odd_dir, str(tmp_path))
    assert_rows(
        second_run,
        [(row.player, row.n_stored + row.n_inserted, 0, False, 0) for row in first_run],
    )
    assert (
        collect_sorted_rows(
            Store(spark, str(tmp_path)).latest("all_stars").drop("inserted")
        )
        == stored_rows
    )
