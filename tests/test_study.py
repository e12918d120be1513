"""End-to-end tests for the shot study, using raw line tables and CSV files, and for its CLI."""

import gzip

import pytest

from courtlab import cli
from courtlab.plans import counts_sql, loading_sql, point_models_sql
from courtlab.plans.study import shot_study
from courtlab.sources.season_files import QUARANTINE_SCHEMA
from courtlab.sources.store import Store
from tests import brute_force, made_up
from tests.faults import inject_commit_failure
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def loaded_dir(data_dir, tmp_path_factory):
    """Return a data directory with tables loaded from the raw files in ``data_dir``."""
    shots = run_sql(
        data_dir, f"SELECT *, line_id AS shot_id FROM ({loading_sql.CSV_SEASON_SCAN})"
    )
    roster = run_sql(data_dir, loading_sql.CSV_ROSTER_SCAN)
    tables_dir = tmp_path_factory.mktemp("loaded")
    return made_up.write_tables(
        tables_dir, shots=shots.to_pylist(), all_stars=roster.to_pylist()
    )


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    """Return the output store of a study rerun after an injected commit failure."""
    output_dir = str(tmp_path_factory.mktemp("study"))
    with inject_commit_failure(published=False), pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        shot_study(spark, data_dir, output_dir)
    assert Store(spark, output_dir).is_empty
    shot_study(spark, data_dir, output_dir)
    return Store(spark, output_dir)


def test_rerun_writes_results_exactly_once(store, data_dir, loaded_dir):
    expected_sql_by_table = {
        "outcome_counts": counts_sql.OUTCOME_COUNTS,
        "shot_preview": counts_sql.SHOT_PREVIEW,
        "cohort_report": point_models_sql.COHORT_REPORT,
        "cohort_coefficients": point_models_sql.COHORT_COEFFICIENTS,
        "coefficient_comparison": point_models_sql.COEFFICIENT_COMPARISON,
        "top_coefficient_gaps": point_models_sql.TOP_COEFFICIENT_GAPS,
    }
    for table, sql in expected_sql_by_table.items():
        assert_matches_sql(store.appended(table), loaded_dir, sql)

    quarantine_df = store.appended("quarantine").select(*QUARANTINE_SCHEMA)
    assert_matches_sql(quarantine_df, data_dir, loading_sql.CSV_REJECTED_LINES)
    incomplete_sql = (
        "SELECT shot_id FROM shots WHERE action_type || zone_name || zone_range IS NULL"
    )
    assert_matches_sql(
        store.appended("incomplete_shots").select("shot_id"), loaded_dir, incomplete_sql
    )


def test_summary_matches_reference_metrics(store, loaded_dir):
    design = brute_force.Design.of(loaded_dir)
    predicted = brute_force.make_probabilities(design)[~design.train] > 0.5
    tp, fp, fn, tn = brute_force.confusion_counts(
        design["shot_outcome"][~design.train], predicted
    )
    assert_rows(
        store.latest("confusion_matrix"),
        [(1, 1, tp), (0, 1, fp), (1, 0, fn), (0, 0, tn)],
    )

    def query_values(sql):
        return [
            value
            for row in run_sql(loaded_dir, sql).to_pylist()
            for value in row.values()
        ]

    expected = [
        *query_values(counts_sql.OUTCOME_COUNTS),
        (tp + tn) / len(predicted),
        *brute_force.precision_recall_f1(tp, fp, fn),
        *query_values(f"""SELECT intercept, rmse, r2, predicted_total, actual_total
                FROM ({point_models_sql.COHORT_REPORT}) ORDER BY is_all_star DESC"""),
        *query_values(f"SELECT n_higher FROM ({point_models_sql.ADVANTAGE_COUNT})"),
    ]
    assert_rows(store.latest("summary"), [expected])


def test_empty_input_returns_zero_counts_and_null_metrics(spark, empty_dir):
    assert_rows(shot_study(spark, empty_dir), [(0, 0, 0, *[None] * 14, 0)])


def test_cli_runs_study_on_csv_files(spark, tmp_path, capsys):
    # Synthetic players; the truncated last line and the mis-encoded accent are deliberate.
    seasons_dir = tmp_path / "seasons"
    seasons_dir.mkdir()
    all_star_line = "Ada Vex,Made Shot,Dunk,Center,Near\n"
    other_line = "Bo Quill,Missed Shot,Dunk,Center,Near\n"
    (seasons_dir / "Shots_2020.csv").write_text(
        "PLAYER_NAME,EVENT_TYPE,ACTION_TYPE,ZONE_NAME,ZONE_RANGE\n"
        + (all_star_line + other_line) * 60
    )
    body = (
        "Near,Center,Hook,Missed Shot,Ada Vex\r\nNear,Center,Hook,Made Shot,Bo Quill\r\n"
        * 40
    )
    header = "ZONE_RANGE,ZONE_NAME,ACTION_TYPE,EVENT_TYPE,PLAYER_NAME\r\n"
    (seasons_dir / "Shots_2021.csv.gz").write_bytes(
        gzip.compress(f"{header}{body}cut short".encode())
    )
    roster_path = tmp_path / "roster.csv"
    roster_path.write_bytes(b"Player,Year\rAda Vex,2020\rZo? Ilv,2021\r\n")
    output_dir = tmp_path / "output"

    cli.main(
        [
            "study",
            f"--seasons={seasons_dir}",
            f"--rosters={roster_path}",
            f"--output={output_dir}",
        ]
    )

    store = Store(spark, str(output_dir))
    assert collect_sorted_rows(store.latest("outcome_counts")) == [(200, 100, 100)]
    rejected_df = store.latest("quarantine").select("file_name", "line_no")
    assert collect_sorted_rows(rejected_df) == [("Shots_2021.csv.gz", 82)]
    (comparison_row,) = store.latest("coefficient_comparison").collect()
    assert (
        comparison_row.feature == "action_type_Dunk" and comparison_row.difference > 3
    )
    assert "action_type_Dunk" in capsys.readouterr().out


def test_cli_runs_and_lists_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["run", "outcome_counts", f"--data={odd_dir}", f"--output={tmp_path}"])
    output_df = Store(spark, str(tmp_path)).latest("outcome_counts")
    assert_matches_sql(output_df, odd_dir, counts_sql.OUTCOME_COUNTS)

    capsys.readouterr()
    cli.main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert {"shot_study", "cohort_report", "stream_current_shots"} <= set(job_names)
