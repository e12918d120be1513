"""Test job chaining, reuse of saved encodings and models, and caller-supplied configuration."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtlab import cli
from courtlab.operators.least_squares import Penalty
from courtlab.plans import features, loading, point_models, validation
from courtlab.plans.shots import Design
from courtlab.sources.store import Store
from courtlab.sources.tables import read_table
from tests import made_up
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql
from tests.sql_equivalents import SQL_BY_JOB


@pytest.fixture
def feed_dir(tmp_path):
    """Return a directory with the edge-case feed and roster tables but no shots table."""
    for name in ("shot_feed", "all_stars"):
        table = made_up.make_arrow_table(name, made_up.make_edge_case_tables()[name])
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_pipeline_loads_csv_merges_corrections_and_tunes_model(spark, tmp_path):
    header = "ACTION_TYPE,ZONE_NAME,ZONE_RANGE,EVENT_TYPE\n"
    lines = (
        "Dunk,Left,Near,Made Shot\nHook,Left,Far,Missed Shot\nHook,Top,Far,Made Shot\n"
    )
    (tmp_path / "shots_2021.csv").write_text(header + lines * 20)
    (tmp_path / "roster.csv").write_text("Player,Year\nAda Vex,2021\n")
    data_dir = str(tmp_path / "data")

    loading.load_files(
        spark, f"{tmp_path}/shots_*.csv", f"{tmp_path}/roster.csv", data_dir
    )
    voided_delivery = made_up.make_delivery(
        9, read_table(spark, data_dir, "shots").first().shot_id, voided=True
    )
    feed = [voided_delivery, *(made_up.make_delivery(i, i) for i in range(3))]
    pq.write_table(
        made_up.make_arrow_table("shot_feed", feed), f"{data_dir}/shot_feed.parquet"
    )
    loading.shot_corrections_merge(spark, data_dir, data_dir)
    best_model = validation.cv_best_model(spark, data_dir).first()

    assert best_model.n_train + best_model.n_test == 60 - 1 + 3
    assert_rows(read_table(spark, data_dir, "all_stars"), [("Ada Vex", 2021)])
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("load-*"))


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (features.feature_vectors, features.encode_new_shots),
        (point_models.saved_model_scoring, point_models.saved_model_scoring),
    ],
    ids=["encoding", "models"],
)
def test_applies_saved_model_without_shots_table(spark, odd_dir, feed_dir, fit, apply):
    fit(spark, odd_dir, f"{feed_dir}/saved")
    assert_matches_sql(
        apply(spark, feed_dir, f"{feed_dir}/saved"), odd_dir, SQL_BY_JOB[apply]
    )


def test_rejected_lines_are_published_to_quarantine(spark, odd_dir, tmp_path):
    loading.csv_rejected_lines(spark, odd_dir, str(tmp_path))
    quarantine_df = Store(spark, str(tmp_path)).latest("quarantine")
    assert_matches_sql(quarantine_df, odd_dir, SQL_BY_JOB[loading.csv_rejected_lines])


def test_features_penalty_and_split_are_configurable(spark, odd_dir):
    config = Design(["basic_zone"], Penalty(100.0, 1.0), seed=7, train_percent=50)
    shot_ids = run_sql(
        odd_dir, "SELECT shot_id FROM shots WHERE basic_zone IS NOT NULL"
    )["shot_id"]

    report = point_models.cohort_report(spark, odd_dir, config).collect()
    coefficients = point_models.cohort_coefficients(spark, odd_dir, config).collect()

    n_train = sum(
        made_up.hash_bucket(shot_id, 7, 100) < 50 for shot_id in shot_ids.to_pylist()
    )
    assert sum(row.n_train for row in report) == n_train
    assert {(row.feature[:10], row.coefficient) for row in coefficients} == {
        ("basic_zone", 0)
    }


def test_models_support_random_split(spark, tmp_path):
    shots = [made_up.make_shot(1, action_type=str(i % 3)) for i in range(100)]
    data_dir = made_up.write_tables(tmp_path, shots=shots)
    report = point_models.cohort_report(
        spark, data_dir, Design(split_by_id=False)
    ).first()
    split_counts_df = (
        features.cohort_random_split(spark, data_dir).groupBy("split").count()
    )
    assert collect_sorted_rows(split_counts_df) == [
        ("test", report.n_test),
        ("train", report.n_train),
    ]


def test_cli_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "outcome_counts", "--data", "unused", "--seed", "1"])
    assert "no choice of design" in capsys.readouterr().err
