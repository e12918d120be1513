"""Tests that jobs support high-cardinality features without a limit on labels or features."""

import random

import numpy as np
import pytest

from courtlab.operators.encoding import NO_SLOT, TableEncoding
from courtlab.operators.least_squares import Cells, Penalty, fit_cells
from courtlab.plans import features, make_model, players, point_models, validation
from courtlab.plans.shots import fit_encoding
from courtlab.sources.tables import read_table
from courtlab.streaming import live_models
from tests import made_up
from tests.brute_force import FEATURE_COLUMNS, Design, fit_linear
from tests.helpers import assert_matches_sql, assert_rows
from tests.sql_equivalents import SQL_BY_JOB


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write the edge-case tables with 200 extra synthetic labels per feature column."""
    tables = made_up.make_edge_case_tables()
    rng = random.Random(0)
    for i in range(600):
        labels = {
            column: f"label {(i + step * (i // 200)) % 200}"
            for step, column in enumerate(FEATURE_COLUMNS)
        }
        tables["shots"].append(
            rng.choice(tables["shots"]) | labels | {"shot_id": 10**6 + i}
        )
    return made_up.write_tables(tmp_path_factory.mktemp("wide"), **tables)


def test_high_cardinality_features_use_table_encoding(spark, wide_dir):
    assert isinstance(fit_encoding(read_table(spark, wide_dir, "shots")), TableEncoding)


def test_coefficients_match_dense_solution(spark, wide_dir):
    design = Design.of(wide_dir)
    all_star_weights, other_weights = (
        fit_linear(design.x[mask], design["shot_value"][mask], 0.1)[1]
        for mask in (
            design.train & (design["is_all_star"] == cohort) for cohort in (1, 0)
        )
    )
    expected = zip(
        design.names,
        all_star_weights,
        other_weights,
        all_star_weights - other_weights,
        strict=True,
    )
    assert_rows(point_models.coefficient_comparison(spark, wide_dir), expected)


def test_label_indexing_is_consistent_across_partitions(spark, wide_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = features.feature_vectors
    assert_matches_sql(job(spark, wide_dir), wide_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        features.feature_correlations,
        make_model.logistic_coefficients,
        players.per_player_models,
        point_models.cohort_gap_decomposition,
        validation.coefficient_gap_uncertainty,
        validation.cv_best_model,
        validation.feature_ablation,
        live_models.stream_ridge_refresh,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_rows_without_nulls(spark, wide_dir, job):
    result = job(spark, wide_dir).toArrow()
    assert result.num_rows and not any(column.null_count for column in result.columns)


def test_ridge_with_tens_of_thousands_of_features_is_optimal():
    rng = np.random.default_rng(0)
    n_labels = 10_000
    n = 60_000
    slots = rng.integers(n_labels, size=(n, 3)) + [0, n_labels, 2 * n_labels]
    slots[::50, 0] = NO_SLOT
    y = rng.normal(size=n)

    fit = fit_cells(Cells(slots, np.ones(n, int), y, y**2), 3 * n_labels, Penalty(0.1))

    residuals = y - fit.intercept - np.append(fit.weights, 0)[slots].sum(axis=1)
    neg_gradient = (
        np.bincount(slots.ravel() + 1, residuals.repeat(3), 3 * n_labels + 1)[1:] / n
    )
    variances = fit.support / n * (1 - fit.support / n)
    assert np.abs(neg_gradient - 0.1 / y.std() * variances * fit.weights).max() < 1e-12
