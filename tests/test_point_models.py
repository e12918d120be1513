"""Test point-model jobs with no SQL equivalent against dense solutions on unaggregated rows."""

from itertools import product

import numpy as np
import pytest

from courtlab.plans import players, point_models, validation
from tests.brute_force import FEATURE_COLUMNS, Design, fit_linear
from tests.helpers import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def design(data_dir):
    return Design.of(data_dir)


def held_out_rmse(design, train_mask, test_mask, *penalty):
    points = design["shot_value"]
    intercept, weights = fit_linear(design.x[train_mask], points[train_mask], *penalty)
    return np.sqrt(
        np.mean((points[test_mask] - intercept - design.x[test_mask] @ weights) ** 2)
    )


@pytest.fixture(scope="module")
def grid_scores(design):
    folds = [design.train & (design.fold == fold) for fold in range(5)]
    return {
        penalty: np.mean(
            [
                held_out_rmse(design, design.train & ~mask, mask, *penalty)
                for mask in folds
            ]
        )
        for penalty in product((0.1, 0.01, 0.001), (0.0, 0.5, 1.0))
    }


def cohort_training_data(design, cohort):
    mask = design.train & (design["is_all_star"] == cohort)
    return design.x[mask], design["shot_value"][mask]


def test_elastic_net_finds_optimum_with_exact_zeros(spark, data_dir, design):
    expected = []
    for cohort in (0, 1):
        intercept, weights = fit_linear(
            *cohort_training_data(design, cohort), 0.01, 0.5
        )
        named_weights = zip(
            [*design.names, "intercept"], [*weights, intercept], strict=True
        )
        expected += [(cohort, name, weight) for name, weight in named_weights]

    result = point_models.elastic_net_coefficients(spark, data_dir)
    assert_rows(result, expected)
    zero_terms = {row[:2] for row in expected if row[2] == 0}
    assert zero_terms and zero_terms == {
        row[:2] for row in collect_sorted_rows(result) if row[2] == 0
    }


def test_cv_grid_scores_match_dense_solution(spark, data_dir, grid_scores):
    expected = [(*penalty, score) for penalty, score in grid_scores.items()]
    assert_rows(validation.cv_grid_scores(spark, data_dir), expected, 1e-7)


def test_best_model_is_refitted_on_full_training_set(
    spark, data_dir, design, grid_scores
):
    best_penalty = min(grid_scores, key=grid_scores.get)
    split_sizes = int(design.train.sum()), int((~design.train).sum())
    test_rmse = held_out_rmse(design, design.train, ~design.train, *best_penalty)
    expected = (*best_penalty, grid_scores[best_penalty], *split_sizes, test_rmse)
    assert_rows(validation.cv_best_model(spark, data_dir), [expected], 1e-7)


def test_standard_errors_match_row_level_bootstrap(spark, data_dir, design):
    rng = np.random.default_rng(1)
    weights, variances, support = [], [], []
    for cohort in (1, 0):
        x, y = cohort_training_data(design, cohort)
        resamples = rng.integers(len(y), size=(500, len(y)))
        weights.append(fit_linear(x, y, 0.1)[1])
        variances.append(
            np.var([fit_linear(x[idx], y[idx], 0.1)[1] for idx in resamples], axis=0)
        )
        support.append(x.sum(axis=0))

    uncertainty_df = validation.coefficient_gap_uncertainty(spark, data_dir)
    result = {row.feature: row for row in uncertainty_df.collect()}
    assert set(result) == set(design.names)
    has_min_support = np.minimum(*support) > 30
    assert has_min_support.sum() > 8
    for slot, name in enumerate(design.names):
        assert result[name].difference == pytest.approx(
            weights[0][slot] - weights[1][slot]
        )
        if has_min_support[slot]:
            assert result[name].std_error == pytest.approx(
                np.sqrt(sum(variances))[slot], rel=0.15
            )


def test_standard_errors_do_not_depend_on_partitioning(spark, odd_dir, configure):
    expected = collect_sorted_rows(
        validation.coefficient_gap_uncertainty(spark, odd_dir)
    )
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.enabled", "false")
    assert_rows(validation.coefficient_gap_uncertainty(spark, odd_dir), expected)


def test_adjusted_points_match_joint_ridge_solution(spark, data_dir):
    design = Design.of(data_dir, where="player_name IS NOT NULL")
    keys = [
        (row["player_name"], tuple(row[column] for column in FEATURE_COLUMNS))
        for row in design.rows
    ]
    effects = list(dict.fromkeys(effect for key in keys for effect in key))
    x = np.array([[effect in key for effect in effects] for key in keys], float)
    points = design["shot_value"]
    cohort = design["is_all_star"]
    coefficients = np.linalg.solve(
        x.T @ x + 50 * np.eye(len(effects)), x.T @ (points - points.mean())
    )
    expected = [
        (
            name,
            int(cohort[mask][0]),
            int(mask.sum()),
            points[mask].mean(),
            points.mean() + effect,
        )
        for name, mask, effect in zip(effects, x.T == 1, coefficients, strict=True)
        if isinstance(name, str)
    ]

    assert_rows(players.player_adjusted_points(spark, data_dir), expected)


def test_empty_input_produces_no_models(spark, empty_dir):
    assert_rows(point_models.elastic_net_coefficients(spark, empty_dir), [])
    assert_rows(players.player_adjusted_points(spark, empty_dir), [])
    assert_rows(validation.coefficient_gap_uncertainty(spark, empty_dir), [])
    null_scores = [(*candidate, None) for candidate in validation.PENALTY_GRID]
    assert_rows(validation.cv_grid_scores(spark, empty_dir), null_scores)
    assert_rows(
        validation.cv_best_model(spark, empty_dir), [(0.1, 0.0, None, 0, 0, None)]
    )
