"""Test operators against hand-computed results and their MLlib equivalents."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.operators import comparison, metrics
from courtlab.operators.encoding import NO_SLOT, Encoding, LiteralEncoding
from courtlab.operators.least_squares import Cells, Penalty, fit_cells
from courtlab.operators.linear import bootstrap_linear, fit_linear, fit_pooled_linear
from courtlab.operators.ranking import filter_smallest_keys
from courtlab.operators.tally import with_unit_count, tally
from courtlab.plans.point_models import top_coefficient_differences
from courtlab.plans.shots import (
    FEATURES,
    has_features,
    read_labelled_shots,
    with_cohort,
    with_labels,
)
from tests import made_up
from tests.helpers import assert_rows, make_df, collect_sorted_rows


def test_with_labels_adds_outcome_and_points(spark):
    cases = [
        ("Made Shot", "3PT Field Goal", 1, 3),
        ("Made Shot", "2PT Field Goal", 1, 2),
        ("Made Shot", None, 1, 2),
        ("Missed Shot", "3PT Field Goal", 0, 0),
        ("made shot", "3PT Field Goal", 0, 0),
        (None, "3PT Field Goal", 0, 0),
    ]
    shots = create_small_dataframe(
        spark, [case[:2] for case in cases], "event_type string, shot_type string"
    )
    assert_rows(with_labels(shots), cases)


def test_cohort_requires_exact_name_match_in_any_year(spark):
    # Synthetic names, one with a deliberately corrupted accented character.
    roster = made_up.roster(
        *[("Ann", 2020)] * 2, ("Ann", 2021), ("Zo?", 2020), (None, 2020)
    )
    shots = create_small_dataframe(
        spark, [("Ann",), ("ann",), ("Zoë",), (None,)], "player_name string"
    )
    flagged = with_cohort(shots, make_df(spark, "all_stars", roster))
    assert_rows(flagged, [("Ann", 1), ("ann", 0), ("Zoë", 0), (None, 0)])


def test_labels_are_indexed_by_count_then_code_point(spark):
    df = create_small_dataframe(
        spark, zip(["z", "b", "m", "m", "🏀", "Ｗ", None]), "c string"
    )
    assert Encoding.fit(with_unit_count(df), ["c"]).labels == {
        "c": ["m", "b", "z", "Ｗ", "🏀"]
    }


def test_feature_names_exclude_baseline_labels():
    encoding = LiteralEncoding(
        {"a": ["p", "q", "r"], "alone": ["x"], "b": ["u", "v", "w"]}
    )
    assert encoding.feature_names == ["a_p", "a_q", "b_u", "b_v"]


def test_high_and_low_cardinality_columns_are_indexed_consistently(spark):
    encoding = LiteralEncoding(
        {"many": [f"label {i}" for i in range(2000)], "few": ["x", "y"]}
    )
    rows = [("label 1500", "y"), ("label 1999", "x"), ("new", None)]
    indexed = encoding.index(
        create_small_dataframe(spark, rows, "many string, few string")
    )
    assert_rows(
        indexed.select(
            "many_index", "few_index", encoding.active_slots(), encoding.is_known()
        ),
        [(1500, 1, [1500], True), (1999, 0, [1999], True), (None, None, [], False)],
    )


@pytest.fixture(scope="module")
def mllib_encoded(spark, odd_dir):
    """Return shots with usable features, with MLlib's feature vector in ``expected``."""
    shots = (
        read_labelled_shots(spark, odd_dir)
        .filter(has_features())
        .select(*FEATURES, "shot_value")
    )
    index_cols, vector_cols = (
        [f"{column}_{suffix}" for column in FEATURES] for suffix in ("i", "v")
    )
    stages = [
        StringIndexer(inputCols=FEATURES, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="expected"),
    ]
    # MLlib does not allow an empty string as a feature name.
    shots = shots.replace("", "(empty)")
    return (
        Pipeline(stages=stages)
        .fit(shots)
        .transform(shots)
        .drop(*index_cols, *vector_cols)
    )


def test_feature_vectors_match_mllib(mllib_encoded):
    encoding = Encoding.fit(tally(mllib_encoded, *FEATURES), FEATURES)
    rows = encoding.vectorize(mllib_encoded).select("features", "expected").collect()
    assert rows and all(row.features == row.expected for row in rows)


@pytest.mark.parametrize("penalty", [Penalty(0.1), Penalty(0.02, 0.5)])
def test_linear_fit_matches_mllib_on_unaggregated_rows(mllib_encoded, penalty):
    expected = LinearRegression(
        featuresCol="expected",
        labelCol="shot_value",
        regParam=penalty.reg_param,
        elasticNetParam=penalty.elastic_net,
        tol=1e-12,
        maxIter=2000,
    ).fit(mllib_encoded)

    counts_df = tally(mllib_encoded, *FEATURES, "shot_value")
    model = fit_pooled_linear(
        counts_df, Encoding.fit(counts_df, FEATURES), "shot_value", penalty
    )

    assert model.intercept == pytest.approx(expected.intercept, abs=1e-5)
    assert model.weights == pytest.approx(list(expected.coefficients), abs=1e-5)


@pytest.mark.parametrize("seed", range(40))
def test_solver_satisfies_optimality_conditions_with_collinear_features(seed):
    rng = np.random.default_rng(seed)
    n_cells = rng.integers(4, 200)
    first_col = rng.integers(8, size=n_cells)
    second_col = rng.integers(5, size=n_cells)
    # The first column has no baseline, and the third duplicates the second.
    slots = np.column_stack(
        [
            first_col,
            *(
                np.where(second_col < 4, second_col + offset, NO_SLOT)
                for offset in (8, 12)
            ),
        ]
    )
    counts = np.ceil(10 ** rng.uniform(0, 7, n_cells)).astype(int)
    y = rng.normal(size=n_cells)
    penalty = Penalty(rng.choice([0.1, 0.001, 0.0]), rng.choice([0.0, 0.5, 1.0]))

    fit = fit_cells(Cells(slots, counts, counts * y, counts * y**2), 16, penalty)

    x = (slots[:, :, None] == np.arange(16)).any(axis=1).astype(float)
    sample_weights = counts / counts.sum()
    has_variance = x.std(axis=0) > 0
    residual = y - fit.intercept - x @ fit.weights
    feature_std = np.sqrt(sample_weights @ (x - sample_weights @ x) ** 2)[has_variance]
    scaled_coefs = fit.weights[has_variance] * feature_std
    l1 = penalty.reg_param * penalty.elastic_net
    l2 = (penalty.reg_param - l1) / np.sqrt(
        sample_weights @ (y - sample_weights @ y) ** 2
    )
    neg_gradient = (sample_weights * residual) @ x[
        :, has_variance
    ] / feature_std - l2 * scaled_coefs
    assert sample_weights @ residual == pytest.approx(0, abs=1e-9)
    assert not fit.weights[~has_variance].any()
    l1_subgradient = np.where(
        scaled_coefs, l1 * np.sign(scaled_coefs), neg_gradient.clip(-l1, l1)
    )
    assert neg_gradient == pytest.approx(l1_subgradient, abs=1e-6)


def test_fits_one_model_per_group(spark):
    rows = [("up", "a", 3.0), ("up", "b", 1.0), ("down", "a", 0.0), ("down", "b", 4.0)]
    rows += [
        ("flat", "a", 0.1),
        ("flat", "b", 0.1),
        ("flat", "b", None),
        ("flat", "unknown", 9.0),
    ]
    counts_df = with_unit_count(
        create_small_dataframe(spark, rows, "g string, c string, y double")
    )
    models = fit_linear(
        counts_df, LiteralEncoding({"c": ["a", "b"]}), "y", ["g"], [Penalty(0)]
    )
    assert_rows(
        models.fits.select("g", "n_fitted", "intercept", F.col("weights")[0]),
        [("up", 2, 1.0, 2.0), ("down", 2, 4.0, -4.0), ("flat", 2, 0.1, 0.0)],
    )


def test_single_group_candidates_and_replicates_are_fitted_in_parallel(spark):
    df = create_small_dataframe(
        spark, [("a", 3.0, 40), ("b", 1.0, 60)], "c string, y double, n long"
    )
    fit_args = df.coalesce(1), LiteralEncoding({"c": ["a", "b"]}), "y", []
    candidates = fit_linear(*fit_args, [Penalty(step / 10) for step in range(9)])
    replicates = bootstrap_linear(*fit_args, Penalty(0.1), replicates=420, seed=1)
    for models, n_fits in ((candidates, 9), (replicates, 420)):
        partition_ids = collect_sorted_rows(models.fits.select(F.spark_partition_id()))
        assert len(partition_ids) == n_fits and len(set(partition_ids)) > 1


def test_classification_metrics_distinguish_precision_from_recall(spark):
    rows = [(1, 1, 3), (0, 1, 1), (1, 0, 2), (0, 0, 4)]
    predictions = create_small_dataframe(spark, rows, "y int, prediction int, n long")
    result = metrics.add_classification_metrics(
        predictions.agg(*metrics.confusion_counts("y"))
    )
    assert_rows(result, [(3, 1, 2, 4, 0.7, 0.75, 0.6, 2 / 3)])


def test_regression_metrics(spark):
    rows = [(0, 1.0), (2, 1.0), (3, 2.0), (0, 0.0)]
    predictions = create_small_dataframe(spark, rows, "y int, prediction double")
    result = with_unit_count(predictions).agg(*metrics.regression_metrics("y"))
    assert_rows(result, [(math.sqrt(0.75), 5 / 9, 4.0, 5)])


def test_auc_gives_ties_half_credit_and_does_not_overflow(spark):
    large_count = 10**12
    rows = [
        ("both", 1, 0.9, large_count),
        ("both", 1, 0.4, large_count),
        ("both", 0, 0.4, large_count),
    ]
    rows += [("one", 1, 0.5, 1)]
    predictions = create_small_dataframe(
        spark, rows, "g string, y int, p double, n long"
    )
    result = metrics.ranking_metrics(predictions, "y", "p", ["g"])
    assert_rows(result, [("both", 3 * large_count, 0.75), ("one", 1, None)])


def test_top_differences_ignore_sign_and_floating_point_noise(spark):
    differences = [("d", 0.5 + 1e-12), ("b", -0.75), ("c", 1e-12), ("a", 0.5)]
    comparison_df = create_small_dataframe(
        spark, differences, "feature string, difference double"
    )

    assert_rows(comparison.count_positive_differences(comparison_df), [(4, 2)])
    assert [
        row[:3]
        for row in collect_sorted_rows(top_coefficient_differences(comparison_df, k=2))
    ] == [
        ("absolute", 1, "b"),
        ("absolute", 2, "a"),
        ("all_star", 1, "a"),
        ("all_star", 2, "d"),
        ("other", 1, "b"),
        ("other", 2, "c"),
    ]


def test_filter_smallest_keys_handles_heavily_duplicated_key(spark):
    rows = [("hot", 1)] * 2500 + [("hot", key) for key in (9, 5, 7, None)] + [(None, 8)]
    result = filter_smallest_keys(
        create_small_dataframe(spark, rows, "g string, k int"), "k", 3, ["g"]
    )
    expected = [("hot", 1, 2500), ("hot", 5, 1), ("hot", 7, 1), (None, 8, 1)]
    assert_rows(tally(result, "g", "k"), expected)
