"""Test the classifier jobs against a Newton's method reference fitted on unaggregated rows."""

import math
from itertools import islice, product

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from courtlab.frames import create_small_dataframe
from courtlab.operators.encoding import LiteralEncoding
from courtlab.operators.families import SVM_ITERATIONS, standard_families
from courtlab.plans import make_model
from courtlab.streaming.live_models import stream_make_probabilities
from tests import brute_force, made_up
from tests.brute_force import (
    FEATURE_COLUMNS,
    Design,
    confusion_counts,
    precision_recall_f1,
)
from tests.helpers import assert_rows, run_sql

# L-BFGS stops a little short of the optimum.
TOLERANCE = 2e-5


@pytest.fixture(scope="module")
def design(data_dir):
    return Design.of(data_dir)


@pytest.fixture(scope="module")
def held_out(design):
    """Return the labels and reference probabilities for the test split."""
    test_mask = ~design.train
    return (
        design["shot_outcome"][test_mask],
        brute_force.make_probabilities(design)[test_mask],
    )


def expected_coefficient_rows(feature_names, x, y):
    intercept, weights = brute_force.fit_logistic(x, y)
    named_weights = zip(
        [*feature_names, "intercept"], [*weights, intercept], strict=True
    )
    return [(name, weight, math.exp(weight)) for name, weight in named_weights]


def test_coefficients(spark, data_dir, design):
    train_mask = design.train
    expected = expected_coefficient_rows(
        design.names, design.x[train_mask], design["shot_outcome"][train_mask]
    )
    assert_rows(make_model.logistic_coefficients(spark, data_dir), expected, TOLERANCE)


def test_coefficients_with_distance_and_cohort(spark, data_dir):
    design = Design.of(data_dir, where="shot_distance BETWEEN 0 AND 94")
    numeric_columns = ["shot_distance", "is_all_star"]
    x = np.column_stack([design.x, *(design[column] for column in numeric_columns)])[
        design.train
    ]
    expected = expected_coefficient_rows(
        design.names + numeric_columns, x, design["shot_outcome"][design.train]
    )
    assert_rows(
        make_model.logistic_with_distance_and_cohort(spark, data_dir),
        expected,
        TOLERANCE,
    )


def test_predictions(spark, data_dir, design, held_out):
    rows = zip(design["shot_id"][~design.train], *held_out, strict=True)
    expected = [(int(shot_id), int(made), p, int(p > 0.5)) for shot_id, made, p in rows]
    assert_rows(make_model.logistic_predictions(spark, data_dir), expected, TOLERANCE)


def test_metrics(spark, data_dir, design, held_out):
    actual, probability = held_out
    tp, fp, fn, tn = confusion_counts(actual, probability > 0.5)
    assert fp != fn, "equal errors would hide a swap of precision and recall"
    split_sizes = int(design.train.sum()), len(actual)
    expected = (
        *split_sizes,
        tp,
        fp,
        fn,
        tn,
        (tp + tn) / len(actual),
        *precision_recall_f1(tp, fp, fn),
    )
    assert_rows(make_model.classification_metrics(spark, data_dir), [expected])


def test_confusion_matrix(spark, data_dir, held_out):
    actual, probability = held_out
    tp, fp, fn, tn = confusion_counts(actual, probability > 0.5)
    expected = [(1, 1, tp), (0, 1, fp), (1, 0, fn), (0, 0, tn)]
    assert_rows(make_model.confusion_matrix(spark, data_dir), expected)


def test_confusion_matrix_by_cohort(spark, data_dir, design, held_out):
    actual, probability = held_out
    cells = list(
        zip(
            design["is_all_star"][~design.train], actual, probability > 0.5, strict=True
        )
    )
    expected = [(*cell, cells.count(cell)) for cell in product((0, 1), repeat=3)]
    assert_rows(make_model.confusion_matrix_by_cohort(spark, data_dir), expected)


def test_ranking_quality(spark, data_dir, design):
    expected = []
    for split, mask in {"train": design.train, "test": ~design.train}.items():
        y = design["shot_outcome"][mask]
        p = brute_force.make_probabilities(design)[mask]
        log_loss = -np.log(np.where(y == 1, p, 1 - p)).mean()
        expected.append(
            (split, len(y), brute_force.auc(y, p), log_loss, ((p - y) ** 2).mean())
        )
    assert_rows(
        make_model.classifier_ranking_quality(spark, data_dir), expected, TOLERANCE
    )


def test_calibration(spark, data_dir, held_out):
    actual, probability = held_out
    bins = (probability * 10).astype(int)
    expected = [
        (
            b,
            int(mask.sum()),
            int(actual[mask].sum()),
            probability[mask].mean(),
            actual[mask].mean(),
        )
        for b in range(10)
        if (mask := bins == b).any()
    ]
    assert_rows(make_model.classifier_calibration(spark, data_dir), expected, TOLERANCE)


def test_threshold_sweep(spark, data_dir, held_out):
    actual, probability = held_out
    expected = []
    for percent in range(10, 100, 10):
        tp, fp, fn, tn = confusion_counts(actual, probability > percent / 100)
        expected.append((percent, tp, fp, fn, tn, *precision_recall_f1(tp, fp, fn)))
    assert_rows(make_model.classifier_threshold_sweep(spark, data_dir), expected)


def test_all_model_families_beat_baseline_on_same_test_set(spark, data_dir, held_out):
    actual, probability = held_out
    result = make_model.classifier_family_comparison(spark, data_dir)
    scores = {row.model: row for row in result.collect()}

    assert set(scores) == {
        "logistic_regression",
        "linear_svm",
        "decision_tree",
        "boosted_trees",
    }
    assert scores["logistic_regression"].auc == pytest.approx(
        brute_force.auc(actual, probability)
    )
    for row in scores.values():
        assert (row.n_test, row.tp + row.fn) == (len(actual), actual.sum())
        assert row.auc > 0.53
        assert row.accuracy > max(actual.mean(), 1 - actual.mean())


def test_svm_on_aggregated_counts_matches_unaggregated_optimum(spark):
    # The counts are skewed, so an uncorrected regularisation penalty would be twice as strong.
    counts = [("a", 1, 70), ("a", 0, 10), ("b", 1, 5), ("b", 0, 15)]
    counts_df = create_small_dataframe(
        spark, counts, "c string, y int, n long"
    ).coalesce(1)
    encoding = LiteralEncoding({"c": ["a", "b"]})
    svm = standard_families(encoding, "y", reg_param=1.0, seed=0)["linear_svm"]
    exploded_df = encoding.vectorize(
        counts_df.selectExpr("*", "explode(sequence(1, n))")
    )
    reference_model = LinearSVC(labelCol="y", regParam=1.0, maxIter=SVM_ITERATIONS).fit(
        exploded_df
    )

    rows = reference_model.transform(
        encoding.vectorize(svm(counts_df, counts_df).drop("prediction"))
    ).collect()

    def compute_loss(scores):
        hinge = (
            sum(
                n * max(0, 1 - (2 * y - 1) * scores[category])
                for category, y, n in counts
            )
            / 100
        )
        return hinge + 0.8 * 0.2 * 100 / 99 * (scores["a"] - scores["b"]) ** 2 / 2

    # Compare losses rather than weights: MLlib's optimiser stalls where hinge loss is non-smooth.
    actual_loss = compute_loss({row.c: row.score for row in rows})
    assert reference_model.summary().totalIterations < SVM_ITERATIONS
    assert actual_loss == pytest.approx(
        compute_loss({row.c: row.rawPrediction[1] for row in rows}), abs=4e-3
    )
    assert actual_loss == pytest.approx(
        compute_loss({"a": 1, "b": 1 - 0.1 * 99 / 16}), abs=4e-3
    )


def test_streamed_probabilities(spark, data_dir, design):
    feed = run_sql(data_dir, "SELECT * FROM shot_feed").to_pylist()
    known_categories = {
        column: {row[column] for row in design.rows} for column in FEATURE_COLUMNS
    }
    expected = []
    for row, probability in zip(
        feed, brute_force.make_probabilities(design, feed), strict=True
    ):
        if any(row[column] is None for column in FEATURE_COLUMNS):
            outcome = "null_label", None
        elif any(
            row[column] not in known_categories[column] for column in FEATURE_COLUMNS
        ):
            outcome = "unseen_label", None
        else:
            outcome = "scored", probability
        expected.append((row["delivery_id"], row["shot_id"], *outcome))
    assert_rows(stream_make_probabilities(spark, data_dir), expected, TOLERANCE)


def test_all_positive_training_set_predicts_positive_without_coefficients(
    spark, tmp_path
):
    train_ids = islice(made_up.ids_in_split(True), 6)
    test_id = next(made_up.ids_in_split(False))
    made_shots = [
        made_up.make_shot(shot_id, action_type=str(shot_id % 2))
        for shot_id in train_ids
    ]
    missed_shot = made_up.make_shot(test_id, event_type="Missed Shot")
    data_dir = made_up.write_tables(tmp_path, shots=[*made_shots, missed_shot])

    assert_rows(make_model.logistic_coefficients(spark, data_dir), [])
    assert_rows(
        make_model.logistic_predictions(spark, data_dir), [(test_id, 0, 1.0, 1)]
    )


def test_constant_features_yield_intercept_only_model(spark, tmp_path):
    events = zip(
        made_up.ids_in_split(True), ["Made Shot"] * 3 + ["Missed Shot"], strict=False
    )
    shots = [made_up.make_shot(shot_id, event_type=event) for shot_id, event in events]
    result = make_model.logistic_coefficients(
        spark, made_up.write_tables(tmp_path, shots=shots)
    )
    assert_rows(result, [("intercept", math.log(3), 3.0)])


def test_empty_input_yields_zero_counts_and_null_rates(spark, empty_dir):
    assert_rows(
        make_model.classification_metrics(spark, empty_dir), [(0,) * 6 + (None,) * 4]
    )
    assert_rows(
        make_model.confusion_matrix_by_cohort(spark, empty_dir),
        [(*cell, 0) for cell in product((0, 1), repeat=3)],
    )
    assert_rows(
        make_model.classifier_threshold_sweep(spark, empty_dir),
        [(percent, 0, 0, 0, 0, None, None, None) for percent in range(10, 100, 10)],
    )
    assert_rows(make_model.classifier_calibration(spark, empty_dir), [])
    assert_rows(make_model.classifier_ranking_quality(spark, empty_dir), [])
    assert_rows(make_model.classifier_family_comparison(spark, empty_dir), [])
