"""Dense NumPy reference implementations of the study's models, sharing no code with the jobs."""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from courtlab.plans.shots_sql import ENRICHED
from tests.helpers import run_sql
from tests.made_up import hash_bucket

FEATURE_COLUMNS = ("action_type", "zone_name", "zone_range")


@dataclass
class Design:
    """Shots with non-null features, and their one-hot encoded feature matrix."""

    rows: list[dict]
    indicators: list[tuple[str, str]]

    @classmethod
    def of(cls, data_dir, where="true"):
        rows = run_sql(data_dir, f"SELECT * FROM {ENRICHED} WHERE {where}").to_pylist()
        rows = [
            row
            for row in rows
            if all(row[column] is not None for column in FEATURE_COLUMNS)
        ]
        indicators = []
        for column in FEATURE_COLUMNS:
            counts = Counter(row[column] for row in rows)
            ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
            indicators += [(column, label) for label, _ in ranked[:-1]]
        return cls(rows, indicators)

    def __post_init__(self):
        self.names = [f"{column}_{label}" for column, label in self.indicators]
        self.x = self.encode(self.rows)
        self.train = np.array(
            [hash_bucket(row["shot_id"], 42, 100) < 80 for row in self.rows]
        )
        self.fold = np.array(
            [hash_bucket(row["shot_id"], "fold", 5) for row in self.rows]
        )

    def __getitem__(self, column):
        return np.array([row[column] for row in self.rows])

    def encode(self, rows):
        return np.array(
            [[row[c] == label for c, label in self.indicators] for row in rows], float
        )


def fit_linear(x, y, reg_param, elastic_net=0.0):
    """Fit linear regression (closed form for ridge, otherwise ADMM); return (intercept, weights)."""
    has_variance = x.std(axis=0) > 0
    feature_std = x[:, has_variance].std(axis=0)
    z = (x[:, has_variance] - x[:, has_variance].mean(axis=0)) / feature_std
    identity = np.eye(has_variance.sum())
    gram = z.T @ z / len(y) + reg_param * (1 - elastic_net) / y.std() * identity
    rhs = z.T @ (y - y.mean()) / len(y)
    if elastic_net == 0:
        scaled_weights = np.linalg.solve(gram, rhs)
    else:
        rho = 0.1
        inverse = np.linalg.inv(gram + rho * identity)
        scaled_weights = np.zeros_like(rhs)
        dual = np.zeros_like(rhs)
        for _ in range(4000):
            prox_input = inverse @ (rhs + rho * (scaled_weights - dual)) + dual
            scaled_weights = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - reg_param * elastic_net / rho, 0
            )
            dual = prox_input - scaled_weights
    weights = np.zeros(x.shape[1])
    weights[has_variance] = scaled_weights / feature_std
    return y.mean() - x.mean(axis=0) @ weights, weights


def fit_logistic(x, y, reg_param=0.1):
    """Fit logistic regression with Newton's method; return (intercept, weights)."""
    has_variance = x.std(axis=0) > 0
    z = np.column_stack([np.ones(len(y)), x[:, has_variance]])
    penalty = reg_param * z.var(axis=0, ddof=1)
    beta = np.zeros(z.shape[1])
    for _ in range(30):
        p = sigmoid(z @ beta)
        hessian = (z.T * (p * (1 - p))) @ z / len(y) + np.diag(penalty)
        beta -= np.linalg.solve(hessian, z.T @ (p - y) / len(y) + penalty * beta)
    weights = np.zeros(x.shape[1])
    weights[has_variance] = beta[1:]
    return beta[0], weights


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def make_probabilities(design, rows=None):
    """Fit on the training split and predict make probabilities for ``rows`` (default: all rows)."""
    intercept, weights = fit_logistic(
        design.x[design.train], design["shot_outcome"][design.train]
    )
    return sigmoid(
        intercept + (design.x if rows is None else design.encode(rows)) @ weights
    )


def confusion_counts(actual, predicted):
    """Return the confusion matrix counts as [tp, fp, fn, tn]."""
    return [
        int(((actual == a) & (predicted == p)).sum()) for p in (1, 0) for a in (1, 0)
    ]


def precision_recall_f1(tp, fp, fn):
    fractions = [(tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)]
    return [
        numerator / denominator if denominator else None
        for numerator, denominator in fractions
    ]


def auc(actual, scores):
    """Return ROC AUC: the fraction of correctly ranked positive-negative pairs (ties count half)."""
    score_diffs = np.subtract.outer(scores[actual == 1], scores[actual == 0]).round(12)
    return float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())
