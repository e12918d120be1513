"""Two-way ridge regression with one effect per subject and one per row category (``kind``).

There may be billions of subjects. A subject effect has a closed form given the kind effects, so
subjects are eliminated with a Schur complement. The reduced system is solved by matrix-free
conjugate gradient: each iteration scans the observed (subject, kind) pairs once and collects one
value per kind, just as an MLlib iteration collects one value per coefficient.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlab.functions.arrays import array_literal
from courtlab.operators.lookup import lookup_join
from courtlab.operators.numbering import add_row_number
from courtlab.operators.tally import COUNT
from courtlab.workspace import materialize

_TOLERANCE = 1e-12


def adjusted_means(
    df: DataFrame,
    subject_col: str,
    kind_cols: Sequence[str],
    label_col: str,
    reg_param: float,
) -> DataFrame:
    """Return each subject's count ``n``, raw label ``mean`` and mean ``adjusted`` for kind effects.

    With m as the global mean, the effects minimise ``sum((label - m - subject effect - kind
    effect)^2) + reg_param * sum(effect^2)``, and ``adjusted`` is m plus the subject effect. The
    subject, kind and label columns must not be null.
    """
    aggregates = F.count("*").alias(COUNT), F.sum(label_col).alias("total")
    # Pre-aggregate by kind to keep each subject's collected list short, regardless of row count.
    pairs_df = materialize(df.groupBy(subject_col, *kind_cols).agg(*aggregates))
    kinds_df = pairs_df.groupBy(*kind_cols).agg(
        F.sum(COUNT).alias(COUNT), F.sum("total").alias("total")
    )
    kinds_df = add_row_number(kinds_df, [], kind_cols, "kind").withColumn(
        "kind", F.col("kind").cast("int")
    )
    kind_stats = kinds_df.select("kind", COUNT, "total").toArrow().sort_by("kind")
    counts, totals = (
        kind_stats[name].to_numpy().astype(float) for name in (COUNT, "total")
    )
    global_mean = float(totals.sum() / max(counts.sum(), 1))

    subjects_df = materialize(
        lookup_join(pairs_df, kinds_df.select(*kind_cols, "kind"), kind_cols, "inner")
        .groupBy(subject_col)
        .agg(
            F.collect_list(F.struct("kind", COUNT)).alias("kinds"),
            F.sum(COUNT).alias(COUNT),
            F.sum("total").alias("total"),
        )
        .withColumn("residual", F.col("total") - F.col(COUNT) * global_mean)
        .withColumn("shrunk_count", F.col(COUNT) + float(reg_param))
    )

    kind_effects = _solve_kind_effects(
        subjects_df, counts + reg_param, totals - counts * global_mean
    )
    subject_effect = (F.col("residual") - _sum_over_subject_rows(kind_effects)) / F.col(
        "shrunk_count"
    )
    return subjects_df.select(
        subject_col,
        COUNT,
        (F.col("total") / F.col(COUNT)).alias("mean"),
        (subject_effect + global_mean).alias("adjusted"),
    )


def _sum_over_subject_rows(kind_values: np.ndarray) -> Column:
    """Return the sum of ``kind_values``, weighted by the subject's row count for each kind."""
    values = array_literal(kind_values.tolist(), "double")
    return F.aggregate("kinds", F.lit(0.0), lambda acc, x: acc + x.n * values[x.kind])


def _solve_kind_effects(
    subjects_df: DataFrame, diagonal: np.ndarray, centred_totals: np.ndarray
) -> np.ndarray:
    """Solve for the kind effects by Jacobi-preconditioned conjugate gradient.

    Each iteration scans ``subjects_df`` once.
    """

    def sum_subject_effects_by_kind(subject_total: Column) -> np.ndarray:
        totals_df = (
            subjects_df.select(
                (subject_total / F.col("shrunk_count")).alias("effect"), "kinds"
            )
            .select("effect", F.inline("kinds"))
            .groupBy("kind")
            .agg(F.sum(F.col(COUNT) * F.col("effect")).alias("total"))
        )
        return totals_df.toArrow().sort_by("kind")["total"].to_numpy()

    effects = np.zeros(diagonal.size)
    residual = centred_totals - sum_subject_effects_by_kind(F.col("residual"))
    direction = residual / diagonal
    while np.abs(residual / diagonal).max(initial=0) >= _TOLERANCE:
        squared_norm = residual @ (residual / diagonal)
        matvec = diagonal * direction - sum_subject_effects_by_kind(
            _sum_over_subject_rows(direction)
        )
        step_size = squared_norm / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / squared_norm * direction
        )
    return effects
