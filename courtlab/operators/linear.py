"""Regularized linear regression on categorical features, fitted per group in parallel.

MLlib fits one model per job. Here Spark aggregates each group's rows into cells, one per
combination of categories, and tasks solve the groups in parallel. Partial aggregation runs before
the shuffle, so even a group with a third of all rows causes no task skew. The models match those
that MLlib's ``LinearRegression`` fits on the unaggregated rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.frames import to_ddl
from courtlab.operators import least_squares
from courtlab.operators.encoding import NO_SLOT, Encoding
from courtlab.operators.least_squares import (
    Cells,
    FitResult,
    Penalty,
    fit_cells,
    bootstrap_cells,
)
from courtlab.operators.models import FIT_COLUMNS, INTERCEPT, LinearModel, ModelTable
from courtlab.operators.tally import COUNT

# Serialize the solver with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(least_squares)

_REPLICATES_PER_TASK = 50
_SPARSE_FIT_COLUMNS = {
    "slot": "array<int>",
    "coefficient": "array<double>",
    "support": "array<bigint>",
}


def fit_linear(
    counts_df: DataFrame,
    encoding: Encoding,
    label_col: str,
    by: Sequence[str],
    penalties: Sequence[Penalty],
) -> ModelTable:
    """Fit a model of ``label_col`` for each group and penalty. Evaluation is lazy."""
    n_features = encoding.width

    def fit_with_penalty(
        cells: Cells, _key_hash: int, penalty_index: int
    ) -> list[FitResult]:
        return [fit_cells(cells, n_features, penalties[penalty_index])]

    cells_df = _cells(counts_df, encoding, label_col, by)
    return ModelTable(
        encoding, tuple(by), _fit_groups(cells_df, by, fit_with_penalty, len(penalties))
    )


def fit_sparse_coefficients(
    counts_df: DataFrame,
    encoding: Encoding,
    label_col: str,
    by: Sequence[str],
    penalty: Penalty,
) -> DataFrame:
    """Fit each group and return its intercept and the coefficients of its non-constant features.

    The cost per group scales with the features it contains, not with the width of the encoding.
    """

    def fit_sparse(cells: Cells, _key_hash: int, _call_index: int) -> list[tuple]:
        observed_slots = np.union1d(cells.slots, np.int32(NO_SLOT))
        reindexed = cells._replace(
            slots=np.searchsorted(observed_slots, cells.slots) + NO_SLOT
        )
        fit = fit_cells(reindexed, observed_slots.size - 1, penalty)
        mask = np.append(True, fit.support < fit.n_fitted)
        weights = np.append(fit.intercept, fit.weights)
        return [
            (
                observed_slots[mask],
                weights[mask],
                np.append(fit.n_fitted, fit.support)[mask],
            )
        ]

    cells_df = _cells(counts_df, encoding, label_col, by)
    fits_df = _fit_groups(cells_df, by, fit_sparse, columns=_SPARSE_FIT_COLUMNS)
    exploded_df = fits_df.select(*by, F.inline(F.arrays_zip(*_SPARSE_FIT_COLUMNS)))
    coefficients_df = encoding.name_slots(exploded_df).fillna({"feature": INTERCEPT})
    return coefficients_df.select(*by, "feature", "coefficient", "support")


def fit_pooled_linear(
    counts_df: DataFrame, encoding: Encoding, label_col: str, penalty: Penalty
) -> LinearModel:
    """Fit one model to all rows."""
    fit = fit_linear(counts_df, encoding, label_col, [], [penalty]).fits.first()
    if fit is None:
        return LinearModel(encoding, None, [0.0] * encoding.width)
    return LinearModel(encoding, fit.intercept, fit.weights)


def bootstrap_linear(
    counts_df: DataFrame,
    encoding: Encoding,
    label_col: str,
    by: Sequence[str],
    penalty: Penalty,
    replicates: int,
    seed: int,
) -> ModelTable:
    """Refit each group on ``replicates`` bootstrap samples of its rows, drawn with replacement.

    The cost does not depend on the number of rows, but ``label_col`` must have low cardinality.
    """
    n_features = encoding.width
    chunk_starts = range(0, replicates, _REPLICATES_PER_TASK)

    def fit_replicates(
        cells: Cells, key_hash: int, chunk_index: int
    ) -> list[FitResult]:
        chunk_size = min(_REPLICATES_PER_TASK, replicates - chunk_starts[chunk_index])
        samples = bootstrap_cells(
            cells, chunk_size, np.random.default_rng([seed, abs(key_hash), chunk_index])
        )
        return [fit_cells(sample, n_features, penalty) for sample in samples]

    cells_df = _cells(counts_df, encoding, label_col, [*by, label_col])
    return ModelTable(
        encoding,
        tuple(by),
        _fit_groups(cells_df, by, fit_replicates, len(chunk_starts)),
    )


def _cells(
    counts_df: DataFrame, encoding: Encoding, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Map categories to slots and compute sufficient statistics per group and slot combination."""
    slots = [
        encoding.slot(column).alias(f"_slot_{column}") for column in encoding.sizes
    ]
    label_expr = f"double(`{label_col}`)"
    return (
        encoding.index(counts_df)
        .filter(encoding.is_known() & F.isnotnull(label_col))
        .groupBy(*by, *slots)
        .agg(
            F.expr(f"sum({COUNT}) AS _count"),
            F.expr(f"sum({COUNT} * {label_expr}) AS _sum"),
            F.expr(f"sum({COUNT} * {label_expr} * {label_expr}) AS _squares"),
        )
    )


def _fit_groups(
    cells_df: DataFrame,
    by: Sequence[str],
    fit_fn: Callable[[Cells, int, int], list[tuple]],
    calls_per_group: int = 1,
    columns: Mapping[str, str] = FIT_COLUMNS,
) -> DataFrame:
    """Call ``fit_fn(cells, key_hash, i)`` for each group and ``i`` in ``range(calls_per_group)``.

    Each call is sent to Python as one row, so thousands of small groups share an Arrow batch and
    the calls for one group can run in different tasks.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *slots, counts, sums, squares = map(
                np.asarray, batch["_cells"].flatten().flatten()
            )
            batch_cells = Cells(np.column_stack(slots), counts, sums, squares)
            bounds = pairwise(
                np.cumsum([0, *batch["_cells"].value_lengths().to_pylist()])
            )
            key_hashes, call_indices = (
                batch["_key_hash"].to_pylist(),
                batch["_number"].to_pylist(),
            )
            fits = [
                (i, *result)
                for i, (start, end) in enumerate(bounds)
                for result in fit_fn(
                    batch_cells.take(slice(start, end)), key_hashes[i], call_indices[i]
                )
            ]
            row_indices, *values = zip(*fits, strict=True)
            keys = {column: batch[column].take(list(row_indices)) for column in by}
            yield pa.record_batch(keys | dict(zip(columns, values, strict=True)))

    slot_columns = [name for name in cells_df.columns if name.startswith("_slot_")]
    calls_df = (
        cells_df.groupBy(*by)
        .agg(
            F.collect_list(F.struct(*slot_columns, "_count", "_sum", "_squares")).alias(
                "_cells"
            )
        )
        .filter("size(_cells) > 0")
        .select(
            "*",
            F.xxhash64(F.struct(*by)).alias("_key_hash"),
            F.expr(f"explode(sequence(0, {calls_per_group - 1})) AS _number"),
        )
    )
    if calls_per_group > 1:
        # Rows are small but compute-heavy, so set the partition count by cores, not data size.
        parallelism = cells_df.sparkSession.sparkContext.defaultParallelism
        calls_df = calls_df.repartition(parallelism, "_key_hash", "_number")
    key_types = {
        column: calls_df.schema[column].dataType.simpleString() for column in by
    }
    return calls_df.mapInArrow(fit_batches, to_ddl({**key_types, **columns}))
