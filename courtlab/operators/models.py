"""Scoring and coefficient extraction for fitted linear models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.functions.arrays import array_literal
from courtlab.operators.encoding import Encoding
from courtlab.operators.lookup import lookup_join
from courtlab.workspace import materialize

INTERCEPT = "intercept"
FIT_COLUMNS = {
    "reg_param": "double",
    "elastic_net": "double",
    "n_fitted": "bigint",
    INTERCEPT: "double",
    "weights": "array<double>",
    "support": "array<bigint>",
}


def _linear_terms(encoding: Encoding, weights: Column) -> dict[str, Column]:
    return {
        column: F.zeroifnull(F.get(weights, encoding.slot(column)))
        for column in encoding.sizes
    }


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per encoding slot, followed by one per ``numeric`` column.

    A model fitted on empty input has no intercept and predicts null for every row.
    """

    encoding: Encoding
    intercept: float | None
    weights: Sequence[float]
    numeric: Sequence[str] = ()

    def terms(self) -> dict[str, Column]:
        """Return each input column's contribution to the score. Requires indexed rows."""
        numeric_weights = zip(
            self.numeric, self.weights[self.encoding.width :], strict=True
        )
        return {
            **_linear_terms(self.encoding, array_literal(self.weights, "double")),
            **{column: F.col(column) * weight for column, weight in numeric_weights},
        }

    def score(self) -> Column:
        """Return the unclipped score for indexed rows, or null if a category is null or unseen."""
        raw_score = sum(self.terms().values(), F.lit(self.intercept).cast("double"))
        return F.when(self.encoding.is_known(), raw_score)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add each row's ``score`` as ``output_col``."""
        return self.encoding.index(df).select(
            *df.columns, self.score().alias(output_col)
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a (``feature``, ``coefficient``) row for each weight and the intercept."""
        extra_names = [None] * self.encoding.width + [*self.numeric, INTERCEPT]
        rows = zip(
            range(len(extra_names)),
            extra_names,
            [*self.weights, self.intercept],
            strict=True,
        )
        slots_df = create_small_dataframe(
            spark, rows, "slot int, other string, coefficient double"
        )
        named_df = self.encoding.name_slots(slots_df)
        return named_df.select(
            F.coalesce("feature", "other").alias("feature"), "coefficient"
        )


@dataclass(frozen=True)
class ModelTable:
    """Models that share an encoding, stored as a DataFrame of ``by`` and ``FIT_COLUMNS``."""

    encoding: Encoding
    by: Sequence[str]
    fits: DataFrame

    def materialized(self) -> Self:
        """Return a copy with ``fits`` materialized, so downstream queries do not refit."""
        return replace(self, fits=materialize(self.fits))

    def predict(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add an unclipped ``prediction`` using the model for each row's group.

        The prediction is null if a category is null or unseen. Rows whose group has no model are
        dropped, or get a null prediction with ``how="left"``.
        """
        models_df = self.fits.drop("support")
        joined_df = lookup_join(self.encoding.index(df), models_df, self.by, how)
        score = sum(
            _linear_terms(self.encoding, F.col("weights")).values(), F.col(INTERCEPT)
        )
        model_cols = [
            name for name in models_df.columns if name not in (*self.by, "weights")
        ]
        prediction = F.when(self.encoding.is_known(), score)
        return joined_df.select(
            *df.columns, *model_cols, prediction.alias("prediction")
        )

    def coefficients(self, with_intercept: bool = False) -> DataFrame:
        """Return ``coefficient``, ``support`` and ``n_fitted`` for each model and ``feature``."""
        weights = F.col("weights")
        support = F.col("support")
        if with_intercept:
            weights = F.array_append(weights, F.col(INTERCEPT))
            support = F.array_append(support, F.col("n_fitted"))
        entries = F.arrays_zip(weights.alias("coefficient"), support.alias("support"))
        slots_df = self.fits.select(
            *self.by, F.posexplode(entries).alias("slot", "entry"), "n_fitted"
        )
        feature = F.coalesce("feature", F.lit(INTERCEPT)).alias("feature")
        return self.encoding.name_slots(slots_df).select(
            *self.by, feature, "entry.*", "n_fitted"
        )
