"""Frequency tables (tallies): distinct rows with their occurrence counts.

With categorical features and a low-cardinality label, a table of any size has only a few thousand
distinct rows. Counting them uses map-side aggregation, so very little is shuffled, and a fit or
metric weighted by the count equals the one computed over the raw rows. The modelling operators take
frequency tables as input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT = "n"


def tally(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``n``."""
    return df.groupBy(*columns).agg(F.count("*").alias(COUNT))


def with_unit_count(df: DataFrame) -> DataFrame:
    """Add ``n = 1`` so raw rows can serve as a frequency table for operators that group them."""
    return df.withColumn(COUNT, F.lit(1).cast("long"))


def count_where(condition: Column | None = None) -> Column:
    """Return the sum of ``n`` over rows matching ``condition``, or 0 if there are none."""
    weight = F.col(COUNT) if condition is None else F.when(condition, F.col(COUNT))
    return F.coalesce(F.sum(weight), F.lit(0))


def weighted_sum(value: Column) -> Column:
    """Return the count-weighted sum of ``value``, ignoring nulls."""
    return F.sum(value * F.col(COUNT))


def weighted_mean(value: Column) -> Column:
    """Return the count-weighted mean of ``value``, ignoring nulls."""
    return F.try_divide(weighted_sum(value), count_where(value.isNotNull()))


def unpivot_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``label``, dropping null values."""
    stack_args = ", ".join(f"'{column}', `{column}`" for column in columns)
    unpivoted_df = df.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (column_name, label)"
    )
    return unpivoted_df.drop(*columns).filter("label IS NOT NULL")
