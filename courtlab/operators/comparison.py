"""Rank model coefficients and compare them between two groups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlab.functions.arrays import explode_named_values
from courtlab.operators.models import ModelTable
from courtlab.operators.ranking import top_k

# Coefficients equal to this many decimal places tie, so floating-point error does not affect ranks.
DECIMALS = 9


def round_to_precision(value: Column | str) -> Column:
    """Round the value to ``DECIMALS`` decimal places."""
    return F.round(value, DECIMALS)


def rank_coefficients(models: ModelTable) -> DataFrame:
    """Rank each model's coefficients in descending order, breaking ties by feature name."""
    window = Window.partitionBy(*models.by).orderBy(
        round_to_precision("coefficient").desc(), "feature"
    )
    return models.coefficients().select(
        *models.by, "feature", "coefficient", F.row_number().over(window).alias("rank")
    )


def compare_coefficients(
    models: ModelTable, flag: str, flagged_alias: str, unflagged_alias: str
) -> DataFrame:
    """Return each feature's weights where ``flag`` is 1 and 0, and their ``difference``.

    The weight columns are named ``flagged_alias`` and ``unflagged_alias``, and are null where the
    model is missing. The comparison is grouped by the models' remaining ``by`` columns.
    """
    group_keys = [column for column in models.by if column != flag]
    flag_values = {flagged_alias: 1, unflagged_alias: 0}
    weights = [
        F.first(F.when(F.col(flag) == value, F.col("weights")), ignorenulls=True).alias(
            name
        )
        for name, value in flag_values.items()
    ]
    null_weights = F.array_repeat(F.lit(None).cast("double"), models.encoding.width)
    pairs = F.arrays_zip(
        *(F.coalesce(name, null_weights).alias(name) for name in flag_values)
    )
    pivoted_df = models.fits.groupBy(*group_keys).agg(*weights)
    slots_df = pivoted_df.select(*group_keys, F.posexplode(pairs).alias("slot", "pair"))
    return (
        models.encoding.name_slots(slots_df)
        .select(*group_keys, "feature", "pair.*")
        .withColumn("difference", F.col(flagged_alias) - F.col(unflagged_alias))
    )


def count_positive_differences(comparison_df: DataFrame) -> DataFrame:
    """Count all features (``n_features``) and those with a difference above 0 (``n_higher``)."""
    return comparison_df.agg(
        F.count("*").alias("n_features"),
        F.count_if(round_to_precision("difference") > 0).alias("n_higher"),
    )


def top_differences(
    comparison_df: DataFrame, k: int, score_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the top ``k`` features for each named expression, breaking ties by feature name."""
    valid_df = comparison_df.filter(F.isnotnull("difference"))
    scored_df = valid_df.select(
        "*", explode_named_values(score_exprs, "list_name", "_merit")
    )
    ranked_df = top_k(
        scored_df, k, [round_to_precision("_merit").desc(), "feature"], by=["list_name"]
    )
    return ranked_df.select("list_name", "rank", *comparison_df.columns)
