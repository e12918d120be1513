"""Association and drift statistics for categorical columns, computed from aggregated counts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.operators.encoding import NO_SLOT, Encoding
from courtlab.operators.tally import COUNT, unpivot_labels, weighted_sum


def outcome_association(
    counts_df: DataFrame, columns: Sequence[str], outcome: str
) -> DataFrame:
    """Compute Pearson's ``chi_square`` and ``cramers_v`` between each column and a 0/1 outcome.

    Both are 0 if only one label or one outcome occurs.
    """
    column_window = Window.partitionBy("column_name")
    n = F.col(COUNT)
    positives = F.col("_positives")
    rate = F.col("_rate")
    chi_square = F.try_divide(
        F.sum(n * F.pow(positives / n - rate, 2)), rate * (1 - rate)
    )
    return (
        unpivot_labels(counts_df, columns)
        .groupBy("column_name", "label")
        .agg(
            weighted_sum(F.col(outcome)).alias("_positives"), F.sum(COUNT).alias(COUNT)
        )
        .withColumn(
            "_rate", F.sum(positives).over(column_window) / F.sum(n).over(column_window)
        )
        .groupBy("column_name", rate)
        .agg(
            F.nvl(chi_square, F.lit(0.0)).alias("chi_square"),
            F.count("*").alias("n_labels"),
            F.sum(COUNT).alias(COUNT),
        )
        .select("column_name", COUNT, "n_labels", "chi_square")
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / n))
    )


def indicator_correlations(counts_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Compute pairwise correlations between one-hot features from different columns.

    Each row has ``feature_a`` and ``feature_b`` in sorted order, ``n_both`` and ``correlation``.
    The result size depends on the encoding, not on the number of input rows.
    """
    indexed_df = encoding.index(counts_df)
    slot_pairs = [
        F.struct(encoding.slot(column_a).alias("a"), encoding.slot(column_b).alias("b"))
        for column_a, column_b in combinations(encoding.sizes, 2)
    ]
    observed_df = indexed_df.select(F.inline(F.array(*slot_pairs)), COUNT).filter(
        F.least("a", "b") != NO_SLOT
    )

    # Pair each feature with the slots of all later columns to include pairs that never co-occur.
    bounds = [
        (slots.start, slots.stop) for slots in encoding.slot_ranges.values() if slots
    ]
    zeros_df = (
        create_small_dataframe(
            counts_df.sparkSession, bounds, "first int, first_later int"
        )
        .selectExpr("explode(sequence(first, first_later - 1)) AS a", "first_later")
        .filter(F.col("first_later") < encoding.width)
        .select(
            "a",
            F.explode(F.sequence("first_later", F.lit(encoding.width - 1))),
            F.lit(0),
        )
    )
    pair_counts_df = (
        observed_df.union(zeros_df).groupBy("a", "b").agg(F.sum(COUNT).alias("n_both"))
    )

    n_rows = counts_df.agg(F.sum(COUNT)).scalar()
    frequencies_df = (
        indexed_df.select(F.explode(encoding.active_slots()).alias("slot"), COUNT)
        .groupBy("slot")
        .agg(F.sum(COUNT).alias(COUNT))
        .select("slot", (F.col(COUNT) / n_rows).alias("share"))
    )
    share_a = F.col("share_a")
    share_b = F.col("share_b")
    covariance = F.col("n_both") / n_rows - share_a * share_b
    std_product = F.sqrt(share_a * (1 - share_a) * share_b * (1 - share_b))
    features_df = encoding.name_slots(frequencies_df).select("slot", "share", "feature")
    name_columns = "name_a", "name_b"
    return (
        pair_counts_df.join(features_df.toDF("a", "share_a", "name_a"), "a")
        .join(features_df.toDF("b", "share_b", "name_b"), "b")
        .select(
            F.least(*name_columns).alias("feature_a"),
            F.greatest(*name_columns).alias("feature_b"),
            "n_both",
            (covariance / std_product).alias("correlation"),
        )
    )


def distribution_drift(
    counts_df: DataFrame, columns: Sequence[str], period: str, by: Sequence[str]
) -> DataFrame:
    """Measure the drift in each column's label distribution between a group's successive periods.

    ``period`` names an integer column. ``drift`` is the total variation distance. Proportions sum
    to 1 in both periods, so it equals the sum of the increases alone, and labels missing from the
    current period need no rows.
    """
    series_keys = [*by, "column_name"]
    period_window = Window.partitionBy(*series_keys, period)
    series_window = Window.partitionBy(*series_keys).orderBy(period)
    preceding_window = series_window.rangeBetween(Window.unboundedPreceding, -1)
    label_window = Window.partitionBy(*series_keys, "label").orderBy(period)

    previous_period = f"previous_{period}"
    was_present = F.lag(period).over(label_window) == F.col(previous_period)
    share_increase = F.greatest(
        F.col("_share") - F.nvl(F.col("_share_before"), F.lit(0)), F.lit(0)
    )
    return (
        unpivot_labels(counts_df, columns)
        .groupBy(*series_keys, period, "label")
        .agg(F.sum(COUNT).alias(COUNT))
        .withColumn(previous_period, F.max(period).over(preceding_window))
        .withColumn("_share", F.col(COUNT) / F.sum(COUNT).over(period_window))
        .withColumn("_labels", F.count("*").over(period_window))
        .withColumn("_labels_before", F.last("_labels").over(preceding_window))
        .withColumn(
            "_share_before", F.when(was_present, F.lag("_share").over(label_window))
        )
        .filter(F.isnotnull(previous_period))
        .groupBy(*by, period, "column_name", previous_period)
        .agg(
            F.least(F.sum(share_increase), F.lit(1.0)).alias("drift"),
            F.count_if(F.isnull("_share_before")).alias("n_new_labels"),
            (F.max("_labels_before") - F.count("_share_before")).alias("n_lost_labels"),
        )
    )
