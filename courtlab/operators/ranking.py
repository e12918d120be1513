"""Top-k operators that prune rows within each task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_KEY = 16


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``rank`` column."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row with the highest ``version_cols``."""
    return top_k(df, 1, [F.desc(column) for column in version_cols], by=key_cols).drop(
        "rank"
    )


def find_key_upper_bound(
    ranges_df: DataFrame, k: int, by: Sequence[str] = ()
) -> object:
    """Return an inclusive upper bound on the ``k`` smallest distinct keys of every group.

    Each row of ``ranges_df`` holds the ``lowest`` and ``highest`` key of a subset of a group.
    """
    deduplicated_df = ranges_df.groupBy(*by, "lowest").agg(
        F.max("highest").alias("highest")
    )
    lowest_ranges_df = top_k(deduplicated_df.dropna(subset="lowest"), k, ["lowest"], by)
    bound = F.when(F.count("*") == k, F.max("lowest")).otherwise(F.max("highest"))
    return (
        lowest_ranges_df.groupBy(*by)
        .agg(bound.alias("bound"))
        .agg(F.max("bound"))
        .first()[0]
    )


def filter_smallest_keys(
    df: DataFrame, key: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows whose key is among the ``k`` smallest distinct keys of their group.

    Calling ``distinct`` first would shuffle every key. Instead, one pass finds the minimum key per
    hash bucket using map-side aggregation. That gives an upper bound that can be pushed down to
    Parquet statistics, so only the few keys within it are ranked. Intended for a handful of groups.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS_PER_KEY * k))
    ranges_df = df.groupBy(*by, bucket).agg(
        F.min(key).alias("lowest"), F.max(key).alias("highest")
    )
    candidates_df = df.filter(F.col(key) <= find_key_upper_bound(ranges_df, k, by))
    smallest_keys_df = top_k(candidates_df.select(*by, key).distinct(), k, [key], by)
    lookup_df = F.broadcast(
        smallest_keys_df.select(F.struct(*by, key).alias("_wanted"))
    )
    return candidates_df.join(
        lookup_df, F.struct(*by, key) == F.col("_wanted"), "left_semi"
    )
