"""DataFrame size utilities for operators that choose a strategy based on input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Per-row overhead of a broadcast hash table, in addition to the row's values.
_ROW_OVERHEAD_BYTES = 32

# Spark's default minimum file split size, and the smallest input worth parsing in its own task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_PARTITION_BYTES = 256 * 2**10


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's estimate from file sizes. Reads no data; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size with a full scan."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    An input with a split for every core is returned unchanged, so large inputs are never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_PARTITION_BYTES)
    if n_partitions < 2 or size_bytes >= n_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(n_partitions, unique_key)
