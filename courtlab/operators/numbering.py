"""Distributed ``row_number`` for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlab.workspace import materialize


def add_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each ``partition_by`` group, sorted by ``order_by``.

    Rows are range-partitioned and sorted, which splits a large group into one segment per
    partition. The window runs only over the segments' row counts.
    """
    sorted_df = materialize(
        df.repartitionByRange(*partition_by, *order_by)
        .sortWithinPartitions(*partition_by, *order_by)
        .withColumns(
            {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    ).withColumn("_piece", F.struct(*partition_by, "_part"))
    window = Window.partitionBy(
        *(F.col("_piece")[key] for key in partition_by)
    ).orderBy("_piece._part")
    offsets_df = (
        sorted_df.groupBy("_piece")
        .agg(F.count("*").alias("n"), F.max("_at").alias("last"))
        .select("_piece", (F.sum("n").over(window) - 1 - F.col("last")).alias("_shift"))
    )
    row_number = F.col("_at") + F.col("_shift")
    return sorted_df.join(offsets_df, "_piece").select(
        *df.columns, row_number.alias(output_col)
    )
