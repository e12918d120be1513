"""Readers for raw season and roster data, stored as CSV files or Parquet tables of CSV text.

A path ending in ``.parquet`` is read as a table. Any other path is read as a CSV file, directory or
glob, optionally compressed, and converted to the same schema.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlab.frames import to_ddl
from courtlab.operators.lookup import lookup_join
from courtlab.sources.schemas import ROSTER_FILES_SCHEMA, SEASON_LINES_SCHEMA
from courtlab.workspace import materialize


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_roster_files(spark: SparkSession, path: str) -> DataFrame:
    """Read roster files into a DataFrame with one row per file."""
    if _is_parquet_path(path):
        return spark.read.schema(to_ddl(ROSTER_FILES_SCHEMA)).parquet(path)
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_name").alias("file_id"),
        "_metadata.file_name",
        F.col("value").alias("csv_text"),
    )


def read_season_lines(spark: SparkSession, path: str, staging_dir: str) -> DataFrame:
    """Read season files into a DataFrame with one row per line. File names must be unique.

    ``line_id`` is a hash of file name and line number, so a shot's train/test assignment is stable
    when files are moved or added. For CSV input, the result is backed by a copy of the text staged
    in ``staging_dir``.
    """
    if _is_parquet_path(path):
        return spark.read.schema(to_ddl(SEASON_LINES_SCHEMA)).parquet(path)

    # Large files are read in blocks. Row positions depend on the scan's input splits, so persist
    # them once, then offset each block's line numbers by the line count of the preceding blocks.
    staging_path = f"{staging_dir}/season-lines"
    raw_lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    raw_lines.write.parquet(staging_path)
    staged_lines = spark.read.parquet(staging_path)

    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    blocks = materialize(
        staged_lines.groupBy("file_path", "file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .withColumn(
            "shift", F.sum("n_lines").over(cumulative_window) - F.col("last_position")
        )
    )
    _validate_unique_file_names(blocks)
    return (
        lookup_join(
            staged_lines,
            blocks.select("file_name", "block", "shift"),
            ["file_name", "block"],
        )
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .withColumn("line_id", F.xxhash64("file_name", "line_no"))
        .select(*SEASON_LINES_SCHEMA)
    )


def _validate_unique_file_names(blocks: DataFrame) -> None:
    path_counts = blocks.groupBy("file_name").agg(
        F.count_distinct("file_path").alias("n_paths")
    )
    duplicate = path_counts.filter(F.col("n_paths") > 1).first()
    if duplicate:
        raise ValueError(
            f"{duplicate.n_paths} season files are named {duplicate.file_name}"
        )
