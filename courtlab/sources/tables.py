"""Batch and streaming readers for the Parquet tables in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from courtlab.frames import to_ddl
from courtlab.sources.filesystem import FileSystem
from courtlab.sources.schemas import TABLE_SCHEMAS
from courtlab.sources.store import STREAM_CHECKPOINTS, Store

# Process a backlog in micro-batches of this size to limit the work lost if the query is interrupted.
MICRO_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    If the table has been published to a store in ``data_dir``, read its latest version. This lets
    one job's output directory serve as the next job's input.
    """
    store = Store(spark, data_dir)
    schema = to_ddl(TABLE_SCHEMAS[table_name])
    if store.is_empty or not store.has(table_name):
        return spark.read.schema(schema).parquet(table_path(data_dir, table_name))
    if FileSystem(spark, store.path).is_folder(f"{store.path}/{STREAM_CHECKPOINTS}"):
        raise ValueError(
            f"a stream writes {table_name} in {data_dir} in parts; use its read function"
        )
    return store.latest(table_name, schema)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = table_path(data_dir, table_name)
    if FileSystem(spark, path).is_file(path):
        # Spark can stream a single file only through a glob, so build one that matches it exactly.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
        path = table_path(escaped_dir, f"{{{table_name}}}")
    # Raise maxFileAge: by default Spark skips late files over a week older than the newest seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)
