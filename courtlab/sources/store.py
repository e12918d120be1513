"""A Parquet output store with atomic multi-table commits.

Spark's overwrite mode deletes the old table before the new one is complete, and its append mode
duplicates rows when a job is rerun. Instead, each commit writes plain Parquet to a new directory
and is published by an empty marker file::

    <path>/commit=00000003-1f2e3d4c/table=shots/part-....parquet
    <path>/_tables/shots/00000003-1f2e3d4c
    <path>/_published/00000003-1f2e3d4c

A single listing of ``_tables/<table>`` finds every commit that contains a table. An interrupted job
leaves only unpublished directories, which readers ignore. Nothing is renamed or deleted, so commits
are also atomic on object stores. A store supports only one writer at a time.
"""

import uuid
from bisect import insort
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlab.frames import create_small_dataframe
from courtlab.session import default_settings
from courtlab.sources.filesystem import FileSystem
from courtlab.workspace import new_shared_path

_TABLE = "table"
# Subdirectory for streaming checkpoints.
STREAM_CHECKPOINTS = "_checkpoint"
# By default a task buffers all its rows, uncompressed, to sort them by partition before writing.
# With concurrent writers it buffers one compressed row group per open file. It falls back to
# sorting the remaining rows only if the number of partitions (seasons or tables) exceeds this limit.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Commit:
    """An in-progress commit of one or more tables."""

    spark: SparkSession
    path: str

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        with default_settings(
            rows.sparkSession, _UNSORTED_WRITES if partition_by else {}
        ):
            rows.write.options(**options).partitionBy(*partition_by).parquet(
                self._folder(table)
            )
        return self.read(table, rows.schema)

    def route(
        self, rows: DataFrame, routes: Mapping[str, Column], otherwise: str
    ) -> None:
        """Write each row to the first matching table, or to ``otherwise``, in a single pass."""
        candidates = [F.when(condition, table) for table, condition in routes.items()]
        routed_rows = rows.withColumn(_TABLE, F.coalesce(*candidates, F.lit(otherwise)))
        with default_settings(rows.sparkSession, _UNSORTED_WRITES):
            routed_rows.write.mode("append").partitionBy(_TABLE).parquet(self.path)
        fs = FileSystem(self.spark, self.path)
        for table in (*routes, otherwise):
            fs.make_folder(self._folder(table))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table from this commit, selecting the columns in ``schema``."""
        return _read_parquet(self.spark.read, [self._folder(table)], schema)

    def _folder(self, table: str) -> str:
        return f"{self.path}/{_TABLE}={table}"


def _read_parquet(
    reader: DataFrameReader, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return reader.schema(struct_type).parquet(*paths).select(struct_type.names)


class Store:
    """A snapshot of the commits published at open time, plus those made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._files = FileSystem(spark, self.path)
        markers = sorted(self._files.names_in(f"{self.path}/_published"))
        self._commits = {int(name.partition("-")[0]): name for name in markers}
        self._next_number = max(self._commits, default=-1) + 1
        self._holders: dict[str, list[int]] = {}

    def __contains__(self, commit_number: int) -> bool:
        return commit_number in self._commits

    @property
    def is_empty(self) -> bool:
        """True if no commit has been published."""
        return not self._commits

    @property
    def next_number(self) -> int:
        """The highest published commit number plus one, or 0 for an empty store."""
        return self._next_number

    @contextmanager
    def commit(self, commit_number: int | None = None) -> Iterator[Commit]:
        """Open a commit (``next_number`` by default) and publish it if the block succeeds."""
        if commit_number is None:
            commit_number = self.next_number
        if commit_number in self:
            raise ValueError(
                f"commit {commit_number} is already published in {self.path}"
            )
        name = f"{commit_number:08d}-{uuid.uuid4().hex[:8]}"
        commit_dir = f"{self.path}/commit={name}"
        yield Commit(self.spark, commit_dir)
        entries = (entry.partition("=") for entry in self._files.names_in(commit_dir))
        tables = [
            table for partition_key, _, table in entries if partition_key == _TABLE
        ]
        for table in tables:
            self._files.make_empty_file(f"{self.path}/_tables/{table}/{name}")
        self._files.make_empty_file(f"{self.path}/_published/{name}")
        self._commits[commit_number], self._next_number = name, max(
            self._next_number, commit_number + 1
        )
        for table in self._holders.keys() & tables:
            insort(self._holders[table], commit_number)

    def has(self, table: str) -> bool:
        """Return True if any published commit contains ``table``."""
        return bool(self._commits_with(table))

    def latest(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the latest version of a table that is fully replaced on each write."""
        return self.read(table, self._commits_with(table)[-1:], schema)

    def appended(self, table: str, schema: str | None = None) -> DataFrame:
        """Read an append-only table across all of its commits."""
        return self.read(table, self._commits_with(table), schema)

    def read(
        self, table: str, commit_numbers: Sequence[int], schema: str | None = None
    ) -> DataFrame:
        """Read ``table`` from the given commits.

        With no commits, return an empty DataFrame if ``schema`` is given; otherwise raise
        ``FileNotFoundError``.
        """
        if not commit_numbers:
            if schema is None:
                raise FileNotFoundError(
                    f"no table {table!r} is published in {self.path}"
                )
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.option("basePath", self.path)
        paths = [self._folder(commit_number, table) for commit_number in commit_numbers]
        if schema is None:
            return reader.parquet(*paths).drop("commit", _TABLE)
        return _read_parquet(reader, paths, schema)

    def _folder(self, commit_number: int, table: str) -> str:
        return f"{self.path}/commit={self._commits[commit_number]}/{_TABLE}={table}"

    def _commits_with(self, table: str) -> list[int]:
        """Return the numbers of the published commits that contain ``table``, oldest first."""
        if table not in self._holders:
            markers = set(self._files.names_in(f"{self.path}/_tables/{table}"))
            self._holders[table] = sorted(
                n for n, name in self._commits.items() if name in markers
            )
        return self._holders[table]


def open_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store at ``output_dir``, or a new one in the cluster's shared directory if unset."""
    return Store(spark, output_dir or new_shared_path(spark, "output"))
