"""Exactly-once streaming sinks with one commit per micro-batch, and the tables they maintain.

Joins run inside the micro-batch, where ``lookup_join`` can check sizes and detect skewed keys. A
join on the stream itself would send all reports for a high-volume player to one task.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlab.frames import to_ddl
from courtlab.operators.lookup import lookup_join
from courtlab.operators.ranking import latest_per_key
from courtlab.session import default_settings
from courtlab.sources.filesystem import FileSystem
from courtlab.sources.store import STREAM_CHECKPOINTS, Commit, Store

# Number of upsert table parts merged per compaction. Must not change for an existing table.
PARTS_PER_MERGE = 16
# Parquet page skipping for upsert tables: rows per page, and the maximum key ranges per filter.
ROWS_PER_PAGE = 1000
_MAX_FILTER_RANGES = 128

# Keep unbounded state on disk. Spark's default state store holds it on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

WriteBatch = Callable[[DataFrame, Commit], None]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a micro-batch, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def commit_each_batch(
    job: str,
    stream_df: DataFrame,
    store: Store,
    write_batch: WriteBatch,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch as one commit to ``store``, making batch replays idempotent.

    With an ``interval`` such as ``"1 minute"`` the query runs indefinitely; otherwise it stops after
    processing the available data. The checkpoint is kept inside the store so the two stay in sync.
    """
    checkpoint_root = f"{store.path}/{STREAM_CHECKPOINTS}"
    checkpointed_jobs = FileSystem(store.spark, store.path).names_in(checkpoint_root)
    if job not in checkpointed_jobs and (checkpointed_jobs or not store.is_empty):
        # Another job's commits would be mistaken for this stream's, causing batches to be skipped.
        raise ValueError(f"{store.path} holds the output of another job than {job}")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in store:
            # Already published, but the stream's state advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id) as commit:
            write_batch(batch_df, commit)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_root}/{job}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def commit_deduplicated_batches(
    job: str,
    stream_df: DataFrame,
    store: Store,
    write_batch: WriteBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``commit_each_batch``, but deduplicate rows across batches, however late they arrive.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    combines them before the shuffle, and a row is new if all its occurrences share one batch
    timestamp. State holds one entry per distinct row, in RocksDB unless the session configures
    another state store.
    """
    flagged_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )

    def write_new_rows(batch_df: DataFrame, commit: Commit) -> None:
        write_batch(batch_df.filter("_is_new").drop("_is_new"), commit)

    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return commit_each_batch(
            job, flagged_df, store, write_new_rows, interval, output_mode="update"
        )


@dataclass(frozen=True)
class RunningTotals:
    """A stored table of ``sums`` grouped by a low-cardinality ``key``, updated each micro-batch."""

    name: str
    key: Mapping[str, str]
    sums: Mapping[str, str]

    def read(self, store: Store) -> DataFrame:
        """Return the totals as of the last published micro-batch."""
        return store.latest(self.name, to_ddl({**self.key, **self.sums}))

    def add(self, store: Store, commit: Commit, increments_df: DataFrame) -> DataFrame:
        """Add increments containing the key and sum columns, and return the updated totals."""
        combined_df = self.read(store).unionByName(
            increments_df.select(*self.key, *self.sums)
        )
        totals_df = combined_df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.sums)
        )
        return commit.write(self.name, totals_df)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose current row per ``key`` is the one with the highest ``version``.

    Each micro-batch writes one part, and readers select the highest version across parts. Tiered
    compaction merges every sixteen parts that cover the same number of batches into one. After a
    million batches, a row has been rewritten four times and fewer than 80 parts remain.

    Each part is sorted by the first key column, or by its hash if it is not an integer, so a key
    lookup reads only the Parquet pages that could contain the keys.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    version: Sequence[str]

    def read(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally filtering the first key column by distinct ``keys``."""
        parts = _parts_covering(0, store.next_number)
        df = store.read(self.name, parts, to_ddl({**self.columns, "place": "bigint"}))
        if keys is not None and parts:
            pruned_df = df.filter(_build_range_filter(keys.select(self._place())))
            df = lookup_join(pruned_df, keys, self.key[:1], "left_semi")
        df = df.select(*self.columns)
        return latest_per_key(df, self.key, self.version) if len(parts) > 1 else df

    def upsert(self, store: Store, commit: Commit, rows: DataFrame) -> None:
        """Insert or update ``rows``, one per key. Must be called exactly once per store commit."""
        n_batches = store.next_number + 1
        parts_to_compact = _parts_covering(
            n_batches - _last_part_length(n_batches), store.next_number
        )
        if parts_to_compact:
            versions_df = store.read(
                self.name, parts_to_compact, to_ddl(self.columns)
            ).unionByName(rows)
            rows = latest_per_key(versions_df, self.key, self.version)
        sorted_df = rows.select(*self.columns, self._place()).orderBy(
            "place", *self.key
        )
        commit.write(
            self.name, sorted_df, **{"parquet.page.row.count.limit": ROWS_PER_PAGE}
        )

    def _place(self) -> Column:
        first_key = self.key[0]
        sort_key = (
            F.col(first_key)
            if self.columns[first_key] in ("int", "bigint")
            else F.xxhash64(first_key)
        )
        return sort_key.cast("long").alias("place")


def _build_range_filter(sort_keys_df: DataFrame) -> Column:
    """Build a predicate covering all given sort keys with a bounded number of tight ranges."""
    for shift_bits in range(0, 64, 6):
        bounds_df = sort_keys_df.groupBy(F.shiftright("place", shift_bits)).agg(
            F.min("place"), F.max("place")
        )
        if len(ranges := bounds_df.take(_MAX_FILTER_RANGES + 1)) <= _MAX_FILTER_RANGES:
            break
    predicates = [f"place >= {low}L AND place <= {high}L" for _, low, high in ranges]
    return F.expr(" OR ".join(predicates) or "false")


def _last_part_length(n_batches: int) -> int:
    """Return how many micro-batches the latest part covers after ``n_batches`` batches."""
    length = 1
    while n_batches % (length * PARTS_PER_MERGE) == 0:
        length *= PARTS_PER_MERGE
    return length


def _parts_covering(start: int, end: int) -> list[int]:
    """Return the commit numbers whose parts cover the micro-batches in ``range(start, end)``."""
    commits = []
    while end > start:
        commits.append(end - 1)
        end -= _last_part_length(end)
    return commits
