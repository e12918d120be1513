"""Streaming ingestion of season files whose lines may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlab.frames import to_ddl
from courtlab.functions.shots import is_made
from courtlab.operators.lookup import lookup_join
from courtlab.sources.schemas import SEASON_LINES_SCHEMA
from courtlab.sources.season_files import (
    LOADED_SHOTS_SCHEMA,
    NO_HEADER,
    QUARANTINE_SCHEMA,
    check_lines,
    extract_file_headers,
    is_data_line,
    season_from_file_name,
    write_checked_lines,
)
from courtlab.sources.store import Commit, Store, open_output_store
from courtlab.sources.tables import stream_table
from courtlab.streaming.sinks import UpsertTable, cached, commit_each_batch

# One row per file seen so far. A row with a header supersedes one with a null header.
_FILE_HEADERS_TABLE = UpsertTable(
    "files",
    {"file_name": "string", "header": "string", "names": "array<string>"},
    key=["file_name"],
    version=["header"],
)
# All lines that arrived before their file's header.
_PENDING_LINES_TABLE = UpsertTable(
    "early_lines", SEASON_LINES_SCHEMA, ["file_name", "line_no"], ["line_id"]
)


def start_season_files(
    lines_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends valid lines to ``shots`` and invalid lines to ``quarantine``.

    Lines that arrive before their file's header are buffered, then validated in the micro-batch
    that contains the header. Each micro-batch looks up only the files present in that batch.
    """

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        file_names_df = batch_df.select("file_name").distinct()
        has_header = F.isnotnull("header")
        with (
            cached(
                file_names_df.join(extract_file_headers(batch_df), "file_name", "left")
            ) as files_df,
            cached(
                _FILE_HEADERS_TABLE.read(
                    store, keys=files_df.select("file_name")
                ).filter(has_header)
            ) as stored_headers_df,
        ):
            new_headers_df = files_df.filter(has_header).join(
                stored_headers_df, "file_name", "left_anti"
            )
            headers_df = new_headers_df.unionByName(stored_headers_df)
            pending_df = lookup_join(
                batch_df, headers_df.select("file_name"), ["file_name"], "left_anti"
            )
            _FILE_HEADERS_TABLE.upsert(store, commit, files_df)
            _PENDING_LINES_TABLE.upsert(
                store, commit, pending_df.filter(is_data_line())
            )

            unchecked_df = batch_df.unionByName(
                _PENDING_LINES_TABLE.read(
                    store, keys=new_headers_df.select("file_name")
                )
            )
            checked_df = check_lines(unchecked_df, headers_df)
            write_checked_lines(
                commit, checked_df.filter(~F.col("reason").eqNullSafe(NO_HEADER))
            )

    return commit_each_batch("season_files", lines_df, store, write_batch, interval)


def read_loaded_shots(store: Store) -> DataFrame:
    """Return the typed shots loaded so far, with their file name and line number."""
    return store.appended("shots", to_ddl(LOADED_SHOTS_SCHEMA))


def read_rejected_lines(store: Store) -> DataFrame:
    """Return quarantined lines and lines still waiting for their file's header."""
    headerless_files_df = (
        _FILE_HEADERS_TABLE.read(store).filter(F.isnull("header")).select("file_name")
    )
    pending_df = _PENDING_LINES_TABLE.read(store, keys=headerless_files_df).withColumn(
        "reason", F.lit(NO_HEADER)
    )
    return store.appended("quarantine", to_ddl(QUARANTINE_SCHEMA)).unionByName(
        pending_df
    )


def read_file_progress(store: Store) -> DataFrame:
    """Return the season and the loaded, rejected and made-shot counts for each file seen so far."""
    loaded_df = read_loaded_shots(store).select("file_name", is_made().alias("made"))
    rejected_df = read_rejected_lines(store).select("file_name", "reason")
    return (
        _FILE_HEADERS_TABLE.read(store)
        .unionByName(loaded_df, allowMissingColumns=True)
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            season_from_file_name().alias("season"),
            F.count("made").alias("n_loaded"),
            F.count("reason").alias("n_rejected"),
            F.count_if("made").alias("n_made"),
        )
    )


def stream_season_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream season file lines into the shots table and return per-file progress."""
    store = open_output_store(spark, output_dir)
    start_season_files(
        stream_table(spark, data_dir, "season_lines"), store
    ).awaitTermination()
    return read_file_progress(store)


JOBS = (stream_season_files,)
