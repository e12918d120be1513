"""Jobs that ingest raw files and the scorers' feed into the shots table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.frames import to_ddl
from courtlab.operators.lookup import lookup_join
from courtlab.operators.revisions import merge_revisions
from courtlab.plans.counts import outcome_totals
from courtlab.plans.shots import (
    COHORT,
    OUTCOME,
    POINTS,
    read_cohort_shots,
    with_cohort,
    with_labels,
)
from courtlab.sources.file_audit import detect_header_drift, infer_schemas
from courtlab.sources.raw_files import read_roster_files, read_season_lines
from courtlab.sources.roster_files import parse_roster_records
from courtlab.sources.schemas import (
    ALL_STARS_SCHEMA,
    ATTEMPT_SCHEMA,
    FEED_VERSION_COLUMNS,
    SHOTS_SCHEMA,
)
from courtlab.sources.season_files import (
    LOADED_SHOTS_SCHEMA,
    QUARANTINE_SCHEMA,
    get_valid_lines,
    check_lines,
    extract_file_headers,
    get_rejected_lines,
    write_checked_lines,
)
from courtlab.sources.store import Commit, Store, open_output_store
from courtlab.sources.tables import read_table
from courtlab.workspace import scratch_dir

ENRICHED_SCHEMA = to_ddl(
    {**LOADED_SHOTS_SCHEMA, OUTCOME: "int", POINTS: "int", COHORT: "int"}
)


def csv_season_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all season files into typed shot records, using each file's own header."""
    checked_lines = check_lines(read_table(spark, data_dir, "season_lines"))
    return get_valid_lines(checked_lines).select("line_id", "season", *ATTEMPT_SCHEMA)


def csv_roster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all roster files into typed All-Star selections, regardless of line endings."""
    return parse_roster_records(read_table(spark, data_dir, "roster_files"))


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid season lines and their rejection reasons to the ``quarantine`` table."""
    rejected_lines = get_rejected_lines(
        check_lines(read_table(spark, data_dir, "season_lines"))
    )
    with open_output_store(spark, output_dir).commit() as commit:
        return commit.write("quarantine", rejected_lines)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header drift that would misalign columns in a positional union of season files."""
    return detect_header_drift(read_table(spark, data_dir, "season_lines"))


def csv_inferred_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each season file's schema to show where a single bad value changes a column type."""
    return infer_schemas(read_table(spark, data_dir, "season_lines"))


def enriched_shots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich stored shots with outcome, points and All-Star flag, and write the ``shots`` table."""
    with open_output_store(spark, output_dir).commit() as commit:
        return commit.write("shots", read_cohort_shots(spark, data_dir))


def enrich_lines(lines: DataFrame, roster_files: DataFrame) -> DataFrame:
    """Validate season lines and add outcome, points and the roster-derived cohort flag."""
    return with_cohort(
        with_labels(check_lines(lines)), parse_roster_records(roster_files), costly=True
    )


def load_shots(store: Store, lines: DataFrame, roster_files: DataFrame) -> DataFrame:
    """Fully refresh the ``shots`` and ``quarantine`` tables and return a single row of counts."""
    with store.commit() as commit:
        write_checked_lines(commit, enrich_lines(lines, roster_files))
    is_all_star = F.col(COHORT) == 1
    rejected_count = (
        commit.read("quarantine", to_ddl(QUARANTINE_SCHEMA)).agg(F.count("*")).scalar()
    )
    return (
        commit.read("shots", ENRICHED_SCHEMA)
        .agg(
            *outcome_totals(),
            F.count_if(is_all_star).alias("all_star_shots"),
            F.count_if(~is_all_star).alias("other_shots"),
        )
        .withColumn("rejected", rejected_count)
    )


def shot_load_and_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load season and roster files into enriched shots, quarantine bad lines, and count both."""
    return load_shots(
        open_output_store(spark, output_dir),
        read_table(spark, data_dir, "season_lines"),
        read_table(spark, data_dir, "roster_files"),
    )


def load_files(
    spark: SparkSession, seasons: str, rosters: str, output_dir: str
) -> DataFrame:
    """Ingest CSV files into a data directory usable by all jobs, and return shot counts.

    Writes the ``shots``, ``all_stars`` and ``quarantine`` tables to ``output_dir``.
    """
    roster_files = read_roster_files(spark, rosters)
    with scratch_dir(spark, "load") as temp_dir, Store(
        spark, output_dir
    ).commit() as commit:
        write_checked_lines(
            commit, check_lines(read_season_lines(spark, seasons, temp_dir))
        )
        commit.write(
            "all_stars", parse_roster_records(roster_files).select(*ALL_STARS_SCHEMA)
        )
    return with_labels(commit.read("shots", to_ddl(SHOTS_SCHEMA))).agg(
        *outcome_totals()
    )


def append_season_files(
    store: Store, stored_shots: DataFrame, lines: DataFrame
) -> DataFrame:
    """Incrementally append new shots and lines to ``season_shots`` and return the full table.

    The ``loaded_lines`` table tracks processed lines in a bitmap, 64 lines per row. Loads are
    therefore idempotent: lines may arrive out of order, across multiple loads, or more than once.
    Files with a missing header are deferred to a later load. New rows in ``stored_shots`` are
    also appended, but if previously loaded rows were updated or deleted, nothing is loaded and
    ``ValueError`` is raised.
    """
    loaded_bitmap = store.latest(
        "loaded_lines", "file_name string, word bigint, bits bigint"
    )
    line_mask = F.expr("shiftleft(1L, int(pmod(line_no, 64)))")
    indexed_lines = lines.withColumn("word", F.shiftright("line_no", 6))
    headers = extract_file_headers(lines)
    new_lines = lookup_join(indexed_lines, loaded_bitmap, ["file_name", "word"]).filter(
        F.zeroifnull("bits").bitwiseAND(line_mask) == 0
    )
    checked_lines = check_lines(new_lines, headers)
    parsed_shots = get_valid_lines(checked_lines).withColumnRenamed(
        "line_id", "shot_id"
    )

    batch_bitmap = indexed_lines.groupBy("file_name", "word").agg(
        F.bit_or(line_mask).alias("bits")
    )
    updated_bitmap = (
        lookup_join(
            batch_bitmap,
            headers.select("file_name"),
            ["file_name"],
            "left_semi",
            costly=True,
        )
        .unionByName(loaded_bitmap)
        .groupBy("file_name", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    with store.commit() as commit:
        new_stored_shots = _find_new_shots(
            store, commit, stored_shots.select(*SHOTS_SCHEMA)
        )
        new_shots = new_stored_shots.unionByName(parsed_shots, allowMissingColumns=True)
        commit.write(
            "season_shots",
            new_shots.select(*LOADED_SHOTS_SCHEMA),
            partition_by=["season"],
        )
        commit.write("loaded_lines", updated_bitmap)
    return store.appended("season_shots", to_ddl(LOADED_SHOTS_SCHEMA))


def _find_new_shots(store: Store, commit: Commit, stored_shots: DataFrame) -> DataFrame:
    """Return stored shots not yet loaded, skipping the row diff if the checksum is unchanged."""
    row_hash = F.xxhash64(
        *stored_shots.columns, *map(F.isnull, stored_shots.columns)
    ).cast("decimal(38)")
    checksum = commit.write(
        "stored_checksum", stored_shots.agg(F.sum(row_hash).alias("checksum"))
    )
    if not store.has("stored_checksum"):
        return stored_shots
    if store.latest("stored_checksum").first() == checksum.first():
        return stored_shots.limit(0)
    loaded_shots = store.appended("season_shots", to_ddl(LOADED_SHOTS_SCHEMA)).filter(
        F.isnull("line_no")
    )
    if not loaded_shots.select(*SHOTS_SCHEMA).exceptAll(stored_shots).isEmpty():
        raise ValueError(
            f"shots loaded into {store.path} have since changed; use a new folder"
        )
    return stored_shots.exceptAll(loaded_shots.select(*SHOTS_SCHEMA))


def season_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append season files to the stored shots and reconcile row counts per season."""
    season_shots = append_season_files(
        open_output_store(spark, output_dir),
        read_table(spark, data_dir, "shots"),
        read_table(spark, data_dir, "season_lines"),
    )
    return season_shots.groupBy("season").agg(
        F.count_if(F.isnull("line_no")).alias("n_stored"),
        F.count("line_no").alias("n_appended"),
        F.count("*").alias("n_shots"),
        F.count_distinct("game_id").alias("n_games"),
        F.count_distinct("player_name").alias("n_players"),
    )


def shot_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes, and write the ``shots`` table."""
    merged_shots = merge_revisions(
        read_table(spark, data_dir, "shots"),
        read_table(spark, data_dir, "shot_feed"),
        key=["shot_id"],
        version=FEED_VERSION_COLUMNS,
        voided="voided",
    )
    with open_output_store(spark, output_dir).commit() as commit:
        return commit.write("shots", merged_shots)


JOBS = (
    csv_season_scan,
    csv_roster_scan,
    csv_rejected_lines,
    csv_header_drift,
    csv_inferred_schemas,
    enriched_shots,
    shot_load_and_count,
    season_union,
    shot_corrections_merge,
)
