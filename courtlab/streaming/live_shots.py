"""Streaming jobs that maintain enriched deliveries, current shot versions and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlab.frames import to_ddl
from courtlab.operators.ranking import latest_per_key
from courtlab.plans.shots import COHORT, OUTCOME, POINTS, with_cohort, with_labels
from courtlab.sources.schemas import FEED_VERSION_COLUMNS, SHOTS_SCHEMA
from courtlab.sources.store import Commit, Store, open_output_store
from courtlab.sources.tables import read_table, stream_table
from courtlab.streaming.sinks import (
    UpsertTable,
    RunningTotals,
    cached,
    commit_each_batch,
    commit_deduplicated_batches,
)

_DELIVERY_SCHEMA = {
    "shot_id": "bigint",
    "delivery_id": "bigint",
    "revision": "int",
    "voided": "boolean",
}
_LABELS_SCHEMA = {OUTCOME: "int", POINTS: "int", COHORT: "int"}
_ENRICHED_SCHEMA = {
    "delivery_id": "bigint",
    **_DELIVERY_SCHEMA,
    "player_name": "string",
    **_LABELS_SCHEMA,
}

# Both tables keep voided shots as tombstones, so a late, older revision cannot reinsert them.
_SHOT_VERSIONS_TABLE = UpsertTable(
    "shots", {**_DELIVERY_SCHEMA, **SHOTS_SCHEMA}, ["shot_id"], FEED_VERSION_COLUMNS
)
_COUNTED_SHOTS_TABLE = UpsertTable(
    "counted",
    {**_DELIVERY_SCHEMA, "season": "int", **_LABELS_SCHEMA},
    ["shot_id"],
    FEED_VERSION_COLUMNS,
)

_OUTCOME_TOTALS = RunningTotals(
    "outcome_counts",
    key={"season": "int", COHORT: "int"},
    sums={"total": "bigint", "made": "bigint", "missed": "bigint", "points": "bigint"},
)
_HOURLY_TOTALS = RunningTotals(
    "hourly_efficiency",
    key={"shot_day": "date", "shot_hour": "int", COHORT: "int"},
    sums={"n_shots": "bigint", "made": "bigint", "points": "bigint"},
)
# First reports that match on these columns are duplicates of the same shot.
_REPORT_DEDUP_KEY = ("shot_id", "shot_at", "player_name", "event_type", "shot_type")


def filter_first_reports(feed: DataFrame) -> DataFrame:
    """Filter the feed to first reports: non-voided deliveries with revision 1."""
    return feed.filter((F.col("revision") == 1) & ~F.col("voided"))


def start_enriched_shots(
    feed: DataFrame, roster: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append every delivery with its outcome, points and cohort."""

    def write_batch(deliveries: DataFrame, commit: Commit) -> None:
        commit.write(
            "deliveries",
            with_cohort(with_labels(deliveries), roster).select(*_ENRICHED_SCHEMA),
        )

    input_stream = feed.select(
        *_DELIVERY_SCHEMA, "player_name", "event_type", "shot_type"
    )
    return commit_each_batch(
        "enriched_shots", input_stream, store, write_batch, interval
    )


def read_enriched_shots(store: Store) -> DataFrame:
    """Read all enriched deliveries committed so far."""
    return store.appended("deliveries", to_ddl(_ENRICHED_SCHEMA))


def stream_enriched_shots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich live reports with labels and a cohort flag, appending them to a table."""
    store = open_output_store(spark, output_dir)
    feed = stream_table(spark, data_dir, "shot_feed")
    start_enriched_shots(
        feed, read_table(spark, data_dir, "all_stars"), store
    ).awaitTermination()
    return read_enriched_shots(store)


def start_current_shots(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert and soft-delete shots, keeping the highest revision regardless of arrival order.

    The target table is the only state, since a correction may arrive years after the shot.
    """

    def write_batch(deliveries: DataFrame, commit: Commit) -> None:
        _SHOT_VERSIONS_TABLE.upsert(
            store, commit, latest_per_key(deliveries, ["shot_id"], FEED_VERSION_COLUMNS)
        )

    input_stream = feed.select(*_SHOT_VERSIONS_TABLE.columns)
    return commit_each_batch(
        "current_shots", input_stream, store, write_batch, interval
    )


def read_current_shots(store: Store) -> DataFrame:
    """Read the current version of each shot, excluding voided shots."""
    return _SHOT_VERSIONS_TABLE.read(store).filter(~F.col("voided")).drop("voided")


def stream_current_shots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each live shot's current version as shots are corrected or voided."""
    store = open_output_store(spark, output_dir)
    start_current_shots(
        stream_table(spark, data_dir, "shot_feed"), store
    ).awaitTermination()
    return read_current_shots(store)


def _compute_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Compute each non-voided version's delta to the totals. A negative ``sign`` retracts it."""
    made = F.col(OUTCOME)
    metrics = {
        "total": F.lit(1),
        "made": made,
        "missed": 1 - made,
        "points": F.col(POINTS),
    }
    return versions.filter(~F.col("voided")).select(
        "season",
        COHORT,
        *((metric * sign).alias(name) for name, metric in metrics.items())
    )


def start_outcome_counts(
    feed: DataFrame, roster: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per season and cohort over the current version of each shot.

    Each micro-batch retracts its shots' previous contributions and adds their current ones. Only
    the shots in the batch are looked up, and they are committed atomically with the new totals.
    """

    def write_batch(deliveries: DataFrame, commit: Commit) -> None:
        with cached(
            latest_per_key(deliveries, ["shot_id"], FEED_VERSION_COLUMNS)
        ) as latest_deliveries:
            updates = with_cohort(latest_deliveries, roster).select(
                *_COUNTED_SHOTS_TABLE.columns
            )
            _COUNTED_SHOTS_TABLE.upsert(store, commit, updates)

            with cached(
                _COUNTED_SHOTS_TABLE.read(
                    store, keys=latest_deliveries.select("shot_id")
                )
            ) as old_versions:
                new_versions = latest_per_key(
                    updates.unionByName(old_versions), ["shot_id"], FEED_VERSION_COLUMNS
                )
                deltas = _compute_deltas(new_versions, +1).union(
                    _compute_deltas(old_versions, -1)
                )
                _OUTCOME_TOTALS.add(store, commit, deltas)

    input_stream = with_labels(feed).select(
        *_DELIVERY_SCHEMA, "season", "player_name", OUTCOME, POINTS
    )
    return commit_each_batch(
        "outcome_counts", input_stream, store, write_batch, interval
    )


def read_outcome_counts(store: Store) -> DataFrame:
    """Read the outcome totals as of the last committed micro-batch."""
    return _OUTCOME_TOTALS.read(store).filter(F.col("total") > 0)


def stream_outcome_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals of attempts, makes and misses as shots are corrected or voided."""
    store = open_output_store(spark, output_dir)
    feed = stream_table(spark, data_dir, "shot_feed")
    start_outcome_counts(
        feed, read_table(spark, data_dir, "all_stars"), store
    ).awaitTermination()
    return read_outcome_counts(store)


def start_hourly_efficiency(
    feed: DataFrame, roster: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate deduplicated first reports by event-time hour, with no cutoff for late data."""

    def write_batch(new_reports: DataFrame, commit: Commit) -> None:
        deltas = with_cohort(with_labels(new_reports), roster).select(
            F.to_date("shot_at").alias("shot_day"),
            F.hour("shot_at").alias("shot_hour"),
            COHORT,
            F.lit(1).alias("n_shots"),
            F.col(OUTCOME).alias("made"),
            F.col(POINTS).alias("points"),
        )
        _HOURLY_TOTALS.add(store, commit, deltas)

    reports = filter_first_reports(feed).filter(F.isnotnull("shot_at"))
    return commit_deduplicated_batches(
        "hourly_efficiency",
        reports.select(*_REPORT_DEDUP_KEY),
        store,
        write_batch,
        interval,
    )


def read_hourly_efficiency(store: Store) -> DataFrame:
    """Read the hourly shooting metrics as of the last committed micro-batch."""
    return _HOURLY_TOTALS.read(store).withColumn(
        "points_per_shot", F.col("points") / F.col("n_shots")
    )


def stream_hourly_efficiency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly shooting efficiency per cohort, handling late and duplicate reports."""
    store = open_output_store(spark, output_dir)
    feed = stream_table(spark, data_dir, "shot_feed")
    roster = read_table(spark, data_dir, "all_stars")
    start_hourly_efficiency(feed, roster, store).awaitTermination()
    return read_hourly_efficiency(store)


JOBS = (
    stream_enriched_shots,
    stream_current_shots,
    stream_outcome_counts,
    stream_hourly_efficiency,
)
