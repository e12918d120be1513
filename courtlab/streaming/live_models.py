"""Streaming jobs that score live reports and monitor and retrain the study's models.

On their first run, the ``stream_*`` jobs fit on historical shots and save the result alongside
their output. Later runs load it, so a resumed stream uses the same model without rescanning history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtlab.operators.encoding import Encoding, TableEncoding, index_column
from courtlab.operators.linear import fit_linear
from courtlab.operators.logistic import sigmoid
from courtlab.operators.models import LinearModel, ModelTable
from courtlab.operators.tally import COUNT, unpivot_labels, tally
from courtlab.plans.make_model import train_make_model
from courtlab.plans.point_models import fit_point_models, aggregate_point_counts
from courtlab.plans.shots import (
    COHORT,
    FEATURES,
    POINTS,
    RIDGE,
    ShotCounts,
    read_cohort_shots,
    fit_encoding,
    has_features,
    read_labelled_shots,
    aggregate_shot_counts,
    with_cohort,
    with_labels,
)
from courtlab.sources import saved_models
from courtlab.sources.store import Commit, Store, open_output_store
from courtlab.sources.tables import read_table, stream_table
from courtlab.streaming.live_shots import filter_first_reports
from courtlab.streaming.sinks import (
    RunningTotals,
    commit_each_batch,
    commit_deduplicated_batches,
)

_PROBABILITIES_SCHEMA = (
    "delivery_id bigint, shot_id bigint, status string, probability double"
)
_UNSEEN_SCHEMA = f"column_name string, label string, day date, {COUNT} bigint"
_COEFFICIENTS_SCHEMA = f"{COHORT} int, feature string, coefficient double"

_DAILY_ERROR_TOTALS = RunningTotals(
    "daily_errors",
    key={"received_day": "date", COHORT: "int"},
    sums={
        "n_scored": "bigint",
        "squared_error": "double",
        "predicted_total": "double",
        "actual_total": "bigint",
    },
)
_LIVE_SHOT_COUNTS = RunningTotals(
    "tally",
    key={**dict.fromkeys(FEATURES, "string"), COHORT: "int", POINTS: "int"},
    sums={COUNT: "bigint"},
)


def _get_or_create_model_store(
    store: Store, fit_and_save: Callable[[Commit], None]
) -> Store:
    """Return the stream's model store, calling ``fit_and_save`` only if it is empty."""
    model_store = Store(store.spark, f"{store.path}/model")
    if model_store.is_empty:
        with model_store.commit() as commit:
            fit_and_save(commit)
    return model_store


def start_make_probabilities(
    feed: DataFrame, model: LinearModel, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each delivery's make probability, or a ``status`` explaining why it was not scored."""
    status = (
        F.when(~has_features(), "null_label")
        .when(~model.encoding.is_known(), "unseen_label")
        .otherwise("scored")
    )
    score_columns = status.alias("status"), sigmoid(model.score()).alias("probability")

    def write_batch(deliveries: DataFrame, commit: Commit) -> None:
        indexed_deliveries = model.encoding.index(deliveries)
        commit.write(
            "probabilities",
            indexed_deliveries.select("delivery_id", "shot_id", *score_columns),
        )

    input_stream = feed.select("delivery_id", "shot_id", *FEATURES, *model.numeric)
    return commit_each_batch(
        "make_probabilities", input_stream, store, write_batch, interval
    )


def read_make_probabilities(store: Store) -> DataFrame:
    """Read all make probabilities committed so far."""
    return store.appended("probabilities", _PROBABILITIES_SCHEMA)


def stream_make_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score live reports with the saved make classifier, appending the scores to a table."""

    def fit_and_save(commit: Commit) -> None:
        saved_models.save_model(
            commit, train_make_model(read_labelled_shots(spark, data_dir))
        )

    store = open_output_store(spark, output_dir)
    model = saved_models.load_model(_get_or_create_model_store(store, fit_and_save))
    feed = stream_table(spark, data_dir, "shot_feed")
    start_make_probabilities(feed, model, store).awaitTermination()
    return read_make_probabilities(store)


def start_model_monitor(
    feed: DataFrame,
    roster: DataFrame,
    models: ModelTable,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Track daily prediction error per cohort for non-voided deliveries the models can score."""

    def write_batch(deliveries: DataFrame, commit: Commit) -> None:
        counts = tally(
            with_cohort(deliveries, roster), "received_day", COHORT, *FEATURES, POINTS
        )
        predictions = models.predict(counts).filter(F.isnotnull("prediction"))
        n = F.col(COUNT)
        actual = F.col(POINTS)
        predicted = F.col("prediction")
        metrics = {
            "n_scored": n,
            "squared_error": n * F.pow(actual - predicted, 2),
            "predicted_total": n * predicted,
            "actual_total": n * actual,
        }
        _DAILY_ERROR_TOTALS.add(store, commit, predictions.withColumns(metrics))

    input_stream = with_labels(feed.filter(~F.col("voided"))).select(
        F.to_date("received_at").alias("received_day"), "player_name", *FEATURES, POINTS
    )
    return commit_each_batch(
        "model_monitor", input_stream, store, write_batch, interval
    )


def read_model_monitor(store: Store) -> DataFrame:
    """Read the daily error metrics as of the last committed micro-batch."""
    rmse = F.sqrt(F.col("squared_error") / F.col("n_scored")).alias("rmse")
    return _DAILY_ERROR_TOTALS.read(store).select(
        "received_day", COHORT, "n_scored", rmse, "predicted_total", "actual_total"
    )


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the point models' daily RMSE and predicted versus actual points on live reports."""

    def fit_and_save(commit: Commit) -> None:
        point_counts = aggregate_point_counts(read_cohort_shots(spark, data_dir))
        saved_models.save_model_table(commit, fit_point_models(point_counts))

    store = open_output_store(spark, output_dir)
    models = saved_models.load_model_table(
        _get_or_create_model_store(store, fit_and_save)
    )
    feed = stream_table(spark, data_dir, "shot_feed")
    roster = read_table(spark, data_dir, "all_stars")
    start_model_monitor(feed, roster, models, store).awaitTermination()
    return read_model_monitor(store)


def start_unseen_labels(
    feed: DataFrame, encoding: Encoding, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append daily delivery counts for each label missing from ``encoding``."""
    unseen_columns = [
        F.when(F.isnull(index_column(name)), F.col(name)).alias(name)
        for name in FEATURES
    ]

    def write_batch(deliveries: DataFrame, commit: Commit) -> None:
        counts = encoding.index(tally(deliveries, "day", *FEATURES))
        unseen_labels = unpivot_labels(
            counts.select("day", COUNT, *unseen_columns), FEATURES
        )
        daily_counts = unseen_labels.groupBy("column_name", "label", "day").agg(
            F.sum(COUNT).alias(COUNT)
        )
        commit.write("unseen_labels", daily_counts)

    input_stream = feed.select(F.to_date("received_at").alias("day"), *FEATURES)
    return commit_each_batch(
        "unseen_labels", input_stream, store, write_batch, interval
    )


def read_unseen_labels(store: Store) -> DataFrame:
    """Return each unseen label's delivery count and first and last day across committed batches."""
    return (
        store.appended("unseen_labels", _UNSEEN_SCHEMA)
        .groupBy("column_name", "label")
        .agg(
            F.sum(COUNT).alias("n_deliveries"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def stream_unseen_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report unseen labels in the live feed, which indicate that the encoding needs refitting."""

    def fit_and_save(commit: Commit) -> None:
        shots = read_table(spark, data_dir, "shots")
        saved_models.save_encoding(commit, fit_encoding(shots, TableEncoding))

    store = open_output_store(spark, output_dir)
    encoding = saved_models.load_encoding(
        _get_or_create_model_store(store, fit_and_save)
    )
    feed = stream_table(spark, data_dir, "shot_feed")
    start_unseen_labels(feed, encoding, store).awaitTermination()
    return read_unseen_labels(store)


def _fit_ridge_coefficients(shot_counts: DataFrame, encoding: Encoding) -> DataFrame:
    models = fit_linear(shot_counts, encoding, POINTS, [COHORT], [RIDGE])
    return models.coefficients(with_intercept=True).select(
        COHORT, "feature", "coefficient"
    )


def start_ridge_refresh(
    feed: DataFrame,
    roster: DataFrame,
    history: ShotCounts,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Refit both point models after each micro-batch on the history and all first reports so far.

    ``history`` holds shot counts by features, cohort and points, and the stream maintains matching
    counts for live shots. Counts are additive, so each refit is equivalent to fitting on all rows,
    at a cost independent of the row count. Resent reports are deduplicated, and reports with labels
    not seen in the history are excluded.
    """
    encoding = history.encoding

    def write_batch(new_reports: DataFrame, commit: Commit) -> None:
        enriched_reports = with_cohort(with_labels(new_reports), roster)
        batch_counts = encoding.index(
            tally(enriched_reports, *_LIVE_SHOT_COUNTS.key)
        ).filter(encoding.is_known())
        live_counts = _LIVE_SHOT_COUNTS.add(store, commit, batch_counts)
        commit.write(
            "coefficients",
            _fit_ridge_coefficients(live_counts.unionByName(history.rows), encoding),
        )

    reports = filter_first_reports(feed).drop("delivery_id", "received_at")
    return commit_deduplicated_batches(
        "ridge_refresh", reports, store, write_batch, interval
    )


def read_ridge_refresh(store: Store) -> DataFrame:
    """Read the coefficients as of the last committed micro-batch."""
    return store.latest("coefficients", _COEFFICIENTS_SCHEMA)


def stream_ridge_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain both cohorts' point models as new shots arrive."""

    def fit_and_save(commit: Commit) -> None:
        shot_counts = aggregate_shot_counts(
            read_cohort_shots(spark, data_dir), COHORT, POINTS
        )
        saved_models.save_encoding(commit, shot_counts.encoding)
        commit.write("history", shot_counts.rows)

    store = open_output_store(spark, output_dir)
    model_store = _get_or_create_model_store(store, fit_and_save)
    history = ShotCounts(
        model_store.latest("history"),
        saved_models.load_encoding(model_store).listed_if_few(),
    )
    feed = stream_table(spark, data_dir, "shot_feed")
    roster = read_table(spark, data_dir, "all_stars")
    start_ridge_refresh(feed, roster, history, store).awaitTermination()
    if store.is_empty:
        return _fit_ridge_coefficients(history.rows, history.encoding)
    return read_ridge_refresh(store)


JOBS = (
    stream_make_probabilities,
    stream_model_monitor,
    stream_unseen_labels,
    stream_ridge_refresh,
)
