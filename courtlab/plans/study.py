"""End-to-end study pipeline, from raw season and roster files to result tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.operators.comparison import count_positive_differences, rank_coefficients
from courtlab.operators.logistic import classify, odds_ratios
from courtlab.operators.metrics import confusion_matrix
from courtlab.plans.counts import get_first_shots, outcome_totals
from courtlab.plans.loading import ENRICHED_SCHEMA, enrich_lines
from courtlab.plans.make_model import fit_make_model, held_out_metrics
from courtlab.plans.point_models import (
    compare_cohorts,
    fit_point_models,
    evaluate_cohort_models,
    aggregate_point_counts,
    top_coefficient_differences,
)
from courtlab.plans.shots import COHORT, IN_TRAINING, OUTCOME, ShotCounts, has_features
from courtlab.session import run_concurrently
from courtlab.sources.raw_files import read_roster_files, read_season_lines
from courtlab.sources.season_files import write_checked_lines
from courtlab.sources.store import Commit, open_output_store
from courtlab.sources.tables import table_path
from courtlab.workspace import scratch_dir

Tables = dict[str, DataFrame]

_COHORT_PREFIXES = {"as": 1, "non_as": 0}
_COHORT_METRICS = ("intercept", "rmse", "r2", "predicted_total", "actual_total")


def run_study(
    spark: SparkSession,
    seasons_path: str,
    rosters_path: str,
    output_dir: str | None = None,
) -> Tables:
    """Run the study on the given input paths and return its result tables by name.

    The files are parsed once. Malformed lines go to table ``quarantine``, shots without an action,
    zone or range to ``incomplete_shots``, and the rest to ``shots``, which is aggregated once for
    all three models. All tables are committed atomically, so a failed run leaves no partial
    results and is safe to retry.
    """
    store = open_output_store(spark, output_dir)
    roster_files = read_roster_files(spark, rosters_path)
    with scratch_dir(spark, "study") as temp_dir, store.commit() as commit:
        lines = enrich_lines(
            read_season_lines(spark, seasons_path, temp_dir), roster_files
        )
        write_checked_lines(
            commit, lines, incomplete_shots=F.isnull("reason") & ~has_features()
        )
        valid_shots = commit.read("shots", ENRICHED_SCHEMA)
        all_shots = valid_shots.unionByName(
            commit.read("incomplete_shots", ENRICHED_SCHEMA)
        )
        shot_counts = aggregate_point_counts(valid_shots, OUTCOME)

        stages = [
            partial(_run_shot_count_stage, commit, all_shots),
            partial(_run_make_model_stage, commit, shot_counts),
            partial(_run_point_model_stage, commit, shot_counts),
        ]
        count_tables, make_model_tables, point_model_tables = run_concurrently(
            spark, stages
        )
        tables = count_tables | make_model_tables | point_model_tables
        return tables | _write_tables(commit, summary=_build_summary(tables))


def shot_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on the season and roster files in ``data_dir`` and return its summary."""
    seasons_path = table_path(data_dir, "season_lines")
    rosters_path = table_path(data_dir, "roster_files")
    return run_study(spark, seasons_path, rosters_path, output_dir)["summary"]


def _write_tables(commit: Commit, **tables: DataFrame) -> Tables:
    writes = [partial(commit.write, name, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(commit.spark, writes), strict=True))


def _run_shot_count_stage(commit: Commit, shots: DataFrame) -> Tables:
    counts = shots.agg(*outcome_totals())
    return _write_tables(
        commit, outcome_counts=counts, shot_preview=get_first_shots(shots)
    )


def _run_make_model_stage(commit: Commit, tallied: ShotCounts) -> Tables:
    model = fit_make_model(tallied)
    predictions = classify(model, tallied.rows)
    return _write_tables(
        commit,
        logistic_coefficients=odds_ratios(commit.spark, model),
        classification_metrics=held_out_metrics(predictions),
        confusion_matrix=confusion_matrix(
            predictions.filter(~F.col(IN_TRAINING)), OUTCOME
        ),
    )


def _run_point_model_stage(commit: Commit, tallied: ShotCounts) -> Tables:
    models = fit_point_models(tallied).materialized()
    comparison = commit.write("coefficient_comparison", compare_cohorts(models))
    return {"coefficient_comparison": comparison} | _write_tables(
        commit,
        cohort_report=evaluate_cohort_models(tallied, models),
        cohort_coefficients=rank_coefficients(models),
        top_coefficient_gaps=top_coefficient_differences(comparison),
    )


def _build_summary(tables: Tables) -> DataFrame:
    """Combine the key metrics from the result tables into a single row."""
    cohort_metrics = [
        F.max(F.when(F.col(COHORT) == cohort, F.col(metric))).alias(
            f"{prefix}_{metric}"
        )
        for prefix, cohort in _COHORT_PREFIXES.items()
        for metric in _COHORT_METRICS
    ]
    summaries = {
        "makes": tables["classification_metrics"].select(
            "accuracy", "precision", "recall", "f1"
        ),
        "points": tables["cohort_report"].agg(*cohort_metrics),
        "gaps": count_positive_differences(tables["coefficient_comparison"]).select(
            "n_higher"
        ),
    }
    counts = tables["outcome_counts"]
    return counts.withColumns(
        {name: df.select(F.struct("*")).scalar() for name, df in summaries.items()}
    ).select(*counts.columns, *(f"{name}.*" for name in summaries))


JOBS = (shot_study,)
