"""Map each job that can be expressed in SQL to its equivalent query."""

from courtlab.plans import (
    counts,
    counts_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    players,
    players_sql,
    point_models,
    point_models_sql,
    rosters,
    rosters_sql,
    shooting,
    shooting_sql,
    validation,
    validation_sql,
)
from courtlab.streaming import (
    live_models,
    live_models_sql,
    live_shots,
    live_shots_sql,
    season_files,
    season_files_sql,
)

SQL_BY_JOB = {
    loading.csv_season_scan: loading_sql.CSV_SEASON_SCAN,
    loading.csv_roster_scan: loading_sql.CSV_ROSTER_SCAN,
    loading.csv_rejected_lines: loading_sql.CSV_REJECTED_LINES,
    loading.csv_header_drift: loading_sql.CSV_HEADER_DRIFT,
    loading.csv_inferred_schemas: loading_sql.CSV_INFERRED_SCHEMAS,
    loading.enriched_shots: loading_sql.ENRICHED_SHOTS,
    loading.shot_load_and_count: loading_sql.SHOT_LOAD_AND_COUNT,
    loading.season_union: loading_sql.SEASON_UNION,
    loading.shot_corrections_merge: loading_sql.SHOT_CORRECTIONS_MERGE,
    counts.outcome_counts: counts_sql.OUTCOME_COUNTS,
    counts.shot_preview: counts_sql.SHOT_PREVIEW,
    counts.label_audit: counts_sql.LABEL_AUDIT,
    counts.cohort_sizes: counts_sql.COHORT_SIZES,
    counts.season_cohort_rollup: counts_sql.SEASON_COHORT_ROLLUP,
    counts.shot_quality_report: counts_sql.SHOT_QUALITY_REPORT,
    rosters.distinct_members: rosters_sql.DISTINCT_MEMBERS,
    rosters.roster_name_repair: rosters_sql.ROSTER_NAME_REPAIR,
    rosters.cohort_flag_by_season: rosters_sql.COHORT_FLAG_BY_SEASON,
    rosters.selection_stage_efficiency: rosters_sql.SELECTION_STAGE_EFFICIENCY,
    rosters.top_unselected_scorers: rosters_sql.TOP_UNSELECTED_SCORERS,
    rosters.roster_merge: rosters_sql.ROSTER_MERGE,
    features.category_dictionary: features_sql.CATEGORY_DICTIONARY,
    features.feature_names: features_sql.FEATURE_NAMES,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.encoding_inspection: features_sql.ENCODING_INSPECTION,
    features.encode_new_shots: features_sql.ENCODE_NEW_SHOTS,
    features.train_test_split: features_sql.TRAIN_TEST_SPLIT,
    features.feature_support: features_sql.FEATURE_SUPPORT,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    features.feature_outcome_association: features_sql.FEATURE_OUTCOME_ASSOCIATION,
    shooting.label_efficiency_by_cohort: shooting_sql.LABEL_EFFICIENCY_BY_COHORT,
    shooting.shot_chart_grid: shooting_sql.SHOT_CHART_GRID,
    shooting.shot_mix_drift: shooting_sql.SHOT_MIX_DRIFT,
    shooting.approx_distance_quantiles: shooting_sql.DISTANCE_QUANTILES,
    point_models.cohort_report: point_models_sql.COHORT_REPORT,
    point_models.cohort_coefficients: point_models_sql.COHORT_COEFFICIENTS,
    point_models.coefficient_comparison: point_models_sql.COEFFICIENT_COMPARISON,
    point_models.advantage_count: point_models_sql.ADVANTAGE_COUNT,
    point_models.top_coefficient_gaps: point_models_sql.TOP_COEFFICIENT_GAPS,
    point_models.cohort_predictions: point_models_sql.COHORT_PREDICTIONS,
    point_models.prediction_preview: point_models_sql.PREDICTION_PREVIEW,
    point_models.saved_model_scoring: point_models_sql.SAVED_MODEL_SCORING,
    point_models.expected_points_by_shot_kind: point_models_sql.EXPECTED_POINTS_BY_SHOT_KIND,
    point_models.season_coefficient_trend: point_models_sql.SEASON_COEFFICIENT_TREND,
    point_models.cohort_gap_decomposition: point_models_sql.COHORT_GAP_DECOMPOSITION,
    validation.season_backtest: validation_sql.SEASON_BACKTEST,
    validation.feature_ablation: validation_sql.FEATURE_ABLATION,
    validation.cohort_rule_sensitivity: validation_sql.COHORT_RULE_SENSITIVITY,
    players.player_points_over_expected: players_sql.PLAYER_POINTS_OVER_EXPECTED,
    players.per_player_models: players_sql.PER_PLAYER_MODELS,
    season_files.stream_season_files: season_files_sql.FILE_PROGRESS,
    live_shots.stream_enriched_shots: live_shots_sql.ENRICHED_DELIVERIES,
    live_shots.stream_current_shots: live_shots_sql.CURRENT_SHOTS,
    live_shots.stream_outcome_counts: live_shots_sql.OUTCOME_COUNTS,
    live_shots.stream_hourly_efficiency: live_shots_sql.HOURLY_EFFICIENCY,
    live_models.stream_model_monitor: live_models_sql.MODEL_MONITOR,
    live_models.stream_unseen_labels: live_models_sql.UNSEEN_LABELS,
    live_models.stream_ridge_refresh: live_models_sql.REFRESHED_COEFFICIENTS,
}
