"""DuckDB SQL equivalents of the ``shooting`` jobs that produce exact results."""

from courtlab.plans.shots_sql import ENRICHED, WITH_FEATURES, unpivot_features

LABEL_EFFICIENCY_BY_COHORT = f"""
SELECT column_name, label,
       count(*) FILTER (is_all_star = 1) AS as_shots,
       avg(shot_outcome) FILTER (is_all_star = 1) AS as_make_rate,
       avg(shot_value) FILTER (is_all_star = 1) AS as_points_per_shot,
       count(*) FILTER (is_all_star = 0) AS non_as_shots,
       avg(shot_outcome) FILTER (is_all_star = 0) AS non_as_make_rate,
       avg(shot_value) FILTER (is_all_star = 0) AS non_as_points_per_shot,
       as_points_per_shot - non_as_points_per_shot AS difference
FROM {unpivot_features(ENRICHED)} GROUP BY column_name, label"""

SHOT_CHART_GRID = f"""
SELECT is_all_star, floor(loc_x / 2)::INT AS cell_x, floor(loc_y / 2)::INT AS cell_y,
       count(*) AS n_shots, sum(shot_outcome)::BIGINT AS made, avg(shot_value) AS points_per_shot,
       count(*) / sum(count(*)) OVER (PARTITION BY is_all_star) AS share
FROM {ENRICHED}
WHERE loc_x BETWEEN -25 AND 25 AND loc_y BETWEEN 0 AND 94 AND NOT isnan(loc_x + loc_y)
GROUP BY is_all_star, cell_x, cell_y"""

SHOT_MIX_DRIFT = f"""{WITH_FEATURES}, shares AS (
    SELECT is_all_star, season, column_name, label,
           count(*) / sum(count(*)) OVER (PARTITION BY is_all_star, season, column_name) AS share
    FROM {unpivot_features("kept")} GROUP BY is_all_star, season, column_name, label
), steps AS (
    SELECT is_all_star, season,
           lag(season) OVER (PARTITION BY is_all_star ORDER BY season) AS previous_season
    FROM kept GROUP BY is_all_star, season
), changes AS (
    SELECT is_all_star, steps.season, column_name, previous_season, label,
           coalesce(max(share) FILTER (shares.season = steps.season), 0) AS share_now,
           coalesce(max(share) FILTER (shares.season = previous_season), 0) AS share_then
    FROM steps JOIN shares USING (is_all_star)
    WHERE previous_season IS NOT NULL AND shares.season IN (steps.season, previous_season)
    GROUP BY ALL
)
SELECT is_all_star, season, column_name, previous_season,
       sum(abs(share_now - share_then)) / 2 AS drift,
       count(*) FILTER (share_then = 0) AS n_new_labels,
       count(*) FILTER (share_now = 0) AS n_lost_labels
FROM changes GROUP BY ALL"""

DISTANCE_QUANTILES = f"""
SELECT is_all_star, action_type, count(*) AS n_shots,
       list(shot_distance ORDER BY shot_distance)[(count(*) + 9) // 10] AS p10,
       list(shot_distance ORDER BY shot_distance)[(count(*) * 5 + 9) // 10] AS p50,
       list(shot_distance ORDER BY shot_distance)[(count(*) * 9 + 9) // 10] AS p90
FROM {ENRICHED}
WHERE action_type IS NOT NULL AND shot_distance BETWEEN 0 AND 94
GROUP BY is_all_star, action_type"""
