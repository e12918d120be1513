"""DuckDB SQL equivalents of the ridge regression jobs in ``point_models``."""

from courtlab.plans.shots_sql import (
    HAS_KNOWN_LABELS,
    PREDICTION,
    R2,
    RMSE,
    TOTALS,
    unpivot_features,
    enriched_subquery,
    with_ridge,
)

WITH_COHORT_MODELS = with_ridge(
    "SELECT *, is_all_star AS model FROM kept WHERE in_training"
)

_WITH_COMPARISON = f"""{WITH_COHORT_MODELS}, comparison AS (
    SELECT feature, max(coefficient) FILTER (model = 1) AS as_coefficient,
           max(coefficient) FILTER (model = 0) AS non_as_coefficient,
           as_coefficient - non_as_coefficient AS difference
    FROM features LEFT JOIN weights USING (feature) GROUP BY feature
)"""

COHORT_REPORT = f"""{WITH_COHORT_MODELS}
SELECT model AS is_all_star, n_train, count(shot_id) AS n_test, intercept,
       {RMSE} AS rmse, {R2} AS r2, {TOTALS}
FROM models LEFT JOIN (FROM kept WHERE NOT in_training) ON model = is_all_star
GROUP BY model, n_train, intercept"""

COHORT_COEFFICIENTS = f"""{WITH_COHORT_MODELS}
SELECT model AS is_all_star, feature, coefficient,
       row_number() OVER (PARTITION BY model ORDER BY round(coefficient, 9) DESC, feature)::INT
           AS rank
FROM weights"""

COEFFICIENT_COMPARISON = f"{_WITH_COMPARISON} SELECT * FROM comparison"

ADVANTAGE_COUNT = f"""{_WITH_COMPARISON}
SELECT count(*) AS n_features, count(*) FILTER (round(difference, 9) > 0) AS n_higher
FROM comparison"""

TOP_COEFFICIENT_GAPS = f"""{_WITH_COMPARISON}
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY round(merit, 9) DESC, feature)::INT
           AS rank,
       feature, as_coefficient, non_as_coefficient, difference
FROM (SELECT *, unnest(['all_star', 'other', 'absolute']) AS list_name,
             unnest([difference, -difference, abs(difference)]) AS merit
      FROM comparison WHERE difference IS NOT NULL)
QUALIFY rank <= 10"""

COHORT_PREDICTIONS = f"""{WITH_COHORT_MODELS}
SELECT shot_id, is_all_star, shot_value, {PREDICTION} AS prediction
FROM kept JOIN models ON model = is_all_star WHERE NOT in_training"""

PREDICTION_PREVIEW = f"""{WITH_COHORT_MODELS}
SELECT is_all_star, shot_id, action_type, zone_name, zone_range, shot_value,
       {PREDICTION} AS prediction
FROM kept JOIN models ON model = is_all_star WHERE NOT in_training
QUALIFY dense_rank() OVER (PARTITION BY is_all_star ORDER BY shot_id) <= 5"""

SAVED_MODEL_SCORING = f"""{WITH_COHORT_MODELS}
SELECT delivery_id, is_all_star,
       CASE WHEN {HAS_KNOWN_LABELS} THEN {PREDICTION} END AS expected_points
FROM {enriched_subquery("shot_feed")} LEFT JOIN models ON model = is_all_star"""

EXPECTED_POINTS_BY_SHOT_KIND = f"""{WITH_COHORT_MODELS}
SELECT *, as_expected - non_as_expected AS difference
FROM (SELECT action_type, zone_name, zone_range, count(*) AS n_shots,
             (SELECT {PREDICTION} FROM models WHERE model = 1) AS as_expected,
             (SELECT {PREDICTION} FROM models WHERE model = 0) AS non_as_expected
      FROM kept GROUP BY action_type, zone_name, zone_range)"""

SEASON_COEFFICIENT_TREND = f"""{with_ridge("SELECT *, [season, is_all_star] AS model FROM kept")}
SELECT model[1] AS season, feature, max(coefficient) FILTER (model[2] = 1) AS as_coefficient,
       max(coefficient) FILTER (model[2] = 0) AS non_as_coefficient,
       as_coefficient - non_as_coefficient AS difference
FROM weights GROUP BY season, feature"""

COHORT_GAP_DECOMPOSITION = f"""{with_ridge("SELECT *, 0 AS model FROM kept WHERE is_all_star = 0")},
shares AS (
    SELECT is_all_star, column_name, column_name || '_' || label AS feature,
           count(*) / sum(count(*)) OVER (PARTITION BY is_all_star, column_name) AS share
    FROM {unpivot_features("kept")} GROUP BY is_all_star, column_name, label
)
SELECT *
FROM (SELECT column_name AS component,
             sum(coalesce(coefficient, 0) * CASE is_all_star WHEN 1 THEN share ELSE -share END)
                 AS points_per_shot
      FROM shares LEFT JOIN weights USING (feature) GROUP BY column_name
      UNION ALL
      SELECT 'execution', avg(shot_value - {PREDICTION})
      FROM kept JOIN models ON model = 1 - is_all_star)
WHERE (SELECT count(DISTINCT is_all_star) FROM kept) = 2"""
