"""DuckDB SQL equivalents of the ridge regression jobs in ``validation``."""

from courtlab.plans.rosters_sql import ROSTER_NAME_REPAIR
from courtlab.plans.shots_sql import R2, RMSE, TOTALS, with_ridge

_EARLIER_SEASONS = """
SELECT kept.*, [later.season, is_all_star] AS model
FROM kept JOIN (SELECT DISTINCT season, is_all_star FROM kept) later USING (is_all_star)
WHERE kept.season < later.season"""

SEASON_BACKTEST = f"""{with_ridge(_EARLIER_SEASONS)}
SELECT season, is_all_star, n_train, count(*) AS n_test, {RMSE} AS rmse, {R2} AS r2, {TOTALS}
FROM kept JOIN models ON model = [season, is_all_star]
GROUP BY season, is_all_star, n_train"""

_ABLATION_VARIANTS = """
(SELECT *, unnest(['none', 'action_type', 'zone_name', 'zone_range']) AS left_out FROM kept)"""

_ABLATION_TRAINING_ROWS = f"""
SELECT left_out || is_all_star AS model, shot_value,
       CASE WHEN left_out <> 'action_type' THEN action_type END AS action_type,
       CASE WHEN left_out <> 'zone_name' THEN zone_name END AS zone_name,
       CASE WHEN left_out <> 'zone_range' THEN zone_range END AS zone_range
FROM {_ABLATION_VARIANTS} WHERE in_training"""

FEATURE_ABLATION = f"""{with_ridge(_ABLATION_TRAINING_ROWS)}
SELECT is_all_star, left_out, {RMSE} AS rmse, {R2} AS r2
FROM {_ABLATION_VARIANTS} JOIN models ON model = left_out || is_all_star
WHERE NOT in_training
GROUP BY is_all_star, left_out"""

_COHORT_RULE_TRAINING_ROWS = f"""
SELECT *, {{'rule': 'any_year', 'member': is_all_star = 1}} AS model FROM kept WHERE in_training
UNION ALL
SELECT *, ('same_season',
           EXISTS (FROM all_stars WHERE player = player_name AND selection_year = season))
FROM kept WHERE in_training
UNION ALL
SELECT *, ('repaired_names',
           (is_all_star = 1 OR player_name IN (SELECT player_name FROM ({ROSTER_NAME_REPAIR})))
           IS TRUE)
FROM kept WHERE in_training"""

COHORT_RULE_SENSITIVITY = f"""{with_ridge(_COHORT_RULE_TRAINING_ROWS)}
SELECT model.rule AS rule, feature, max(coefficient) FILTER (model.member) AS as_coefficient,
       max(coefficient) FILTER (NOT model.member) AS non_as_coefficient,
       as_coefficient - non_as_coefficient AS difference
FROM weights GROUP BY rule, feature"""
