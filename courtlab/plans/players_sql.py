"""DuckDB SQL equivalents of the ridge regression jobs in ``players``."""

from courtlab.plans.shots_sql import PREDICTION, with_ridge

PLAYER_POINTS_OVER_EXPECTED = f"""{with_ridge("SELECT *, 0 AS model FROM kept")}
SELECT season, player_name, is_all_star, count(*) AS n_shots,
       sum(shot_value)::BIGINT AS actual_points, sum({PREDICTION}) AS expected_points,
       actual_points - expected_points AS surplus
FROM training JOIN models USING (model)
GROUP BY season, player_name, is_all_star"""

_NAMED_SHOTS = "SELECT *, player_name AS model FROM kept WHERE player_name IS NOT NULL"

PER_PLAYER_MODELS = f"""{with_ridge(_NAMED_SHOTS)}
SELECT model AS player_name, feature, support AS n_shots, round(coefficient, 9) + 0 AS coefficient
FROM weights WHERE support IS NOT NULL
UNION ALL
SELECT model, 'intercept', n_train, round(intercept, 9) + 0 FROM models"""
