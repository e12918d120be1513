"""DuckDB reference queries for the jobs in ``counts``."""

from courtlab.plans.shots_sql import ENRICHED

OUTCOME_COUNTS = """
SELECT count(*) AS total, count(*) FILTER (event_type = 'Made Shot') AS made, total - made AS missed
FROM shots"""

SHOT_PREVIEW = f"""
SELECT shot_id, player_name, game_id, shot_value, shot_outcome, action_type, basic_zone,
       zone_name, zone_range, loc_x, loc_y, shot_distance
FROM {ENRICHED}
WHERE shot_id IN (SELECT DISTINCT shot_id FROM shots ORDER BY shot_id LIMIT 20)"""

LABEL_AUDIT = f"""
SELECT event_type, shot_type, shot_outcome, shot_value, count(*) AS n_shots
FROM {ENRICHED} GROUP BY ALL"""

COHORT_SIZES = f"""
SELECT is_all_star, count(*) AS n_shots, count(DISTINCT player_name) AS n_players,
       count(*) / (SELECT count(*) FROM shots) AS share
FROM {ENRICHED} GROUP BY is_all_star"""

SEASON_COHORT_ROLLUP = f"""
SELECT season, is_all_star, count(*) AS n_shots, count(DISTINCT player_name) AS n_players,
       count(*) FILTER (shot_outcome = 1) AS made,
       count(*) FILTER (shot_type = '3PT Field Goal') AS three_attempts,
       coalesce(sum(shot_value), 0)::BIGINT AS points,
       avg(shot_outcome) AS make_rate, avg(shot_value) AS points_per_shot
FROM {ENRICHED} GROUP BY CUBE (season, is_all_star)"""

SHOT_QUALITY_REPORT = """
SELECT season, count(*) AS n_rows, count(*) - count(DISTINCT shot_id) AS n_repeated_ids,
       n_rows - count(player_name) AS n_null_player,
       n_rows - count(*) FILTER (event_type IN ('Made Shot', 'Missed Shot')) AS n_odd_event,
       n_rows - count(*) FILTER (shot_type IN ('2PT Field Goal', '3PT Field Goal'))
           AS n_odd_shot_type,
       n_rows - count(action_type || zone_name || zone_range) AS n_null_feature,
       n_rows - count(*) FILTER (loc_x BETWEEN -25 AND 25 AND loc_y BETWEEN 0 AND 94)
           AS n_bad_location,
       n_rows - count(*) FILTER (shot_distance BETWEEN 0 AND 94) AS n_bad_distance
FROM shots GROUP BY season"""
