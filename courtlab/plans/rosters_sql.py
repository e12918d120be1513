"""DuckDB SQL equivalents of the ``rosters`` jobs."""

from courtlab.plans.loading_sql import CSV_ROSTER_SCAN
from courtlab.plans.shots_sql import ENRICHED

DISTINCT_MEMBERS = """
SELECT player, count(*) AS n_records, count(DISTINCT selection_year) AS n_years,
       min(selection_year) AS first_year, max(selection_year) AS last_year,
       (SELECT count(*) FROM shots WHERE player_name = player) AS n_shots
FROM all_stars WHERE player IS NOT NULL GROUP BY player"""

ROSTER_NAME_REPAIR = r"""
WITH listed AS (SELECT DISTINCT player FROM all_stars WHERE player IS NOT NULL),
shooters AS (SELECT player_name, count(*) AS n_shots FROM shots GROUP BY player_name),
matches AS (
    SELECT *, 1 AS precedence, 'case_or_space' AS match_rule
    FROM listed JOIN shooters ON lower(trim(player, ' ')) = lower(trim(player_name, ' '))
    UNION ALL
    SELECT *, 2, 'lost_accent'
    FROM listed JOIN shooters ON player = regexp_replace(player_name, '[^\x00-\x7F]', '?', 'g')
    UNION ALL
    SELECT *, 3, 'stray_letter' FROM listed JOIN shooters ON left(player, -1) = player_name
)
SELECT player, player_name, arg_min(match_rule, precedence) AS match_rule, n_shots,
       player_name IN (SELECT player FROM listed) AS already_member
FROM matches WHERE player <> player_name GROUP BY player, player_name, n_shots"""

COHORT_FLAG_BY_SEASON = f"""
SELECT shot_id, season, player_name, is_all_star,
       EXISTS (FROM all_stars WHERE player = player_name AND selection_year = season)::INT
           AS is_season_all_star,
       EXISTS (FROM all_stars WHERE player = player_name AND selection_year < season)::INT
           AS was_all_star
FROM {ENRICHED}"""

SELECTION_STAGE_EFFICIENCY = f"""
SELECT season - first_year AS seasons_since_selection, count(DISTINCT player_name) AS n_players,
       count(*) AS n_shots, avg(shot_outcome) AS make_rate, avg(shot_value) AS points_per_shot
FROM {ENRICHED}
JOIN (SELECT player, min(selection_year) AS first_year FROM all_stars GROUP BY player)
  ON player = player_name
WHERE first_year IS NOT NULL
GROUP BY ALL"""

TOP_UNSELECTED_SCORERS = f"""
SELECT season,
       row_number() OVER (PARTITION BY season ORDER BY sum(shot_value) DESC, player_name)::INT
           AS rank,
       player_name, count(*) AS n_shots, sum(shot_value)::BIGINT AS points,
       max(is_all_star) = 1 AS ever_selected
FROM {ENRICHED}
WHERE player_name IS NOT NULL
  AND NOT EXISTS (FROM all_stars WHERE player = player_name AND selection_year = season)
GROUP BY season, player_name
QUALIFY rank <= 10"""

ROSTER_MERGE = f"""
WITH pairs AS (
    SELECT DISTINCT player, selection_year, true AS stored FROM all_stars
    UNION ALL
    SELECT *, false
    FROM (SELECT player, selection_year FROM ({CSV_ROSTER_SCAN}) EXCEPT SELECT * FROM all_stars)
), players AS (
    SELECT player, count(*) FILTER (stored) AS n_stored, count(*) FILTER (NOT stored) AS n_inserted,
           n_stored = 0 AS is_new_member
    FROM pairs WHERE player IS NOT NULL GROUP BY player
)
SELECT *,
       (SELECT count(*) FROM shots WHERE player_name = player AND is_new_member) AS shots_reflagged
FROM players"""
