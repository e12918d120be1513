"""DuckDB reference queries for the final output of the ``live_shots`` streams."""

from courtlab.plans.loading_sql import ATTEMPT_COLUMNS, LATEST_DELIVERIES
from courtlab.plans.shots_sql import enriched_subquery

ENRICHED_DELIVERIES = f"""
SELECT delivery_id, shot_id, revision, voided, player_name, shot_outcome, shot_value, is_all_star
FROM {enriched_subquery("shot_feed")}"""

CURRENT_SHOTS = f"""
SELECT shot_id, delivery_id, revision, season, {ATTEMPT_COLUMNS} FROM {LATEST_DELIVERIES}"""

OUTCOME_COUNTS = f"""
SELECT season, is_all_star, count(*) AS total, sum(shot_outcome)::BIGINT AS made,
       total - made AS missed, sum(shot_value)::BIGINT AS points
FROM {enriched_subquery(LATEST_DELIVERIES)} GROUP BY season, is_all_star"""

_FIRST_REPORTS = """(
    SELECT DISTINCT shot_id, shot_at, player_name, event_type, shot_type
    FROM shot_feed WHERE revision = 1 AND NOT voided AND shot_at IS NOT NULL)"""

HOURLY_EFFICIENCY = f"""
SELECT shot_at::DATE AS shot_day, hour(shot_at)::INT AS shot_hour, is_all_star,
       count(*) AS n_shots, sum(shot_outcome)::BIGINT AS made, sum(shot_value)::BIGINT AS points,
       avg(shot_value) AS points_per_shot
FROM {enriched_subquery(_FIRST_REPORTS)} GROUP BY ALL"""
