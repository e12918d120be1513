"""DuckDB reference queries for the final output of the ``live_models`` ridge and label streams."""

from courtlab.plans.point_models_sql import WITH_COHORT_MODELS
from courtlab.plans.shots_sql import (
    HAS_KNOWN_LABELS,
    RMSE,
    TOTALS,
    WITH_FEATURES,
    unpivot_features,
    enriched_subquery,
    with_ridge,
)

MODEL_MONITOR = f"""{WITH_COHORT_MODELS}
SELECT received_at::DATE AS received_day, is_all_star, count(*) AS n_scored, {RMSE} AS rmse,
       {TOTALS}
FROM {enriched_subquery("shot_feed")} JOIN models ON model = is_all_star
WHERE NOT voided AND {HAS_KNOWN_LABELS}
GROUP BY received_day, is_all_star"""

UNSEEN_LABELS = f"""{WITH_FEATURES}
SELECT column_name, label, count(*) AS n_deliveries,
       min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM {unpivot_features("shot_feed")} ANTI JOIN dictionary USING (column_name, label)
GROUP BY ALL"""

_DISTINCT_REPORTS = """(
    SELECT DISTINCT * EXCLUDE (delivery_id, received_at)
    FROM shot_feed WHERE revision = 1 AND NOT voided)"""

_HISTORY_AND_REPORTS = f"""
SELECT *, is_all_star AS model
FROM (FROM kept UNION ALL BY NAME FROM {enriched_subquery(_DISTINCT_REPORTS)} WHERE {HAS_KNOWN_LABELS})"""

REFRESHED_COEFFICIENTS = f"""{with_ridge(_HISTORY_AND_REPORTS)}
SELECT model AS is_all_star, feature, coefficient FROM weights
UNION ALL
SELECT model, 'intercept', intercept FROM models"""
