"""DuckDB SQL equivalents of the ``features`` jobs, except for the random split."""

from courtlab.plans.shots_sql import (
    ENRICHED,
    ACTIVE_FEATURES,
    WITH_FEATURES,
    unpivot_features,
    hash_bucket,
)

_COLUMNS = ("action_type", "zone_name", "zone_range")


def _index(column: str) -> str:
    return f"""
    (SELECT label_index FROM dictionary WHERE column_name = '{column}' AND label = {column})"""


def _label_count(column: str) -> str:
    return f"(SELECT count(*)::INT FROM dictionary WHERE column_name = '{column}')"


_INDICES = ", ".join(f"{_index(column)} AS {column}_index" for column in _COLUMNS)
_LABEL_COUNTS = ", ".join(
    f"{_label_count(column)} AS {column}_labels" for column in _COLUMNS
)

CATEGORY_DICTIONARY = f"{WITH_FEATURES} SELECT * FROM dictionary"

FEATURE_NAMES = f"""{WITH_FEATURES}
SELECT features.*, baselines.label AS baseline_label
FROM features JOIN (FROM dictionary WHERE is_baseline) baselines USING (column_name)"""

FEATURE_VECTORS = f"""{WITH_FEATURES}
SELECT shot_id, {_INDICES}, (SELECT count(*)::INT FROM features) AS width,
       ARRAY(SELECT slot FROM features WHERE feature IN {ACTIVE_FEATURES} ORDER BY slot)
           AS active_slots
FROM kept"""

ENCODING_INSPECTION = f"""{WITH_FEATURES}
SELECT * EXCLUDE (action_type_labels, zone_name_labels, zone_range_labels),
       [(i = action_type_index)::INT FOR i IN range(action_type_labels - 1)] AS action_type_encoded,
       [(i = zone_name_index)::INT FOR i IN range(zone_name_labels - 1)] AS zone_name_encoded,
       [(i = zone_range_index)::INT FOR i IN range(zone_range_labels - 1)] AS zone_range_encoded,
       action_type_encoded || zone_name_encoded || zone_range_encoded AS features
FROM (SELECT action_type, zone_name, zone_range, count(*) AS n_shots, {_INDICES}, {_LABEL_COUNTS}
      FROM kept GROUP BY action_type, zone_name, zone_range)"""

ENCODE_NEW_SHOTS = f"""{WITH_FEATURES}
SELECT delivery_id,
       coalesce(feed.action_type_index, action_type_labels) AS action_type_index,
       coalesce(feed.zone_name_index, zone_name_labels) AS zone_name_index,
       coalesce(feed.zone_range_index, zone_range_labels) AS zone_range_index,
       (3 - list_count([feed.action_type_index, feed.zone_name_index, feed.zone_range_index]))::INT
           AS n_unknown
FROM (SELECT delivery_id, {_INDICES}, {_LABEL_COUNTS} FROM shot_feed) feed"""

TRAIN_TEST_SPLIT = f"""
SELECT shot_id, CASE WHEN {hash_bucket("42", 100)} < 80 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN split = 'train' THEN {hash_bucket("fold", 5)} END::INT AS fold
FROM shots"""

FEATURE_SUPPORT = f"""{WITH_FEATURES}
SELECT column_name, label,
       count(*) FILTER (is_all_star = 1 AND in_training) AS as_train,
       count(*) FILTER (is_all_star = 1 AND NOT in_training) AS as_test,
       count(*) FILTER (is_all_star = 0 AND in_training) AS non_as_train,
       count(*) FILTER (is_all_star = 0 AND NOT in_training) AS non_as_test
FROM {unpivot_features("kept")} GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""{WITH_FEATURES}, kinds AS (
    SELECT {ACTIVE_FEATURES} AS held, count(*) AS n FROM kept GROUP BY ALL
), shares AS (
    SELECT feature, column_name, (SELECT count(*) FROM kept) AS n_kept,
           n_shots / (SELECT count(*) FROM kept) AS share
    FROM features JOIN dictionary USING (column_name, label)
)
SELECT feature_a, feature_b, n_both, (n_both / n_kept - expected) / spreads AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b, a.n_kept,
             (SELECT coalesce(sum(n), 0)::BIGINT FROM kinds
              WHERE a.feature IN held AND b.feature IN held) AS n_both,
             a.share * b.share AS expected,
             sqrt(a.share * (1 - a.share) * b.share * (1 - b.share)) AS spreads
      FROM shares a JOIN shares b ON a.feature < b.feature AND a.column_name <> b.column_name)"""

FEATURE_OUTCOME_ASSOCIATION = f"""
WITH cells AS (
    SELECT column_name, label, shot_outcome, count(*) AS observed,
           sum(count(*)) OVER (PARTITION BY column_name, label)
           * sum(count(*)) OVER (PARTITION BY column_name, shot_outcome)
           / sum(count(*)) OVER (PARTITION BY column_name) AS expected
    FROM (UNPIVOT {ENRICHED} ON action_type, basic_zone, zone_name, zone_range
          INTO NAME column_name VALUE label)
    GROUP BY column_name, label, shot_outcome
)
SELECT column_name, sum(observed)::BIGINT AS n_shots, count(DISTINCT label) AS n_labels,
       sum(observed * (observed - expected) / expected) AS chi_square,
       sqrt(chi_square / n_shots) AS cramers_v
FROM cells GROUP BY column_name"""
