"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""


def hash_bucket(salt: str, n_buckets: int) -> str:
    """Build an expression for the salted hash bucket of ``shot_id``."""
    return f"('0x' || md5('{salt}:' || shot_id)[:8])::BIGINT % {n_buckets}"


def enriched_subquery(table: str, roster: str = "all_stars") -> str:
    """Build a subquery that adds the outcome, points and cohort columns to ``table``."""
    return f"""(
    SELECT *,
           CASE WHEN event_type = 'Made Shot' THEN 1 ELSE 0 END AS shot_outcome,
           CASE WHEN event_type = 'Made Shot' AND shot_type = '3PT Field Goal' THEN 3
                WHEN event_type = 'Made Shot' THEN 2 ELSE 0 END AS shot_value,
           CASE WHEN player_name IN (SELECT player FROM {roster}) THEN 1 ELSE 0 END AS is_all_star
    FROM {table})"""


def unpivot_features(table: str) -> str:
    """Build a subquery that unpivots non-null features into ``column_name`` and ``label``."""
    return f"""
    (UNPIVOT {table} ON action_type, zone_name, zone_range INTO NAME column_name VALUE label)"""


ENRICHED = enriched_subquery("shots")

# Defines the CTEs ``kept`` (shots with non-null features), ``dictionary`` (their indexed labels)
# and ``features`` (non-baseline labels with their feature vector index).
WITH_FEATURES = f"""
WITH RECURSIVE kept AS (
    SELECT *, {hash_bucket("42", 100)} < 80 AS in_training
    FROM {ENRICHED}
    WHERE action_type IS NOT NULL AND zone_name IS NOT NULL AND zone_range IS NOT NULL
), dictionary AS (
    SELECT column_name, label,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::INT
               AS label_index,
           count(*) AS n_shots,
           label_index = count(*) OVER (PARTITION BY column_name) - 1 AS is_baseline
    FROM {unpivot_features("kept")}
    GROUP BY column_name, label
), features AS (
    SELECT (row_number() OVER (ORDER BY column_name, label_index) - 1)::INT AS slot,
           column_name, label, column_name || '_' || label AS feature
    FROM dictionary
    WHERE NOT is_baseline
)"""

ACTIVE_FEATURES = "['action_type_' || action_type, 'zone_name_' || zone_name, 'zone_range_' || zone_range]"

HAS_KNOWN_LABELS = """(
    action_type IN (SELECT action_type FROM kept)
    AND zone_name IN (SELECT zone_name FROM kept)
    AND zone_range IN (SELECT zone_range FROM kept))"""


def with_ridge(training_query: str) -> str:
    """Extend ``WITH_FEATURES`` with a ridge regression per ``model`` in ``training_query``.

    Defines the CTEs ``weights`` (model, feature, coefficient, support) and ``models`` (model,
    n_train, intercept, weight_of). The normal equations are solved by Gauss-Jordan elimination,
    one pivot per step; column 0 of the matrix is their right-hand side.
    """
    return f"""{WITH_FEATURES}, training AS ({training_query}
), cells AS (
    SELECT model, {ACTIVE_FEATURES} AS held, count(*) AS n, sum(shot_value) AS points
    FROM training GROUP BY ALL
), moments AS (
    SELECT model, count(*) AS n_train, avg(shot_value) AS mean, stddev_pop(shot_value) AS sd
    FROM training GROUP BY model
), held AS (
    SELECT *, unnest(held) AS feature FROM cells
), varying AS (
    SELECT model, feature, n_train, sd, sum(n) AS support, support / n_train AS share,
           sum(points) / n_train - share * mean AS with_points,
           row_number() OVER (PARTITION BY model ORDER BY feature) AS i
    FROM held JOIN features USING (feature) JOIN moments USING (model)
    GROUP BY model, feature, n_train, mean, sd
    HAVING sum(n) < n_train
), together AS (
    SELECT model, feature, other, sum(n) AS n
    FROM (SELECT *, unnest(held) AS other FROM held) GROUP BY ALL
), elimination (model, step, i, j, entry) AS (
    (SELECT a.model, 1, a.i, b.i,
            (coalesce(t.n, 0) / a.n_train - a.share * b.share)
            * CASE WHEN a.i = b.i THEN 1 + 0.1 / a.sd ELSE 1 END
     FROM varying a JOIN varying b USING (model)
     LEFT JOIN together t ON t.model = a.model AND t.feature = a.feature AND t.other = b.feature
     WHERE a.sd > 0
     UNION ALL
     SELECT model, 1, i, 0, with_points FROM varying WHERE sd > 0)
    UNION ALL
    SELECT model, step + 1, i, j,
           CASE WHEN i = step THEN entry / on_both ELSE entry - on_column * on_row / on_both END
    FROM (SELECT *,
                 max(entry) FILTER (i = step) OVER (PARTITION BY model, j) AS on_row,
                 max(entry) FILTER (j = step) OVER (PARTITION BY model, i) AS on_column,
                 max(entry) FILTER (i = step AND j = step) OVER (PARTITION BY model) AS on_both
          FROM elimination)
    WHERE on_both IS NOT NULL
), solved AS (
    SELECT model, i, arg_max(entry, step) AS weight FROM elimination WHERE j = 0 GROUP BY ALL
), weights AS (
    SELECT model, feature, coalesce(weight, 0) AS coefficient, support::BIGINT AS support
    FROM (SELECT model, unnest((SELECT list(feature) FROM features)) AS feature FROM moments)
    LEFT JOIN varying USING (model, feature)
    LEFT JOIN solved USING (model, i)
), models AS (
    SELECT model, n_train, mean - coalesce(sum(coefficient * support), 0) / n_train AS intercept,
           map_from_entries(list((feature, coefficient)) FILTER (feature IS NOT NULL)) AS weight_of
    FROM moments LEFT JOIN weights USING (model)
    GROUP BY model, n_train, mean
)"""


# These expressions expect shots joined to the ``models`` CTE from ``with_ridge``.
PREDICTION = """(
    intercept + coalesce(weight_of['action_type_' || action_type], 0)
              + coalesce(weight_of['zone_name_' || zone_name], 0)
              + coalesce(weight_of['zone_range_' || zone_range], 0))"""
RMSE = f"sqrt(avg((shot_value - {PREDICTION}) ** 2))"
R2 = f"1 - avg((shot_value - {PREDICTION}) ** 2) / nullif(var_pop(shot_value), 0)"
TOTALS = f"""sum({PREDICTION}) FILTER (shot_value IS NOT NULL) AS predicted_total,
    sum(shot_value)::BIGINT AS actual_total"""
