"""DuckDB SQL equivalents of the ``loading`` jobs."""

from courtlab.plans.shots_sql import ENRICHED, enriched_subquery

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _fields(line_expr: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({line_expr}, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line_expr} || ',', '{_FIELD_PATTERN},', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)
    END"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _number(expr: str, sql_type: str) -> str:
    pattern = _DECIMAL_PATTERN if sql_type == "DOUBLE" else _INTEGER_PATTERN
    return f"TRY_CAST(CASE WHEN regexp_full_match({expr}, {pattern}) THEN {expr} END AS {sql_type})"


# CTEs: `headers`, and `checked` (every data line with its parsed values and any rejection reason).
WITH_CHECKED_LINES = f"""
WITH headers AS (
    SELECT file_name, lower(regexp_replace(line_text, '^' || chr(65279), '')) AS header,
           coalesce({_fields("header")}, []) AS names
    FROM season_lines WHERE line_no = 1
), checked AS (
    SELECT *, TRY_CAST(regexp_extract(file_name, '[0-9]{{4}}') AS INT) AS season,
           {_number(_field("game_id"), "BIGINT")} AS game_id,
           {_field("player_name")} AS player_name,
           {_field("event_type")} AS event_type,
           {_field("shot_type")} AS shot_type,
           {_field("action_type")} AS action_type,
           {_field("basic_zone")} AS basic_zone,
           {_field("zone_name")} AS zone_name,
           {_field("zone_range")} AS zone_range,
           {_number(_field("loc_x"), "DOUBLE")} AS loc_x,
           {_number(_field("loc_y"), "DOUBLE")} AS loc_y,
           {_number(_field("shot_distance"), "INT")} AS shot_distance,
           CASE WHEN names IS NULL THEN 'no_header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_fields'
                WHEN game_id IS NULL AND {_field("game_id")} IS NOT NULL
                  OR loc_x IS NULL AND {_field("loc_x")} IS NOT NULL
                  OR loc_y IS NULL AND {_field("loc_y")} IS NOT NULL
                  OR shot_distance IS NULL AND {_field("shot_distance")} IS NOT NULL
                THEN 'bad_number' END AS reason
    FROM (SELECT *, {_fields("line_text")} AS fields FROM season_lines)
    LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line_text <> ''
)"""

ATTEMPT_COLUMNS = """game_id, player_name, event_type, shot_type, action_type, basic_zone,
    zone_name, zone_range, loc_x, loc_y, shot_distance"""

LATEST_DELIVERIES = """(
    SELECT * FROM shot_feed
    QUALIFY row_number() OVER (PARTITION BY shot_id ORDER BY revision DESC, delivery_id DESC) = 1
        AND NOT voided)"""

CSV_SEASON_SCAN = f"""{WITH_CHECKED_LINES}
SELECT line_id, season, {ATTEMPT_COLUMNS} FROM checked WHERE reason IS NULL"""

CSV_REJECTED_LINES = f"""{WITH_CHECKED_LINES}
SELECT line_id, file_name, line_no, line_text, reason FROM checked WHERE reason IS NOT NULL"""

CSV_ROSTER_SCAN = rf"""
SELECT file_id, nullif(fields[1], '') AS player, {_number("fields[2]", "INT")} AS selection_year
FROM (SELECT file_id, {_fields("record")} AS fields
      FROM (SELECT file_id, unnest(regexp_extract_all(csv_text, '[^\r\n]+')[2:]) AS record
            FROM roster_files))
WHERE fields IS NOT NULL"""

CSV_HEADER_DRIFT = f"""{WITH_CHECKED_LINES}
SELECT file_name,
       (SELECT count(*) FROM checked WHERE checked.file_name = files.file_name) AS n_lines,
       len(names)::INT AS n_columns,
       list_sort(list_distinct([n FOR n IN standard IF n NOT IN names])) AS missing_columns,
       list_sort(list_distinct([n FOR n IN names IF n NOT IN standard])) AS extra_columns,
       list_sort(list_distinct(
           [n FOR n IN names IF list_position(names, n) <> list_position(standard, n)]))
           AS moved_columns,
       names = standard AS safe_by_position
FROM (SELECT *, first(names) OVER (ORDER BY file_name) AS standard FROM headers) files"""

CSV_INFERRED_SCHEMAS = f"""{WITH_CHECKED_LINES}, types AS (
    SELECT file_name, column_position,
           CASE count(*) WHEN count({_number("field", "INT")}) THEN 'int'
                         WHEN count({_number("field", "BIGINT")}) THEN 'bigint'
                         WHEN count({_number("field", "DOUBLE")}) THEN 'double' END AS number_type
    FROM (SELECT file_name, unnest(fields) AS field,
                 generate_subscripts(fields, 1) AS column_position
          FROM checked
          WHERE len(fields) = len(names) AND lower(ltrim(line_text, chr(65279))) <> header)
    WHERE field <> ''
    GROUP BY ALL
), inferred AS (
    SELECT file_name, column_position::INT AS column_position, column_name,
           coalesce(number_type, 'string') AS inferred_type,
           count(*) OVER (PARTITION BY column_name, inferred_type) AS votes
    FROM (SELECT file_name, unnest(names) AS column_name,
                 generate_subscripts(names, 1) AS column_position FROM headers)
    LEFT JOIN types USING (file_name, column_position)
)
SELECT * EXCLUDE (votes),
       first(inferred_type) OVER (PARTITION BY column_name ORDER BY votes DESC, inferred_type)
           AS usual_type
FROM inferred"""

ENRICHED_SHOTS = f"SELECT * FROM {ENRICHED}"

SHOT_LOAD_AND_COUNT = f"""{WITH_CHECKED_LINES}, roster AS ({CSV_ROSTER_SCAN})
SELECT count(*) AS total, count(*) FILTER (shot_outcome = 1) AS made, total - made AS missed,
       count(*) FILTER (is_all_star = 1) AS all_star_shots, total - all_star_shots AS other_shots,
       (SELECT count(reason) FROM checked) AS rejected
FROM {enriched_subquery("checked", "roster")} WHERE reason IS NULL"""

SEASON_UNION = f"""{WITH_CHECKED_LINES}
SELECT season, count(shot_id) AS n_stored, count(line_id) AS n_appended, count(*) AS n_shots,
       count(DISTINCT game_id) AS n_games, count(DISTINCT player_name) AS n_players
FROM (SELECT * FROM shots UNION ALL BY NAME SELECT * FROM checked WHERE reason IS NULL)
GROUP BY season"""

SHOT_CORRECTIONS_MERGE = f"""
SELECT * FROM shots WHERE shot_id NOT IN (SELECT shot_id FROM shot_feed)
UNION ALL
SELECT shot_id, season, {ATTEMPT_COLUMNS} FROM {LATEST_DELIVERIES}"""
