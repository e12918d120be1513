"""Explicit schemas for the input tables, which avoid schema inference on every read."""

# Fields a scorer records for one shot attempt; also the columns of a season file.
ATTEMPT_SCHEMA = {
    "game_id": "bigint",
    "player_name": "string",
    "event_type": "string",
    "shot_type": "string",
    "action_type": "string",
    "basic_zone": "string",
    "zone_name": "string",
    "zone_range": "string",
    "loc_x": "double",
    "loc_y": "double",
    "shot_distance": "int",
}
SHOTS_SCHEMA = {"shot_id": "bigint", "season": "int", **ATTEMPT_SCHEMA}
ALL_STARS_SCHEMA = {"player": "string", "selection_year": "int"}
SEASON_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
ROSTER_FILES_SCHEMA = {"file_id": "bigint", "file_name": "string", "csv_text": "string"}
SHOT_FEED_SCHEMA = {
    "delivery_id": "bigint",
    "received_at": "timestamp_ntz",
    "shot_id": "bigint",
    "revision": "int",
    "voided": "boolean",
    "shot_at": "timestamp_ntz",
    "season": "int",
    **ATTEMPT_SCHEMA,
}
# A shot's current version is the delivery that sorts highest by these columns.
FEED_VERSION_COLUMNS = ("revision", "delivery_id")

TABLE_SCHEMAS = {
    "shots": SHOTS_SCHEMA,
    "all_stars": ALL_STARS_SCHEMA,
    "season_lines": SEASON_LINES_SCHEMA,
    "roster_files": ROSTER_FILES_SCHEMA,
    "shot_feed": SHOT_FEED_SCHEMA,
}
