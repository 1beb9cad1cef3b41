"""Table schemas (column name to SQL type) and the grouping keys used by the jobs."""

from collections.abc import Mapping

SchemaSpec = Mapping[str, str]

# Columns required by the core jobs. pitch_name is optional in the feed.
DECLARED_SCHEMA = {
    "pitcher": "bigint",
    "game_pk": "bigint",
    "game_date": "date",
    "game_type": "string",
    "inning": "int",
    "inning_topbot": "string",
    "at_bat_number": "int",
    "pitch_number": "int",
    "balls": "int",
    "strikes": "int",
    "pitch_type": "string",
    "pitch_name": "string",
}

# Full feed schema. Column order also sets the tie-break order between versions of a pitch.
PITCHES_SCHEMA = DECLARED_SCHEMA | {
    "batter": "bigint",
    "catcher": "bigint",
    "stand": "string",
    "p_throws": "string",
    "home_team": "string",
    "away_team": "string",
    "outs_when_up": "int",
    "pitch_result": "string",
    "pa_result": "string",
    "release_speed": "double",
    "release_spin_rate": "double",
    "pfx_x": "double",
    "pfx_z": "double",
    "plate_x": "double",
    "plate_z": "double",
    "play_text": "string",
    "fetched_at": "timestamp_ntz",
}

FETCHED_PITCHES_SCHEMA = DECLARED_SCHEMA | {"fetched_at": "timestamp_ntz"}

FEED_RESPONSES_SCHEMA = {
    "response_id": "bigint",
    "pitcher": "bigint",
    "run_date": "date",
    "attempt": "int",
    "csv_text": "string",
}

PITCH_CORRECTIONS_SCHEMA = {
    "correction_id": "bigint",
    "change_kind": "string",
    "corrected_at": "timestamp_ntz",
} | DECLARED_SCHEMA

ROSTER_SCHEMA = {"pitcher": "bigint", "pitcher_name": "string"}

ROSTER_EDITS_SCHEMA = {
    "edit_id": "bigint",
    "pitcher": "bigint",
    "edit_kind": "string",
    "pitcher_name": "string",
    "edited_at": "timestamp_ntz",
}

ARCHIVED_FILES_SCHEMA = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "csv_text": "string",
}

PITCH_CODES_SCHEMA = {"pitch_type": "string", "full_name": "string"}

BUCKET_RULES_SCHEMA = {
    "rule_id": "bigint",
    "rule_set": "string",
    "bucket_label": "string",
    "inning_min": "int",
    "inning_max": "int",
    "pa_order_min": "int",
    "pa_order_max": "int",
    "slot_wanted": "int",
}

# Schemas of the two published files. The pitcher is encoded in the file path.
DETAIL_FILE_SCHEMA = {
    "game_pk": "bigint",
    "game_date": "date",
    "bucket": "string",
    "pitch_name": "string",
}
SUMMARY_FILE_SCHEMA = {
    "bucket": "string",
    "pitch_name": "string",
    "count": "bigint",
    "pct": "double",
}

DETAIL_SCHEMA = {
    "pitcher": "bigint",
    "game_pk": "bigint",
    "game_date": "date",
    "at_bat_number": "int",
    "bucket": "string",
    "pitch_name": "string",
}
SUMMARY_SCHEMA = {"pitcher": "bigint"} | SUMMARY_FILE_SCHEMA

# game_pk comes first: it is evenly distributed, so most sort comparisons need only that column.
OUTING_KEY = ["game_pk", "pitcher"]
APPEARANCE_KEY = [*OUTING_KEY, "at_bat_number"]
HALF_INNING_KEY = [*OUTING_KEY, "inning", "inning_topbot"]
PITCH_KEY = ["game_pk", "at_bat_number", "pitch_number"]

# Physical location of a feed row. Distinguishes exact duplicates and is stable across task retries.
ROW_INDEX = "_row"
ROW_ID_COLUMNS = [ROW_INDEX, "_file"]

# Columns that must be non-null to assign a pitch to an outing.
PLACEMENT_COLUMNS = [
    "pitcher",
    "game_pk",
    "game_date",
    "inning",
    "inning_topbot",
    "at_bat_number",
]


def to_ddl(schema: SchemaSpec) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
