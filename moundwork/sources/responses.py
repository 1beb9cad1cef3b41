"""Raw feed responses: one CSV payload per pitcher, run and attempt.

Each response is validated while it is still a single row, so a malformed one is rejected entirely
and cannot affect the others. Only the response selected for a run is exploded into pitches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    explode,
    get,
    lit,
    size,
    substr,
    transform,
    when,
)

from moundwork.functions import csv_text
from moundwork.functions.nulls import all_not_null
from moundwork.operators.naming import fill_missing_names
from moundwork.operators.ranking import first_rows
from moundwork.operators.sizing import repartition_if_small
from moundwork.schema import DECLARED_SCHEMA, FEED_RESPONSES_SCHEMA, PLACEMENT_COLUMNS
from moundwork.season import DEFAULT_SEASON, Season

# A fetch is one run's request for a pitcher's season. Its attempts are evaluated in ATTEMPT_ORDER.
FETCH_KEY = ["run_date", "pitcher"]
ATTEMPT_ORDER = ["attempt", "response_id"]

_FIELDS = {
    name: sql_type for name, sql_type in DECLARED_SCHEMA.items() if name != "pitcher"
}
_REQUIRED_FIELDS = [name for name in _FIELDS if name != "pitch_name"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` ('empty', 'unparseable' or 'ok'), ``data_rows`` and ``has_pitch_name``."""
    lines, header = col("_lines"), col("_header")
    has_required_fields = (
        array_min(csv_text.header_indices(_REQUIRED_FIELDS, header)) >= 0
    )
    status = (
        when(get(lines, 0).isNull(), "empty")
        .when(
            has_required_fields & csv_text.all_have_field_count(lines, size(header)),
            "ok",
        )
        .otherwise("unparseable")
    )
    return (
        _with_lines(repartition_if_small(responses, *FETCH_KEY))
        .withColumn("status", status)
        .select(
            *responses.columns,
            "status",
            when(_is_ok(), size(lines) - 1).cast("bigint").alias("data_rows"),
            when(_is_ok(), array_position(header, "pitch_name") > 0).alias(
                "has_pitch_name"
            ),
        )
    )


def with_used_flag(validated_responses: DataFrame) -> DataFrame:
    """Add ``used`` to validated responses: true for the first valid attempt of each fetch."""
    first_valid = first_rows(
        validated_responses.filter(_is_ok()), FETCH_KEY, ATTEMPT_ORDER
    )
    flagged = validated_responses.join(
        first_valid.select("response_id", lit(True).alias("used")),
        "response_id",
        "left",
    )
    return flagged.withColumn("used", col("used").isNotNull())


def select_best_attempts(responses: DataFrame) -> DataFrame:
    """Return each fetch's first valid attempt, or else a failed one with null ``csv_text``."""
    validated = validate_responses(responses).withColumn(
        "csv_text", when(_is_ok(), col("csv_text"))
    )
    is_failed = col("csv_text").isNull()
    return first_rows(
        validated.select(*FEED_RESPONSES_SCHEMA), FETCH_KEY, [is_failed, *ATTEMPT_ORDER]
    )


def select_used_responses(responses: DataFrame) -> DataFrame:
    """Return the first valid response per run and pitcher, excluding failed fetches."""
    return select_best_attempts(responses).filter(col("csv_text").isNotNull())


def parse_pitches(
    valid_responses: DataFrame, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Parse valid responses into typed pitch rows within the season's dates, for all game types.

    Fields are resolved by header name. Returns ``run_date``, the declared columns and
    ``has_pitch_name``. Unparseable values become null, and rows with a null in any of
    ``PLACEMENT_COLUMNS`` are dropped.
    """
    # Split lines into fields before exploding. Otherwise Spark would repeat the split in every
    # filter on a parsed value.
    records = transform(
        transform(csv_text.drop_header(col("_lines")), csv_text.raw_fields),
        lambda fields: csv_text.values_at(fields, "_places"),
    )
    return (
        _with_lines(valid_responses)
        .withColumn("has_pitch_name", array_position("_header", "pitch_name") > 0)
        .withColumn("_places", csv_text.header_indices(_FIELDS, "_header"))
        .select(*FETCH_KEY, "has_pitch_name", explode(records).alias("_record"))
        .select(
            *FETCH_KEY,
            *csv_text.parse_columns(col("_record"), _FIELDS),
            "has_pitch_name",
        )
        .filter(all_not_null(PLACEMENT_COLUMNS) & season.covers_date())
    )


def parse_named_pitches(
    valid_responses: DataFrame, codes: DataFrame, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Run ``parse_pitches``, looking up names by code for responses without a name column."""
    return fill_missing_names(parse_pitches(valid_responses, season), codes).select(
        "run_date", *DECLARED_SCHEMA
    )


def _is_ok() -> Column:
    return col("status") == "ok"


def _with_lines(responses: DataFrame) -> DataFrame:
    text = col("csv_text")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    header = csv_text.field_values(get("_lines", 0))
    with_lines = responses.withColumn("_lines", csv_text.nonempty_lines(without_bom))
    return with_lines.withColumn("_header", header)
