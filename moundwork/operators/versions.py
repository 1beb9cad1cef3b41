"""Deduplicate pitches that have multiple versions in the feed.

Ties are broken by the feed's columns in schema order. Columns after the last requested one cannot
affect the result, so they are pruned from the scan.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, year

from moundwork.functions.nulls import all_not_null, finite_or_null, nulls_last
from moundwork.functions.outcomes import is_zero_zero_count
from moundwork.operators.naming import is_identified, resolve_names
from moundwork.operators.ranking import first_rows
from moundwork.operators.sequence import PITCH_ORDER
from moundwork.operators.starts import filter_season_pitches
from moundwork.schema import (
    PITCH_KEY,
    APPEARANCE_KEY,
    PITCHES_SCHEMA,
    PLACEMENT_COLUMNS,
)
from moundwork.season import ALL_REGULAR_SEASONS, Season

# A row with a null in any of these columns is excluded from the current pitches.
PITCH_IDENTITY_COLUMNS = [*PLACEMENT_COLUMNS, "pitch_number"]


def current_pitches(pitches: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the given columns from the latest version of each pitch."""
    tiebreakers = [
        name
        for name in _columns_through_last(pitches, columns)
        if name not in PITCH_KEY
    ]
    versions = _nullify_non_finite(
        pitches.filter(all_not_null(PITCH_IDENTITY_COLUMNS)),
        [*PITCH_KEY, *tiebreakers, "fetched_at"],
    )
    latest = first_rows(
        versions, PITCH_KEY, [desc("fetched_at"), *nulls_last(tiebreakers)]
    )
    return latest.select(*columns)


def select_fresh_openers(
    pitches: DataFrame,
    codes: DataFrame,
    extra_columns: Collection[str] = (),
    season: Season = ALL_REGULAR_SEASONS,
) -> DataFrame:
    """Select the named 0-0 opening pitch of every plate appearance, in any inning or role.

    Returns the plate appearance key, ``game_date``, ``season``, the resolved ``pitch_name`` and
    ``extra_columns``. An opener that is not at 0-0 is dropped, with no fallback to a later pitch.
    """
    source_columns = _columns_through_last(pitches, ["game_date", *extra_columns])
    order_columns = [
        name
        for name in dict.fromkeys([*PITCH_ORDER, *source_columns])
        if name in pitches.columns and name not in APPEARANCE_KEY
    ]
    identified = filter_season_pitches(pitches, season).filter(is_identified(pitches))
    openers = first_rows(
        _nullify_non_finite(identified, [*APPEARANCE_KEY, *order_columns]),
        APPEARANCE_KEY,
        nulls_last(order_columns),
    )
    return (
        resolve_names(openers.filter(is_zero_zero_count()), codes)
        .filter(col("pitch_name").isNotNull())
        .withColumn("season", year("game_date"))
        .select(*APPEARANCE_KEY, "game_date", "season", "pitch_name", *extra_columns)
    )


def _columns_through_last(pitches: DataFrame, requested: Collection[str]) -> list[str]:
    """Return the feed's columns in schema order through the last requested, minus ``fetched_at``."""
    available = [
        name
        for name in PITCHES_SCHEMA
        if name in pitches.columns and name != "fetched_at"
    ]
    last_index = max(index for index, name in enumerate(available) if name in requested)
    return available[: last_index + 1]


def _nullify_non_finite(pitches: DataFrame, columns: Collection[str]) -> DataFrame:
    return pitches.select(
        [
            finite_or_null(name) if PITCHES_SCHEMA[name] == "double" else name
            for name in columns
        ]
    )
