"""Base extracts from the stored feed and raw responses for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from moundwork.operators.appearances import FACT_SOURCES
from moundwork.operators.starts import (
    compute_start_stats,
    filter_pitches_in_starts,
    filter_season_pitches,
)
from moundwork.plans.feed import Feed
from moundwork.schema import ROW_INDEX
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources import responses
from moundwork.sources.tables import declared_columns
from moundwork.storage.workspace import materialize

_SITUATION_COLUMNS = ["inning", "inning_topbot"]
_MATCHUP_COLUMNS = ["batter", "catcher", "stand", "p_throws", "outs_when_up"]
_OUTCOME_COLUMNS = ["pitch_result", "release_speed", "plate_x", "plate_z"]


def distinct_starts(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return every start of the season with its length, including non-roster pitchers."""
    return compute_start_stats(
        filter_season_pitches(Feed(spark, data_dir).pitches, season)
    )


def semi_join_starts(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Extract all pitches from the season's starts, excluding relief outings."""
    pitches = filter_season_pitches(Feed(spark, data_dir).pitches, season)
    return filter_pitches_in_starts(pitches, spread=ROW_INDEX).select(
        declared_columns(pitches)
    )


def opening_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 0-0 opening pitch of every regular-season plate appearance, with its context."""
    openers = Feed(spark, data_dir).openers(
        *_SITUATION_COLUMNS, *_MATCHUP_COLUMNS, *_OUTCOME_COLUMNS
    )
    key_columns = ["pitcher", "game_pk", "at_bat_number", "game_date", "season"]
    return openers.select(
        *key_columns,
        *_SITUATION_COLUMNS,
        "pitch_name",
        *_MATCHUP_COLUMNS,
        *_OUTCOME_COLUMNS
    )


def plate_appearance_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batter, pitch sequence and result of each regular-season plate appearance.

    Sequences are formatted like 'FF>?>SL', where '?' marks a missing pitch code.
    """
    appearances = Feed(spark, data_dir).appearances(*FACT_SOURCES)
    return appearances.select("pitcher", "game_pk", "at_bat_number", *FACT_SOURCES)


def classify_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw response and flag the attempt used for each run and pitcher."""
    validated = responses.validate_responses(Feed(spark, data_dir).responses).drop(
        "csv_text"
    )
    return responses.with_used_flag(materialize(validated))


def scan_csv_tolerant(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Parse raw responses into typed pitch rows, skipping empty or malformed responses entirely."""
    feed = Feed(spark, data_dir)
    return responses.parse_named_pitches(
        responses.select_used_responses(feed.responses), feed.codes, season
    )
