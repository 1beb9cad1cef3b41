"""Distinguish starts from relief outings.

An outing is a start if it has a first-inning row, so a relief outing that begins in the first
inning also counts as a start.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    shiftright,
    size,
)

from moundwork.functions.nulls import all_not_null
from moundwork.operators.joins import lookup_join
from moundwork.schema import APPEARANCE_KEY, OUTING_KEY, PLACEMENT_COLUMNS
from moundwork.season import Season


def filter_season_pitches(pitches: DataFrame, season: Season) -> DataFrame:
    """Return the season's pitches that have all the values needed to assign them to an outing."""
    return pitches.filter(all_not_null(PLACEMENT_COLUMNS) & season.covers())


def get_start_keys(pitches: DataFrame) -> DataFrame:
    """Return the game and pitcher of every start."""
    return pitches.filter(col("inning") == 1).select(*OUTING_KEY).distinct()


def filter_pitches_in_starts(
    pitches: DataFrame, spread: str = "at_bat_number"
) -> DataFrame:
    """Return all rows in starts, including duplicates. ``spread`` salts the join against skew."""
    start_pitches = lookup_join(
        pitches, get_start_keys(pitches), OUTING_KEY, "left_semi", spread=[spread]
    )
    return start_pitches.select(*pitches.columns)


def compute_start_stats(pitches: DataFrame) -> DataFrame:
    """Return one row per start with its date, last inning, batters faced and distinct pitch count."""
    # Track distinct pitch numbers in a bitmap of 64-bit words. Each plate appearance is then
    # shuffled as one row, whereas a distinct count would shuffle one row per pitch.
    word_index = shiftright("pitch_number", 6)
    bit_mask = expr("shiftleft(1L, pitch_number & 63)")
    appearances = pitches.groupBy(*APPEARANCE_KEY, word_index).agg(
        F.min("game_date").alias("game_date"),
        F.max("inning").alias("last_inning"),
        bool_or(col("inning") == 1).alias("in_start"),
        bit_count(bit_or(bit_mask)).alias("pitch_count"),
    )
    return (
        appearances.groupBy("pitcher", "game_pk")
        .agg(
            bool_or("in_start").alias("in_start"),
            F.min("game_date").alias("game_date"),
            F.max("last_inning").alias("last_inning"),
            size(collect_set("at_bat_number")).cast("bigint").alias("batters_faced"),
            coalesce(F.sum("pitch_count"), lit(0)).alias("pitch_count"),
        )
        .filter("in_start")
        .drop("in_start")
    )
