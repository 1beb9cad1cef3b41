"""Pitch mix breakdowns by game situation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_format,
    first,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from moundwork.functions.outcomes import is_zero_zero_count, is_hit, is_valid_count
from moundwork.functions.shares import share_within, total_within
from moundwork.operators.appearances import aggregate_plate_appearances
from moundwork.operators.naming import resolve_names
from moundwork.operators.ranking import first_rows
from moundwork.operators.roster import filter_to_roster
from moundwork.operators.sizing import fits_broadcast
from moundwork.operators.starts import filter_season_pitches, get_start_keys
from moundwork.operators.summary import compute_pitch_mix
from moundwork.operators.versions import select_fresh_openers
from moundwork.plans.feed import Feed, join_on_appearance
from moundwork.schema import DECLARED_SCHEMA, OUTING_KEY
from moundwork.season import DEFAULT_SEASON, ALL_REGULAR_SEASONS, Season
from moundwork.storage.workspace import materialize

# The third and any later meeting with a batter in one game are reported together.
LAST_MEETING = 3


def opening_mix_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pitcher's opening mix by batter side, half of the inning, outs and month."""
    return compute_mix_by_split(
        Feed(spark, data_dir).openers("stand", "inning_topbot", "outs_when_up")
    )


def compute_mix_by_split(openers: DataFrame) -> DataFrame:
    """Compute the pitch mix per pitcher, season, ``split`` and ``split_value``.

    Null split values are reported as 'unknown'.
    """
    splits = {
        "all": lit("all"),
        "stand": col("stand"),
        "half": col("inning_topbot"),
        "outs": col("outs_when_up").cast("string"),
        "month": date_format("game_date", "yyyy-MM"),
    }
    split_structs = [
        struct(
            lit(split).alias("split"), coalesce(value, lit("unknown")).alias("value")
        )
        for split, value in splits.items()
    ]
    exploded = openers.select(
        "*", inline(array(*split_structs)).alias("split", "split_value")
    )
    return compute_pitch_mix(exploded, ["pitcher", "season", "split", "split_value"])


def mix_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pitcher's pitch mix in every ball-strike count with their mix at 0-0."""
    feed = Feed(spark, data_dir)
    current_pitches = feed.current(*DECLARED_SCHEMA).filter(
        ALL_REGULAR_SEASONS.covers()
    )
    return compute_mix_by_count(resolve_names(current_pitches, feed.codes))


def compute_mix_by_count(pitches: DataFrame) -> DataFrame:
    """Compute the pitch mix per pitcher, season and valid count, with each pitch's 0-0 share."""
    keys = ["pitcher", "season"]
    zero_zero_pitches = when(is_zero_zero_count(), col("count")).otherwise(0)
    zero_zero_share = try_divide(
        total_within(*keys, "pitch_name", of=zero_zero_pitches), "fresh_total"
    )
    return (
        pitches.filter(is_valid_count() & col("pitch_name").isNotNull())
        .withColumn("season", year("game_date"))
        .groupBy(*keys, "balls", "strikes", "pitch_name")
        .count()
        .withColumn("fresh_total", total_within(*keys, of=zero_zero_pitches))
        .withColumn("share", share_within(*keys, "balls", "strikes"))
        .withColumn("fresh_share", zero_zero_share)
        .drop("fresh_total")
    )


def times_through_order_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the opening mix changes the second and third time a pitcher faces a batter."""
    feed = Feed(spark, data_dir)
    return compute_mix_by_meeting(
        join_on_appearance(feed.appearances("batter"), feed.openers())
    )


def compute_mix_by_meeting(appearances: DataFrame) -> DataFrame:
    """Compute the pitch mix per pitcher, season and ``meeting`` (times facing a batter in a game).

    A plate appearance without an opener still increments the meeting number.
    """
    matchup_window = Window.partitionBy(*OUTING_KEY, "batter").orderBy("at_bat_number")
    numbered = (
        appearances.filter(col("batter").isNotNull())
        .withColumn(
            "meeting", least(row_number().over(matchup_window), lit(LAST_MEETING))
        )
        .filter(col("pitch_name").isNotNull())
    )
    return compute_pitch_mix(numbered, ["pitcher", "season", "meeting"])


def leadoff_batter_second_pa(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Report each rostered starter's opener in the leadoff batter's second plate appearance.

    This differs from the 'Leadoff_2nd_PA' bucket, which despite its label ignores batter identity.
    """
    feed = Feed(spark, data_dir)
    starts = materialize(
        filter_to_roster(
            get_start_keys(filter_season_pitches(feed.pitches, season)), feed.roster
        )
    )
    pitches = feed.pitches
    # Pre-filter only if the starts can be broadcast. Otherwise the semi join would shuffle the
    # pitches, so filtering is deferred to the final join.
    if fits_broadcast(starts):
        pitches = pitches.join(
            broadcast(starts.select("game_pk")), "game_pk", "left_semi"
        )
    appearances = join_on_appearance(
        aggregate_plate_appearances(pitches, ["batter"]),
        select_fresh_openers(pitches, feed.codes, []),
    )
    rematches = find_leadoff_rematches(appearances)
    return rematches.join(starts, OUTING_KEY).select(*rematches.columns)


def find_leadoff_rematches(appearances: DataFrame) -> DataFrame:
    """Return the openers of the leadoff batter's first two plate appearances per outing.

    Outings in which the leadoff batter appears only once are excluded.
    """
    outing_window = Window.partitionBy(*OUTING_KEY).orderBy("at_bat_number")
    leadoff = first(struct("at_bat_number", "batter", "pitch_name")).over(outing_window)
    is_rematch = (col("batter") == col("leadoff.batter")) & (
        col("at_bat_number") > col("leadoff.at_bat_number")
    )
    rematches = appearances.withColumn("leadoff", leadoff).filter(is_rematch)
    return first_rows(rematches, OUTING_KEY, ["at_bat_number"]).select(
        "pitcher",
        "game_pk",
        "batter",
        col("leadoff.at_bat_number").alias("first_at_bat"),
        col("at_bat_number").alias("second_at_bat"),
        col("leadoff.pitch_name").alias("first_pitch_name"),
        col("pitch_name").alias("second_pitch_name"),
        (col("leadoff.pitch_name") == col("pitch_name")).alias("same_pitch"),
    )


def opener_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's opening mix given the previous opener and whether a hit followed."""
    feed = Feed(spark, data_dir)
    return compute_transition_mix(
        join_on_appearance(feed.openers(), feed.appearances("pa_result"))
    )


def compute_transition_mix(openers: DataFrame) -> DataFrame:
    """Compute the ``next_pitch`` mix over pairs of consecutive plate appearances."""
    window = Window.partitionBy(*OUTING_KEY).orderBy("at_bat_number")
    transitions = openers.select(
        "pitcher",
        (col("at_bat_number").cast("bigint") - lag("at_bat_number").over(window)).alias(
            "step"
        ),
        lag("pitch_name").over(window).alias("previous_pitch"),
        lag(is_hit()).over(window).eqNullSafe(True).alias("after_hit"),
        col("pitch_name").alias("next_pitch"),
    ).filter(col("step") == 1)
    return compute_pitch_mix(
        transitions, ["pitcher", "previous_pitch", "after_hit"], "next_pitch"
    )
