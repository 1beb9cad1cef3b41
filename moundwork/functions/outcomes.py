"""Predicates on the feed's ball-strike counts and result codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Values of pitch_result.
SWINGS = ["swinging_strike", "foul", "hit_into_play"]
STRIKES = ["called_strike", *SWINGS]
ADDS_BALL = ["ball", "automatic_ball"]
ADDS_STRIKE = ["called_strike", "swinging_strike", "automatic_strike"]

# Values of pa_result.
HITS = ["single", "double", "triple", "home_run"]
ON_BASE = [*HITS, "walk", "hit_by_pitch"]


def is_zero_zero_count() -> Column:
    """Return whether the count is 0-0; never null."""
    return col("balls").eqNullSafe(0) & col("strikes").eqNullSafe(0)


def is_valid_count() -> Column:
    """Return whether the count has 0 to 3 balls and 0 to 2 strikes; never null."""
    in_range = col("balls").between(0, 3) & col("strikes").between(0, 2)
    return coalesce(in_range, lit(False))


def is_swing() -> Column:
    """Return whether the batter swung; null if the result is unknown."""
    return col("pitch_result").isin(SWINGS)


def is_strike() -> Column:
    """Return whether the pitch was called a strike or swung at; null if the result is unknown."""
    return col("pitch_result").isin(STRIKES)


def is_hit() -> Column:
    """Return whether the plate appearance ended in a hit; null if its result is unknown."""
    return col("pa_result").isin(HITS)


def reached_base() -> Column:
    """Return whether the batter reached on a hit, walk or hit-by-pitch; null if unknown."""
    return col("pa_result").isin(ON_BASE)
