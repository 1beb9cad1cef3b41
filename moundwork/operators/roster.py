"""Joins and filters against the roster, which has one row per pitcher and grows with the league."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from moundwork.operators.joins import lookup_join
from moundwork.operators.sizing import fits_broadcast


def filter_to_roster(
    df: DataFrame, roster: DataFrame, spread: str = "game_pk"
) -> DataFrame:
    """Return the rows for pitchers on the roster."""
    matched = lookup_join(
        df, roster.select("pitcher"), ["pitcher"], "left_semi", spread=[spread]
    )
    return matched.select(*df.columns)


def reduce_for_roster(
    pitches: DataFrame, roster: DataFrame, reduce_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a function that reduces each pitcher's rows independently, for roster pitchers only.

    A roster small enough to broadcast filters the rows during the scan. A larger one needs a
    shuffle, so the join is deferred until the rows have been reduced.
    """
    if fits_broadcast(roster):
        return reduce_func(filter_to_roster(pitches, roster))
    # Use an inner join because Spark would push a semi join down to the scan.
    reduced = reduce_func(pitches)
    return with_pitcher_name(reduced, roster).select(*reduced.columns)


def with_pitcher_name(
    df: DataFrame, roster: DataFrame, spread: str = "game_pk"
) -> DataFrame:
    """Inner join to the roster, with ``pitcher`` and ``pitcher_name`` as the first columns.

    The ``spread`` column salts the join to handle skewed pitchers. Inputs without that column are
    assumed to be per-pitcher aggregates, which cannot be skewed.
    """
    if spread in df.columns:
        joined = lookup_join(df, roster, ["pitcher"], spread=[spread])
    else:
        joined = df.join(roster, "pitcher")
    return joined.select("pitcher", "pitcher_name", *df.drop("pitcher").columns)


def with_roster_flag(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add a non-null ``on_roster`` flag to a DataFrame that has a ``game_pk`` column."""
    roster_flags = roster.select("pitcher", lit(True).alias("on_roster"))
    flagged = lookup_join(df, roster_flags, ["pitcher"], "left", spread=["game_pk"])
    return flagged.select(*df.columns, col("on_roster").isNotNull().alias("on_roster"))
