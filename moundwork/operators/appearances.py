"""Aggregate current pitches into plate appearances."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from moundwork.operators.versions import current_pitches
from moundwork.schema import APPEARANCE_KEY
from moundwork.season import ALL_REGULAR_SEASONS, Season

# The supported plate appearance facts, each mapped to its source pitch column.
FACT_SOURCES = {
    "game_date": "game_date",
    "inning": "inning",
    "batter": "batter",
    "pitch_count": "pitch_number",
    "pitch_sequence": "pitch_type",
    "pa_result": "pa_result",
}


def aggregate_plate_appearances(
    pitches: DataFrame, facts: Collection[str], season: Season = ALL_REGULAR_SEASONS
) -> DataFrame:
    """Return one row per pitcher and plate appearance, with the requested ``FACT_SOURCES`` keys.

    A plate appearance shared by two pitchers yields a row for each, covering their own pitches.
    """
    source_columns = [*APPEARANCE_KEY, "pitch_number", "game_date", "game_type"]
    source_columns += [
        FACT_SOURCES[fact] for fact in facts if FACT_SOURCES[fact] not in source_columns
    ]
    return (
        current_pitches(pitches, source_columns)
        .filter(season.covers())
        .groupBy(*APPEARANCE_KEY)
        .agg(*(_aggregate_fact(fact).alias(fact) for fact in facts))
    )


def _aggregate_fact(fact: str) -> Column:
    if fact == "pitch_count":
        return count("*")
    if fact == "pitch_sequence":
        code = coalesce("pitch_type", lit("?")).alias("code")
        sorted_pitches = sort_array(collect_list(struct("pitch_number", code)))
        return array_join(sorted_pitches["code"], ">")
    agg_func = max_by if fact == "pa_result" else min_by
    return agg_func(fact, when(col(fact).isNotNull(), col("pitch_number")))
