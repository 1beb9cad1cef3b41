"""Incrementally update the detail and summary tables from newly fetched pitches."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moundwork.operators.roster import filter_to_roster
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.tables import Tables
from moundwork.storage.intake import LoadLog, Load
from moundwork.storage.live import IncrementalSeason
from moundwork.storage.workspace import new_scratch_path, temporary_steps

# Default load cutoffs: end of April, end of July, and all currently available data.
SEASON_MILESTONES = (datetime(2026, 5, 1), datetime(2026, 8, 1), None)


def incremental_season_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
    cutoffs: Sequence[datetime | None] = SEASON_MILESTONES,
) -> DataFrame:
    """Load the feed incrementally up to each cutoff and return a summary snapshot per load.

    Each load ingests only unprocessed pitches, regardless of their timestamps. Progress persists
    across runs with the same output directory. For a daily update, pass the single cutoff ``None``.
    """
    tables = Tables(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "incremental")
    state = IncrementalSeason(spark, output_path, tables.codes, season)
    load_log = LoadLog(tables, output_path, ["pitches"])

    def process_load(load: Load) -> None:
        with temporary_steps(spark):
            state.add_pitches(load.number, load.new_rows("pitches", tables.pitches))
            state.update_summary(load.number)

    snapshots = []
    for load_number, cutoff in enumerate(cutoffs, start=1):
        version = load_log.take_in(state.summary.latest_version(), process_load, cutoff)
        snapshots.append(
            state.summary.read(version).select(
                lit(load_number).alias("load_number"), "*"
            )
        )
    return filter_to_roster(
        reduce(DataFrame.unionByName, snapshots), tables.roster, spread="pitch_name"
    )
