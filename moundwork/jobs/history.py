"""Backfill historical seasons from the feed or recover them from archived detail files."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from moundwork.operators.detail import build_roster_detail
from moundwork.operators.summary import summarize
from moundwork.season import ALL_GAMES, Season
from moundwork.sources.archive import (
    match_pitchers,
    merge_history,
    extract_named_records,
    parse_detail_files,
)
from moundwork.sources.tables import Tables
from moundwork.storage.results import write_result
from moundwork.storage.workspace import materialize, new_scratch_path

_SCOPE = ["season", "game_type"]


def backfill_season_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Collection[int] = (),
) -> DataFrame:
    """Build the detail and summary tables for every calendar year and game type in one pass.

    Writes ``<out_dir>/detail`` and ``<out_dir>/summary`` partitioned by season, and returns the
    stored summary. If ``years`` is given, only those partitions are overwritten, including any
    that no longer have rows.
    """
    tables = Tables(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "backfill")
    pitches = tables.pitches.filter(col("game_type").isNotNull()).withColumn(
        "season", F.year("game_date")
    )
    if years:
        date_range = Season(date(min(years), 1, 1), date(max(years), 12, 31))
        pitches = pitches.filter(date_range.covers_date() & col("season").isin(*years))
    detail = materialize(
        build_roster_detail(pitches, tables.roster, tables.codes, ALL_GAMES, _SCOPE)
    )
    _overwrite_seasons(detail, f"{output_path}/detail", years)
    return _overwrite_seasons(
        summarize(detail, [*_SCOPE, "pitcher"]), f"{output_path}/summary", years
    )


def summary_from_detail_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the summary of each readable archived detail file into ``<out_dir>/summaries``.

    Files are summarized separately, even when they belong to the same player.
    """
    detail_files = parse_detail_files(Tables(spark, data_dir).archived_files)
    summaries = summarize(extract_named_records(detail_files), ["file_name"])
    return write_result(
        summaries, f"{out_dir or new_scratch_path(spark, 'rebuilt')}/summaries"
    )


def migrate_archived_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate archived detail files, named by player, into one history table keyed by pitcher id.

    ``<out_dir>/history`` is sorted by pitcher, so single-pitcher lookups can skip most files.
    ``<out_dir>/left_behind`` lists the files that are unreadable, unmatched or ambiguous.
    """
    tables = Tables(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "history")
    matched = materialize(
        match_pitchers(parse_detail_files(tables.archived_files), tables.roster)
    )
    reason = (
        when(col("records").isNull(), "unreadable")
        .when(col("name_match") == "none", "unmatched")
        .when(col("name_match") == "ambiguous", "ambiguous")
    )
    rejected_files = matched.filter(reason.isNotNull()).select(
        "file_name", reason.alias("problem")
    )
    write_result(rejected_files, f"{output_path}/left_behind")

    sort_cols = ["pitcher", "game_date", "game_pk"]
    history = (
        merge_history(matched)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return write_result(history, f"{output_path}/history")


def _overwrite_seasons(df: DataFrame, path: str, years: Collection[int]) -> DataFrame:
    """Overwrite the season partitions in ``years`` or ``df``, and return the full stored table."""
    if years:
        years_with_data = {
            row.season for row in df.select("season").distinct().collect()
        }
        for year in set(years) - years_with_data:
            df.drop("season").limit(0).write.parquet(
                f"{path}/season={year}", mode="overwrite"
            )
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
