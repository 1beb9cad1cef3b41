"""Publish per-pitcher files from the stored pitches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from moundwork.operators.roster import filter_to_roster
from moundwork.operators.summary import summarize
from moundwork.plans.feed import Feed
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.storage.published import (
    DETAIL_CSV,
    SUMMARY_CSV,
    FileSpec,
    PublishedFolder,
)
from moundwork.storage.workspace import materialize, new_scratch_path


def sink_detail_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Publish one sorted detail CSV per pitcher and return the published records."""
    folder = get_pitches_output_folder(spark, out_dir)
    detail = materialize(Feed(spark, data_dir).detail(season))
    folder.write(DETAIL_CSV, detail, pitchers=detail)
    return folder.records(DETAIL_CSV)


def sink_summary_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Publish one sorted summary CSV per pitcher and return the published records.

    A pitcher whose opening pitches all lack a pitch name gets a header-only file.
    """
    folder = get_pitches_output_folder(spark, out_dir)
    detail = materialize(Feed(spark, data_dir).detail(season))
    folder.write(SUMMARY_CSV, summarize(detail), pitchers=detail)
    return folder.records(SUMMARY_CSV)


def resume_season_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Resume a season update interrupted at any point and return the published record counts.

    No checkpoint is needed: missing or stale files are written and up-to-date files are skipped.
    An empty folder gets a full update. A folder published from feed responses is rejected; resume
    it by rerunning the original job.
    """
    folder = get_pitches_output_folder(spark, out_dir)
    backfill_folder(folder, materialize(Feed(spark, data_dir).detail(season)))
    return count_published(folder)


def get_pitches_output_folder(
    spark: SparkSession, out_dir: str | None
) -> PublishedFolder:
    """Return the output folder for publishing stored pitches, defaulting to a new scratch path."""
    folder = PublishedFolder(spark, out_dir or new_scratch_path(spark, "published"))
    folder.claim_for("stored pitches")
    return folder


def backfill_folder(folder: PublishedFolder, detail: DataFrame) -> None:
    """Write only the files that are missing or stale relative to ``detail``."""
    for spec, df in ((DETAIL_CSV, detail), (SUMMARY_CSV, summarize(detail))):
        if folder.has_files(spec):
            stale_pitchers = materialize(_find_stale_pitchers(folder, spec, df, detail))
            folder.write(
                spec,
                filter_to_roster(df, stale_pitchers, spread=spec.ascending[-1]),
                stale_pitchers,
            )
        else:
            folder.write(spec, df, pitchers=detail)


def count_published(folder: PublishedFolder) -> DataFrame:
    """Count the published detail and summary records per pitcher and bucket."""
    key_cols = ["pitcher", "bucket"]
    detail_counts = (
        folder.read(DETAIL_CSV)
        .groupBy(*key_cols)
        .agg(count("*").alias("detail_rows"), count("pitch_name").alias("named_rows"))
    )
    summary_counts = (
        folder.read(SUMMARY_CSV)
        .groupBy(*key_cols)
        .agg(count("*").alias("summary_rows"), F.sum("count").alias("summary_count"))
    )
    return detail_counts.join(summary_counts, key_cols, "left").fillna(
        0, ["summary_rows", "summary_count"]
    )


def _find_stale_pitchers(
    folder: PublishedFolder, spec: FileSpec, expected: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return the pitchers in ``detail`` whose file is missing or does not match ``expected``."""
    compare_cols = ["pitcher", *spec.layout]
    normalized = expected.withColumn("pitch_name", nullif("pitch_name", lit("")))
    mismatched = (
        normalized.select(*compare_cols, lit(1).alias("balance"))
        .unionByName(folder.read(spec).withColumn("balance", lit(-1)))
        .groupBy(*compare_cols)
        .agg(F.sum("balance").alias("balance"))
        .filter(col("balance") != 0)
        .select("pitcher")
        .distinct()
    )
    up_to_date = folder.pitchers(spec).join(mismatched, "pitcher", "left_anti")
    return detail.select("pitcher").distinct().join(up_to_date, "pitcher", "left_anti")
