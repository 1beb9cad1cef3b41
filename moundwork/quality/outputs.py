"""Audits of published and archived files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, array_max, array_size, col, when

from moundwork.operators.summary import SUMMARY_KEY, summarize, diff_summaries
from moundwork.sources.archive import match_pitchers, parse_detail_files
from moundwork.sources.tables import Tables
from moundwork.storage import files
from moundwork.storage.published import DETAIL_CSV, SUMMARY_CSV, PublishedFolder

# The current rules never assign all three of these buckets within one game.
OLD_RULE_BUCKETS = ["Leadoff_2nd_PA", "Inning_2_leadoff", "Inning_3_leadoff"]


def published_pair_audit(spark: SparkSession, published_dir: str) -> DataFrame:
    """Reconcile the summaries in a published folder against their detail files.

    Reads only the published files. Returns one row per mismatch, with ``problem`` set to
    'missing', 'surplus', 'count' or 'pct'. Raises ``FileNotFoundError`` if the folder is missing.
    """
    if not files.exists(spark, published_dir):
        raise FileNotFoundError(f"there is no published folder at {published_dir}")
    folder = PublishedFolder(spark, published_dir)
    differences = diff_summaries(
        published=folder.read(SUMMARY_CSV).filter(col("pitch_name").isNotNull()),
        expected=summarize(folder.read(DETAIL_CSV)),
    )
    published = col("published_count")
    expected = col("expected_count")
    mismatch_type = (
        when(published.isNull(), "missing")
        .when(expected.isNull(), "surplus")
        .when(published != expected, "count")
        .otherwise("pct")
    )
    return differences.select(
        *SUMMARY_KEY,
        mismatch_type.alias("problem"),
        published,
        "published_pct",
        expected,
        "expected_pct",
    )


def archived_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match archived detail files to pitchers and flag unreadable or outdated files."""
    tables = Tables(spark, data_dir)
    return describe_archive(tables.archived_files, tables.roster)


def describe_archive(archived_files: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per detail file. Content statistics are null for unreadable files."""
    records = col("records")
    old_rule_games = reduce(array_intersect, map(_games_with, OLD_RULE_BUCKETS))
    file_stats = parse_detail_files(archived_files).select(
        "file_name",
        records.isNotNull().alias("readable"),
        array_size(records).cast("bigint").alias("detail_rows"),
        array_max(records["game_date"]).alias("last_date"),
        (array_size(old_rule_games) > 0).alias("old_rules"),
    )
    return match_pitchers(file_stats, roster).select(
        "file_name", "pitcher", "name_match", *file_stats.columns[1:]
    )


def _games_with(bucket: str) -> Column:
    return F.filter("records", lambda record: record["bucket"] == bucket)["game_pk"]
