"""Individual steps of the season job, for tracing how a published metric was computed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from moundwork.functions.names import stripped
from moundwork.functions.nulls import all_not_null
from moundwork.functions.shares import rounded_pct, share_within, total_within
from moundwork.operators import sequence
from moundwork.operators.detail import filter_bucketed, with_bucket
from moundwork.operators.naming import decoded_name, is_identified, with_full_name
from moundwork.operators.ranking import first_rows, number_by_date
from moundwork.operators.roster import with_pitcher_name
from moundwork.operators.starts import filter_season_pitches
from moundwork.plans.feed import Feed
from moundwork.schema import (
    APPEARANCE_KEY,
    DETAIL_FILE_SCHEMA,
    ROSTER_SCHEMA,
    ROW_ID_COLUMNS,
    ROW_INDEX,
)
from moundwork.season import DEFAULT_SEASON, ALL_GAMES, Season
from moundwork.sources.tables import declared_columns, with_name_column
from moundwork.storage.published import DETAIL_CSV, SUMMARY_CSV
from moundwork.storage.workspace import materialize

_KEY_COLUMNS = ["pitcher", "game_pk", "at_bat_number"]
_PITCH_COLUMNS = ["pitch_number", "balls", "strikes", "pitch_type", "pitch_name"]


def filter_regular_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to regular-season pitches across all years."""
    return _select_declared_columns(Feed(spark, data_dir)).filter(
        DEFAULT_SEASON.covers_game_type()
    )


def join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to pitches thrown by roster pitchers and add the pitcher name."""
    feed = Feed(spark, data_dir)
    joined = with_pitcher_name(feed.pitches, feed.roster, spread=ROW_INDEX)
    return joined.select(*ROSTER_SCHEMA, *declared_columns(joined.drop(*ROSTER_SCHEMA)))


def filter_identified_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to pitches identified by the feed. Only these are eligible as opening pitches."""
    pitches = _select_declared_columns(Feed(spark, data_dir))
    return pitches.filter(is_identified(pitches))


def pa_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each pitcher's plate appearances within every half-inning of the feed."""
    group_keys = ["pitcher", "game_pk", "inning", "inning_topbot", "at_bat_number"]
    appearances = (
        Feed(spark, data_dir)
        .pitches.filter(all_not_null(group_keys))
        .groupBy(*group_keys)
        .count()
    )
    return sequence.with_pa_order(appearances).select(
        *group_keys, "pa_order", col("count").alias("pitch_rows")
    )


def first_pitch_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the earliest identified pitch of every plate appearance, keeping all rows."""
    pitches = Feed(spark, data_dir).pitches.filter(all_not_null(_KEY_COLUMNS))
    flagged = sequence.flag_first_pitches(pitches, ROW_ID_COLUMNS)
    return flagged.select(*_pitch_columns(pitches), "first_pitch")


def first_pitch_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest identified pitch of every plate appearance, at any ball-strike count."""
    pitches = Feed(spark, data_dir).pitches
    identified = pitches.filter(all_not_null(_KEY_COLUMNS) & is_identified(pitches))
    first_pitches = first_rows(
        identified, APPEARANCE_KEY, sequence.opener_order(pitches)
    )
    return first_pitches.select(_pitch_columns(pitches))


def filter_fresh_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to first pitches thrown at 0-0 and flag those that led off a half-inning."""
    openers = _sequence_all_outings(Feed(spark, data_dir)).filter(
        sequence.is_fresh_opener()
    )
    return openers.select(
        *_KEY_COLUMNS, "inning", "pa_order", sequence.is_leadoff().alias("leadoff")
    )


def slot_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index to each outing's leadoffs opened at 0-0; other appearances get -1."""
    outings = _sequence_all_outings(Feed(spark, data_dir))
    return outings.groupBy(*_KEY_COLUMNS).agg(F.max("slot_seq").alias("slot_seq"))


def classify_bucket(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Assign a bucket to each first pitch in roster pitchers' starts, or null if none matches."""
    first_pitches = with_bucket(Feed(spark, data_dir).starts(season)).filter(
        "first_pitch"
    )
    return first_pitches.select(
        *_KEY_COLUMNS, "inning", "pa_order", "slot_seq", "balls", "strikes", "bucket"
    )


def drop_unbucketed(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Filter to opening pitches with a bucket, preserving the raw pitch code and name."""
    bucketed = filter_bucketed(Feed(spark, data_dir).starts(season))
    return bucketed.select(*_pitch_columns(bucketed), "bucket")


def strip_pitch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pitch name with its whitespace-trimmed value and row count."""
    name_counts = (
        with_name_column(Feed(spark, data_dir).pitches).groupBy("pitch_name").count()
    )
    return name_counts.select(
        "pitch_name",
        stripped("pitch_name").alias("stripped_name"),
        col("count").alias("pitch_rows"),
    )


def decode_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pitch code in the feed to its name. Unknown codes pass through unchanged."""
    feed = Feed(spark, data_dir)
    type_counts = feed.pitches.groupBy("pitch_type").agg(count("*").alias("pitch_rows"))
    return with_full_name(type_counts, feed.codes, spread="pitch_rows").select(
        "pitch_type", decoded_name().alias("decoded_name"), "pitch_rows"
    )


def project_detail(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Select ``pitcher`` and the four detail file columns from the detail table."""
    return Feed(spark, data_dir).detail(season).select("pitcher", *DETAIL_FILE_SCHEMA)


def sort_detail(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Add ``position``, the row number within each pitcher's detail file."""
    detail = materialize(Feed(spark, data_dir).detail(season))
    return number_by_date(detail, DETAIL_CSV.order()).select(
        "pitcher", "position", *DETAIL_FILE_SCHEMA
    )


def count_by_bucket_pitch(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Count detail rows by pitcher, bucket and pitch name, excluding unnamed pitches."""
    return Feed(spark, data_dir).counts(season)


def bucket_share(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Express each count as an unrounded percentage of its bucket's total."""
    partition_keys = ["pitcher", "bucket"]
    counts = Feed(spark, data_dir).counts(season)
    return counts.withColumns(
        {
            "total": total_within(*partition_keys),
            "share_pct": share_within(*partition_keys) * 100,
        }
    )


def round_pct(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Add the published percentage, rounded half-even to one decimal, alongside the exact value."""
    shares = bucket_share(spark, data_dir, season)
    return shares.withColumn("pct", rounded_pct(col("count") / col("total")))


def sort_summary(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Add ``position``, the row number within each pitcher's summary file."""
    position = row_number().over(
        Window.partitionBy("pitcher").orderBy(*SUMMARY_CSV.order())
    )
    return round_pct(spark, data_dir, season).select(
        "pitcher", position.cast("bigint").alias("position"), *SUMMARY_CSV.layout
    )


def _select_declared_columns(feed: Feed) -> DataFrame:
    return feed.pitches.select(declared_columns(feed.pitches))


def _pitch_columns(pitches: DataFrame) -> list[str]:
    return [
        name for name in [*_KEY_COLUMNS, *_PITCH_COLUMNS] if name in pitches.columns
    ]


def _sequence_all_outings(feed: Feed) -> DataFrame:
    candidates = sequence.select_opener_candidates(
        filter_season_pitches(feed.pitches, ALL_GAMES)
    )
    return sequence.sequence_outings(candidates.repartition("game_pk", "pitcher"))
