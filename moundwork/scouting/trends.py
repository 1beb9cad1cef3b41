"""Opening pitch trends over weeks, seasons and careers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    first,
    least,
    lit,
    log,
    map_from_entries,
    size,
    stack,
    struct,
    try_element_at,
    unix_date,
    when,
    year,
)

from moundwork.functions.shares import exact_product, total_within
from moundwork.operators.ranking import first_rows, sum_before
from moundwork.operators.summary import SUMMARY_KEY, with_pct
from moundwork.plans.feed import Feed
from moundwork.schema import OUTING_KEY
from moundwork.season import ALL_REGULAR_SEASONS
from moundwork.sources.archive import match_pitchers, merge_history, parse_detail_files

BASELINE_DAYS = 30
MIN_OPENERS_PER_SIDE = 20
SCORE_TIE_TOLERANCE = 1e-6

_PITCHER_SEASON_KEY = ["pitcher", "season"]


def opening_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare opening pitch speed with a trailing 30-day baseline to detect fatigue."""
    return compare_speed_to_baseline(Feed(spark, data_dir).openers("release_speed"))


def compare_speed_to_baseline(
    openers: DataFrame, lookback_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare daily mean speed with the preceding ``lookback_days``, per pitcher and pitch name."""
    window = (
        Window.partitionBy("pitcher", "pitch_name")
        .orderBy(unix_date("game_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        openers.filter(col("release_speed") > 0)
        .groupBy("pitcher", "pitch_name", "game_date")
        .agg(F.count("*").alias("openers"), F.sum("release_speed").alias("speeds"))
        .withColumns(
            {
                "mean_speed": col("speeds") / col("openers"),
                "baseline_openers": coalesce(F.sum("openers").over(window), lit(0)),
                "baseline_speed": F.sum("speeds").over(window)
                / F.sum("openers").over(window),
            }
        )
        .withColumn("speed_ratio", col("mean_speed") / col("baseline_speed"))
        .drop("speeds")
    )


def season_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-on-year change in each pitcher's opening mix."""
    return compare_year_on_year(Feed(spark, data_dir).openers())


def compare_year_on_year(openers: DataFrame) -> DataFrame:
    """Compute the total variation ``distance`` from the prior year's mix, per pitcher and season.

    Also returns the pitch with the largest share increase and counts of pitches added and dropped.
    """
    count, season = col("count"), col("season")
    stacked_counts = stack(
        lit(2), season, count, count * 0, season + 1, count * 0, count
    )
    paired_counts = (
        openers.groupBy(*_PITCHER_SEASON_KEY, "pitch_name")
        .count()
        .select(
            "pitcher", "pitch_name", stacked_counts.alias("season", "now", "before")
        )
        .groupBy(*_PITCHER_SEASON_KEY, "pitch_name")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("openers", total_within(*_PITCHER_SEASON_KEY, of="now"))
        .withColumn("previous_openers", total_within(*_PITCHER_SEASON_KEY, of="before"))
    )
    curr_count = col("now")
    prev_count = col("before")
    curr_total = col("openers")
    prev_total = col("previous_openers")
    # Express the decrease in share over a common denominator so that ties are exact.
    scaled_decrease = exact_product(prev_count, curr_total) - exact_product(
        curr_count, prev_total
    )
    distance = (
        F.sum(F.abs(scaled_decrease)).cast("double") / curr_total / prev_total / 2
    )
    return (
        paired_counts.filter((curr_total > 0) & (prev_total > 0))
        .groupBy(*_PITCHER_SEASON_KEY, curr_total, prev_total)
        .agg(
            distance.alias("distance"),
            F.min(struct(scaled_decrease, "pitch_name"))["pitch_name"].alias(
                "top_riser"
            ),
            count_if(prev_count == 0).alias("added"),
            count_if(curr_count == 0).alias("dropped"),
        )
    )


def opening_mix_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day on which each pitcher's opening mix changed most within a season."""
    return find_change_points(Feed(spark, data_dir).openers())


def find_change_points(
    openers: DataFrame, min_per_side: int = MIN_OPENERS_PER_SIDE
) -> DataFrame:
    """Find the earliest split date that maximizes the G statistic, per pitcher and season.

    Each side of the split needs at least ``min_per_side`` openers. Pitches are aggregated by day
    first, so each season is a day-by-pitch-name table regardless of the pitcher's workload.
    """
    counts_by_name = map_from_entries(collect_list(struct("pitch_name", "count")))
    cells = (
        openers.groupBy(*_PITCHER_SEASON_KEY, "game_date", "pitch_name")
        .count()
        .withColumn(
            "names",
            collect_set("pitch_name").over(Window.partitionBy(*_PITCHER_SEASON_KEY)),
        )
        .groupBy(*_PITCHER_SEASON_KEY, "game_date")
        .agg(first("names").alias("names"), counts_by_name.alias("thrown"))
        .withColumn("pitch_name", explode("names"))
        .withColumn("count", try_element_at("thrown", col("pitch_name")))
        .withColumn(
            "before",
            sum_before("count", [*_PITCHER_SEASON_KEY, "pitch_name"], ["game_date"]),
        )
        .withColumn(
            "after", total_within(*_PITCHER_SEASON_KEY, "pitch_name") - col("before")
        )
        .withColumn(
            "openers_before",
            total_within(*_PITCHER_SEASON_KEY, "game_date", of="before"),
        )
        .withColumn(
            "openers_after", total_within(*_PITCHER_SEASON_KEY, "game_date", of="after")
        )
    )
    side_total_cols = ["openers_before", "openers_after"]
    best_splits = (
        cells.filter(least(*side_total_cols) >= min_per_side)
        .groupBy(
            *_PITCHER_SEASON_KEY,
            col("game_date").alias("change_date"),
            *side_total_cols,
        )
        .agg(
            (2 * F.sum(_log_ratio("before") + _log_ratio("after"))).alias("g_statistic")
        )
        .withColumn(
            "best", F.max("g_statistic").over(Window.partitionBy(*_PITCHER_SEASON_KEY))
        )
        .filter(col("g_statistic") >= col("best") - SCORE_TIE_TOLERANCE)
    )
    return first_rows(best_splits, _PITCHER_SEASON_KEY, ["change_date"]).select(
        *_PITCHER_SEASON_KEY, "change_date", "g_statistic", *side_total_cols
    )


def _log_ratio(side: str) -> Column:
    """Return ``count * ln(count / expected)`` for a cell, or 0 if the cell is empty."""
    count = col(side)
    total = col("openers_before") + col("openers_after")
    season_share = (col("before") + col("after")) / total
    side_share = count / col(f"openers_{side}")
    return when(count > 0, count * log(side_share / season_share)).otherwise(0.0)


def career_opening_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine archived detail files with the stored seasons into one all-time summary."""
    feed = Feed(spark, data_dir)
    history = merge_history(
        match_pitchers(parse_detail_files(feed.archived_files), feed.roster)
    )
    return summarize_career(feed.detail(ALL_REGULAR_SEASONS), history)


def summarize_career(detail: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize stored and archived pitches, preferring stored rows for starts present in both."""
    columns = [*SUMMARY_KEY, "game_pk", "game_date"]
    is_archived = col("archived")
    return with_pct(
        detail.select(*columns, lit(False).alias("archived"))
        .unionByName(history.select(*columns, lit(True).alias("archived")))
        .withColumn(
            "only_archived", bool_and(is_archived).over(Window.partitionBy(*OUTING_KEY))
        )
        .filter((~is_archived | col("only_archived")) & col("pitch_name").isNotNull())
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("count"),
            count_if(is_archived).alias("archived_count"),
            size(collect_set(year("game_date"))).cast("bigint").alias("seasons"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
