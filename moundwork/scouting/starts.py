"""Start-by-start reports for each starter.

The data can be heavily skewed towards one pitcher, so order-dependent calculations run within
each day first and the daily results are then combined.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from moundwork.functions.buckets import STANDARD_BUCKETS
from moundwork.functions.shares import share_within
from moundwork.operators.ranking import (
    PITCHER_DAY_KEY,
    first_rows,
    number_by_date,
    sum_before,
)
from moundwork.operators.roster import with_pitcher_name
from moundwork.operators.summary import SUMMARY_KEY
from moundwork.plans.feed import Feed
from moundwork.schema import OUTING_KEY
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.storage.workspace import materialize

RECENT_STARTS = 5


def start_cards(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return one row per start, with a column for each bucket's opening pitch."""
    feed = Feed(spark, data_dir)
    return with_pitcher_name(pivot_by_start(feed.detail(season)), feed.roster)


def pivot_by_start(detail: DataFrame) -> DataFrame:
    """Pivot buckets into columns and add the start number and days since the previous start."""
    opener_cols = {
        rule.label.lower(): min_by(
            "pitch_name", when(col("bucket") == rule.label, col("at_bat_number"))
        )
        for rule in STANDARD_BUCKETS
    }
    pivoted = detail.groupBy(*OUTING_KEY).agg(
        F.min("game_date").alias("game_date"),
        *(opener.alias(name) for name, opener in opener_cols.items()),
    )
    return number_by_date(materialize(pivoted), ["game_pk"]).select(
        "pitcher",
        "game_pk",
        "game_date",
        col("position").alias("start_number"),
        datediff("game_date", "previous_date").alias("days_since_previous"),
        *opener_cols,
    )


def recent_starts_mix(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compare each starter's opening mix in their last five starts with their whole season."""
    return compare_recent_to_season(materialize(Feed(spark, data_dir).detail(season)))


def compare_recent_to_season(
    detail: DataFrame, n_starts: int = RECENT_STARTS
) -> DataFrame:
    """Compute pitch counts and shares for the season and each pitcher's last ``n_starts`` games."""
    games = detail.groupBy(*OUTING_KEY).agg(F.min("game_date").alias("game_date"))
    latest = first_rows(
        games, ["pitcher"], [desc("game_date"), desc("game_pk")], n_starts
    )
    return (
        detail.filter(col("pitch_name").isNotNull())
        .join(latest.select(*OUTING_KEY, lit(True).alias("recent")), OUTING_KEY, "left")
        .groupBy(*SUMMARY_KEY)
        .agg(count("*").alias("season_count"), count("recent").alias("recent_count"))
        .select(
            *SUMMARY_KEY,
            "season_count",
            share_within("pitcher", "bucket", of="season_count").alias("season_share"),
            "recent_count",
            share_within("pitcher", "bucket", of="recent_count").alias("recent_share"),
        )
    )


def game_opener_streaks(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Find each pitcher's streaks of starts with the same first pitch, including the current one."""
    return find_opener_streaks(Feed(spark, data_dir).detail(season))


def find_opener_streaks(detail: DataFrame) -> DataFrame:
    """Return one row per streak. A start with no first pitch name neither extends nor breaks it."""
    pitch_name = col("pitch_name")
    intraday_window = Window.partitionBy(*PITCHER_DAY_KEY).orderBy(
        "game_pk", "at_bat_number"
    )
    runs = materialize(
        detail.filter(
            (col("bucket") == STANDARD_BUCKETS[0].label) & pitch_name.isNotNull()
        )
        .withColumn("switched", pitch_name != lag(pitch_name).over(intraday_window))
        .withColumn("run", count_if("switched").over(intraday_window))
        .groupBy(*PITCHER_DAY_KEY, "run", "pitch_name")
        .count()
    )
    streak_number = col("first_streak") + col("run")
    return (
        runs.join(_streaks_by_day(runs), PITCHER_DAY_KEY)
        .groupBy("pitcher", streak_number.alias("streak_number"), "pitch_name")
        .agg(
            F.sum("count").alias("length"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            bool_or(streak_number == col("last_streak")).alias("is_current"),
        )
    )


def _streaks_by_day(runs: DataFrame) -> DataFrame:
    """Return the streak number of each day's first run and the pitcher's last streak number."""
    date_window = Window.partitionBy("pitcher").orderBy("game_date")
    continues_streak = col("first_name").eqNullSafe(lag("last_name").over(date_window))
    num_new_streaks = col("switches") + col("begins_streak")
    first_streak = sum_before(num_new_streaks, ["pitcher"], ["game_date"]) + col(
        "begins_streak"
    )
    return (
        runs.groupBy(*PITCHER_DAY_KEY)
        .agg(
            min_by("pitch_name", "run").alias("first_name"),
            max_by("pitch_name", "run").alias("last_name"),
            F.max("run").alias("switches"),
        )
        .withColumn("begins_streak", (~continues_streak).cast("int"))
        .select(
            *PITCHER_DAY_KEY,
            first_streak.alias("first_streak"),
            F.sum(num_new_streaks)
            .over(Window.partitionBy("pitcher"))
            .alias("last_streak"),
        )
    )


def pregame_mix(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return each starter's point-in-time summary before every start date, without lookahead."""
    return summarize_as_of_each_start(Feed(spark, data_dir).detail(season))


def summarize_as_of_each_start(detail: DataFrame) -> DataFrame:
    """Compute counts and shares over all prior days, per pitcher and start date (``as_of``).

    A running count is valid from the day after it was reached through the next day the pitch is
    thrown, and is forward-filled to the pitcher's start dates in that range. Rows are aggregated
    by day first, so window sizes and the date array are bounded by the number of calendar days.
    """
    window = Window.partitionBy(*SUMMARY_KEY).orderBy("game_date")
    game_date = col("game_date")
    next_date = col("thrown_next")
    effective_dates = F.filter(
        "start_days",
        lambda day: (day > game_date) & (next_date.isNull() | (day <= next_date)),
    )
    return (
        detail.groupBy(*SUMMARY_KEY, "game_date")
        .count()
        .withColumn(
            "start_days", collect_set("game_date").over(Window.partitionBy("pitcher"))
        )
        .filter(col("pitch_name").isNotNull())
        .withColumns(
            {
                "prior_count": F.sum("count").over(window),
                "thrown_next": lead(game_date).over(window),
            }
        )
        .withColumn("as_of", explode(effective_dates))
        .select(
            "pitcher",
            "as_of",
            "bucket",
            "pitch_name",
            "prior_count",
            share_within("pitcher", "as_of", "bucket", of="prior_count").alias(
                "prior_share"
            ),
            game_date.alias("last_thrown"),
        )
    )
