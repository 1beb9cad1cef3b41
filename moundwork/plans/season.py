"""Season reports on each roster starter's opening pitches by situation."""

from pyspark.sql import DataFrame, SparkSession

from moundwork.operators.detail import build_roster_detail
from moundwork.operators.roster import with_pitcher_name
from moundwork.operators.rule_sets import summarize_rule_sets
from moundwork.operators.summary import summarize
from moundwork.plans.feed import Feed
from moundwork.season import DEFAULT_SEASON, Season


def first_pitch_detail(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return the opening pitch of each early-game situation in roster pitchers' starts."""
    feed = Feed(spark, data_dir)
    return with_pitcher_name(feed.detail(season), feed.roster)


def first_pitch_summary(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Report opening pitch frequencies for each roster starter and situation.

    Percentages are computed per bucket. Unnamed pitches are excluded from the denominator.
    """
    feed = Feed(spark, data_dir)
    return with_pitcher_name(summarize(feed.detail(season)), feed.roster)


def summary_by_code_only(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Build the summary with pitch names derived only from pitch codes.

    The operators detect a missing name column automatically. Dropping it makes the results
    comparable with those from a feed without names.
    """
    feed = Feed(spark, data_dir)
    detail = build_roster_detail(
        feed.pitches.drop("pitch_name"), feed.roster, feed.codes, season
    )
    return with_pitcher_name(summarize(detail), feed.roster)


def custom_bucket_summary(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Build the summary for each rule set in the ``bucket_rules`` table."""
    feed = Feed(spark, data_dir)
    return summarize_rule_sets(feed.starts(season), feed.codes, feed.bucket_rules)
