"""Predictability metrics for starters' opening pitches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    log2,
    row_number,
    size,
    trunc,
    unix_date,
    when,
)

from moundwork.functions.shares import (
    most_frequent_sort_key,
    exact_product,
    share_within,
    total_within,
)
from moundwork.operators.roster import with_pitcher_name
from moundwork.operators.summary import count_openers
from moundwork.plans.feed import Feed
from moundwork.season import DEFAULT_SEASON, Season


def opening_pitch_predictability(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Report each starter's most likely opening pitch and its predictability per bucket."""
    feed = Feed(spark, data_dir)
    return with_pitcher_name(
        compute_favourites_and_entropy(feed.counts(season)), feed.roster
    )


def compute_favourites_and_entropy(counts: DataFrame) -> DataFrame:
    """Return the two most frequent pitches and the mix entropy in bits per pitcher and bucket."""
    keys = ["pitcher", "bucket"]
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("count"), "pitch_name")
    )
    share = col("share")
    return (
        counts.withColumns({"place": rank, "share": share_within(*keys)})
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("total"),
            count("*").alias("pitch_kinds"),
            F.max(when(col("place") == 1, col("pitch_name"))).alias("top_pitch"),
            F.max(when(col("place") == 2, col("pitch_name"))).alias("second_pitch"),
            F.max(share).alias("top_share"),
            F.sum(share * log2(1 / share)).alias("entropy_bits"),
        )
    )


def bucket_dependence_test(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Test whether each starter's opening pitch is independent of the bucket."""
    return chi_square_by_pitcher(Feed(spark, data_dir).counts(season))


def chi_square_by_pitcher(counts: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square statistic for each pitcher's bucket-by-pitch contingency table.

    An empty cell contributes its expected count, so the empty cells together contribute the total
    minus the expected counts of the non-empty cells. Differences use exact integer arithmetic, so
    a perfectly independent table gives exactly 0.
    """
    total = col("total")
    scaled_expected = exact_product(col("bucket_total"), col("name_total"))
    scaled_residual = (exact_product(col("count"), total) - scaled_expected).cast(
        "double"
    )
    nonempty_term = F.sum(
        scaled_residual * scaled_residual / scaled_expected.cast("double")
    )
    empty_term = (exact_product(total, total) - F.sum(scaled_expected)).cast("double")
    degrees_of_freedom = (col("buckets") - 1) * (col("pitch_kinds") - 1)
    return (
        counts.withColumn("total", total_within("pitcher"))
        .withColumn("bucket_total", total_within("pitcher", "bucket"))
        .withColumn("name_total", total_within("pitcher", "pitch_name"))
        .groupBy("pitcher", "total")
        .agg(
            size(collect_set("bucket")).cast("bigint").alias("buckets"),
            size(collect_set("pitch_name")).cast("bigint").alias("pitch_kinds"),
            ((nonempty_term + empty_term) / total).alias("statistic"),
        )
        .withColumn("degrees_of_freedom", degrees_of_freedom)
        .withColumn("chi_square", when(degrees_of_freedom > 0, col("statistic")))
        .drop("statistic")
    )


def favourite_pitch_backtest(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Backtest how often the most frequent opening pitch to date predicts the next one."""
    return backtest_favourites(Feed(spark, data_dir).detail(season))


def backtest_favourites(detail: DataFrame) -> DataFrame:
    """Count correct predictions per bucket and month for three predictors using only prior days.

    The predictors are the most frequent pitch by pitcher and bucket, by pitcher overall, and by
    bucket league-wide. A pitch is scored only once the pitcher has history in its bucket.
    """
    daily_counts = count_openers(detail, ["pitcher", "game_date"]).repartition(
        "pitcher"
    )
    daily_counts = _with_favourite(daily_counts, ["pitcher", "bucket"], "bucket_guess")
    daily_counts = _with_favourite(daily_counts, ["pitcher"], "pitcher_guess")
    daily_counts = daily_counts.withColumn(
        "scored", when(col("bucket_guess").isNotNull(), col("count")).otherwise(0)
    )

    def count_correct(pred_col: str):
        return F.sum(
            when(col(pred_col) == col("pitch_name"), col("scored")).otherwise(0)
        )

    league_counts = daily_counts.groupBy("bucket", "game_date", "pitch_name").agg(
        F.sum("count").alias("count"),
        F.sum("scored").alias("scored"),
        count_correct("bucket_guess").alias("bucket_hits"),
        count_correct("pitcher_guess").alias("pitcher_hits"),
    )
    return (
        _with_favourite(league_counts.repartition("bucket"), ["bucket"], "league_guess")
        .groupBy("bucket", trunc("game_date", "month").alias("month"))
        .agg(
            F.sum("count").alias("openers"),
            *(
                F.sum(name).alias(name)
                for name in ("scored", "bucket_hits", "pitcher_hits")
            ),
            count_correct("league_guess").alias("league_hits"),
        )
    )


def _with_favourite(
    daily_counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each group's most frequent pitch name over all prior days.

    Expects one row per group, day and pitch name. Running counts never decrease, so the most
    frequent pitch is the one with the highest running count on any prior day.
    """
    day = unix_date("game_date")
    running_window = Window.partitionBy(*keys, "pitch_name").orderBy(day)
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_counts.withColumn("running", F.sum("count").over(running_window))
        .withColumn(
            output_col,
            F.min(most_frequent_sort_key("running")).over(prior_window)["pitch_name"],
        )
        .drop("running")
    )
