"""League-level aggregates and comparisons of starters' opening pitch summaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
)

from moundwork.functions.shares import share_within, total_within
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranking import sum_before
from moundwork.operators.summary import SUMMARY_KEY, compute_pitch_mix
from moundwork.plans.feed import Feed
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.storage.workspace import materialize

ALL_BUCKETS = "ALL"


def league_bucket_mix(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compute the opening pitch mix across all rostered starters, per bucket and overall."""
    return compute_league_shares(Feed(spark, data_dir).detail(season))


def compute_league_shares(detail: DataFrame) -> DataFrame:
    """Compute each pitch name's pooled share and mean per-pitcher share of a bucket.

    ``pooled_share`` weights every pitch equally, so high-volume pitchers dominate;
    ``mean_pitcher_share`` weights every pitcher equally.
    """
    rollup_bucket = explode(array("bucket", lit(ALL_BUCKETS)))
    openers = detail.filter(col("pitch_name").isNotNull()).withColumn(
        "bucket", rollup_bucket
    )
    # Flag one row per pitcher and bucket to count distinct pitchers in the same aggregation.
    marker = (
        row_number().over(Window.partitionBy("pitcher", "bucket").orderBy("pitch_name"))
        == 1
    )
    return (
        compute_pitch_mix(openers, ["pitcher", "bucket"])
        .withColumn("marker", marker)
        .groupBy("bucket", "pitch_name")
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("pitchers"),
            F.sum("share").alias("shares"),
            count_if("marker").alias("markers"),
        )
        .select(
            "bucket",
            "pitch_name",
            "count",
            "pitchers",
            share_within("bucket").alias("pooled_share"),
            (col("shares") / total_within("bucket", of="markers")).alias(
                "mean_pitcher_share"
            ),
        )
    )


def pitcher_vs_league(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Rank each starter's pitch usage per bucket against the rest of the league."""
    return rank_against_league(Feed(spark, data_dir).counts(season))


def rank_against_league(counts: DataFrame) -> DataFrame:
    """Add each count's ``share``, the other pitchers' share, their ratio and the share's rank.

    Ranks are derived from a histogram of distinct shares to avoid sorting the whole league in a
    single task.
    """
    keys = ["pitcher", "bucket"]
    shares = materialize(
        counts.withColumns({"total": total_within(*keys), "share": share_within(*keys)})
    )
    histogram_keys = ["bucket", "pitch_name", "share"]
    num_ranked_higher = sum_before(
        "pitchers", ["bucket", "pitch_name"], [desc("share")]
    )
    histogram = (
        shares.groupBy(*histogram_keys)
        .agg(count("*").alias("pitchers"), F.sum("count").alias("count"))
        .select(
            *histogram_keys,
            total_within("bucket").alias("league_total"),
            total_within("bucket", "pitch_name").alias("league_count"),
            (num_ranked_higher + 1).alias("share_rank"),
        )
    )
    others_share = try_divide(
        col("league_count") - col("count"), col("league_total") - col("total")
    )
    return lookup_join(shares, histogram, histogram_keys, spread=["pitcher"]).select(
        *SUMMARY_KEY,
        "count",
        "share",
        others_share.alias("others_share"),
        try_divide("share", others_share).alias("lift"),
        "share_rank",
    )
