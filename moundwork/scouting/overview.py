"""League-wide distributions computed from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    year,
)

from moundwork.operators.joins import lookup_join
from moundwork.plans.feed import Feed
from moundwork.storage.workspace import materialize

SPEED_QUANTILES = {"speed_p10": 0.1, "speed_p50": 0.5, "speed_p90": 0.9}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15

# A sequence is frequent if it makes up at least one in this many plate appearances.
MIN_SUPPORT_ONE_IN = 500


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release speed quantiles for each opening pitch, per pitcher and league-wide."""
    return estimate_speed_quantiles(Feed(spark, data_dir).openers("release_speed"))


def estimate_speed_quantiles(openers: DataFrame) -> DataFrame:
    """Estimate speed quantiles per season, pitch name and pitcher (null for league-wide rows)."""
    group_keys = ["season", "pitch_name"]
    quantiles = percentile_approx(
        "release_speed", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        openers.filter(col("release_speed") > 0)
        .groupingSets([[*group_keys, "pitcher"], group_keys], *group_keys, "pitcher")
        .agg(
            count("*").alias("openers"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
    )


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games, pitchers and matchups for each opening pitch."""
    return estimate_distinct_usage(Feed(spark, data_dir).openers("batter"))


def estimate_distinct_usage(openers: DataFrame) -> DataFrame:
    """Estimate distinct counts per pitch name and ``period``: each month, each season and 'all'.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    sketch_cols = {
        "games": col("game_pk"),
        "pitchers": col("pitcher"),
        "matchups": when(col("batter").isNotNull(), xxhash64("pitcher", "batter")),
    }
    monthly = openers.groupBy(
        trunc("game_date", "month").alias("month"), "pitch_name"
    ).agg(
        count("*").alias("openers"),
        *(
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_cols.items()
        ),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("period", "pitch_name")
        .agg(
            F.sum("openers").alias("openers"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )


def frequent_pitch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent complete pitch sequences in plate appearances with at least two pitches."""
    feed = Feed(spark, data_dir)
    return find_frequent_sequences(
        feed.appearances("game_date", "pitch_count", "pitch_sequence")
    )


def find_frequent_sequences(
    appearances: DataFrame, support_one_in: int = MIN_SUPPORT_ONE_IN
) -> DataFrame:
    """Return the sequences with support of at least ``1 / support_one_in`` in each season.

    Partial aggregation reduces common sequences before the shuffle and rare ones are evenly
    distributed, so a sketch would save little. ``estimated_count`` is therefore an exact count.
    """
    counts = materialize(
        appearances.filter(col("pitch_count") >= 2)
        .groupBy(year("game_date").alias("season"), "pitch_sequence")
        .agg(count("*").alias("estimated_count"))
    )
    season_totals = counts.groupBy("season").agg(
        F.sum("estimated_count").alias("appearances")
    )
    return lookup_join(
        counts, season_totals, ["season"], spread=["pitch_sequence"]
    ).filter(col("estimated_count") * support_one_in >= col("appearances"))
