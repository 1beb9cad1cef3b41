"""Confidence intervals and shrinkage for published shares, most of which come from few starts."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    pandas_udf,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from moundwork.functions.shares import total_within
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranking import sum_before
from moundwork.operators.summary import SUMMARY_KEY
from moundwork.plans.feed import Feed
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.storage.workspace import materialize

INTERVAL_QUANTILES = {"share_low": 0.05, "share_high": 0.95}

# Bounds on the strength of the league prior, in pitches.
WEAKEST, STRONGEST = 0.1, 1000.0


def bootstrap_share_intervals(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compute a 90% bootstrap interval for every published share."""
    return with_share_intervals(Feed(spark, data_dir).counts(season))


def with_share_intervals(counts: DataFrame) -> DataFrame:
    """Add each share's 5th and 95th percentiles under resampling of its bucket's pitches.

    A resampled count is binomial, so its percentiles are computed instead of simulated. Only
    outcomes within eight standard deviations are enumerated; the rest have negligible probability.
    """
    count = col("count")
    total = col("total")
    resampled = col("drawn")
    margin = ceil(8 * sqrt(count * ((total - count) / total)))
    outcomes = sequence(greatest(count - margin, lit(0)), least(count + margin, total))
    # Log ratio of consecutive binomial probabilities, P(k + 1) / P(k).
    log_pmf_ratio = log(
        (total - resampled) / (resampled + 1) * try_divide(count, total - count)
    )
    cumulative_window = Window.partitionBy(*SUMMARY_KEY).orderBy("drawn")
    cdf = F.sum("weight").over(cumulative_window) / total_within(
        *SUMMARY_KEY, of="weight"
    )
    percentiles = [
        (F.min(when(col("reached") >= quantile, resampled)) / total).alias(name)
        for name, quantile in INTERVAL_QUANTILES.items()
    ]
    return (
        counts.withColumn("total", total_within("pitcher", "bucket"))
        .withColumn("drawn", explode(outcomes))
        .withColumn("weight", exp(sum_before(log_pmf_ratio, SUMMARY_KEY, ["drawn"])))
        .withColumn("reached", cdf)
        .groupBy(*SUMMARY_KEY, "count", "total")
        .agg((count / total).alias("share"), *percentiles)
    )


def shrunken_bucket_shares(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Shrink each starter's pitch mix towards the league mix using empirical Bayes."""
    return shrink_towards_league(materialize(Feed(spark, data_dir).counts(season)))


def shrink_towards_league(counts: DataFrame) -> DataFrame:
    """Compute each pitcher's ``shrunken_share`` of every pitch seen league-wide in their buckets.

    A bucket's ``strength`` maximises the Dirichlet-multinomial likelihood of its counts. The
    likelihood depends only on how many pitchers have each count and each total, so the fit uses
    those histograms instead of per-pitcher rows.
    """
    counts_by_name = map_from_entries(collect_list(struct("pitch_name", "count")))
    pitch_mixes = counts.groupBy("pitcher", "bucket").agg(
        F.sum("count").alias("total"), counts_by_name.alias("thrown")
    )
    count = coalesce(try_element_at("thrown", col("pitch_name")), lit(0))
    strength = col("strength")
    shrunken_share = (count + strength * col("league_share")) / (
        col("total") + strength
    )
    return (
        lookup_join(
            pitch_mixes,
            materialize(_fit_priors(counts, pitch_mixes)),
            ["bucket"],
            spread=["pitcher"],
        )
        .select("*", inline("league"))
        .select(
            *SUMMARY_KEY,
            count.alias("count"),
            "league_share",
            "strength",
            shrunken_share.alias("shrunken_share"),
        )
    )


def _fit_priors(counts: DataFrame, pitch_mixes: DataFrame) -> DataFrame:
    """Fit each bucket's prior: the ``league`` pitch mix and its ``strength``."""
    count_histogram = (
        counts.groupBy("bucket", "pitch_name", "count")
        .agg(F.count("*").alias("pitchers"), F.sum("count").alias("pitches"))
        .withColumn("bucket_pitches", total_within("bucket", of="pitches"))
        .withColumn("name_pitches", total_within("bucket", "pitch_name", of="pitches"))
        .withColumn("league_share", col("name_pitches") / col("bucket_pitches"))
    )
    # A total enters the likelihood like a count with a share of 1, with the opposite sign.
    total_histogram = pitch_mixes.groupBy("bucket", col("total").alias("count")).agg(
        (-F.count("*")).alias("pitchers"), lit(1.0).alias("league_share")
    )
    strengths = (
        count_histogram.select(*total_histogram.columns)
        .unionByName(total_histogram)
        .groupBy("bucket")
        .agg(
            pandas_udf(_fit_prior_strength, "double")(
                "league_share", "count", "pitchers"
            ).alias("strength")
        )
    )
    league_mixes = count_histogram.groupBy("bucket").agg(
        collect_set(struct("pitch_name", "league_share")).alias("league")
    )
    return league_mixes.join(strengths, "bucket")


def _fit_prior_strength(
    shares: pd.Series, counts: pd.Series, weights: pd.Series
) -> float:
    """Maximise the sum of weight * log(Gamma(s * share + count) / Gamma(s * share)) over s."""
    terms = np.array(sorted(zip(shares, counts, weights, strict=True)), dtype=float)
    share, count, weight = terms.T
    if share.min() == 1 or count.max() == 1:
        return STRONGEST

    def log_likelihood(strength: float) -> float:
        log_gamma = np.vectorize(math.lgamma)
        return weight @ (
            log_gamma(strength * share + count) - log_gamma(strength * share)
        )

    def is_increasing(strength: float) -> bool:
        digamma_diff = _digamma(strength * share + count) - _digamma(strength * share)
        return (weight * share) @ digamma_diff > 0

    # There can be several local maxima: bracket each on a grid, then bisect on the gradient's sign.
    grid = np.geomspace(WEAKEST, STRONGEST, 100)
    increasing = np.array([is_increasing(strength) for strength in grid])
    candidates = [WEAKEST, STRONGEST]
    for index in np.flatnonzero(increasing[:-1] & ~increasing[1:]):
        low, high = grid[index], grid[index + 1]
        while high - low > 1e-13 * high:
            mid = (low + high) / 2
            low, high = (mid, high) if is_increasing(mid) else (low, mid)
        candidates.append(float(low))
    return max(candidates, key=log_likelihood)


def _digamma(values: np.ndarray) -> np.ndarray:
    """Compute digamma, using its recurrence to shift inputs into the asymptotic series' range."""
    steps = np.arange(32)
    shifted = values + len(steps)
    series = np.polyval([1 / 240, -1 / 252, 1 / 120, -1 / 12, 0], shifted**-2)
    return (
        np.log(shifted)
        - 0.5 / shifted
        + series
        - (1 / (values[:, None] + steps)).sum(axis=1)
    )
