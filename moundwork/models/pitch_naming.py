"""Classify pitches by speed, spin and break.

Each (pitcher, pitch name) pair is modelled as a Gaussian cluster, and a pitch is labelled with its
most likely cluster. Broader league-wide clusters are the fallback for unseen pitches and pitchers.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from moundwork.functions.nulls import all_not_null
from moundwork.functions.shares import most_frequent_sort_key
from moundwork.models.holdout import HOLDOUT_START, accuracy, write_report
from moundwork.operators.joins import lookup_join
from moundwork.operators.naming import resolve_names
from moundwork.plans.feed import Feed
from moundwork.schema import PITCH_KEY
from moundwork.storage.results import write_result
from moundwork.storage.workspace import materialize, new_scratch_path

MEASUREMENTS = ["release_speed", "release_spin_rate", "pfx_x", "pfx_z"]

# The baseline picks the nearest league centroid among this many of the most frequent pitch names.
BASELINE_NAMES = 10

# Approximate number of clusters scored at a time per pitch, however many names the feed has.
BLOCK_SIZE = 256


@dataclass(frozen=True)
class _Shape:
    """Diagonal covariance shared by a set of Gaussian clusters.

    A pitch's cost under a cluster is ``-2 * log(weight * density)``.
    """

    variances: dict[str, float]

    @classmethod
    def typical_of(
        cls, clusters: DataFrame, fallback: "_Shape | None" = None
    ) -> "_Shape":
        """Average the clusters' variances, using ``fallback`` where null or near zero."""
        mean_variances = clusters.agg(
            *(_weighted_mean(col(f"variance_{name}")) for name in MEASUREMENTS)
        ).first()
        defaults = fallback.variances if fallback else dict.fromkeys(MEASUREMENTS, 1.0)
        estimates = zip(MEASUREMENTS, mean_variances, strict=True)
        return cls(
            defaults
            | {name: value for name, value in estimates if value and value > 1e-6}
        )

    def candidate(self, weight: Column) -> Column:
        """Build a struct of a cluster's fixed (pitch-independent) cost, pitch name and means."""
        fixed_cost = sum(map(math.log, self.variances.values())) - 2 * log(weight)
        means = (col(f"mean_{name}").alias(name) for name in MEASUREMENTS)
        return struct(fixed_cost.alias("cost"), "pitch_name", *means)

    def cheapest(self, candidates_col: str) -> Column:
        """Return the ``cost`` and ``pitch_name`` of the lowest-cost candidate for each row."""

        def score_cluster(cluster: Column) -> Column:
            cost = cluster["cost"]
            for name, variance in self.variances.items():
                deviation = col(name) - cluster[name]
                cost += deviation * deviation / variance
            return struct(cost.alias("cost"), cluster["pitch_name"].alias("pitch_name"))

        return array_min(transform(candidates_col, score_cluster))


def impute_unnamed_pitches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = HOLDOUT_START,
) -> DataFrame:
    """Impute missing names for tracked pitches from their measurements.

    Trains on labelled pitches before ``as_of`` and also classifies later ones as a holdout set.
    Writes the holdout accuracy and that of a nearest-centroid baseline to ``<out_dir>/report``.
    """
    base_dir = out_dir or new_scratch_path(spark, "pitch-names")
    pitches = materialize(get_tracked_pitches(Feed(spark, data_dir)))
    is_training = col("pitch_name").isNotNull() & (col("game_date") < as_of)
    predicted = classify_by_measurements(
        pitches.filter(is_training), pitches.filter(~is_training)
    )
    known_name = col("pitch_name").alias("known_name")
    predictions = write_result(
        predicted.select(
            *PITCH_KEY, "pitcher", known_name, "predicted_name", "baseline_name"
        ),
        f"{base_dir}/predictions",
    )
    write_report(
        predictions.filter(col("known_name").isNotNull()),
        base_dir,
        accuracy=accuracy("predicted_name", "known_name"),
        baseline_accuracy=accuracy("baseline_name", "known_name"),
    )
    return predictions.drop("baseline_name")


def get_tracked_pitches(feed: Feed) -> DataFrame:
    """Return the current pitches that have all four measurements, with their names resolved."""
    metadata_cols = ["pitcher", "game_date", "pitch_type", "pitch_name", "p_throws"]
    current = feed.current(*PITCH_KEY, *metadata_cols, *MEASUREMENTS)
    tracked = current.filter(all_not_null(MEASUREMENTS) & (col("release_speed") > 0))
    return resolve_names(tracked, feed.codes).drop("pitch_type")


def classify_by_measurements(
    training: DataFrame, pitches: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``predicted_name`` and ``baseline_name`` to ``pitches``, which must be distinct.

    Both are null if ``training`` is empty. ``block_size`` affects only memory use and runtime.
    """
    pitcher_stats = materialize(_compute_cluster_stats(_normalize_handedness(training)))
    league_stats = materialize(_pool_cluster_stats(pitcher_stats, "pitch_name"))
    overall_cov = _Shape.typical_of(_pool_cluster_stats(league_stats))
    league_cov = _Shape.typical_of(league_stats, overall_cov)
    pitcher_cov = _Shape.typical_of(pitcher_stats, league_cov)

    baseline_centroids = (
        league_stats.orderBy(desc("count"), "pitch_name")
        .limit(BASELINE_NAMES)
        .agg(collect_list(overall_cov.candidate(lit(1))))
        .scalar()
    )

    # Pitcher clusters are weighted by pitch count; league cluster weights sum to a single pitch.
    share = col("count") / league_stats.agg(F.sum("count")).scalar()
    pitcher_blocks = _build_blocks(
        pitcher_stats, "pitcher", pitcher_cov.candidate(col("count")), block_size
    )
    league_blocks = _build_blocks(
        _with_league_key(league_stats),
        "league",
        league_cov.candidate(share),
        block_size,
    )

    null_match = lit(None).cast("struct<cost: double, pitch_name: string>")
    df = _with_league_key(_normalize_handedness(pitches)).withColumn("best", null_match)
    df = _update_best_match(df, pitcher_blocks, "pitcher", pitcher_cov)
    df = _update_best_match(df, league_blocks, "league", league_cov)
    return df.withColumn("common_means", baseline_centroids).select(
        *pitches.drop(*MEASUREMENTS).columns,
        col("best.pitch_name").alias("predicted_name"),
        overall_cov.cheapest("common_means")["pitch_name"].alias("baseline_name"),
    )


def _build_blocks(
    clusters: DataFrame, key: str, candidate: Column, block_size: int
) -> DataFrame:
    """Split the clusters for each ``key`` into small blocks.

    Block 0 holds every cluster if they all fit, and otherwise only the frequent pitch names. Each
    row also carries the number of ``rare_blocks`` that follow and their lowest fixed cost.
    """
    key_window = Window.partitionBy(key)
    key_stats = clusters.groupBy(key).agg(
        count("*").alias("names"),
        F.sum("count").alias("total"),
        F.min(most_frequent_sort_key())["pitch_name"].alias("favourite"),
    )
    is_rare = (
        (col("names") > block_size)
        & (col("count") * block_size < col("total"))
        & (col("pitch_name") != col("favourite"))
    )
    rare_block = 1 + pmod(xxhash64("pitch_name"), ceil(col("names") / block_size))
    rare_cost = when(col("block") > 0, col("lowest_cost"))
    return materialize(
        clusters.join(key_stats, key)
        .select(
            key,
            when(is_rare, rare_block).otherwise(0).alias("block"),
            candidate.alias("cloud"),
        )
        .groupBy(key, "block")
        .agg(
            collect_list("cloud").alias("clouds"),
            F.min("cloud.cost").alias("lowest_cost"),
        )
        .withColumn("rare_blocks", F.max("block").over(key_window))
        .withColumn("lowest_rare_cost", F.min(rare_cost).over(key_window))
    )


def _update_best_match(
    df: DataFrame, blocks: DataFrame, key: str, cov: _Shape
) -> DataFrame:
    """Update each row's ``best`` match if a cluster with the same ``key`` has a lower cost.

    A cluster's fixed cost is a lower bound on its total cost, so a good match ends the search
    early. Only the few pitches that could still match a rare name are replicated across the
    remaining blocks.
    """

    def can_improve(bound_col: str) -> Column:
        return col(bound_col).isNotNull() & ~(
            col("best.cost") < col(bound_col)
        ).eqNullSafe(True)

    best_match = least("best", when(can_improve("lowest_cost"), cov.cheapest("clouds")))
    common = blocks.filter(col("block") == 0)
    rare = blocks.filter(col("block") > 0)
    scored = lookup_join(df, common, [key], "left", spread=PITCH_KEY).withColumn(
        "best", best_match
    )
    needs_rare_search = can_improve("lowest_rare_cost")
    replicated = scored.filter(needs_rare_search).select(
        *df.columns, explode(sequence(lit(1), "rare_blocks")).alias("block")
    )
    rescored = (
        lookup_join(replicated, rare, [key, "block"], spread=PITCH_KEY)
        .groupBy(*df.drop("best").columns)
        .agg(F.min(best_match).alias("best"))
    )
    return scored.filter(~needs_rare_search).select(*df.columns).unionByName(rescored)


def _with_league_key(df: DataFrame) -> DataFrame:
    return df.withColumn("league", lit(0))


def _normalize_handedness(pitches: DataFrame) -> DataFrame:
    horizontal_break = col("pfx_x")
    return pitches.withColumn(
        "pfx_x",
        when(col("p_throws") == "L", -horizontal_break).otherwise(horizontal_break),
    )


def _compute_cluster_stats(training: DataFrame) -> DataFrame:
    """Compute the count and each measurement's mean and variance per pitcher and pitch name."""
    return training.groupBy("pitcher", "pitch_name").agg(
        count("*").alias("count"),
        *(avg(name).alias(f"mean_{name}") for name in MEASUREMENTS),
        *(var_pop(name).alias(f"variance_{name}") for name in MEASUREMENTS),
    )


def _pool_cluster_stats(clusters: DataFrame, *keys: str) -> DataFrame:
    """Merge clusters by ``keys``, computing the count, means and variances of their union."""
    moments = []
    for name in MEASUREMENTS:
        mean = col(f"mean_{name}")
        variance = col(f"variance_{name}")
        pooled_variance = (
            _weighted_mean(variance + mean * mean) - _weighted_mean(mean) ** 2
        )
        moments.append(_weighted_mean(mean).alias(f"mean_{name}"))
        moments.append(pooled_variance.alias(f"variance_{name}"))
    return clusters.groupBy(*keys).agg(F.sum("count").alias("count"), *moments)


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("count") * value) / F.sum("count")
