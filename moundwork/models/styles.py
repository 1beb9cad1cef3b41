"""Cluster pitchers into styles by their opening pitch mix.

Uses deterministic k-means. Starting from one cluster, it repeatedly applies the highest-gain split
at one pitch name's mean share, then reassigns pitchers to their nearest centroid until convergence.
Mixes and centroids are sparse tables with one row per pitch name, so the feed may contain any
number of names. Only a few statistics per cluster are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from moundwork.functions.shares import total_within
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranking import first_rows
from moundwork.operators.summary import compute_pitch_mix
from moundwork.plans.feed import Feed
from moundwork.storage.results import write_result
from moundwork.storage.workspace import materialize, new_scratch_path, release

NUM_STYLES = 5
MIN_OPENERS = 30

# Clustering has converged when no reassignment reduces a pitcher's distance by more than this.
CONVERGENCE_TOLERANCE = 0.015

# Share differences smaller than this are treated as rounding error.
_SHARE_EPSILON = 1e-12


def cluster_opening_styles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster pitchers into five styles and write the centroids to ``<out_dir>/styles``."""
    assignments, centroids = cluster_pitcher_styles(Feed(spark, data_dir).openers())
    write_result(centroids, f"{out_dir or new_scratch_path(spark, 'styles')}/styles")
    return assignments


def cluster_pitcher_styles(
    openers: DataFrame, num_styles: int = NUM_STYLES, min_openers: int = MIN_OPENERS
) -> tuple[DataFrame, DataFrame]:
    """Return each pitcher's ``style`` and ``distance`` to its centroid, and the style centroids.

    Styles are numbered from 1 in order of their smallest pitcher id. There are fewer than
    ``num_styles`` only if there are fewer distinct mixes. Every iteration reduces the sum of
    squared distances, which guarantees termination.
    """
    is_first_row = col("pitch_name") == F.min("pitch_name").over(
        Window.partitionBy("pitcher")
    )
    mixes = (
        compute_pitch_mix(openers, ["pitcher"])
        .withColumns(
            {"openers": total_within("pitcher"), "leads": is_first_row, "group": lit(0)}
        )
        .filter(col("openers") >= min_openers)
    )
    grouping = _Grouping(materialize(mixes), num_styles)
    while True:
        while len(grouping.sizes) < num_styles and (best_split := grouping.best_cut()):
            grouping = grouping.followed_by(materialize(grouping.split(best_split)))
        reassigned = materialize(grouping.reassigned())
        if reassigned.filter(
            col("distance") - col("nearest") > CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
        grouping = grouping.followed_by(reassigned)

    sorted_groups = sorted(grouping.sizes, key=grouping.first_pitchers.get)
    style = array_position(lit(sorted_groups).cast("array<int>"), col("own")).cast(
        "int"
    )
    assignments = reassigned.filter("leads").select(
        "pitcher", "openers", style.alias("style"), "distance"
    )
    centroids = (
        grouping.means.select(
            "pitch_name", posexplode("means").alias("own", "mean_share")
        )
        .filter(col("mean_share") > 0)
        .withColumn(
            "pitchers", grouping.per_group(grouping.sizes, "own").cast("bigint")
        )
        .select(style.alias("style"), "pitch_name", "pitchers", "mean_share")
    )
    return assignments, centroids


class _Grouping:
    """State of one k-means iteration: each pitcher's ``group`` and the group centroids.

    A mix has one row per pitch name. The ``leads`` flag marks exactly one row per pitcher.
    """

    def __init__(self, materialized_mixes: DataFrame, num_styles: int) -> None:
        self.groups = range(num_styles)
        self.rows = materialized_mixes.select(
            "pitcher", "openers", "pitch_name", "share", "leads", "group"
        )

        def aggregate_partial(group: int) -> Column:
            in_group = col("group") == group
            return struct(
                _exact_sum(when(in_group, col("share")).otherwise(0)).alias("total"),
                count_if(in_group & col("leads")).alias("size"),
                F.min(when(in_group, col("pitcher"))).alias("first"),
            )

        def merge_partials(stats: Column) -> Column:
            return struct(
                F.sum(stats["size"]), F.min(stats["first"]), _exact_sum(stats.total**2)
            )

        partials = materialize(
            self.rows.groupBy("pitch_name").agg(
                array(*map(aggregate_partial, self.groups)).alias("parts")
            )
        )
        group_stats = partials.agg(
            *(merge_partials(col("parts")[group]) for group in self.groups)
        ).first()
        self.sizes = {}
        self.first_pitchers = {}
        self.squared_norms = {}
        for group, (size, first_pitcher, sum_of_squares) in enumerate(group_stats):
            if size:
                self.sizes[group], self.first_pitchers[group] = size, first_pitcher
                self.squared_norms[group] = sum_of_squares / size**2
        means = [
            col("parts")[group].total / self.sizes.get(group, 1)
            for group in self.groups
        ]
        self.means = partials.select("pitch_name", array(*means).alias("means"))
        self.with_means = lookup_join(
            self.rows,
            self.means,
            ["pitch_name"],
            spread=["pitcher"],
            sized_like=partials,
        )
        self._steps = [materialized_mixes, partials]

    def followed_by(self, materialized_mixes: DataFrame) -> "_Grouping":
        release(*self._steps)
        return _Grouping(materialized_mixes, len(self.groups))

    def per_group(self, values: dict[int, float], group_col: str = "group") -> Column:
        return get(
            lit([float(values.get(group, 0)) for group in self.groups]), col(group_col)
        )

    def reassigned(self) -> DataFrame:
        """Reassign each pitcher to the ``group`` with the nearest centroid.

        ``own`` is the previous group, ``distance`` is the distance to that group's centroid, and
        ``nearest`` is the distance to the nearest centroid.
        """
        pitcher_window = Window.partitionBy("pitcher")
        share = col("share")

        def compute_distance(group: int) -> Column:
            share_terms = _exact_sum(
                share * (share - 2 * col("means")[group]), pitcher_window
            )
            squared_distance = share_terms + self.squared_norms.get(group, float("inf"))
            return sqrt(greatest(squared_distance, lit(0.0)))

        min_distance = array_min("distances")
        with_distances = self.with_means.withColumn(
            "distances", array(*map(compute_distance, self.groups))
        )
        return with_distances.select(
            *self.rows.drop("group").columns,
            col("group").alias("own"),
            get("distances", col("group")).alias("distance"),
            min_distance.alias("nearest"),
            (array_position("distances", min_distance) - 1).cast("int").alias("group"),
        )

    def best_cut(self) -> Row | None:
        """Return the ``group`` and pitch name (``cut``) whose split most reduces squared error."""
        df = self.with_means.withColumn("mean", get("means", col("group")))
        above_mean = df.filter(_is_above_mean())
        upper_members = above_mean.select(
            "group", col("pitch_name").alias("cut"), "pitcher"
        )
        candidates = upper_members.groupBy("group", "cut").agg(
            count("*").alias("upper"), bit_xor(xxhash64("pitcher")).alias("who")
        )
        # Deduplicate splits that select the same pitchers, e.g. one pitcher's misspelled names.
        size = self.per_group(self.sizes)
        splits = first_rows(
            candidates.filter(col("upper") < size), ["group", "who"], ["cut"]
        )
        upper_means = (
            upper_members.join(splits, ["group", "cut"])
            .join(df.drop("group"), "pitcher")
            .groupBy("group", "cut", "upper", "pitch_name", "mean")
            .agg((_exact_sum(col("share")) / col("upper")).alias("upper_mean"))
        )
        shift_terms = _exact_sum(
            col("upper_mean") * (col("upper_mean") - 2 * col("mean"))
        )
        squared_shift = shift_terms + self.per_group(self.squared_norms)
        gain = squared_shift * col("upper") * size / (size - col("upper"))
        gains = upper_means.groupBy("group", "cut", "upper").agg(gain.alias("gain"))
        return gains.orderBy(desc("gain"), "group", "cut").first()

    def split(self, split_spec: Row) -> DataFrame:
        """Move pitchers with an above-mean share of the split's pitch to an unused group."""
        new_group = min(set(self.groups) - set(self.sizes))
        is_split_row = (col("group") == split_spec.group) & (
            col("pitch_name") == split_spec.cut
        )
        should_move = bool_or(is_split_row & _is_above_mean()).over(
            Window.partitionBy("pitcher")
        )
        group = when(should_move, new_group).otherwise(col("group"))
        return self.with_means.withColumn("group", group).drop("means")


def _is_above_mean() -> Column:
    return col("share") > get("means", col("group")) + _SHARE_EPSILON


def _exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum as decimals so that the result does not depend on the order of addition."""
    total = F.sum(value.cast("decimal(38,20)"))
    return (total if window is None else total.over(window)).cast("double")
