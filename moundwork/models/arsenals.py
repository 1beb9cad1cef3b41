"""Discover each pitcher's arsenal by clustering, independently of the feed's pitch names.

Spark first bins each pitcher's pitches into a grid over speed, spin and break. The grid has a
fixed extent, so the clustering input per pitcher is bounded regardless of their number of pitches.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    when,
)

from moundwork.functions.nulls import all_not_null
from moundwork.functions.shares import most_frequent_sort_key, share_within
from moundwork.models.pitch_naming import get_tracked_pitches
from moundwork.plans.feed import Feed
from moundwork.storage.workspace import materialize

Grid = Mapping[str, tuple[float, float, float]]

# (min, max, step) for each measurement. A step is slightly larger than the typical variation
# within a pitch type. Out-of-range values are clamped to the outermost cells.
GRID = {
    "release_speed": (45.0, 108.0, 1.5),
    "release_spin_rate": (0.0, 3600.0, 80.0),
    "pfx_x": (-2.4, 2.4, 0.15),
    "pfx_z": (-2.4, 2.4, 0.15),
}
_AXES = [f"{name}_cell" for name in GRID]

# In grid steps: the radius of a cluster, and the distance below which two centroids are merged.
CLUSTER_RADIUS = 3.5
MERGE_DISTANCE = 2.5

# K-means has converged when every centroid moves by less than this many grid steps.
CONVERGENCE_TOLERANCE = 0.05

# A cluster below either threshold is too small to be a pitch type. Its pitches become outliers.
MIN_PITCHES = 10
MIN_SHARE = 0.01

# A cluster is split across two names if the second has at least this share of its named pitches.
SECOND_NAME_SHARE = 0.2


def discover_pitcher_arsenals(
    spark: SparkSession, data_dir: str, grid: Grid = GRID, min_share: float = MIN_SHARE
) -> DataFrame:
    """Cluster each pitcher's pitches by speed, spin and break, and compare with the feed's names.

    Returns one row per pitcher and cluster, ranked by usage. ``split_over_names`` flags a cluster
    with two names, and ``shares_name`` one with the same main name as another of the pitcher's
    clusters. Outliers count as ``stray_pitches`` of the nearest cluster without affecting its
    statistics, as do pitches in clusters with less than ``min_share`` of the pitcher's total.
    """
    return describe_arsenals(
        cluster_pitches(get_tracked_pitches(Feed(spark, data_dir)), grid, min_share)
    )


def cluster_pitches(
    tracked_df: DataFrame, grid: Grid = GRID, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return ``count``, measurement sums and ``stray_pitches`` per pitcher, cluster and name."""
    cell_cols = [_grid_position(name, *grid[name]) for name in GRID]
    by_name_df = materialize(
        tracked_df.groupBy("pitcher", "pitch_name", *cell_cols).agg(
            count("*").alias("count"), *(F.sum(name).alias(name) for name in GRID)
        )
    )
    # Exclude pitch names from clustering because the grid does not bound their cardinality.
    cells_df = by_name_df.groupBy("pitcher", *_AXES).agg(F.sum("count").alias("count"))
    schema = cells_df.schema.toNullable().add("cluster", "long").add("stray", "boolean")
    labels_df = cells_df.groupBy("pitcher").applyInArrow(
        lambda cells: _label_cells(cells, min_share), schema
    )
    is_outlier = col("stray")
    return (
        by_name_df.join(labels_df.drop("count").hint("merge"), ["pitcher", *_AXES])
        .groupBy("pitcher", "cluster", "pitch_name")
        .agg(
            *(
                F.sum(when(~is_outlier, col(name))).alias(name)
                for name in ("count", *GRID)
            ),
            F.sum(when(is_outlier, col("count")).otherwise(0)).alias("stray_pitches"),
        )
    )


def describe_arsenals(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's usage, mean measurements and two most frequent pitch names."""
    has_name = all_not_null(["pitch_name", "count"])
    name_window = Window.partitionBy("pitcher", "cluster").orderBy(
        has_name.desc(), most_frequent_sort_key()
    )
    top_names = sort_array(
        collect_list(when(has_name & (col("place") <= 2), most_frequent_sort_key()))
    )
    named_count = F.sum(when(has_name, col("count")))
    name_cols = []
    for index, prefix in enumerate(("main", "second")):
        name_cols.append(get(top_names, index)["pitch_name"].alias(f"{prefix}_name"))
        name_cols.append(
            (get(top_names, index)["count"] / named_count).alias(f"{prefix}_name_share")
        )
    summary_df = (
        clustered_df.repartition("pitcher")
        .withColumn("place", row_number().over(name_window))
        .groupBy("pitcher", "cluster")
        .agg(
            F.sum("count").alias("pitches"),
            F.sum("stray_pitches").alias("stray_pitches"),
            *(F.round(F.sum(name) / F.sum("count"), 9).alias(name) for name in GRID),
            *name_cols,
        )
    )
    usage_window = Window.partitionBy("pitcher").orderBy(desc("pitches"), "cluster")
    same_name_count = count("main_name").over(
        Window.partitionBy("pitcher", "main_name")
    )
    has_two_names = (col("second_name_share") >= SECOND_NAME_SHARE).eqNullSafe(True)
    return summary_df.select(
        "pitcher",
        row_number().over(usage_window).alias("arsenal_rank"),
        share_within("pitcher", of="pitches").alias("usage_share"),
        *summary_df.drop("pitcher", "cluster").columns,
        has_two_names.alias("split_over_names"),
        (same_name_count > 1).alias("shares_name"),
    )


def _grid_position(
    name: str, min_value: float, max_value: float, step: float
) -> Column:
    clamped = least(greatest(name, lit(min_value)), lit(max_value))
    return floor(clamped / step).cast("int").alias(f"{name}_cell")


def _label_cells(cells: pa.Table, min_share: float) -> pa.Table:
    """Add a ``cluster`` label and a ``stray`` outlier flag to one pitcher's grid cells."""
    cells = cells.sort_by(
        [("count", "descending"), *((axis, "ascending") for axis in _AXES)]
    )
    points = np.column_stack([cells[axis].to_numpy() for axis in _AXES]).astype(float)
    sq_distances = _squared_distances(
        points, _fit_centroids(points, cells["count"].to_numpy(), min_share)
    )
    cells = cells.append_column("cluster", pa.array(sq_distances.argmin(axis=1)))
    return cells.append_column(
        "stray", pa.array(sq_distances.min(axis=1) > CLUSTER_RADIUS**2)
    )


def _fit_centroids(
    points: np.ndarray, weights: np.ndarray, min_share: float
) -> np.ndarray:
    """Run weighted k-means from an excess of centroids, pruning redundant ones as it converges.

    Points farther than ``CLUSTER_RADIUS`` from their nearest centroid are excluded from updates.
    """
    centroids = _init_centroids(points, weights, min_share)
    min_size = max(MIN_PITCHES, min_share * weights.sum())
    while True:
        sq_distances = _squared_distances(points, centroids)
        is_inlier = sq_distances.min(axis=1) <= CLUSTER_RADIUS**2
        labels = np.unique(sq_distances.argmin(axis=1)[is_inlier], return_inverse=True)[
            1
        ]
        sizes = np.bincount(labels, weights[is_inlier])
        sums = [np.bincount(labels, (weights * axis)[is_inlier]) for axis in points.T]
        means = np.column_stack(sums) / sizes[:, None]

        too_close = (_squared_distances(means, means) < MERGE_DISTANCE**2).sum(
            axis=1
        ) > 1
        redundant = sorted(
            np.flatnonzero(too_close | (sizes < min_size)), key=sizes.__getitem__
        )
        if redundant and len(means) > 1:
            # Drop only the smallest third per iteration, since the rest may absorb their points.
            means = np.delete(means, redundant[: max(len(redundant) // 3, 1)], axis=0)
        if (
            means.shape == centroids.shape
            and np.abs(means - centroids).max() < CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, min_share: float
) -> np.ndarray:
    """Greedily select the highest-weight points that are more than ``CLUSTER_RADIUS`` apart.

    Stops once the uncovered weight is too small to form a cluster.
    """
    seeds = []
    uncovered = np.ones(len(points), dtype=bool)
    while weights[uncovered].sum() > min_share * weights.sum() / 2:
        seeds.append(points[uncovered.argmax()])
        uncovered &= ((points - seeds[-1]) ** 2).sum(axis=1) > CLUSTER_RADIUS**2
    return np.array(seeds)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(*axis) ** 2
        for axis in zip(points.T, centroids.T, strict=True)
    )
