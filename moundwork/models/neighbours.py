"""Approximate nearest-neighbour search over starters' opening pitch mixes.

To avoid comparing all pairs, mixes are deduplicated and recursively partitioned into a k-means
tree until no cell has more than ``CELL_SIZE`` members. Searching a mix's own cell gives an initial
similarity threshold. Other cells are searched, nearest first, only if a member could exceed it by
more than ``SIMILARITY_TOLERANCE``. Every rank is therefore within ``SIMILARITY_TOLERANCE`` of the
exact result, and no candidate is pruned for any other reason. The tree is stored in DataFrames,
and each task processes one cell and one tile of about ``TILE_SIZE`` queries.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from moundwork.functions.shares import share_within, total_within
from moundwork.models import mix_geometry
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranking import first_rows
from moundwork.plans.feed import Feed
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.storage.workspace import materialize

NEIGHBOURS = 5
SIMILARITY_TOLERANCE = 0.049

CELL_SIZE = 64
TILE_SIZE = 2048

# Maximum children per cell, and members sampled per child to fit the centroids.
_BRANCHING_FACTOR = 64
_SAMPLE_PER_BRANCH = 15
# Number of nearby cells searched first, to raise the pruning threshold for the rest.
_NEAREST_CELLS = 3

_VECTOR_COLUMNS = ["mix", "features", "weights"]
_CENTROIDS_SCHEMA = (
    "cell string, child string, features array<bigint>, weights array<double>"
)


def similar_pitchers(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """For each starter, find the five starters with the most similar early-game opening mix."""
    return find_nearest_mixes(Feed(spark, data_dir).counts(season))


def find_nearest_mixes(
    counts: DataFrame,
    num_neighbours: int = NEIGHBOURS,
    slack: float = SIMILARITY_TOLERANCE,
    cell_size: int = CELL_SIZE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each pitcher's nearest neighbours by cosine similarity of pitch shares.

    The search is exact when ``slack`` is 0.
    """
    pitchers = materialize(_build_mix_vectors(counts))
    # Fetch one extra match because every mix also matches itself.
    wanted = num_neighbours + 1
    distinct_mixes = first_rows(pitchers, ["mix"], ["pitcher"]).select(*_VECTOR_COLUMNS)
    matches = _KMeansTree(distinct_mixes, cell_size, tile).search(wanted, slack)

    pitchers_by_mix = first_rows(
        pitchers.select("mix", "pitcher"), ["mix"], ["pitcher"], wanted
    )
    sort_order = [desc("similarity"), "neighbour"]
    candidates = matches.join(pitchers_by_mix.toDF("other", "neighbour"), "other")
    top_matches = first_rows(candidates, ["mix"], sort_order, wanted)
    rank = row_number().over(Window.partitionBy("pitcher").orderBy(*sort_order))
    return (
        pitchers.join(top_matches, "mix")
        .where(col("neighbour") != col("pitcher"))
        .select("pitcher", rank.alias("neighbour_rank"), "neighbour", "similarity")
        .where(col("neighbour_rank") <= num_neighbours)
    )


def _build_mix_vectors(counts: DataFrame) -> DataFrame:
    """Build a sparse unit vector per pitcher over buckets and pitch names, with a ``mix`` id.

    Vectors that are equal to seven decimal places share an id.
    """
    weight = col("share") / sqrt(total_within("pitcher", of=col("share") ** 2))
    entries = sort_array(collect_list(struct("feature", "weight")))
    rounded = transform("weights", lambda weight: F.round(weight, 7))
    return (
        counts.repartition("pitcher")
        .withColumn("share", share_within("pitcher", "bucket"))
        .withColumns({"feature": xxhash64("bucket", "pitch_name"), "weight": weight})
        .groupBy("pitcher")
        .agg(entries["feature"].alias("features"), entries["weight"].alias("weights"))
        .withColumn("mix", xxhash64("features", rounded))
    )


class _KMeansTree:
    """Hierarchical k-means index over mix vectors.

    ``members`` maps each mix to its leaf cell, and ``levels`` holds the child cells at each depth.
    """

    def __init__(self, mixes: DataFrame, cell_size: int, tile: int) -> None:
        self.tile = tile
        self.levels: list[DataFrame] = []
        leaf_members = []
        to_split = mixes.withColumn("cell", lit(""))
        while not self.levels or not self.levels[-1].where(~col("is_leaf")).isEmpty():
            centroids = materialize(_fit_child_centroids(to_split, cell_size))
            assigned = materialize(
                self._by_cell(
                    to_split, centroids, _assign_to_nearest_child, to_split.schema
                )
            )
            children = materialize(
                centroids.join(_describe_cells(assigned, cell_size), "child")
            )
            self.levels.append(children)
            leaf_flags = children.select(col("child").alias("cell"), "is_leaf")
            assigned = lookup_join(
                assigned, leaf_flags, ["cell"], spread=["mix"], sized_like=children
            )
            leaf_members.append(assigned.where("is_leaf").drop("is_leaf"))
            to_split = assigned.where(~col("is_leaf")).drop("is_leaf")
        self.members = reduce(DataFrame.unionByName, leaf_members)

    def search(self, wanted: int, slack: float) -> DataFrame:
        """Return the top ``wanted`` matches per ``mix``, as ``other`` and ``similarity``."""
        matches = materialize(self._matches(self.members, wanted))
        candidates = materialize(
            self._promising_leaves(self._seekers(matches, wanted, slack))
        )
        sort_order = [desc("similarity"), "other"]
        for pass_filter in (col("is_near"), ~col("is_near")):
            probes = candidates.where(pass_filter).join(
                self._seekers(matches, wanted, slack), "mix"
            )
            combined = matches.union(
                self._matches(probes.where("at_best > to_beat"), wanted)
            )
            matches = materialize(first_rows(combined, ["mix"], sort_order, wanted))
        return matches

    def _seekers(self, matches: DataFrame, wanted: int, slack: float) -> DataFrame:
        """Return the mixes whose matches could still improve, with their ``to_beat`` threshold."""
        threshold = when(count("*") == wanted, F.min("similarity") + slack).otherwise(
            -1.0
        )
        unresolved = (
            matches.groupBy("mix").agg(threshold.alias("to_beat")).where("to_beat < 1")
        )
        return self.members.withColumnRenamed("cell", "home").join(unresolved, "mix")

    def _promising_leaves(self, seekers: DataFrame) -> DataFrame:
        schema = (
            "mix bigint, cell string, is_leaf boolean, closeness double, at_best double"
        )
        queries = seekers.withColumn("cell", lit(""))
        leaves = []
        for children in self.levels:
            candidates = materialize(
                self._by_cell(queries, children, _find_candidate_children, schema)
            )
            leaves.append(candidates.where("is_leaf"))
            queries = (
                candidates.where(~col("is_leaf"))
                .select("mix", "cell")
                .join(seekers, "mix")
            )
        rank = row_number().over(
            Window.partitionBy("mix").orderBy(desc("closeness"), "cell")
        )
        return reduce(DataFrame.union, leaves).withColumn(
            "is_near", rank <= _NEAREST_CELLS
        )

    def _matches(self, queries: DataFrame, wanted: int) -> DataFrame:
        schema = "mix bigint, other bigint, similarity double"
        search = partial(_top_k_matches, wanted)
        return self._by_cell(
            queries.select(*_VECTOR_COLUMNS, "cell"), self.members, search, schema
        )

    def _by_cell(
        self, queries: DataFrame, cell_rows: DataFrame, func: Callable, schema: object
    ) -> DataFrame:
        """Apply ``func`` to each tile of a cell's queries, cogrouped with its few ``cell_rows``."""
        tile_counts = queries.groupBy("cell").agg(
            ceil(count("*") / self.tile).alias("tiles")
        )
        tiles = materialize(tile_counts)
        salted = lookup_join(queries, tiles, ["cell"], spread=["mix"]).select(
            *queries.columns, pmod("mix", "tiles").alias("tile")
        )
        replicated = cell_rows.join(tiles, "cell").select(
            *(col(name).alias(name) for name in cell_rows.columns),
            explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        )

        def process_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return (
                pd.DataFrame() if left.empty else func(left.drop(columns="tile"), right)
            )

        cogrouped = salted.groupBy("cell", "tile").cogroup(
            replicated.groupBy("cell", "tile")
        )
        return cogrouped.applyInPandas(process_tile, schema)


def _fit_child_centroids(members: DataFrame, cell_size: int) -> DataFrame:
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        cell, size = sample[["cell", "count"]].iloc[0]
        num_centroids = min(math.ceil(3 * size / cell_size), _BRANCHING_FACTOR)
        centroids = mix_geometry.fit_centroids(sample.sort_values("mix"), num_centroids)
        return centroids.assign(
            cell=cell, child=[f"{cell}/{index}" for index in centroids.index]
        )

    sample = first_rows(
        members, ["cell"], ["mix"], _BRANCHING_FACTOR * _SAMPLE_PER_BRANCH
    )
    sample_with_counts = sample.join(members.groupBy("cell").count(), "cell")
    return sample_with_counts.groupBy("cell").applyInPandas(fit, _CENTROIDS_SCHEMA)


def _describe_cells(assigned: DataFrame, cell_size: int) -> DataFrame:
    """Compute each cell's leaf flag and feature bounding box, keyed by ``child``."""
    entries = arrays_zip("features", "weights")
    ranges = (
        assigned.select(
            col("cell").alias("child"), posexplode(entries).alias("place", "entry")
        )
        .groupBy("child", col("entry.features").alias("features"))
        .agg(
            F.min("entry.weights").alias("lows"),
            F.max("entry.weights").alias("highs"),
            count("*").alias("having"),
            count_if(col("place") == 0).alias("count"),
        )
        .withColumn("size", total_within("child"))
        .withColumn(
            "lows", when(col("having") == col("size"), col("lows")).otherwise(0.0)
        )
    )
    fields = ["features", "lows", "highs"]
    sorted_ranges = sort_array(collect_list(struct(*fields)))
    return ranges.groupBy("child").agg(
        (F.max("size") <= cell_size).alias("is_leaf"),
        struct(*(sorted_ranges[field].alias(field) for field in fields)).alias("box"),
    )


def _assign_to_nearest_child(
    members: pd.DataFrame, children: pd.DataFrame
) -> pd.DataFrame:
    """Assign each member to the nearest child cell, breaking ties by hash."""
    children = children.sort_values("child")
    similarity = mix_geometry.cosine_similarities(members, children)
    child_hashes = pd.util.hash_array(children["child"].to_numpy(object))
    tiebreakers = pd.util.hash_array(
        (members[["mix"]].to_numpy().view(np.uint64) ^ child_hashes).ravel()
    )
    is_nearest = similarity >= similarity.max(axis=1, keepdims=True) - 1e-13
    nearest_idx = np.where(
        is_nearest, tiebreakers.reshape(similarity.shape) | 1, 0
    ).argmax(axis=1)
    return members.assign(cell=children["child"].to_numpy()[nearest_idx])


def _find_candidate_children(
    seekers: pd.DataFrame, children: pd.DataFrame
) -> pd.DataFrame:
    similarity, upper_bound = mix_geometry.reach(seekers, children)
    query_idx, child_idx = (upper_bound > seekers[["to_beat"]].to_numpy()).nonzero()
    candidates = pd.DataFrame(
        {
            "mix": seekers["mix"].to_numpy()[query_idx],
            "cell": children["child"].to_numpy()[child_idx],
            "is_leaf": children["is_leaf"].to_numpy()[child_idx],
            "closeness": similarity[query_idx, child_idx],
            "at_best": upper_bound[query_idx, child_idx],
        }
    )
    return candidates[candidates["cell"] != seekers["home"].to_numpy()[query_idx]]


def _top_k_matches(
    wanted: int, seekers: pd.DataFrame, members: pd.DataFrame
) -> pd.DataFrame:
    members = members.sort_values("mix")
    similarity = mix_geometry.cosine_similarities(seekers, members).round(12)
    top_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :wanted]
    return pd.DataFrame(
        {
            "mix": np.repeat(seekers["mix"].to_numpy(), top_idx.shape[1]),
            "other": members["mix"].to_numpy()[top_idx].ravel(),
            "similarity": np.take_along_axis(similarity, top_idx, axis=1).ravel(),
        }
    )
