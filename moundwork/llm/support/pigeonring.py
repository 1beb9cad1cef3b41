"""Hamming-distance similarity self-join on 64-bit fingerprints using the pigeonring principle.

The bits are split into a ring of m segments. If two fingerprints differ in at most t bits, there is
a start segment from which every chain of l consecutive segments differs in at most l * t / m bits
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). With
m = t + 1 the error budgets are 0, 1, 2 and so on. The chain's prefix provides the blocking key for
candidates, and the remaining segments prune them before the full distance is computed.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from moundwork.llm.support.frames import skewed_lookup_join
from moundwork.llm.support.tasks import map_batches
from moundwork.storage.workspace import materialize

BITS = 64

# Chain length used to split skewed buckets. It yields 42 keys; each extra segment triples that.
_SPLITTING_LENGTH = 5


@dataclass(frozen=True)
class Ring:
    """Segment layout and error budgets for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")

    @property
    def size(self) -> int:
        return self.max_distance + 1

    @cached_property
    def halves(self) -> list[int]:
        """Half-segment bit masks, listed twice so that a wrapping chain is a contiguous slice."""
        boundaries = [
            BITS * half // (2 * self.size) for half in range(2 * self.size + 1)
        ]
        return [2**high - 2**low for low, high in pairwise(boundaries)] * 2

    def chain_mask(self, start: int, length: int) -> int:
        return sum(self.halves[2 * start : 2 * (start + length)])

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.size

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return masks such that at least one excludes all differing bits of a chain within budget.

        Such a chain differs in at most ``length - 1`` half segments, and the budgets determine the
        earliest position of each.
        """
        chain = self.chain_mask(start, length)
        return [
            chain - sum(self.halves[2 * start + half] for half in excluded)
            for excluded in combinations(range(2 * length), length - 1)
            if all(
                errors <= self.budget(half // 2 + 1)
                for errors, half in enumerate(excluded, 1)
            )
        ]

    def key_length(self, num_fingerprints: int, bucket_size: int) -> int:
        """Return the shortest chain length expected to keep buckets within ``bucket_size``.

        The estimate assumes unrelated fingerprints.
        """
        for length in range(1, self.size):
            if num_fingerprints <= bucket_size * 2 ** (
                BITS / self.size * (length + 1) / 2
            ):
                return length
        return self.size

    def close_pairs(
        self, start: int, left: np.ndarray, right: np.ndarray
    ) -> list[np.ndarray]:
        """Return the indices of pairs within ``max_distance`` whose chain begins at ``start``.

        The first segment is not checked separately because it is part of every key.
        """
        differences = (left[:, None] ^ right).ravel()
        pairs = np.arange(len(differences))
        for length in range(2, self.size):
            errors = np.bitwise_count(
                differences & np.uint64(self.chain_mask(start, length))
            )
            within_budget = (errors <= self.budget(length)).nonzero()[0]
            differences = differences[within_budget]
            pairs = pairs[within_budget]
        is_match = np.bitwise_count(differences) <= self.max_distance
        return list(np.divmod(pairs[is_match], len(right)))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the set of all matching pairs.

    ``fingerprints`` must be materialized and have distinct values in ``fingerprint``.
    """
    ring = Ring(max_distance)
    tiles = build_candidate_tiles(fingerprints, ring, block_size)
    return map_batches(tiles, partial(_find_batch_edges, ring), "a long, b long")


def build_candidate_tiles(
    fingerprints: DataFrame, ring: Ring, block_size: int
) -> DataFrame:
    """Group candidates into tiles, each a pair of small arrays ``left`` and ``right``.

    Every matching pair shares a tile for its chain's start segment. Keys get longer as the table
    grows, and are extended again in buckets skewed by many near-duplicates. This reduces the number
    of comparisons without changing the result.
    """
    length = ring.key_length(fingerprints.count(), block_size // 2)
    starts = explode(sequence(lit(0), lit(ring.size - 1))).alias("start")
    exploded_df = fingerprints.select("fingerprint", starts).withColumn(
        "bucket", col("start")
    )
    keyed_df = _split_buckets(exploded_df, _masks(ring, length))
    oversized_df = _find_oversized_buckets(keyed_df, block_size)

    split_length = min(_SPLITTING_LENGTH, ring.size)
    # Tiling replicates a fingerprint once per block; splitting does so once per key, in two passes.
    skewed_df = oversized_df.filter(
        col("blocks") > 2 * len(ring.key_masks(0, split_length))
    )
    if split_length > length and not skewed_df.isEmpty():
        masks = when(col("blocks").isNull(), array(lit(0))).otherwise(
            _masks(ring, split_length)
        )
        keyed_df = _split_buckets(
            skewed_lookup_join(keyed_df, skewed_df, "bucket"), masks
        )
        oversized_df = _find_oversized_buckets(keyed_df, block_size)
    return _build_tiles(keyed_df, oversized_df)


def _masks(ring: Ring, length: int) -> Column:
    """Return the key masks for the chain that begins at the row's ``start``."""
    masks_by_start = [
        array(
            *(
                lit(_to_signed(mask)).cast("long")
                for mask in ring.key_masks(start, length)
            )
        )
        for start in range(ring.size)
    ]
    return array(*masks_by_start)[col("start")]


def _split_buckets(keyed_df: DataFrame, masks: Column) -> DataFrame:
    """Subdivide each ``bucket`` once per mask by hashing the masked fingerprint bits."""
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    masked_df = keyed_df.withColumn("mask", explode(masks))
    return masked_df.select("fingerprint", "start", bucket.alias("bucket"))


def _find_oversized_buckets(keyed_df: DataFrame, block_size: int) -> DataFrame:
    return materialize(
        keyed_df.groupBy("bucket")
        .agg(count("*").alias("uses"))
        .filter(col("uses") > block_size)
        .withColumn("blocks", ceil(col("uses") / block_size))
    )


def _build_tiles(keyed_df: DataFrame, oversized_df: DataFrame) -> DataFrame:
    """Collect candidates into array pairs. If ``right`` is empty, ``left`` is compared with itself.

    Oversized buckets are hash-partitioned into blocks, with one tile per pair of blocks, so no task
    holds more than two blocks of a bucket and no candidate pair is lost.
    """
    num_blocks = coalesce("blocks", lit(1))
    salted_df = skewed_lookup_join(keyed_df, oversized_df, "bucket").select(
        "*",
        pmod(xxhash64("fingerprint"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    is_left = col("block") <= col("other")
    return (
        salted_df.groupBy(
            "bucket", "start", least("block", "other"), greatest("block", "other")
        )
        .agg(
            collect_list(when(is_left, col("fingerprint"))).alias("left"),
            collect_list(when(~is_left, col("fingerprint"))).alias("right"),
        )
        .filter(F.size("left") + F.size("right") > 1)
        .select("start", "left", "right")
    )


def _find_batch_edges(ring: Ring, tiles: pa.RecordBatch) -> list[np.ndarray]:
    edges = [np.empty((2, 0), np.uint64)]
    sides = [_to_numpy_arrays(tiles[side]) for side in ("left", "right")]
    for start, left, right in zip(tiles["start"].to_pylist(), *sides, strict=True):
        src, dst = ring.close_pairs(start, left, right if len(right) else left)
        if len(right):
            dst += len(left)
        if (src != dst).any():
            edges.append(_to_star_edges(np.concatenate([left, right]), src, dst))
    return list(np.hstack(edges).view(np.int64))


def _to_star_edges(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce a tile's potentially large edge list to at most one edge per node using union-find."""
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    is_child = parent != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[parent[is_child]]])


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    values = column.values.to_numpy().view(np.uint64)
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]


def _to_signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask
