"""Text overlap detection with spaced seeds: hashes of only the words at a mask's 1 positions.

Two texts overlap if, in some alignment, ``WINDOW`` consecutive positions contain at least
``MIN_MATCHING_WORDS`` matching words. Wherever the mismatches fall, one of the five ``MASKS``
avoids them all, so seed matches yield candidate overlaps with no false negatives.

A signature (the ``proof`` column) is a seed covering all the words required for an overlap, so a
signature match confirms one. Each window has 368 signatures, so computing them is only worthwhile
when a seed yields a very large number of candidates.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    flatten,
    greatest,
    lit,
    sequence,
    transform,
)

from moundwork.llm.support.hash_filter import HashFilter
from moundwork.llm.support.tasks import map_batches
from moundwork.llm.support.words import mix64
from moundwork.operators.joins import lookup_join
from moundwork.operators.sizing import repartition_if_small
from moundwork.storage.workspace import materialize, release

WINDOW = 15
MIN_MATCHING_WORDS = 12
MASKS = ("11110111", "1100111011", "11101001011", "110100010111", "1100101100011")
# Items under MIN_MATCHING_WORDS words must match in full. Below this length a match is meaningless.
MIN_ITEM_WORDS = min(map(len, MASKS))
# Maximum offset, in words, of a seed from the start of a window that contains it.
LEAD = WINDOW - MIN_ITEM_WORDS

_SIGNATURE_MASKS = tuple(
    "1" * length for length in range(MIN_ITEM_WORDS, MIN_MATCHING_WORDS)
) + tuple(
    "".join("0" if position in ignored else "1" for position in range(WINDOW)).rstrip(
        "0"
    )
    for ignored in combinations(range(1, WINDOW), WINDOW - MIN_MATCHING_WORDS)
)


class _MaskFamily:
    """Masks encoded as a matrix whose product with a window of word hashes is one hash per mask."""

    def __init__(self, masks: tuple[str, ...]) -> None:
        mask_bits = np.array([list(mask.ljust(WINDOW, "0")) for mask in masks]).T == "1"
        factors = mix64(np.arange(1, mask_bits.size + 1, dtype=np.uint64)) | 1
        self.weights = factors.reshape(mask_bits.shape) * mask_bits
        self.spans = np.array([len(mask) for mask in masks])
        self.ones = mask_bits.sum(axis=0)


_SEEDS = _MaskFamily(MASKS)
_PROOFS = _MaskFamily(_SIGNATURE_MASKS)


def seed_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Return the seed hash for each start position and mask, or zero if the mask overruns."""
    padded = np.concatenate([word_hashes, np.zeros(WINDOW, np.uint64)])
    seeds = (
        as_strided(padded, (len(word_hashes), WINDOW), padded.strides * 2)
        @ _SEEDS.weights
    )
    tail = seeds[-WINDOW:]
    tail[np.arange(len(tail), 0, -1)[:, None] < _SEEDS.spans] = 0
    return seeds.view(np.int64)


def windows_around(words: Column, positions: Column) -> Column:
    """Return every window of ``words`` that can contain a seed starting at one of ``positions``."""
    starts = transform(
        positions, lambda pos: sequence(greatest(pos - LEAD, lit(0)), pos)
    )
    return transform(
        array_distinct(flatten(starts)), lambda start: F.slice(words, start + 1, WINDOW)
    )


def find_overlapping_windows(windows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the ``name`` of each ``window`` that starts an overlap with any query window.

    ``wanted`` holds the query windows, with the required number of matching words in ``needed``.
    Both sides are deduplicated before hashing and never compared pairwise, so the cost is linear
    in their combined size.
    """
    deduplicated_dfs = [materialize(df.distinct()) for df in (windows, wanted)]
    windows, wanted = (repartition_if_small(df, "window") for df in deduplicated_dfs)
    signatures_df = materialize(
        map_batches(wanted, _query_signatures, "proof long").distinct()
    )
    hash_filter = windows.sparkSession.sparkContext.broadcast(
        HashFilter.of(signatures_df, "proof")
    )
    candidates_df = materialize(
        map_batches(
            windows,
            partial(_candidate_signatures, hash_filter),
            "name long, proof long",
        )
    )
    common_df = materialize(
        candidates_df.select("proof").distinct().join(signatures_df, "proof")
    )
    matched_df = lookup_join(
        candidates_df, common_df, ["proof"], "left_semi", spread=["name"]
    )
    names_df = materialize(matched_df.select("name").distinct())
    release(signatures_df, candidates_df, common_df, *deduplicated_dfs)
    hash_filter.unpersist()
    return names_df


def _query_signatures(wanted: pa.RecordBatch) -> list:
    signatures, fits = _compute_signatures(wanted["window"])
    return [
        np.unique(
            signatures[fits & (_PROOFS.ones == wanted["needed"].to_numpy()[:, None])]
        )
    ]


def _candidate_signatures(known: Broadcast, windows: pa.RecordBatch) -> list:
    signatures, fits = _compute_signatures(windows["window"])
    row_indices, mask_indices = (fits & known.value.admits(signatures)).nonzero()
    return [windows["name"].take(row_indices), signatures[row_indices, mask_indices]]


def _compute_signatures(windows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature for each window and mask, and whether the mask fits in the window."""
    lengths = windows.value_lengths().to_numpy()[:, None]
    padded = np.zeros((len(windows), WINDOW), np.uint64)
    padded[np.arange(WINDOW) < lengths] = windows.flatten().to_numpy().view(np.uint64)
    return (padded @ _PROOFS.weights).view(np.int64), _PROOFS.spans <= lengths
