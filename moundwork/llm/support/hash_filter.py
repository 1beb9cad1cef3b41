"""A Bloom filter over 64-bit hashes, built with Spark and probed in tasks by vectorised lookups."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftrightunsigned

# A filter has 2**12 to 2**21 cells of 64 bits, capping its size at 16 MB for any input.
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 12, 21


@dataclass(frozen=True)
class HashFilter:
    """Blocked Bloom filter: a hash's high bits select a cell, and its low 12 bits two bits in it.

    There are no false negatives. The false positive rate stays below 0.1% up to about a million
    entries and increases beyond that.
    """

    cells: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> "HashFilter":
        cell_bits = min(
            max(df.count().bit_length() + 3, _FEWEST_CELL_BITS), _MOST_CELL_BITS
        )
        shift = 64 - cell_bits
        bitmask = expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int((hash >> 6) & 63))"
        )
        nonzero_cells = (
            df.select(col(hash_col).alias("hash"))
            .groupBy(shiftrightunsigned("hash", shift).alias("cell"))
            .agg(bit_or(bitmask).alias("marks"))
            .toArrow()
        )
        cells = np.zeros(2**cell_bits, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["marks"].to_numpy()
        return cls(cells, shift)

    def is_selective(self) -> bool:
        """Return whether the estimated false positive rate is at most 50%."""
        return (np.bitwise_count(self.cells.view(np.uint64)).mean() / 64) ** 2 <= 0.5

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        return self.admits(hashes).nonzero()[0]

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed 64-bit hashes that may be in the filter."""
        cells = self.cells.take(
            (hashes.view(np.uint64) >> np.uint64(self.shift)).view(np.int64)
        )
        return ((cells >> (hashes & 63)) & (cells >> (hashes >> 6 & 63)) & 1).astype(
            bool
        )
