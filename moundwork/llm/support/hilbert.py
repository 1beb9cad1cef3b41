"""Hilbert curve indexing, where consecutive indices always map to adjacent points."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``coords``, with ``bits`` bits per coordinate.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("a key holds at most 63 bits")

    # From the coarsest level down, reflect or swap axes to put each subcube in standard orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
