"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``, on a grid of side ``2**bits``.

    Consecutive indices map to adjacent cells, so points with close keys are close in space.
    """
    axes = [axis.astype(np.int64) for axis in points.T]
    if len(axes) * bits > 63:
        raise ValueError("A key has at most 63 bits")

    # From the coarsest level down, undo the reflection or the swap that orients each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper)
            axes[0] ^= swap_mask | low_mask * is_upper
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
